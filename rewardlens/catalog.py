"""Registry of the reports, streaming jobs and stored tables available from the CLI."""

from collections.abc import Callable
from inspect import getmembers, isfunction, signature
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from rewardlens.jobs import (
    archive,
    corrections,
    deliveries,
    export,
    merges,
    quarantine,
    reach,
    refresh,
    review_queue,
    trails,
    zone_repair,
)
from rewardlens.jobs.backfill import MonthlyReport
from rewardlens.models import anomalies, forecast, outcomes, segments
from rewardlens.plans import (
    audit,
    cleaned,
    enrichment,
    fraud,
    histories,
    integrity,
    monitoring,
    network,
    performance,
    profiling,
    reconciliation,
    verdicts,
)
from rewardlens.plans.steps import cleaning, findings, joining, values
from rewardlens.sources import feed
from rewardlens.sources.schemas import FEED, GRANT_LOGS, PAYMENTS, REFERRALS
from rewardlens.sources.stored import stored_table
from rewardlens.streaming import activity, grants, ingest, payments
from rewardlens.streaming.audit import audit_arrivals, audited_table

Report = Callable[..., DataFrame]


def _discover_reports(*modules: ModuleType) -> dict[str, Report]:
    """Find the public ``(spark, source) -> DataFrame`` functions defined in the given modules."""
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and _is_report(function)
    }


def _is_report(function: Callable) -> bool:
    sig = signature(function)
    required = [
        name for name, param in sig.parameters.items() if param.default is param.empty
    ]
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and required == ["spark", "source"]
        and sig.return_annotation is DataFrame
    )


TOPICS = {
    "The audit": _discover_reports(cleaned, enrichment, audit),
    "Verdicts": _discover_reports(verdicts, export),
    "Data quality": _discover_reports(feed, quarantine, profiling, integrity),
    "Histories": _discover_reports(histories, trails),
    "Programme performance": _discover_reports(performance, reach),
    "Monitoring and upkeep": _discover_reports(monitoring, reconciliation, archive),
    "Deliveries and corrections": _discover_reports(
        deliveries, corrections, zone_repair
    ),
    "Abuse and the network of people": _discover_reports(fraud, network, review_queue),
    "Models": _discover_reports(outcomes, segments, forecast, anomalies),
    "Single steps of the audit": _discover_reports(cleaning, joining, values, findings),
}
REPORTS = {
    name: report for reports in TOPICS.values() for name, report in reports.items()
}

# Stream name -> (streaming job, tables it reads as streams).
STREAMS = {
    "feed": (ingest.ingest_feed, [FEED]),
    "audit": (audit_arrivals, [REFERRALS]),
    "grants": (grants.track_grant_states, [GRANT_LOGS]),
    "overdue": (grants.watch_overdue_grants, [REFERRALS, GRANT_LOGS]),
    "hourly": (activity.count_hourly_referrals, [REFERRALS]),
    "sessions": (activity.track_sessions, [REFERRALS]),
    "payments": (payments.match_payments, [REFERRALS, PAYMENTS]),
}


def _make_table_reader(
    table_factory: Callable,
) -> Callable[[SparkSession, str], DataFrame]:
    return lambda spark, path: table_factory(spark, path).read()


# Readers for the output stored under a path, keyed by the name of the job or stream that wrote it.
STORED_TABLES = {
    "backfill": _make_table_reader(MonthlyReport),
    "refresh": _make_table_reader(refresh.report_table),
    "referrals": _make_table_reader(merges.referral_table),
    "members": merges.live_members,
    "review-queue": _make_table_reader(review_queue.queue_table),
    "trails": _make_table_reader(trails.trail_table),
    "corrected-log": corrections.corrected_log,
    "repaired-payments": _make_table_reader(stored_table),
    "delivered-report": lambda *args: deliveries.IncrementalAuditStore(*args).report(),
    "delivered-quarantine": lambda *args: deliveries.IncrementalAuditStore(
        *args
    ).quarantine(),
    "feed": _make_table_reader(ingest.ingested_table),
    "feed-quarantine": _make_table_reader(ingest.quarantine_table),
    "audit": _make_table_reader(audited_table),
    "grants": _make_table_reader(grants.grant_state_table),
    "overdue": grants.open_alerts,
    "hourly": _make_table_reader(activity.hourly_table),
    "sessions": _make_table_reader(activity.session_table),
    "payments": _make_table_reader(payments.match_table),
}
