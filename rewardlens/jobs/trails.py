"""Build a chronological audit trail for each referral, used to resolve reward disputes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, initcap, isnull, lit

from rewardlens.operators.joins import keep_keys, lookup, lookup_all
from rewardlens.operators.ordered import with_running_aggregates
from rewardlens.operators.stacking import union_by_name
from rewardlens.plans.entities import STATUS_ID, get_grant_events, select_cleaned
from rewardlens.programme import LEAD_SOURCE
from rewardlens.sources.schemas import GRANT_LOGS, LEADS, PAYMENTS, REFERRALS, STATUSES
from rewardlens.sources.scratch import ScratchTable, Workspace, new_scratch_path
from rewardlens.sources.stored import BatchTable
from rewardlens.sources.tables import Source, Tables, open_tables

_TRAIL_COLUMNS = {
    "referral_id": "string",
    "event_no": "bigint",
    "kind": "string",
    "event_at": "timestamp",
    "detail": "string",
}


def trail_table(spark: SparkSession, path: str) -> BatchTable:
    """Open the published audit trail table, clustered by referral id."""
    return BatchTable(spark, path, _TRAIL_COLUMNS, clustered_by="referral_id")


def read_audit_trails(
    spark: SparkSession, path: str, referral_ids: Sequence[str]
) -> DataFrame:
    """Read the published events for the given referrals, scanning only the pages that contain them."""
    ids = explode(lit(list(referral_ids)).cast("array<string>")).alias("referral_id")
    return trail_table(spark, path).read_matching(spark.range(1).select(ids))


def referral_audit_trail(
    spark: SparkSession, source: Source, path: str | None = None
) -> DataFrame:
    """Return each referral's events, from lead to grant, numbered in chronological order.

    Historical referral states are included and events are deduplicated. Timestamp ties are broken by
    kind (lead, referred, payment, status, grant) and then by ``detail``; null timestamps and details
    sort last. Long trails are numbered in chunks and never truncated. Overwrites the table at
    ``path``.
    """
    table = trail_table(spark, path or new_scratch_path(spark, "trails"))
    with Workspace(spark):
        events = union_by_name(
            df.toDF("referral_id", "event_at", "detail").withColumns(
                {"kind": lit(kind), "rank": lit(rank)}
            )
            for rank, (kind, df) in enumerate(
                _build_events_by_kind(open_tables(spark, source)).items()
            )
        )
        events = ScratchTable(events.distinct()).rows.withColumns(
            {"undated": isnull("event_at"), "blank": isnull("detail")}
        )
        order = ["undated", "event_at", "rank", "blank", "detail"]
        numbered = with_running_aggregates(
            events, ["referral_id"], order, sums={"earlier": lit(1)}
        )
        table.overwrite(numbered.withColumn("event_no", col("earlier") + 1))
    return table.read()


def _build_events_by_kind(tables: Tables) -> dict[str, DataFrame]:
    """Return a (referral id, timestamp, detail) DataFrame per event kind, in tie-break order."""
    unused_columns = (
        "referrer_id",
        "referee_name",
        "referee_phone",
        "referral_reward_id",
    )
    states = (
        select_cleaned(tables[REFERRALS], REFERRALS)
        .drop(*unused_columns)
        .filter("referral_id IS NOT NULL")
    )
    states = ScratchTable(states).rows

    def join_events(referrals: DataFrame, join_key: str, df: DataFrame) -> DataFrame:
        referral_keys = (
            referrals.select("referral_id", col(join_key).alias("key"))
            .dropna()
            .distinct()
        )
        events = (
            df.toDF("key", "at", "detail").distinct().withColumn("found", lit(True))
        )
        return (
            lookup_all(referral_keys, events, ["key"])
            .filter("found")
            .drop("key", "found")
        )

    leads = select_cleaned(
        tables[LEADS], LEADS, LEADS.key, "created_at", "source_category"
    )
    payments = select_cleaned(tables[PAYMENTS], PAYMENTS).select(
        PAYMENTS.key, "transaction_at", initcap("transaction_status")
    )
    statuses = (
        select_cleaned(tables[STATUSES], STATUSES)
        .distinct()
        .toDF(STATUS_ID, "description")
    )
    states_with_status = lookup(
        states, statuses, [STATUS_ID], spread_by=["referral_id"]
    )
    grants = get_grant_events(tables[GRANT_LOGS]).withColumn(
        "granted", col("granted").cast("string")
    )
    lead_referrals = states.filter(col("referral_source") == LEAD_SOURCE)
    return {
        "lead": join_events(lead_referrals, "referee_id", leads),
        "referred": states.select("referral_id", "referral_at", "referral_source"),
        "payment": join_events(states, PAYMENTS.key, payments),
        "status": states_with_status.select("referral_id", "updated_at", "description"),
        "grant": keep_keys(grants, col("referral_id"), states.select("referral_id")),
    }
