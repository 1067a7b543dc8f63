"""Run the audit and fraud checks to build each club's queue of rewards to review."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    col,
    lit,
    size,
    when,
)

from rewardlens.operators.components import join_node_attributes
from rewardlens.operators.joins import join_evenly
from rewardlens.operators.ordered import with_running_aggregates
from rewardlens.operators.stacking import union_by_name
from rewardlens.plans import fraud
from rewardlens.plans.audit import prune_to_rule_inputs
from rewardlens.plans.entities import (
    current_referrals,
    get_grant_events,
    summarize_grants,
    with_current_profile,
    with_materialized_states,
)
from rewardlens.plans.histories import refunded_rewards
from rewardlens.plans.network import referral_rings
from rewardlens.plans.verdicts import referral_verdicts
from rewardlens.programme import PERIOD_CLOSE
from rewardlens.session import run_concurrently
from rewardlens.sources.schemas import GRANT_LOGS
from rewardlens.sources.scratch import CompressedTable, ScratchTable, new_scratch_path
from rewardlens.sources.stored import BatchTable
from rewardlens.sources.tables import Source, Tables, open_tables

_QUEUE_COLUMNS = {
    "referral_id": "string",
    "referrer_id": "string",
    "homeclub": "string",
    "place": "bigint",
    "outcome": "string",
    "reward_days": "int",
    "findings": "string",
}


def queue_table(spark: SparkSession, path: str) -> BatchTable:
    """Open the published review queue table."""
    return BatchTable(spark, path, _QUEUE_COLUMNS)


def reward_review_queue(
    spark: SparkSession,
    source: Source,
    as_of: date | None = PERIOD_CLOSE,
    path: str | None = None,
) -> DataFrame:
    """Rank each club's granted rewards that are flagged by the audit or a fraud check.

    A flagged reward is listed with all its findings, even if it passes the audit. Rewards are ranked
    by number of findings, then by reward days, both descending. Overwrites the queue at ``path``.
    """
    tables = with_materialized_states(open_tables(spark, source).open_all())
    granted = summarize_grants(get_grant_events(tables[GRANT_LOGS])).filter(
        "all_granted"
    )
    checks = {
        "audit": partial(_find_rewarded_referrals, as_of=as_of),
        "refund": refunded_rewards,
        "self": fraud.self_referrals,
        "shared_payment": lambda *args: fraud.shared_transactions(*args).filter(
            "claim_no > 1"
        ),
        "repeat": fraud.repeat_referees,
        "burst": fraud.referral_velocity,
        "ring": _find_referrals_in_rings,
    }

    def run_check(check: Callable[..., DataFrame]) -> DataFrame:
        return CompressedTable(check(spark, tables)).rows

    results = dict(
        zip(
            checks,
            run_concurrently(
                spark, [partial(run_check, check) for check in checks.values()]
            ),
        )
    )
    rewards = results["audit"]
    results["audit"] = rewards.filter(col("outcome").isin("invalid", "conflict"))
    flagged = union_by_name(
        df.select("referral_id", lit(True).alias(name)) for name, df in results.items()
    )
    failed_checks = array_compact(
        array(*[when(bool_or(name), name) for name in checks])
    )
    findings = flagged.groupBy("referral_id").agg(failed_checks.alias("names"))

    queued = (
        join_evenly(rewards, findings, ["referral_id"])
        .transform(join_evenly, granted, ["referral_id"], "semi")
        .transform(
            join_evenly, current_referrals(tables, "referrer_id"), ["referral_id"]
        )
        .transform(with_current_profile, tables, "homeclub")
        .withColumns({"fewer": -size("names"), "smaller": -col("reward_days")})
    )
    order = ["fewer", "smaller", "referral_id"]
    ranked = with_running_aggregates(
        queued, ["homeclub"], order, sums={"ahead": lit(1)}
    )
    table = queue_table(spark, path or new_scratch_path(spark, "queue"))
    table.overwrite(
        ranked.withColumns(
            {"place": col("ahead") + 1, "findings": array_join("names", ",")}
        )
    )
    return table.read()


def _find_rewarded_referrals(
    spark: SparkSession, tables: Tables, as_of: date | None
) -> DataFrame:
    verdicts = referral_verdicts(spark, prune_to_rule_inputs(tables), as_of)
    return verdicts.filter("reward_days > 0").select(
        "referral_id", "outcome", "reward_days"
    )


def _find_referrals_in_rings(spark: SparkSession, tables: Tables) -> DataFrame:
    rings = referral_rings(spark, tables).select(
        col("person_id").alias("node"), "ring_id"
    )
    edges = current_referrals(tables, "referrer_id", "referee_id").toDF(
        "referral_id", "src", "dst"
    )
    labelled_edges = join_node_attributes(
        edges.filter("src != dst"), ScratchTable(rings).rows, "ring_id"
    )
    return labelled_edges.filter("at_src = at_dst").select("referral_id")
