"""Apply audit corrections: grant earned rewards and revoke those that fail the audit."""

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    greatest,
    lit,
    when,
    zeroifnull,
)

from rewardlens.functions.clock import (
    MICROS_PER_SECOND,
    timestamp_literal,
    add_micros,
    format_utc,
)
from rewardlens.functions.logic import is_true
from rewardlens.functions.rules import RewardRules
from rewardlens.operators.cleaning import cast_columns
from rewardlens.operators.joins import lookup
from rewardlens.operators.ordered import with_running_aggregates
from rewardlens.plans.audit import prune_to_rule_inputs
from rewardlens.plans.enrichment import clean_and_enrich_weighted
from rewardlens.plans.entities import get_grant_events, select_cleaned
from rewardlens.programme import PERIOD_CLOSE, resolve_audit_date
from rewardlens.sources.schemas import GRANT_LOGS, LOG_ID
from rewardlens.sources.scratch import ScratchTable, new_scratch_path
from rewardlens.sources.stored import BatchTable, stored_table
from rewardlens.sources.tables import Source, Tables, open_tables

GRANT, REVOKE = "grant", "revoke"

# Correction metadata is stored in the log rows themselves, so a single write commits both.
_CORRECTION_COLUMNS = {"_action": "string", "_reward_days": "int"}


def grant_correction_job(
    spark: SparkSession,
    source: Source,
    as_of: date | None = PERIOD_CLOSE,
    path: str | None = None,
) -> DataFrame:
    """Append a grant for each earned but ungranted reward, and a revocation for each invalid one.

    The first run copies the source grant log to ``path``, and later runs use that copy. Each
    correction is timestamped after all of its referral's rows and no earlier than the audit date,
    and gets an id above all existing ones. It therefore becomes the referral's latest state, which
    makes the job idempotent. Returns all corrections in the stored log.
    """
    tables = open_tables(spark, source).open_all()
    as_of = resolve_audit_date(as_of)
    columns = dict(tables[GRANT_LOGS].dtypes) | _CORRECTION_COLUMNS
    log_table = BatchTable(spark, path or new_scratch_path(spark, "grant-log"), columns)
    if not log_table.commits():
        null_columns = {
            name: lit(None).cast(data_type)
            for name, data_type in _CORRECTION_COLUMNS.items()
        }
        log_table.overwrite(tables[GRANT_LOGS].withColumns(null_columns))

    grant_log = log_table.read().drop(*_CORRECTION_COLUMNS)
    pending = _find_pending_corrections(
        tables.replacing({GRANT_LOGS.name: grant_log}), as_of
    )
    with ScratchTable(pending, actions=count("*")) as pending:
        if pending.seen["actions"]:
            log_table.write(
                cast_columns(
                    _build_log_rows(pending.rows, grant_log, as_of), log_table.columns
                )
            )

    output_columns = [GRANT_LOGS.key, "_action", LOG_ID, "created_at", "_reward_days"]
    corrections = select_cleaned(
        log_table.read().filter("_action IS NOT NULL"), GRANT_LOGS, *output_columns
    )
    return corrections.toDF(
        "referral_id", "action", "log_id", "created_at", "reward_days"
    )


def corrected_log(spark: SparkSession, path: str) -> DataFrame:
    """Return the stored grant log, including corrections, with the source export's schema."""
    return stored_table(spark, path).read().drop(*_CORRECTION_COLUMNS)


def _find_pending_corrections(tables: Tables, as_of: date) -> DataFrame:
    """Return the referrals that need a grant or a revocation.

    The rules are evaluated as if the reward were granted, and all of a referral's rows must agree.
    """
    rules_if_granted = RewardRules(as_of, granted=lit(True))
    is_granted = is_true(col("is_reward_granted"))
    should_grant = bool_or(~is_granted) & bool_and(
        is_true(rules_if_granted.accepting["earned"])
    )
    should_revoke = bool_or(is_granted) & bool_and(is_true(~rules_if_granted.verdict()))
    action = when(should_grant, GRANT).when(should_revoke, REVOKE).alias("_action")
    enriched = clean_and_enrich_weighted(prune_to_rule_inputs(tables))
    by_referral = enriched.filter("referral_id IS NOT NULL").groupBy("referral_id")
    referral_actions = by_referral.agg(
        action, F.max("reward_value").alias("_reward_days")
    )
    return referral_actions.filter("_action IS NOT NULL")


def _build_log_rows(actions: DataFrame, grant_log: DataFrame, as_of: date) -> DataFrame:
    max_id = (
        select_cleaned(grant_log, GRANT_LOGS, LOG_ID)
        .agg(zeroifnull(F.max(LOG_ID)))
        .first()[0]
    )
    latest_times = (
        get_grant_events(grant_log)
        .groupBy("referral_id")
        .agg(F.max("logged_at").alias("last"))
    )
    numbered = with_running_aggregates(
        actions, [], ["referral_id"], sums={"place": lit(1)}
    )
    midnight = timestamp_literal(datetime.combine(as_of, time(), timezone.utc))
    column_exprs = {
        LOG_ID: max_id + 1 + col("place"),
        GRANT_LOGS.key: col("referral_id"),
        "created_at": format_utc(
            greatest(midnight, add_micros("last", MICROS_PER_SECOND))
        ),
        "is_reward_granted": col("_action") == GRANT,
    }
    log_columns = [
        column_exprs.get(name, lit(None)).alias(name) for name in grant_log.columns
    ]
    return lookup(numbered, latest_times, ["referral_id"]).select(
        *log_columns, *_CORRECTION_COLUMNS
    )
