"""Summaries of audit verdicts by referral, rule, club and referrer, and over time."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_and,
    coalesce,
    concat_ws,
    count,
    count_distinct,
    create_map,
    explode,
    get,
    grouping_id,
    isnotnull,
    least,
    lit,
    map_filter,
    nvl2,
    sha2,
    struct,
    trunc,
    when,
)

from rewardlens.functions.clock import to_local_time, timestamp_literal, format_month
from rewardlens.functions.logic import any_of, is_true, sum_where
from rewardlens.functions.rules import RewardRules, verdict_counts
from rewardlens.operators.cleaning import typed_column
from rewardlens.operators.dedup import top_per_key
from rewardlens.operators.stacking import union_by_name
from rewardlens.plans.audit import (
    apply_audit_rules,
    mask_non_rule_columns,
    prune_to_rule_inputs,
    weighted_verdicts,
)
from rewardlens.plans.cleaned import clean_tables
from rewardlens.plans.enrichment import (
    WEIGHT,
    enrich_weighted,
    clean_and_enrich_weighted,
)
from rewardlens.plans.entities import (
    PROFILE_COLUMNS,
    current_members,
    current_referrals,
)
from rewardlens.programme import PERIOD_CLOSE, resolve_audit_date
from rewardlens.sources.schemas import GRANT_LOGS, MEMBERS, PAYMENTS, REFERRALS, VERDICT
from rewardlens.sources.scratch import checkpoint
from rewardlens.sources.tables import Source, Tables, open_tables

PREVIOUS_QUARTER_CLOSE = date(2024, 3, 1)

# The event-time column of each table that changes over time.
EVENT_TIMES = (
    (REFERRALS, "updated_at"),
    (GRANT_LOGS, "created_at"),
    (PAYMENTS, "transaction_at"),
)

_OUTCOMES = ["invalid", "valid", "undecided"]


def _verdict_code() -> Column:
    """Encode a row's verdict as an index into ``_OUTCOMES``."""
    return coalesce(F.col(VERDICT).cast("int"), lit(2))


def _aggregate_outcome(code: Column) -> Column:
    """Aggregate verdict codes to their common outcome: 'conflict' if they differ, null if none."""
    common_outcome = get(lit(_OUTCOMES), F.min(code))
    return when(F.min(code) != F.max(code), "conflict").otherwise(common_outcome)


def _row_and_referral_counts() -> list[Column]:
    return [
        F.sum(WEIGHT).alias("report_rows"),
        count_distinct("referral_id").alias("referrals"),
    ]


def get_referral_outcomes(**reports: DataFrame) -> DataFrame:
    """Return each referral's outcome in one column per named report, or 'absent' if missing."""
    verdict_codes = union_by_name(
        df.select("referral_id", _verdict_code().alias(name))
        for name, df in reports.items()
    )
    outcomes = [
        coalesce(_aggregate_outcome(F.col(name)), lit("absent")).alias(name)
        for name in reports
    ]
    return (
        verdict_codes.filter(isnotnull("referral_id"))
        .groupBy("referral_id")
        .agg(*outcomes)
    )


def diff_outcomes(**reports: DataFrame) -> DataFrame:
    """Return referrals whose outcomes differ between two reports, with one column per report."""
    left_outcome, right_outcome = map(F.col, reports)
    return get_referral_outcomes(**reports).filter(left_outcome != right_outcome)


def referral_verdicts(
    spark: SparkSession, source: Source, as_of: date | None = PERIOD_CLOSE
) -> DataFrame:
    """Return one outcome per referral: the verdict shared by all its report rows, or 'conflict'."""
    return (
        weighted_verdicts(open_tables(spark, source), as_of)
        .filter(isnotnull("referral_id"))
        .groupBy("referral_id")
        .agg(
            *verdict_counts(F.col(VERDICT), F.col(WEIGHT)),
            _aggregate_outcome(_verdict_code()).alias("outcome"),
            F.max("num_reward_days").alias("reward_days"),
        )
    )


def snapshot_before(tables: Tables, cutoff: datetime) -> Tables:
    """Filter out referral states, grant logs and payments dated at or after ``cutoff``.

    Rows with a missing or unparseable timestamp are kept. Tables without an event-time column are
    not filtered.
    """
    return tables.replacing(
        {
            spec.name: tables[spec].filter(
                ~is_true(
                    typed_column(tables[spec], time_column, "timestamp")
                    >= timestamp_literal(cutoff)
                )
            )
            for spec, time_column in EVENT_TIMES
        }
    )


def verdict_drift(
    spark: SparkSession,
    source: Source,
    then: date = PREVIOUS_QUARTER_CLOSE,
    as_of: date | None = PERIOD_CLOSE,
) -> DataFrame:
    """Rerun the audit on a snapshot as of ``then`` and return the outcomes that changed since."""
    tables = open_tables(spark, source).open_all()
    snapshot = snapshot_before(tables, datetime.combine(then, time(), timezone.utc))
    return diff_outcomes(
        outcome_then=weighted_verdicts(prune_to_rule_inputs(snapshot), then),
        outcome_now=weighted_verdicts(prune_to_rule_inputs(tables), as_of),
    )


def superseded_row_effects(
    spark: SparkSession, source: Source, as_of: date | None = PERIOD_CLOSE
) -> DataFrame:
    """Return referrals whose outcome changes when superseded records are excluded.

    The audit evaluates every referral state against every member version, which causes most
    conflicts. ``current_outcome`` applies the same rules to the latest state and version only.
    """
    tables = open_tables(spark, source).open_all()
    cleaned_tables = clean_tables(prune_to_rule_inputs(tables))
    # Include all columns, since they all affect which state is selected as the latest.
    latest_referrals = current_referrals(tables, *list(REFERRALS.columns)[1:])
    current_tables = {
        REFERRALS.name: mask_non_rule_columns(latest_referrals, REFERRALS),
        MEMBERS.name: mask_non_rule_columns(
            current_members(tables, *PROFILE_COLUMNS), MEMBERS
        ),
    }
    return diff_outcomes(
        audited_outcome=apply_audit_rules(enrich_weighted(cleaned_tables), as_of),
        current_outcome=apply_audit_rules(
            enrich_weighted(cleaned_tables | current_tables), as_of
        ),
    )


def expiring_rewards(
    spark: SparkSession,
    source: Source,
    as_of: date | None = PERIOD_CLOSE,
    days: int = 30,
) -> DataFrame:
    """Return earned rewards that become undecided within ``days`` days due to membership expiry."""
    as_of = resolve_audit_date(as_of)
    return (
        clean_and_enrich_weighted(open_tables(spark, source))
        .filter(RewardRules(as_of).accepting["earned"] & isnotnull("referral_id"))
        .groupBy("referral_id", "referrer_id")
        .agg(
            F.max("reward_value").alias("reward_days"),
            F.max("membership_expired_date").alias("lapses_on"),
        )
        .filter(F.col("lapses_on") <= as_of + timedelta(days))
    )


def rule_overlap_summary(
    spark: SparkSession, source: Source, as_of: date | None = PERIOD_CLOSE
) -> DataFrame:
    """Count audited rows by their exact set of matching rules, and flag overridden rejections."""
    rules = RewardRules(as_of)
    flags = rules.flags()
    combinations = (
        clean_and_enrich_weighted(open_tables(spark, source))
        .groupBy(
            *[flag.alias(name) for name, flag in flags.items()],
            rules.verdict().alias("verdict"),
        )
        .agg(*_row_and_referral_counts())
    )
    matched_rules = concat_ws(",", *[when(F.col(name), name) for name in flags])
    # Eight flags give at most 256 combinations, so a single-partition window is safe.
    total_rows = F.sum("report_rows").over(Window.partitionBy())
    return combinations.select(
        when(matched_rules == "", "none").otherwise(matched_rules).alias("rules"),
        "verdict",
        (is_true(F.col("verdict")) & any_of(map(F.col, rules.rejecting))).alias(
            "overridden"
        ),
        "report_rows",
        "referrals",
        (F.col("report_rows") / total_rows).alias("share"),
    )


def rule_change_effects(
    spark: SparkSession, source: Source, as_of: date | None = PERIOD_CLOSE
) -> DataFrame:
    """Count verdict changes, by old and new verdict, under four what-if rule changes.

    'one_clock' converts payment timestamps to the home time zone, like referrals. 'same_year'
    requires both month and year to match. 'member_when_referred' checks the membership on the
    referral date, making verdicts independent of the audit date. 'rejections_first' gives
    rejection rules precedence.
    """
    rules = RewardRules(as_of)
    payment_date = F.col("transaction_at_local").cast("date")
    referral_date = F.col("referral_at_local").cast("date")
    same_month = trunc(payment_date, "month") == trunc(referral_date, "month")
    active_at_referral = F.col("membership_expired_date") > referral_date
    scenario_verdicts = {
        "one_clock": RewardRules(
            as_of, paid_at=to_local_time("transaction_at")
        ).verdict(),
        "same_year": RewardRules(as_of, same_month=same_month).verdict(),
        "member_when_referred": RewardRules(
            as_of, membership_active=active_at_referral
        ).verdict(),
        "rejections_first": rules.verdict()
        & ~is_true(any_of(rules.rejecting.values())),
    }
    return (
        clean_and_enrich_weighted(open_tables(spark, source))
        .withColumns(scenario_verdicts | {"verdict": rules.verdict()})
        .unpivot(
            ["referral_id", "verdict", WEIGHT],
            list(scenario_verdicts),
            "rule_change",
            "new_verdict",
        )
        .filter(~F.col("verdict").eqNullSafe(F.col("new_verdict")))
        .groupBy("rule_change", "verdict", "new_verdict")
        .agg(*_row_and_referral_counts())
    )


def undecided_reasons(
    spark: SparkSession, source: Source, as_of: date | None = PERIOD_CLOSE
) -> DataFrame:
    """Count undecided rows by each earned-reward condition that is false or null."""
    rules = RewardRules(as_of)
    combinations = (
        clean_and_enrich_weighted(open_tables(spark, source))
        .filter(rules.verdict().isNull())
        .groupBy(
            *[condition.alias(name) for name, condition in rules.conditions.items()]
        )
        .agg(F.sum(WEIGHT).alias("count"))
    )
    condition_map = create_map(
        *[col for name in rules.conditions for col in (lit(name), F.col(name))]
    )
    unmet_conditions = map_filter(condition_map, lambda _, value: ~is_true(value))
    return (
        combinations.select(
            "count",
            F.size(unmet_conditions).alias("causes"),
            explode(unmet_conditions).alias("condition_name", "value"),
        )
        .groupBy(
            "condition_name",
            nvl2("value", lit("failed"), lit("unknown")).alias("state"),
        )
        .agg(
            F.sum("count").alias("report_rows"),
            sum_where(F.col("causes") == 1, F.col("count")).alias("sole_cause_rows"),
        )
    )


def verdict_rollup(
    spark: SparkSession, source: Source, as_of: date | None = PERIOD_CLOSE
) -> DataFrame:
    """Roll up verdict counts and rejected reward days by club, source category and month."""
    dimensions = ["referrer_homeclub", "referral_source_category", "referral_month"]
    verdict = F.col(VERDICT)
    days = F.col("num_reward_days")
    levels = lit(["month", "category", "club", "total"])
    # Pre-aggregate to one row per referral and group, since the rollup expands each row into four.
    referrals = (
        weighted_verdicts(open_tables(spark, source), as_of)
        .withColumn("referral_month", format_month(F.col("referral_at")))
        .groupBy(*dimensions, "referral_id")
        .agg(
            F.sum(WEIGHT).alias(WEIGHT),
            *verdict_counts(verdict, F.col(WEIGHT)),
            sum_where(~verdict & (days > 0), days * F.col(WEIGHT)).alias(
                "invalid_days"
            ),
        )
    )
    metric_columns = referrals.drop(*dimensions, "referral_id", WEIGHT).columns
    totals = referrals.rollup(*dimensions).agg(
        get(levels, bit_count(grouping_id())).alias("level"),
        *_row_and_referral_counts(),
        *[F.sum(name).alias(name) for name in metric_columns],
    )
    return totals.select("level", *[name for name in totals.columns if name != "level"])


def reward_days_by_referrer(
    spark: SparkSession, source: Source, as_of: date | None = PERIOD_CLOSE
) -> DataFrame:
    """Sum each referrer's reward days that are owed, refused or pending review.

    Each referral counts once, using its maximum reward. It needs review unless its rows are all
    valid or all invalid.
    """
    verdict = F.col(VERDICT)
    claims = (
        weighted_verdicts(open_tables(spark, source), as_of)
        .filter(
            "referrer_id IS NOT NULL AND referral_id IS NOT NULL AND num_reward_days > 0"
        )
        .groupBy("referrer_id", "referral_id")
        .agg(
            F.max("num_reward_days").alias("days"),
            bool_and(is_true(verdict)).alias("owed"),
            bool_and(is_true(~verdict)).alias("refused"),
        )
    )
    owed, refused = F.col("owed"), F.col("refused")
    conditions = {
        "owed_days": owed,
        "refused_days": refused,
        "review_days": ~owed & ~refused,
    }
    return claims.groupBy("referrer_id").agg(
        count("*").alias("claims"),
        *[
            sum_where(condition, F.col("days")).alias(name)
            for name, condition in conditions.items()
        ],
    )


def audit_review_sample(
    spark: SparkSession,
    source: Source,
    as_of: date | None = PERIOD_CLOSE,
    size: int = 20,
) -> DataFrame:
    """Return a deterministic sample of referrals for manual review, stratified by club and verdict.

    Referrals are selected in order of their hashed IDs. ``weight`` is the sampling weight for
    extrapolating a finding to its stratum.
    """
    stratum = struct("referrer_homeclub", VERDICT).alias("stratum")
    population = checkpoint(
        weighted_verdicts(open_tables(spark, source), as_of)
        .filter(isnotnull("referral_id"))
        .select(stratum, "referral_id")
        .distinct()
    )
    sample = top_per_key(
        population, ["stratum"], [sha2("referral_id", 256)], size, "pick_no"
    )
    stratum_sizes = population.groupBy("stratum").agg(count("*").alias("stratum_size"))
    return sample.join(stratum_sizes, "stratum").select(
        "stratum.*",
        "referral_id",
        "pick_no",
        "stratum_size",
        (F.col("stratum_size") / least("stratum_size", lit(size))).alias("weight"),
    )
