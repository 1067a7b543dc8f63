"""Programme monitoring: drift in categorical source columns and the effect of reward grants."""

from datetime import date, datetime, time, timezone
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    isnotnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from rewardlens.functions.clock import (
    MICROS_PER_DAY,
    timestamp_literal,
    format_local_month,
    add_micros,
)
from rewardlens.functions.logic import is_true
from rewardlens.functions.text import clean_text
from rewardlens.operators.cleaning import typed_column
from rewardlens.operators.joins import flag_matches, join_evenly
from rewardlens.operators.stacking import union_by_name
from rewardlens.plans.entities import (
    STATUS_ID,
    current_referrals,
    get_grant_events,
    with_current_profile,
    with_status_flag,
)
from rewardlens.programme import PERIOD_CLOSE, SUCCESSFUL, resolve_audit_date
from rewardlens.sources.schemas import GRANT_LOGS, LEADS, PAYMENTS, REFERRALS
from rewardlens.sources.scratch import ScratchTable
from rewardlens.sources.tables import Source, open_tables

# Each monitored table, its timestamp column and its categorical columns.
MONITORED_COLUMNS = (
    (REFERRALS, "updated_at", ("referral_source", STATUS_ID, "referral_reward_id")),
    (GRANT_LOGS, "created_at", ("is_reward_granted",)),
    (LEADS, "created_at", ("source_category",)),
    (
        PAYMENTS,
        "transaction_at",
        ("transaction_status", "transaction_type", "timezone_transaction"),
    ),
)

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def source_drift_check(
    spark: SparkSession, source: Source, limit: float = 0.03
) -> DataFrame:
    """Compare each monitored column's monthly distribution with that of all earlier months.

    A renamed status or source silently changes verdicts. ``distance`` is the total variation
    distance: the share of the month's rows that would have to change value to match the baseline.
    ``alarm`` is true above ``limit``. Duplicate rows are counted, and null is its own category.
    """
    tables = open_tables(spark, source).open_all(
        [spec for spec, _, _ in MONITORED_COLUMNS]
    )
    unpivoted_dfs = []
    for spec, timestamp_column, column_names in MONITORED_COLUMNS:
        month = format_local_month(
            typed_column(tables[spec], timestamp_column, "timestamp")
        )
        cleaned_columns = [
            clean_text(col(name).cast("string")).alias(name) for name in column_names
        ]
        row_count = (
            tables[spec]
            .select(month.alias("data_month"), *cleaned_columns)
            .dropna(subset="data_month")
        )
        unpivoted = row_count.unpivot(
            "data_month", list(column_names), "column_name", "value"
        )
        unpivoted_dfs.append(unpivoted.withColumn("table_name", lit(spec.name)))

    # Both windows have one row per month, so their partitions stay small.
    column_keys = ["table_name", "column_name"]
    month_keys = ["table_name", "column_name", "data_month"]
    value_window = (
        Window.partitionBy(*column_keys, "value")
        .orderBy("data_month")
        .rowsBetween(*_PRECEDING_FRAME)
    )
    column_window = (
        Window.partitionBy(*column_keys)
        .orderBy("data_month")
        .rowsBetween(*_PRECEDING_FRAME)
    )
    value_counts = union_by_name(unpivoted_dfs).groupBy(*month_keys, "value").count()
    value_counts = ScratchTable(
        value_counts.withColumn("before", F.sum("count").over(value_window))
    ).rows
    monthly_totals = value_counts.groupBy(*month_keys).agg(
        F.sum("count").alias("row_count")
    )
    monthly_totals = monthly_totals.withColumn(
        "baseline", F.sum("row_count").over(column_window)
    )

    # Scale shares to a common denominator so that the threshold check has no rounding error.
    count = col("count").cast("decimal(18)")
    prior_count = zeroifnull("before").cast("decimal(18)")
    row_count, baseline = (
        col(name).cast("decimal(18)") for name in ("row_count", "baseline")
    )
    common_denominator = row_count * baseline
    scaled_distance = common_denominator - F.sum(
        least(count * baseline, prior_count * row_count)
    )
    threshold = Fraction(str(limit))
    return (
        join_evenly(value_counts, monthly_totals, month_keys)
        .groupBy(*month_keys, "row_count", "baseline")
        .agg(
            (scaled_distance.cast("double") / common_denominator.cast("double")).alias(
                "distance"
            ),
            when(baseline.isNotNull(), count_if(prior_count == 0)).alias("new_values"),
            is_true(
                scaled_distance * threshold.denominator
                > common_denominator * threshold.numerator
            ).alias("alarm"),
        )
        .drop("baseline")
    )


def reward_grant_effect(
    spark: SparkSession,
    source: Source,
    as_of: date | None = PERIOD_CLOSE,
    prompt_days: int = 7,
    return_days: int = 90,
) -> DataFrame:
    """Compare repeat referral rates by club for members with and without a prompt first reward.

    Each member is classified ``prompt_days`` after their first successful referral, then followed
    for ``return_days``. ``expected_rate`` is the rate rewarded members would have if they behaved
    like unrewarded members of the same club and month; strata missing either group are excluded.
    """
    tables = open_tables(spark, source)
    latest_referrals = current_referrals(
        tables, "referral_at", "updated_at", "referrer_id", STATUS_ID
    )
    referrals = ScratchTable(latest_referrals.filter(isnotnull("referrer_id"))).rows
    cutoff = timestamp_literal(
        datetime.combine(resolve_audit_date(as_of), time(), timezone.utc)
    )
    follow_up_end = add_micros("checkpoint", return_days * MICROS_PER_DAY)
    first_successes = ScratchTable(
        with_status_flag(referrals, tables, SUCCESSFUL, "successful")
        .filter("successful AND updated_at IS NOT NULL")
        .groupBy("referrer_id")
        .agg(F.min(struct("updated_at", "referral_id")).alias("first"))
        .withColumn(
            "checkpoint", add_micros("first.updated_at", prompt_days * MICROS_PER_DAY)
        )
        .filter(follow_up_end <= cutoff)
        .select("referrer_id", "first.referral_id", "checkpoint")
    ).rows

    grants = join_evenly(
        get_grant_events(tables[GRANT_LOGS]).filter("granted"),
        first_successes,
        ["referral_id"],
    )
    cohort_referrals = join_evenly(
        referrals.select("referrer_id", "referral_at"), first_successes, ["referrer_id"]
    )
    referred_at = col("referral_at")
    repeat_referrals = cohort_referrals.filter(
        (referred_at > col("checkpoint")) & (referred_at <= follow_up_end)
    )
    was_rewarded = col("was_rewarded")
    referred_again = col("returned")
    strata = (
        with_current_profile(first_successes, tables, "homeclub")
        .transform(
            flag_matches,
            grants.filter("logged_at <= checkpoint"),
            ["referrer_id"],
            "was_rewarded",
        )
        .transform(flag_matches, repeat_referrals, ["referrer_id"], "returned")
        .groupBy("homeclub", format_local_month("checkpoint"))
        .agg(
            count_if(was_rewarded).alias("with"),
            count_if(~was_rewarded).alias("without"),
            count_if(was_rewarded & referred_again).alias("returns"),
            avg(when(~was_rewarded, referred_again.cast("int"))).alias("usual_rate"),
        )
        .filter((col("with") > 0) & (col("without") > 0))
    )
    return strata.groupBy("homeclub").agg(
        F.sum("with").alias("rewarded"),
        F.sum("without").alias("unrewarded"),
        (F.sum("returns") / F.sum("with")).alias("rewarded_rate"),
        (F.sum(col("with") * col("usual_rate")) / F.sum("with")).alias("expected_rate"),
    )
