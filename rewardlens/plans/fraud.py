"""Fraud detection reports. Each referral is counted once, using its latest state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
)

from rewardlens.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    truncate_to_hour,
    add_micros,
    whole_seconds_between,
)
from rewardlens.functions.logic import is_true
from rewardlens.functions.text import comparable_name, phone_digits
from rewardlens.operators.joins import flag_matches, join_evenly
from rewardlens.operators.near_texts import find_one_edit_pairs
from rewardlens.operators.ordered import as_of_join, with_running_aggregates
from rewardlens.operators.stacking import union_by_name
from rewardlens.plans.entities import current_referrals, select_cleaned
from rewardlens.sources.schemas import MEMBERS, PAYMENTS
from rewardlens.sources.scratch import checkpoint
from rewardlens.sources.tables import Source, Tables, open_tables

# Trailing windows for measuring a referrer's velocity. Both bounds are inclusive.
VELOCITY_WINDOWS = {"referrals_1h": MICROS_PER_HOUR, "referrals_24h": MICROS_PER_DAY}


def with_self_referral_flags(referrals: DataFrame, tables: Tables) -> DataFrame:
    """Add ``same_id`` and ``same_phone``: whether referee and referrer match by id or by phone."""
    referrer_phones_df = select_cleaned(
        tables[MEMBERS], MEMBERS, "user_id", "phone_number"
    ).select(
        col("user_id").alias("referrer_id"),
        phone_digits(col("phone_number")).alias("digits"),
    )
    flagged_df = referrals.withColumns(
        {
            "digits": phone_digits(col("referee_phone")),
            "same_id": is_true(col("referee_id") == col("referrer_id")),
        }
    )
    join_keys = ["referrer_id", "digits"]
    return flag_matches(
        flagged_df,
        referrer_phones_df,
        join_keys,
        "same_phone",
        spread_by=["referral_id"],
    )


def self_referrals(spark: SparkSession, source: Source) -> DataFrame:
    """Find referrals whose referee matches the referrer's id or any current or past phone."""
    tables = open_tables(spark, source)
    return (
        current_referrals(tables, "referrer_id", "referee_id", "referee_phone")
        .filter(isnotnull("referrer_id"))
        .transform(with_self_referral_flags, tables)
        .filter("same_id OR same_phone")
        .select("referral_id", "referrer_id", "referee_id", "same_id", "same_phone")
    )


def shared_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Find payments claimed by multiple referrals and number the claims chronologically."""
    tables = open_tables(spark, source)
    claims_df = (
        current_referrals(tables, "referral_at", "referrer_id", "transaction_id")
        .filter(isnotnull("transaction_id"))
        .withColumn("undated", isnull("referral_at"))
    )
    sort_columns = ["undated", "referral_at", "referral_id"]
    multi_claim_df = (
        claims_df.groupBy("transaction_id")
        .agg(
            F.min(struct(*sort_columns))["referral_id"].alias("first_referral_id"),
            count("*").alias("claims"),
            count_distinct("referrer_id").alias("referrers"),
        )
        .filter("claims > 1")
    )
    payments_df = select_cleaned(tables[PAYMENTS], PAYMENTS, "transaction_id")
    shared_payments_df = join_evenly(
        multi_claim_df, payments_df.distinct(), ["transaction_id"], "semi"
    )
    shared_claims_df = join_evenly(claims_df, shared_payments_df, ["transaction_id"])
    return with_running_aggregates(
        shared_claims_df, ["transaction_id"], sort_columns, sums={"earlier": lit(1)}
    ).select(
        "referral_id",
        "transaction_id",
        "referrer_id",
        (col("earlier") + 1).cast("int").alias("claim_no"),
        "first_referral_id",
        "claims",
        "referrers",
    )


def repeat_referees(spark: SparkSession, source: Source) -> DataFrame:
    """Find repeat referrals of the same phone number and link each to the previous one."""
    columns = ("referral_at", "referrer_id", "referee_id")
    referrals = (
        current_referrals(open_tables(spark, source), *columns, "referee_phone")
        .select(
            "referral_id",
            *columns,
            phone_digits(col("referee_phone")).alias("phone_digits")
        )
        .dropna(subset=["referral_at", "phone_digits"])
    )
    sort_columns = ["referral_at", "referral_id"]
    with_previous_df = with_running_aggregates(
        referrals,
        ["phone_digits"],
        sort_columns,
        sums={"earlier": lit(1)},
        maxima={"previous": struct(*sort_columns, "referrer_id", "referee_id")},
    )
    return with_previous_df.filter("earlier > 0").select(
        "referral_id",
        "phone_digits",
        col("previous.referral_id").alias("previous_referral_id"),
        whole_seconds_between("previous.referral_at", "referral_at").alias(
            "gap_seconds"
        ),
        (col("earlier") + 1).cast("int").alias("times_referred"),
        is_true(col("referrer_id") == col("previous.referrer_id")).alias(
            "same_referrer"
        ),
        is_true(col("referee_id") != col("previous.referee_id")).alias("new_identity"),
    )


def referral_velocity(
    spark: SparkSession, source: Source, threshold: int = 5
) -> DataFrame:
    """Find referrals whose referrer made at least ``threshold`` referrals in the trailing hour.

    Each referral emits a +1 event at its timestamp and a -1 event just after each window ends.
    A running sum of these deltas costs the same regardless of event density, whereas a sliding
    window frame would recount a burst for each of its rows.
    """
    referrals = current_referrals(
        open_tables(spark, source), "referrer_id", "referral_at"
    ).dropna()
    # A one-hour window spans at most two hourly buckets, so one must reach half the threshold.
    candidate_referrers_df = (
        referrals.groupBy("referrer_id", truncate_to_hour("referral_at"))
        .count()
        .filter(2 * col("count") >= threshold)
        .select("referrer_id")
        .distinct()
    )
    candidates_df = checkpoint(
        join_evenly(referrals, candidate_referrers_df, ["referrer_id"], "semi")
    )
    increments_df = candidates_df.withColumns(dict.fromkeys(VELOCITY_WINDOWS, lit(1)))
    decrement_dfs = [
        candidates_df.withColumns(
            {"referral_at": add_micros("referral_at", window_micros + 1), name: lit(-1)}
        )
        for name, window_micros in VELOCITY_WINDOWS.items()
    ]
    velocity_df = as_of_join(
        candidates_df,
        union_by_name([increments_df, *decrement_dfs]),
        "referrer_id",
        "referral_at",
        sums={name: col(name) for name in VELOCITY_WINDOWS},
    )
    return velocity_df.filter(col("referrals_1h") >= threshold)


def similar_referee_names(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of referee names from the same referrer with an edit distance of one."""
    names_df = (
        current_referrals(open_tables(spark, source), "referrer_id", "referee_name")
        .dropna()
        .groupBy("referrer_id", comparable_name(col("referee_name")).alias("name"))
        .agg(count("*").alias("referrals"))
    )
    return find_one_edit_pairs(names_df, "referrer_id", "name")
