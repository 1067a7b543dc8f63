"""The report's derived columns, each shown alongside its input columns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from rewardlens.functions.clock import to_local_time
from rewardlens.functions.parsing import parse_reward_days
from rewardlens.functions.rules import RewardRules, granted_time, source_category
from rewardlens.operators.joins import lookup
from rewardlens.plans.audit import audited_rows, with_row_ids
from rewardlens.plans.cleaned import clean_members, clean_payments, clean_referrals
from rewardlens.plans.entities import select_cleaned
from rewardlens.plans.steps.joining import (
    referrals_with_latest_log,
    referrals_with_lead,
    referrals_with_payment,
)
from rewardlens.programme import PERIOD_CLOSE
from rewardlens.sources.schemas import REFERRALS, REPORT_ID, REWARDS
from rewardlens.sources.tables import Source, open_tables


def member_clubs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the home club of each member version, in upper case."""
    return clean_members(spark, source).select("id", "user_id", "homeclub")


def payment_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the status and type of each payment, in title case."""
    return clean_payments(spark, source).select(
        "transaction_id", "transaction_status", "transaction_type"
    )


def referral_reward_days(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the reward text for each raw referral row and parse it into a number of days."""
    tables = open_tables(spark, source)
    referrals = select_cleaned(
        tables[REFERRALS], REFERRALS, "referral_id", "referral_reward_id"
    )
    rewards = (
        select_cleaned(tables[REWARDS], REWARDS)
        .distinct()
        .toDF("referral_reward_id", "reward_text")
    )
    joined = lookup(
        referrals, rewards, ["referral_reward_id"], spread_by=["referral_id"]
    )
    return joined.withColumn("reward_days", parse_reward_days(col("reward_text")))


def referral_local_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each referral's two timestamps and their local times in the home time zone."""
    timestamp_columns = ("referral_at", "updated_at")
    local_columns = [
        to_local_time(name).alias(f"{name}_local") for name in timestamp_columns
    ]
    return clean_referrals(spark, source).select(
        "referral_id", *timestamp_columns, *local_columns
    )


def payment_local_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payment's timestamp and its local time in the transaction's time zone."""
    return clean_payments(spark, source).select(
        "transaction_id",
        "transaction_at",
        "timezone_transaction",
        "transaction_at_local",
    )


def _claim_local_times(spark: SparkSession, source: Source) -> DataFrame:
    return referrals_with_payment(spark, source).select(
        "referral_id",
        to_local_time("referral_at").alias("referral_at_local"),
        "transaction_at_local",
    )


def payment_order(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each claimed payment is strictly after or strictly before its referral."""
    rules = RewardRules()
    return _claim_local_times(spark, source).withColumns(
        {
            "paid_after": rules.conditions["after_referral"],
            "paid_before": rules.rejecting["payment_before_referral"],
        }
    )


def payment_month_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each claimed payment is in the same month as its referral, ignoring the year."""
    return _claim_local_times(spark, source).withColumn(
        "same_month", RewardRules().conditions["same_month"]
    )


def active_memberships(
    spark: SparkSession, source: Source, as_of: date | None = PERIOD_CLOSE
) -> DataFrame:
    """Flag whether each member version expires strictly after the audit date."""
    is_active = (
        RewardRules(as_of).conditions["membership_active"].alias("membership_active")
    )
    return clean_members(spark, source).select(
        "id", "user_id", "membership_expired_date", is_active
    )


def report_id_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the report rows and distinct row IDs. The two counts must be equal."""
    return with_row_ids(audited_rows(spark, source)).agg(
        count("*").alias("report_rows"), count_distinct(REPORT_ID).alias("distinct_ids")
    )


def source_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each referral's source category from its source or its lead."""
    category = source_category(col("referral_source"), col("lead_source_category"))
    return referrals_with_lead(spark, source).select(
        "referral_id",
        "referral_source",
        "lead_source_category",
        category.alias("referral_source_category"),
    )


def grant_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return the local time of each referral's latest log rows, or null where not granted."""
    return referrals_with_latest_log(spark, source).select(
        "referral_id", "is_reward_granted", granted_time().alias("reward_granted_at")
    )
