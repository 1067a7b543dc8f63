"""Join the cleaned referrals to each related table individually, or to all of them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rewardlens.plans import enrichment
from rewardlens.plans.cleaned import clean_for_joins, clean_table
from rewardlens.sources.schemas import (
    GRANT_LOGS,
    LEADS,
    MEMBERS,
    PAYMENTS,
    REFERRALS,
    REWARDS,
    STATUSES,
    TableSpec,
)
from rewardlens.sources.tables import Source, open_tables


def _join_to_referrals(
    spark: SparkSession,
    source: Source,
    side: TableSpec,
    join: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    tables = open_tables(spark, source)
    return join(
        clean_table(tables[REFERRALS], REFERRALS), clean_table(tables[side], side)
    )


def referrals_with_latest_log(spark: SparkSession, source: Source) -> DataFrame:
    """Join each referral to its latest grant-log rows."""
    return _join_to_referrals(spark, source, GRANT_LOGS, enrichment.with_latest_log)


def referrals_with_referrer(spark: SparkSession, source: Source) -> DataFrame:
    """Join each referral to every version of its referrer's profile."""
    return _join_to_referrals(spark, source, MEMBERS, enrichment.with_referrer)


def referrals_with_status(spark: SparkSession, source: Source) -> DataFrame:
    """Join each referral to its status description."""
    return _join_to_referrals(spark, source, STATUSES, enrichment.with_status)


def referrals_with_reward(spark: SparkSession, source: Source) -> DataFrame:
    """Join each referral to its reward value in days."""
    return _join_to_referrals(spark, source, REWARDS, enrichment.with_reward)


def referrals_with_payment(spark: SparkSession, source: Source) -> DataFrame:
    """Join each referral to the payment rows for its transaction ID."""
    return _join_to_referrals(spark, source, PAYMENTS, enrichment.with_payment)


def referrals_with_lead(spark: SparkSession, source: Source) -> DataFrame:
    """Join each referral to its lead's source category, if it came from a lead."""
    return _join_to_referrals(spark, source, LEADS, enrichment.with_lead)


def referrals_with_all_sides(spark: SparkSession, source: Source) -> DataFrame:
    """Join referrals to all six related tables, without localising the referral timestamps."""
    return enrichment.join_source_tables(clean_for_joins(open_tables(spark, source)))


def enriched_rows_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Query the enriched view for row counts and total reward days by status and source."""
    enrichment.referral_enrichment(spark, source)
    return spark.sql(f"""
        SELECT referral_status, referral_source,
               count(*) AS enriched_rows, sum(reward_value) AS reward_days
        FROM {enrichment.ENRICHED_VIEW}
        GROUP BY referral_status, referral_source
        """)
