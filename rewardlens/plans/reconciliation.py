"""Reconcile unclaimed payments with successful referrals that have no transaction ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, lower, struct, upper, zeroifnull

from rewardlens.operators.joins import join_evenly, lookup
from rewardlens.operators.matching import match_latest
from rewardlens.operators.ordered import as_of_join
from rewardlens.plans.entities import (
    current_referrals,
    time_with_status,
    select_cleaned,
    with_current_profile,
    with_status_flag,
)
from rewardlens.programme import NEW_MEMBERSHIP, PAID, SUCCESSFUL
from rewardlens.sources.schemas import PAYMENTS, REFERRALS
from rewardlens.sources.scratch import ScratchTable
from rewardlens.sources.tables import Source, Tables, open_tables


def unclaimed_payment_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest an unclaimed payment for each successful referral without one, for manual review.

    ``candidates`` counts the unclaimed new-membership payments made at the referrer's club after
    the referral and no later than its last update. Matching is one-to-one, starting with the
    shortest gap from payment to update. Candidates are counted and matched in time order, without
    materialising all referral-payment pairs.
    """
    tables = open_tables(spark, source)
    columns = ("referral_at", "updated_at", "referrer_id", "user_referral_status_id")
    unmatched_referrals = ScratchTable(
        current_referrals(tables, *columns, "transaction_id")
        .filter(isnull("transaction_id"))
        .transform(with_status_flag, tables, SUCCESSFUL, "successful")
        .filter("successful")
        .transform(with_current_profile, tables, "homeclub")
        .select("referral_id", "homeclub", "referral_at", "updated_at")
    ).rows
    unclaimed_payments = ScratchTable(_get_unclaimed_payments(tables)).rows

    # An interval's payment count is the running count at its end minus that at its start.
    intervals = unmatched_referrals.filter(
        "referral_at < updated_at AND homeclub IS NOT NULL"
    )
    endpoints = intervals.selectExpr(
        "referral_id",
        "homeclub",
        "stack(2, 1, updated_at, -1, referral_at) AS (sign, paid_at)",
    )
    candidate_counts = (
        as_of_join(
            endpoints,
            unclaimed_payments,
            "homeclub",
            "paid_at",
            sums={"so_far": lit(1)},
        )
        .groupBy("referral_id")
        .agg(F.sum(col("sign") * col("so_far")).alias("candidates"))
    )
    matches = match_latest(
        intervals.selectExpr(
            "referral_id AS id",
            "homeclub AS key",
            "unix_micros(referral_at) AS since",
            "unix_micros(updated_at) AS at",
        ),
        unclaimed_payments.selectExpr(
            "transaction_id AS id", "homeclub AS key", "unix_micros(paid_at) AS at"
        ),
    ).toDF("referral_id", "transaction_id")
    matched_payments = join_evenly(
        matches, unclaimed_payments.drop("homeclub"), ["transaction_id"]
    )
    referrals_with_counts = lookup(
        unmatched_referrals.select("referral_id"), candidate_counts, ["referral_id"]
    )
    return lookup(referrals_with_counts, matched_payments, ["referral_id"]).select(
        "referral_id",
        zeroifnull("candidates").alias("candidates"),
        "transaction_id",
        "paid_at",
    )


def _get_unclaimed_payments(tables: Tables) -> DataFrame:
    is_new_membership = lower("transaction_type") == NEW_MEMBERSHIP.lower()
    club = upper("transaction_location")
    sort_key = struct(
        time_with_status(PAID).alias("paid_at"), club.isNull(), club.alias("homeclub")
    )
    payments = (
        select_cleaned(tables[PAYMENTS], PAYMENTS)
        .filter(is_new_membership & time_with_status(PAID).isNotNull())
        .groupBy("transaction_id")
        .agg(F.min(sort_key).alias("first"))
        .select("transaction_id", "first.paid_at", "first.homeclub")
        .dropna()
    )
    claimed_ids = (
        select_cleaned(tables[REFERRALS], REFERRALS, "transaction_id")
        .dropna()
        .distinct()
    )
    return join_evenly(payments, claimed_ids, ["transaction_id"], "anti")
