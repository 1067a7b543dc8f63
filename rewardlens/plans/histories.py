"""History analyses: reward grants over time, referral status changes and member versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    isnull,
    percentile_approx,
    when,
)

from rewardlens.functions.clock import (
    MICROS_PER_HOUR,
    format_local_month,
    micros_between,
    whole_seconds_between,
)
from rewardlens.functions.logic import is_true, sum_where
from rewardlens.operators.joins import join_evenly, lookup
from rewardlens.operators.ordered import consecutive_runs
from rewardlens.operators.series import running_total
from rewardlens.operators.stacking import union_by_name
from rewardlens.plans.entities import (
    PROFILE_COLUMNS,
    STATUS_ID,
    current_referrals,
    get_grant_events,
    summarize_grants,
    clean_member_log,
    get_payment_events,
    get_reward_days,
    time_with_status,
    select_cleaned,
    with_current_profile,
)
from rewardlens.programme import PAID, REFUNDED
from rewardlens.sources.schemas import GRANT_LOGS, LOG_ID, MEMBERS, PAYMENTS, REFERRALS
from rewardlens.sources.scratch import checkpoint
from rewardlens.sources.tables import Source, open_tables

DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def ungranted_rewards(spark: SparkSession, source: Source) -> DataFrame:
    """Return referrals whose reward days are not currently granted, with the reason.

    The state is 'no_log', 'never_granted', 'disputed' (the latest rows conflict) or 'revoked'.
    """
    tables = open_tables(spark, source)
    referrals = select_cleaned(
        tables[REFERRALS], REFERRALS, "referral_id", "referral_reward_id"
    ).dropna()
    referral_rewards = (
        join_evenly(referrals, get_reward_days(tables), ["referral_reward_id"])
        .groupBy("referral_id")
        .agg(F.max("reward_days").alias("reward_days"))
    )
    state = (
        when(isnull("ever_granted"), "no_log")
        .when(~col("ever_granted"), "never_granted")
        .when(col("any_granted"), "disputed")
        .otherwise("revoked")
    )
    return (
        lookup(
            referral_rewards,
            summarize_grants(get_grant_events(tables[GRANT_LOGS])),
            ["referral_id"],
        )
        .filter(~is_true(col("all_granted")))
        .select("referral_id", "reward_days", state.alias("state"), "last_logged_at")
    )


def refunded_rewards(spark: SparkSession, source: Source) -> DataFrame:
    """Return rewards that are still granted although their payment was refunded and not repaid.

    The audit leaves these valid or undecided, because none of its rules checks refunds.
    """
    tables = open_tables(spark, source)
    refunds = (
        select_cleaned(tables[PAYMENTS], PAYMENTS)
        .groupBy("transaction_id")
        .agg(
            F.max(time_with_status(REFUNDED)).alias("refunded_at"),
            F.max(time_with_status(PAID)).alias("paid_at"),
        )
        .filter("refunded_at >= coalesce(paid_at, refunded_at)")
    )
    active_grants = summarize_grants(get_grant_events(tables[GRANT_LOGS])).filter(
        "any_granted"
    )
    return (
        current_referrals(tables, "referrer_id", "referral_reward_id", "transaction_id")
        .transform(join_evenly, get_reward_days(tables), ["referral_reward_id"])
        .transform(join_evenly, refunds, ["transaction_id"])
        .transform(join_evenly, active_grants, ["referral_id"])
        .select(
            "referral_id",
            "referrer_id",
            "transaction_id",
            "reward_days",
            "first_granted_at",
            "refunded_at",
        )
    )


def grant_state_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Collapse each referral's grant log into alternating granted and ungranted periods.

    Rows with the same timestamp form one observation, which is granted only if all of them are.
    """
    observations = (
        get_grant_events(open_tables(spark, source)[GRANT_LOGS])
        .groupBy("referral_id", "logged_at")
        .agg(bool_and("granted").alias("granted"))
        .dropna()
    )
    return consecutive_runs(
        observations, ["referral_id"], "logged_at", ["granted"]
    ).select(
        "referral_id",
        col("run_no").cast("int").alias("period_no"),
        "granted",
        col("run_start").alias("started_at"),
        col("next_start").alias("ended_at"),
        col("run_rows").alias("observations"),
    )


def reward_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Sum granted and revoked reward days by month and referrer's club, with a running balance.

    A reward is recorded at its current value whenever its grant state changes, so a grant
    duplicated by retries counts once. Months without a state change have no row.
    """
    tables = open_tables(spark, source)
    rewards = (
        current_referrals(tables, "referrer_id", "referral_reward_id")
        .transform(join_evenly, get_reward_days(tables), ["referral_reward_id"])
        .transform(with_current_profile, tables, "homeclub")
    )
    is_granted = col("granted")
    days = col("changes") * col("reward_days")
    state_changes = (
        grant_state_periods(spark, tables)
        .filter(is_granted | (col("period_no") > 1))
        .groupBy(
            "referral_id",
            format_local_month("started_at").alias("ledger_month"),
            "granted",
        )
        .agg(count("*").alias("changes"))
    )
    monthly_totals = (
        join_evenly(state_changes, rewards, ["referral_id"])
        .groupBy("homeclub", "ledger_month")
        .agg(
            sum_where(is_granted, days).alias("granted_days"),
            sum_where(~is_granted, days).alias("revoked_days"),
        )
    )
    net_days = col("granted_days") - col("revoked_days")
    return monthly_totals.withColumn(
        "standing_days", running_total(net_days, "homeclub", "ledger_month")
    )


def grant_state_at_payment(spark: SparkSession, source: Source) -> DataFrame:
    """Return each referral's grant state as of its first payment, and the next grant time."""
    tables = open_tables(spark, source)
    first_payments = (
        get_payment_events(tables[PAYMENTS])
        .groupBy("transaction_id")
        .agg(F.min("paid_at").alias("paid_at"))
        .dropna()
    )
    referrals = current_referrals(tables, "transaction_id")
    paid_referrals = checkpoint(
        join_evenly(referrals, first_payments, ["transaction_id"])
    )
    # Unlike a left join, an inner join can be split when the log is skewed towards one referral.
    events = union_by_name(
        [
            paid_referrals,
            join_evenly(
                paid_referrals, get_grant_events(tables[GRANT_LOGS]), ["referral_id"]
            ),
        ]
    )

    logged_at = col("logged_at")
    is_granted = col("granted")
    at_or_before_payment = logged_at <= col("paid_at")
    last_logged_at = F.max(
        when(at_or_before_payment & is_granted.isNotNull(), logged_at)
    )
    last_ungranted_at = F.max(when(at_or_before_payment & ~is_granted, logged_at))
    granted_at_payment = when(
        last_logged_at.isNotNull(), ~last_logged_at.eqNullSafe(last_ungranted_at)
    )
    return events.groupBy("referral_id", "transaction_id", "paid_at").agg(
        last_logged_at.alias("logged_at"),
        granted_at_payment.alias("granted_at_payment"),
        F.min(when(~at_or_before_payment & is_granted, logged_at)).alias(
            "next_grant_at"
        ),
    )


def approx_grant_delay_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 10_000
) -> DataFrame:
    """Estimate monthly referral-to-first-grant delay quantiles, with rank error <= 1/accuracy."""
    tables = open_tables(spark, source)
    grants = get_grant_events(tables[GRANT_LOGS]).filter("granted")
    delays = (
        join_evenly(current_referrals(tables, "referral_at"), grants, ["referral_id"])
        .filter("logged_at >= referral_at")
        .groupBy("referral_id", "referral_at")
        .agg(whole_seconds_between("referral_at", F.min("logged_at")).alias("seconds"))
    )
    quantiles = percentile_approx("seconds", list(DELAY_QUANTILES.values()), accuracy)
    return delays.groupBy(
        format_local_month("referral_at").alias("referral_month")
    ).agg(
        count("*").alias("referrals"),
        *[quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)],
    )


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count transitions between referral status ids, with the mean hours before each transition.

    Transitions out of a final status indicate corrections or tampering. Rows with a null timestamp
    or status are skipped, and timestamp ties resolve to the smallest status id.
    """
    raw_referrals = open_tables(spark, source)[REFERRALS]
    states = (
        select_cleaned(raw_referrals, REFERRALS, "referral_id", "updated_at", STATUS_ID)
        .groupBy("referral_id", "updated_at")
        .agg(F.min(STATUS_ID).alias("status_id"))
        .dropna()
    )
    status_runs = checkpoint(
        consecutive_runs(states, ["referral_id"], "updated_at", ["status_id"])
    )
    next_runs = status_runs.selectExpr(
        "referral_id", "run_no - 1 AS run_no", "status_id AS to_status_id"
    )
    return (
        join_evenly(
            status_runs, next_runs.filter("run_no > 0"), ["referral_id", "run_no"]
        )
        .groupBy(col("status_id").alias("from_status_id"), "to_status_id")
        .agg(
            count("*").alias("moves"),
            avg(micros_between("run_start", "next_start") / MICROS_PER_HOUR).alias(
                "mean_hours"
            ),
        )
    )


def member_history_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history from the member log, with one version per profile change."""
    member_log = clean_member_log(open_tables(spark, source)[MEMBERS]).distinct()
    return consecutive_runs(member_log, ["user_id"], LOG_ID, PROFILE_COLUMNS).select(
        "user_id",
        col("run_no").cast("int").alias("version_no"),
        col("run_start").alias("from_id"),
        col("next_start").alias("to_id"),
        isnull("next_start").alias("is_current"),
        col("run_rows").alias("log_rows"),
        *PROFILE_COLUMNS,
    )
