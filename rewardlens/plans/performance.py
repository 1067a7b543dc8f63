"""Programme performance metrics: funnels, rankings, delays, cohorts and daily time series.

Each referral counts once, in its latest state. Days and months use the home time zone.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    greatest,
    isnotnull,
    lead,
    lit,
    struct,
    trunc,
    upper,
    when,
    year,
    zeroifnull,
)

from rewardlens.functions.clock import (
    MICROS_PER_HOUR,
    to_local_date,
    format_local_month,
    format_month,
)
from rewardlens.functions.logic import is_true
from rewardlens.operators.dedup import first_per_key, top_per_key
from rewardlens.operators.joins import flag_matches, join_evenly, lookup
from rewardlens.operators.ordered import (
    exact_percentiles,
    as_of_join,
    with_running_aggregates,
)
from rewardlens.operators.series import daily_sums, running_total
from rewardlens.plans.cleaned import clean_table
from rewardlens.plans.entities import (
    STATUS_ID,
    current_members,
    current_referrals,
    get_grant_events,
    get_payment_events,
    get_reward_days,
    time_with_status,
    select_cleaned,
    with_current_profile,
    with_payment_delay,
    with_status_flag,
)
from rewardlens.programme import (
    LEAD_SOURCE,
    PAID,
    PENDING,
    PERIOD_CLOSE,
    SUCCESSFUL,
    resolve_audit_date,
)
from rewardlens.sources.schemas import GRANT_LOGS, LEADS, LOG_ID, PAYMENTS
from rewardlens.sources.tables import Source, open_tables

DELAY_PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def _referral_month() -> Column:
    return format_local_month("referral_at").alias("referral_month")


def referral_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count referrals by month and source at each stage: created, paid, successful and granted."""
    tables = open_tables(spark, source)
    payments = (
        get_payment_events(tables[PAYMENTS])
        .groupBy("transaction_id")
        .agg(bool_or(isnotnull("paid_at")).alias("paid"))
    )
    grants = get_grant_events(tables[GRANT_LOGS]).filter("granted")
    flagged_referrals = (
        current_referrals(
            tables, "referral_at", "referral_source", STATUS_ID, "transaction_id"
        )
        .transform(with_status_flag, tables, SUCCESSFUL, "successful")
        .transform(flag_matches, grants, ["referral_id"], "granted")
        .transform(lookup, payments, ["transaction_id"], spread_by=["referral_id"])
    )
    return (
        flagged_referrals.groupBy(_referral_month(), "referral_source")
        .agg(
            count("*").alias("referrals"),
            count("paid").alias("with_payment"),
            count_if("paid").alias("paid"),
            count_if(expr("paid AND successful")).alias("successful"),
            count_if(expr("paid AND successful AND granted")).alias("granted"),
        )
        .withColumn("grant_rate", col("granted") / col("referrals"))
    )


def top_referrers_by_club(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Return each club's top referrers by successful referrals; a null club is its own group."""
    tables = open_tables(spark, source)
    referrer_counts = (
        current_referrals(tables, "referrer_id", STATUS_ID)
        .filter(isnotnull("referrer_id"))
        .transform(with_status_flag, tables, SUCCESSFUL, "successful")
        .groupBy("referrer_id")
        .agg(count_if("successful").alias("successful"), count("*").alias("referrals"))
        .filter("successful > 0")
        .transform(with_current_profile, tables, "homeclub", "name")
    )
    top_referrers = top_per_key(
        referrer_counts,
        ["homeclub"],
        [desc("successful"), "referrer_id"],
        places,
        "place",
    )
    return top_referrers.select(
        "homeclub",
        "place",
        "referrer_id",
        col("name").alias("referrer_name"),
        "successful",
        "referrals",
    )


def cross_club_referrals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate successful, paid referrals and reward days by referrer's club and payment club.

    The referrer's club funds the reward days while the other club receives the payment, so rows
    where the two differ require settlement between clubs.
    """
    tables = open_tables(spark, source)
    payments = select_cleaned(tables[PAYMENTS], PAYMENTS).select(
        "transaction_id",
        time_with_status(PAID).alias("paid_at"),
        upper("transaction_location").alias("paid_club"),
    )
    first_payments = first_per_key(
        payments.filter(isnotnull("paid_at")),
        ["transaction_id"],
        ["paid_at", asc_nulls_last("paid_club")],
    )
    return (
        current_referrals(
            tables, "referrer_id", STATUS_ID, "referral_reward_id", "transaction_id"
        )
        .transform(with_status_flag, tables, SUCCESSFUL, "successful")
        .filter("successful")
        .transform(join_evenly, first_payments, ["transaction_id"])
        .transform(
            lookup,
            get_reward_days(tables),
            ["referral_reward_id"],
            spread_by=["referral_id"],
        )
        .transform(with_current_profile, tables, "homeclub")
        .groupBy("homeclub", "paid_club")
        .agg(
            count("*").alias("referrals"),
            zeroifnull(F.sum("reward_days")).alias("reward_days"),
        )
    )


def payment_delay_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact percentiles of the hours from referral to payment, by month and source."""
    tables = open_tables(spark, source)
    delays = (
        current_referrals(tables, "referral_at", "referral_source", "transaction_id")
        .dropna(subset=["referral_at", "transaction_id"])
        .transform(with_payment_delay, tables)
        .select(
            _referral_month(),
            "referral_source",
            (col("delay_micros") / MICROS_PER_HOUR).alias("hours"),
        )
    )
    summary = exact_percentiles(
        delays, ["referral_month", "referral_source"], "hours", DELAY_PERCENTILES
    )
    return summary.withColumnsRenamed({"count": "referrals", "mean": "mean_hours"})


def referrer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly referrer retention, with cohorts defined by the month of first referral."""
    active_months = (
        current_referrals(open_tables(spark, source), "referrer_id", "referral_at")
        .dropna()
        .groupBy(
            "referrer_id", trunc(to_local_date("referral_at"), "month").alias("month")
        )
        .count()
    )
    # Both windows have one row per month, regardless of referral volume or cohort size.
    cohorts = active_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("referrer_id"))
    )
    month, cohort = col("month"), col("cohort")
    months_since = 12 * (year(month) - year(cohort)) + F.month(month) - F.month(cohort)
    cohort_size = first("active_referrers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        cohorts.groupBy(
            format_month(cohort).alias("cohort_month"),
            months_since.alias("months_since"),
        )
        .agg(count("*").alias("active_referrers"), F.sum("count").alias("referrals"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_referrers") / col("cohort_size"))
    )


def daily_referral_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily referrals, rolling 7-day referrals and 28-day distinct referrers per club.

    Each active day adds +1 for the referrer, offset by -1 after 28 days or on their next active
    day, whichever comes first. A running sum of these deltas gives the exact distinct count
    without collecting sets of referrers.
    """
    tables = open_tables(spark, source)
    active_days = (
        current_referrals(tables, "referrer_id", "referral_at")
        .filter(isnotnull("referral_at"))
        .groupBy("referrer_id", to_local_date("referral_at").alias("day"))
        .count()
        .withColumn(
            "next_day",
            lead("day").over(Window.partitionBy("referrer_id").orderBy("day")),
        )
        .transform(with_current_profile, tables, "homeclub")
        .withColumn("known", isnotnull("referrer_id").cast("bigint"))
    )
    deltas = active_days.selectExpr(
        "homeclub",
        """stack(3,
            day, count, count, known,
            date_add(day, 7), 0L, -count, 0L,
            least(date_add(day, 28), next_day), 0L, 0L, -known
        ) AS (referral_day, referrals, referrals_7d, referrers_28d)""",
    )
    rolling_columns = ("referrals_7d", "referrers_28d")
    daily_totals = daily_sums(
        deltas,
        "homeclub",
        "referral_day",
        ["referrals", *rolling_columns],
        spanning=col("referrals") > 0,
    )
    return daily_totals.withColumns(
        {
            name: running_total(col(name), "homeclub", "referral_day")
            for name in rolling_columns
        }
    )


def lead_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the lead category used by the audit with the category as of the referral time."""
    tables = open_tables(spark, source)
    lead_referrals = (
        current_referrals(tables, "referral_at", "referral_source", "referee_id")
        .filter(col("referral_source") == LEAD_SOURCE)
        .select(
            "referral_id",
            col("referee_id").alias("lead_id"),
            col("referral_at").alias("at"),
        )
    )
    touchpoints = (
        select_cleaned(tables[LEADS], LEADS)
        .distinct()
        .withColumnRenamed("created_at", "at")
    )
    attributed_referrals = as_of_join(
        lead_referrals,
        touchpoints,
        "lead_id",
        "at",
        sums={"touches": lit(1)},
        maxima={"latest": struct("at", LOG_ID, "source_category")},
    )
    first_touchpoints = clean_table(tables[LEADS], LEADS).select(
        "lead_id", "source_category"
    )
    first_category = col("source_category")
    latest_category = col("latest.source_category")
    return lookup(
        attributed_referrals, first_touchpoints, ["lead_id"], spread_by=["referral_id"]
    ).select(
        "referral_id",
        "lead_id",
        first_category.alias("first_category"),
        latest_category.alias("category_at_referral"),
        "touches",
        is_true(first_category != latest_category).alias("changed"),
    )


def lead_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """What becomes of sales leads, by the month and the category that each was first logged with.

    ``uncredited`` counts leads that were referred, but never under the source 'Lead'. The audit
    gives their category no credit.
    """
    tables = open_tables(spark, source)
    outcomes = (
        current_referrals(tables, "referral_source", "referee_id", STATUS_ID)
        .transform(with_status_flag, tables, SUCCESSFUL, "successful")
        .groupBy(col("referee_id").alias("lead_id"))
        .agg(
            bool_or(is_true(col("referral_source") == LEAD_SOURCE)).alias("credited"),
            bool_or("successful").alias("successful"),
        )
    )
    return (
        clean_table(tables[LEADS], LEADS)
        .filter(isnotnull("lead_id"))
        .transform(lookup, outcomes, ["lead_id"])
        .groupBy(
            format_local_month("created_at").alias("lead_month"), "source_category"
        )
        .agg(
            count("*").alias("leads"),
            count("credited").alias("referred"),
            count_if(~col("credited")).alias("uncredited"),
            count_if("successful").alias("successful"),
        )
    )


def referee_outcomes(
    spark: SparkSession, source: Source, as_of: date | None = PERIOD_CLOSE
) -> DataFrame:
    """Count referees who joined, are still active or have referred others, by month and source.

    Each person counts once, under their earliest referral by another member. ``active``
    members are not deleted, and their membership expires after the audit date.
    """
    tables = open_tables(spark, source)
    referrals = current_referrals(
        tables, "referral_at", "referral_source", "referrer_id", "referee_id"
    ).filter("referrer_id != referee_id")
    earliest_first = [asc_nulls_last("referral_at"), "referral_id"]
    is_unexpired = is_true(col("membership_expired_date") > resolve_audit_date(as_of))
    members = current_members(tables, "membership_expired_date", "is_deleted").select(
        col("user_id").alias("referee_id"),
        (is_unexpired & ~is_true(col("is_deleted"))).alias("active"),
    )
    referrers = referrals.select(col("referrer_id").alias("referee_id"))
    return (
        first_per_key(referrals, ["referee_id"], earliest_first)
        .transform(lookup, members, ["referee_id"])
        .transform(flag_matches, referrers, ["referee_id"], "referring")
        .groupBy(_referral_month(), "referral_source")
        .agg(
            count("*").alias("referees"),
            count("active").alias("joined"),
            count_if("active").alias("active"),
            count_if("referring").alias("referring"),
        )
    )


def pending_backlog_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Count referrals opened, closed and still pending at the end of each day, by source."""
    tables = open_tables(spark, source)
    opened_on = to_local_date("referral_at")
    is_closed = ~col("pending") & isnotnull("updated_at")
    pending_intervals = (
        current_referrals(
            tables, "referral_at", "updated_at", "referral_source", STATUS_ID
        )
        .filter(isnotnull("referral_at"))
        .transform(with_status_flag, tables, PENDING, "pending")
        .select(
            "referral_source",
            opened_on.alias("opened_on"),
            when(is_closed, greatest(opened_on, to_local_date("updated_at"))).alias(
                "closed_on"
            ),
        )
    )
    events = pending_intervals.selectExpr(
        "referral_source",
        "stack(2, opened_on, 1, 0, closed_on, 0, 1) AS (backlog_day, opened, closed)",
    ).filter(isnotnull("backlog_day"))
    daily_totals = daily_sums(
        events, "referral_source", "backlog_day", ["opened", "closed"]
    )
    net_change = col("opened") - col("closed")
    return daily_totals.withColumn(
        "backlog", running_total(net_change, "referral_source", "backlog_day")
    )


def referrer_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank referrers by descending referral count, with their cumulative share of referrals."""
    referrer_counts = (
        current_referrals(open_tables(spark, source), "referrer_id")
        .filter(isnotnull("referrer_id"))
        .groupBy("referrer_id")
        .agg(count("*").alias("referrals"), (-count("*")).alias("busiest_first"))
    )
    referral_count = col("referrals")
    ranked = with_running_aggregates(
        referrer_counts,
        [],
        ["busiest_first", "referrer_id"],
        sums={"referrers_ahead": lit(1), "referrals_ahead": referral_count},
        totals={"all_referrers": lit(1), "all_referrals": referral_count},
    )
    cumulative_count = col("referrals_ahead") + referral_count
    return ranked.select(
        "referrer_id",
        "referrals",
        (col("referrers_ahead") + 1).alias("place"),
        cumulative_count.alias("cumulative_referrals"),
        (cumulative_count / col("all_referrals")).alias("cumulative_share"),
        expr("int(1 + (10 * referrers_ahead) div all_referrers)").alias("decile"),
    )
