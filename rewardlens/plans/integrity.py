"""Data quality checks: duplicate keys, orphaned keys, time mismatches and unparseable rewards."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    month,
    posexplode,
    struct,
    unix_micros,
    when,
    year,
    zeroifnull,
)

from rewardlens.functions.clock import (
    to_local_time,
    compare_times,
    wall_clock,
    utc_offset_micros,
)
from rewardlens.functions.parsing import parse_reward_days
from rewardlens.operators.cleaning import clean_values
from rewardlens.operators.joins import join_evenly, lookup
from rewardlens.operators.ranges import join_within
from rewardlens.operators.stacking import union_by_name
from rewardlens.plans.cleaned import clean_table
from rewardlens.plans.entities import STATUS_ID, select_cleaned
from rewardlens.programme import HOME_ZONE, LEAD_SOURCE
from rewardlens.sources.schemas import (
    GRANT_LOGS,
    LEADS,
    LOG_ID,
    MEMBERS,
    PAYMENTS,
    REFERRALS,
    REWARDS,
    SOURCE_TABLES,
    STATUSES,
    TableSpec,
)
from rewardlens.sources.tables import Source, open_tables


class ForeignKey(NamedTuple):
    """A column whose values should all exist in a column of the target table."""

    name: str
    table: TableSpec
    column: str
    target: TableSpec
    target_column: str


FOREIGN_KEYS = (
    ForeignKey("referrer", REFERRALS, "referrer_id", MEMBERS, "user_id"),
    ForeignKey("status", REFERRALS, STATUS_ID, STATUSES, "id"),
    ForeignKey("reward", REFERRALS, "referral_reward_id", REWARDS, "id"),
    ForeignKey("payment", REFERRALS, "transaction_id", PAYMENTS, "transaction_id"),
    ForeignKey("lead", REFERRALS, "referee_id", LEADS, "lead_id"),
    ForeignKey(
        "log_referral", GRANT_LOGS, "user_referral_id", REFERRALS, "referral_id"
    ),
    ForeignKey(
        "unclaimed_payment", PAYMENTS, "transaction_id", REFERRALS, "transaction_id"
    ),
)

# Tables that can fan out a referral's report rows, each with the referral-side join key.
FANOUT_JOINS = {
    "log_matches": (GRANT_LOGS, "referral_id"),
    "member_matches": (MEMBERS, "referrer_id"),
    "status_matches": (STATUSES, STATUS_ID),
    "reward_matches": (REWARDS, "referral_reward_id"),
    "payment_matches": (PAYMENTS, "transaction_id"),
}


def key_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find join keys that occur in multiple distinct raw rows and so will fan out report rows.

    ``clean_versions`` of 1 means that those rows are identical after cleaning.
    """
    specs = (REFERRALS, MEMBERS, PAYMENTS, STATUSES, REWARDS)
    tables = open_tables(spark, source).open_all(specs)
    conflicts = []
    for spec in specs:
        payload_columns = [
            name for name in spec.columns if not (spec.is_log and name == LOG_ID)
        ]
        raw_versions = (
            tables[spec].groupBy(*payload_columns).agg(count("*").alias("raw_rows"))
        )
        clean_versions = (
            clean_values(raw_versions, spec.types)
            .filter(isnotnull(spec.key))
            .groupBy(*payload_columns)
            .agg(F.sum("raw_rows").alias("raw_rows"), count("*").alias("raw_versions"))
        )
        conflicts.append(
            clean_versions.groupBy(
                lit(spec.name).alias("table_name"),
                col(spec.key).cast("string").alias("key_value"),
            ).agg(
                F.sum("raw_rows").alias("raw_rows"),
                F.sum("raw_versions").alias("raw_versions"),
                count("*").alias("clean_versions"),
            )
        )
    return union_by_name(conflicts).filter("raw_versions > 1")


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned foreign keys and payments without a referral, with their raw row counts.

    Each table is scanned once and emits both its foreign keys and its target keys. A single
    aggregation then checks all seven relations.
    """
    tables = open_tables(spark, source).open_all()

    def build_key_entry(
        relation: ForeignKey, key: Column, is_reference: bool
    ) -> Column:
        return struct(
            lit(relation.name).alias("relation"),
            key.cast("string").alias("key_value"),
            lit(is_reference).alias("needs"),
        )

    def get_foreign_key(relation: ForeignKey) -> Column:
        key = col(relation.column)
        is_lead = col("referral_source") == LEAD_SOURCE
        return when(is_lead, key) if relation.target is LEADS else key

    key_entries = []
    for spec in SOURCE_TABLES:
        references = [
            build_key_entry(fk, get_foreign_key(fk), True)
            for fk in FOREIGN_KEYS
            if fk.table is spec
        ]
        targets = [
            build_key_entry(fk, col(fk.target_column), False)
            for fk in FOREIGN_KEYS
            if fk.target is spec
        ]
        key_entries.append(
            select_cleaned(tables[spec], spec).select(
                inline(array(*references, *targets))
            )
        )
    return (
        union_by_name(key_entries)
        .filter(isnotnull("key_value"))
        .groupBy("relation", "key_value")
        .agg(count("*").alias("orphan_rows"), bool_and("needs").alias("unheld"))
        .filter("unheld")
        .drop("unheld")
    )


def report_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Find referrals with multiple report rows, with the maximum match count per joined table.

    Matches are counted per key before the join, so the fanned-out rows are never materialized.
    """
    tables = open_tables(spark, source)
    tables.open_all([REFERRALS, *(spec for spec, _ in FANOUT_JOINS.values())])
    join_keys = [key for _, key in FANOUT_JOINS.values()]
    referrals = (
        clean_table(tables[REFERRALS], REFERRALS)
        .select(*join_keys)
        .filter(isnotnull("referral_id"))
    )
    fanout = lit(1)
    for name, (spec, key) in FANOUT_JOINS.items():
        right_df = clean_table(tables[spec], spec)
        match_counts = right_df.groupBy(col(spec.key).alias(key)).agg(
            count("*").alias(name)
        )
        referrals = lookup(referrals, match_counts, [key], spread_by=["referral_id"])
        fanout *= coalesce(name, lit(1))
    return (
        referrals.groupBy("referral_id")
        .agg(
            F.sum(fanout).alias("report_rows"),
            count("*").alias("referral_rows"),
            *[zeroifnull(F.max(name)).alias(name) for name in FANOUT_JOINS],
        )
        .filter("report_rows > 1")
    )


def payment_clock_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Find referral-payment pairs for which the audit's wall-clock or month check is wrong.

    The audit compares a payment's local time with the referral's in the home time zone, so an
    earlier payment further east can appear later. It also ignores the year when comparing months.
    Each error affects a range of a payment's referrals, so a range join builds only those pairs.
    """
    tables = open_tables(spark, source)
    referrals = select_cleaned(
        tables[REFERRALS], REFERRALS, "referral_id", "transaction_id", "referral_at"
    )
    payments = select_cleaned(
        tables[PAYMENTS],
        PAYMENTS,
        "transaction_id",
        "transaction_at",
        "timezone_transaction",
    )
    payment_tz = col("timezone_transaction")
    paid_micros = unix_micros("transaction_at")
    paid_local = wall_clock("transaction_at", payment_tz)
    referred_local = to_local_time("referral_at")

    def bigint_struct(**fields: Column) -> Column:
        return struct(
            *[value.cast("bigint").alias(name) for name, value in fields.items()]
        )

    # Each referral yields two points for the range join: its timestamp, keyed by UTC offset, and
    # its year, keyed by month number.
    coordinates = array(
        bigint_struct(
            line=utc_offset_micros("referral_at", lit(HOME_ZONE)),
            at=unix_micros("referral_at"),
        ),
        bigint_struct(line=month(referred_local), at=year(referred_local)),
    )
    join_keys = ["transaction_id", "by_year", "line"]
    points = referrals.dropna().distinct().select("*", posexplode(coordinates))
    points = points.selectExpr(*referrals.columns, "pos = 1 AS by_year", "col.*")
    bounds = points.groupBy(*join_keys).agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )

    # The audit misorders referrals that fall between a payment's actual and apparent timestamps.
    apparent_micros = paid_micros + col("offset") - col("line")
    min_at, max_at, by_year = map(col, ("first", "last", "by_year"))
    earlier = least(paid_micros, apparent_micros)
    later = greatest(paid_micros, apparent_micros)
    misordered_range = bigint_struct(
        low=greatest(earlier, min_at), high=least(later, max_at)
    )
    other_year_ranges = bigint_struct(
        low=min_at, high=year(paid_local) - 1
    ), bigint_struct(low=year(paid_local) + 1, high=max_at)
    ranges = when(
        ~by_year & (apparent_micros != paid_micros), array(misordered_range)
    ).when(by_year & (month(paid_local) == col("line")), array(*other_year_ranges))
    payments_with_offset = (
        payments.dropna()
        .distinct()
        .withColumn("offset", utc_offset_micros("transaction_at", payment_tz))
    )
    payment_ranges = join_evenly(
        payments_with_offset, bounds, ["transaction_id"]
    ).select("*", inline(ranges))
    return join_within(payment_ranges, points, join_keys).select(
        *referrals.columns,
        *payments.columns[1:],
        compare_times(col("transaction_at"), col("referral_at")).alias("true_order"),
        compare_times(paid_local, referred_local).alias("clock_order"),
        by_year.alias("year_ignored"),
    )


def reward_catalog_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the parsed days and referral count for each reward text, even if unparseable."""
    tables = open_tables(spark, source)
    catalog = (
        select_cleaned(tables[REWARDS], REWARDS)
        .distinct()
        .toDF("reward_id", "reward_text")
    )
    usage = (
        select_cleaned(
            tables[REFERRALS], REFERRALS, "referral_reward_id", "referral_id"
        )
        .groupBy(col("referral_reward_id").alias("reward_id"))
        .agg(count_distinct("referral_id").alias("used"))
    )
    days = parse_reward_days(col("reward_text"))
    referral_count = zeroifnull("used")
    return lookup(catalog, usage, ["reward_id"]).select(
        "reward_id",
        "reward_text",
        days.alias("reward_days"),
        referral_count.alias("referrals"),
        (referral_count * days).alias("total_days"),
    )
