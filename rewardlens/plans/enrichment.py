"""Denormalised view of each referral with its grant log, referrer, status, reward, payment and lead.

All joins are left joins, so no referral is dropped. Only leads are unique by key: tied log rows,
member versions, and duplicate payments or lookup codes each fan out the referral's rows.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from rewardlens.functions.clock import to_local_time
from rewardlens.functions.parsing import parse_reward_days
from rewardlens.functions.text import column
from rewardlens.operators.joins import REPLICA_SALT, lookup, lookup_all, shared
from rewardlens.plans.cleaned import (
    clean_for_joins,
    clean_tables,
    grids_table_name,
    with_payment_labels,
)
from rewardlens.programme import LEAD_SOURCE
from rewardlens.sources.schemas import (
    GRANT_LOGS,
    LEADS,
    LOG_ID,
    MEMBERS,
    PAYMENTS,
    REFERRALS,
    REWARDS,
    STATUSES,
    TableSpec,
)
from rewardlens.sources.tables import Source, Tables, open_tables

ENRICHED_VIEW = "cleaned_data"

# Columns that enrichment appends to the referral columns, in output order.
ADDED_COLUMNS = (
    "is_reward_granted",
    "referrer_name",
    "referrer_phone_number",
    "referrer_homeclub",
    "membership_expired_date",
    "is_deleted",
    "referral_status",
    "reward_value",
    "transaction_status",
    "transaction_at",
    "transaction_location",
    "transaction_type",
    "lead_source_category",
    "referral_at_local",
    "transaction_at_local",
    "updated_at_local",
    "reward_granted_at_local",
)

# Together these have enough cardinality to spread rows with a null join key across partitions.
_SALT_COLUMNS = ("referral_id", "referee_id", "referral_at")

# The number of audited rows that a ``clean_and_enrich_weighted`` row represents, and the two
# duplicate counts that are multiplied to compute it.
WEIGHT = "_weight"
_DUPLICATE_COUNT_COLUMNS = ("_log_copies", "_member_copies")
# Holds a payment's time zone when it is unrecognised. Passed through if payments have this column.
UNKNOWN_ZONE = "_unknown_zone"


def with_latest_log(
    referrals: DataFrame,
    latest_logs: DataFrame,
    counted: DataFrame | None = None,
    grids: DataFrame | None = None,
) -> DataFrame:
    """Add the grant flag and local timestamp from the referral's latest grant-log rows.

    Here and in the joins below, ``counted`` optionally gives the referrals before any other join,
    and ``grids`` gives the salt grids that the right side was cleaned with, if any.
    """
    logs_df = latest_logs.select(
        col("user_referral_id").alias("referral_id"),
        "is_reward_granted",
        to_local_time("created_at").alias("reward_granted_at_local"),
        # Tied rows may be otherwise identical, so the log id is used to distribute them.
        col(LOG_ID).alias("_log_id"),
        *_passthrough_columns(latest_logs),
    )
    joined_df = lookup_all(
        referrals,
        logs_df,
        ["referral_id"],
        spread_by=_SALT_COLUMNS,
        counted=counted,
        grids=grids,
    )
    return joined_df.drop("_log_id")


def with_referrer(
    referrals: DataFrame,
    members: DataFrame,
    counted: DataFrame | None = None,
    grids: DataFrame | None = None,
) -> DataFrame:
    """Join every version of the referrer's profile."""
    profiles_df = members.select(
        col("user_id").alias("referrer_id"),
        col("name").alias("referrer_name"),
        col("phone_number").alias("referrer_phone_number"),
        col("homeclub").alias("referrer_homeclub"),
        "membership_expired_date",
        "is_deleted",
        *_passthrough_columns(members),
    )
    return lookup_all(
        referrals,
        profiles_df,
        ["referrer_id"],
        spread_by=_SALT_COLUMNS,
        counted=counted,
        grids=grids,
    )


def _passthrough_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name in (*_DUPLICATE_COUNT_COLUMNS, UNKNOWN_ZONE, REPLICA_SALT)
        if name in df.columns
    ]


def with_status(referrals: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add the description for the referral's status id."""
    descriptions_df = statuses.select(
        col("id").alias("user_referral_status_id"),
        col("description").alias("referral_status"),
    )
    return lookup(
        referrals, descriptions_df, ["user_referral_status_id"], spread_by=_SALT_COLUMNS
    )


def with_reward(referrals: DataFrame, rewards: DataFrame) -> DataFrame:
    """Add the reward value in days."""
    reward_days_df = rewards.select(
        col("id").alias("referral_reward_id"),
        parse_reward_days(col("reward_value")).alias("reward_value"),
    )
    return lookup(
        referrals, reward_days_df, ["referral_reward_id"], spread_by=_SALT_COLUMNS
    )


def with_payment(
    referrals: DataFrame,
    payments: DataFrame,
    counted: DataFrame | None = None,
    grids: DataFrame | None = None,
) -> DataFrame:
    """Join every payment row that matches the referral's ``transaction_id``."""
    details_df = with_payment_labels(payments).select(
        "transaction_id",
        "transaction_status",
        "transaction_at",
        "transaction_location",
        "transaction_type",
        "transaction_at_local",
        *_passthrough_columns(payments),
    )
    # The join key is often null, since a referral has no payment until its referee has paid.
    return lookup_all(
        referrals,
        details_df,
        ["transaction_id"],
        spread_by=_SALT_COLUMNS,
        counted=counted,
        often_null=True,
        grids=grids,
    )


def with_lead(referrals: DataFrame, leads: DataFrame) -> DataFrame:
    """Add the referee's lead category, but only to referrals that came from a lead."""
    categories_df = leads.select(
        col("lead_id").alias("referee_id"),
        col("source_category").alias("lead_source_category"),
    )
    is_from_lead = col("referral_source") == LEAD_SOURCE
    return lookup(
        referrals,
        categories_df,
        ["referee_id"],
        spread_by=_SALT_COLUMNS,
        only_if=is_from_lead,
    )


def join_source_tables(cleaned_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the cleaned referrals with the six other cleaned tables.

    Join order does not affect the resulting rows. Joins that shuffle only a subset of referrals run
    early because they evaluate their upstream plan twice. However, if the referrals are already
    co-partitioned with the grant logs from cleaning, that join runs first. In both cases the added
    columns are ordered lead, log, then payment.
    """
    referrals = shared(cleaned_tables[REFERRALS.name].drop(*ADDED_COLUMNS))

    def get_join_args(spec: TableSpec) -> tuple[DataFrame, DataFrame, DataFrame | None]:
        return (
            cleaned_tables[spec.name],
            referrals,
            cleaned_tables.get(grids_table_name(spec)),
        )

    join_args = {
        with_lead: (cleaned_tables[LEADS.name],),
        with_latest_log: get_join_args(GRANT_LOGS),
        with_payment: get_join_args(PAYMENTS),
    }
    join_order = [with_lead, with_payment, with_latest_log]
    if grids_table_name(GRANT_LOGS) in cleaned_tables:
        join_order = [with_latest_log, with_lead, with_payment]
    joined_df, columns_by_join = referrals, {}
    for join_fn in join_order:
        previous_columns, joined_df = joined_df.columns, join_fn(
            joined_df, *join_args[join_fn]
        )
        columns_by_join[join_fn] = [
            name for name in joined_df.columns if name not in previous_columns
        ]
    new_columns = [name for join_fn in join_args for name in columns_by_join[join_fn]]
    return (
        joined_df.select(
            *map(column, joined_df.drop(*new_columns).columns), *new_columns
        )
        .transform(with_referrer, *get_join_args(MEMBERS))
        .transform(with_status, cleaned_tables[STATUSES.name])
        .transform(with_reward, cleaned_tables[REWARDS.name])
    )


def enrich(cleaned_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the referral columns followed by the lookup columns and local timestamps."""
    joined_df = join_source_tables(cleaned_tables).withColumns(
        {f"{name}_local": to_local_time(name) for name in ("referral_at", "updated_at")}
    )
    base_columns = [
        column(name) for name in joined_df.columns if name not in ADDED_COLUMNS
    ]
    return joined_df.select(*base_columns, *ADDED_COLUMNS)


def enriched_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Clean and enrich raw tables without modifying the session's catalog."""
    return enrich(clean_for_joins(open_tables(spark, source)))


def enrich_weighted(cleaned_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Like ``enrich``, but collapse rule-equivalent rows into one weighted row for summaries.

    Tied log rows, and member versions that differ only in name or phone, are pre-aggregated into
    counts to avoid join fan-out. The referrer's name and phone are null.
    """
    log_count, member_count = (
        count("*").alias(name) for name in _DUPLICATE_COUNT_COLUMNS
    )
    null_string = lit(None).cast("string")
    aggregated_tables = {
        GRANT_LOGS.name: cleaned_tables[GRANT_LOGS.name]
        .groupBy(GRANT_LOGS.key, "created_at", "is_reward_granted")
        .agg(F.min(LOG_ID).alias(LOG_ID), log_count),
        MEMBERS.name: cleaned_tables[MEMBERS.name]
        .groupBy(MEMBERS.key, "homeclub", "membership_expired_date", "is_deleted")
        .agg(
            null_string.alias("name"), null_string.alias("phone_number"), member_count
        ),
    }
    log_weight, member_weight = (
        coalesce(name, lit(1)) for name in _DUPLICATE_COUNT_COLUMNS
    )
    return (
        enrich({**cleaned_tables, **aggregated_tables})
        .withColumn(WEIGHT, log_weight * member_weight)
        .drop(*_DUPLICATE_COUNT_COLUMNS)
    )


def clean_and_enrich_weighted(tables: Tables) -> DataFrame:
    """Clean raw tables and enrich them into weighted rows for summary reports."""
    return enrich_weighted(clean_tables(tables))


def referral_enrichment(spark: SparkSession, source: Source) -> DataFrame:
    """Register the enriched referrals as the temporary view ``cleaned_data`` and query it."""
    enriched_rows(spark, source).createOrReplaceTempView(ENRICHED_VIEW)
    return spark.sql(f"SELECT * FROM {ENRICHED_VIEW}")
