"""Deduplicate, cast and normalise the seven source tables for the audit.

Deduplication runs before values are cleaned. Rows that differ only in whitespace padding or in
how a null is represented are therefore both kept, and look identical afterwards.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    initcap,
    lit,
    upper,
    zeroifnull,
)

from rewardlens.functions.clock import wall_clock
from rewardlens.functions.text import clean_text, column
from rewardlens.operators.cleaning import clean_values, cast_columns, typed_column
from rewardlens.operators.dedup import (
    deduplicate_ignoring_id,
    first_per_key,
    latest_per_key,
)
from rewardlens.operators.joins import (
    GRID_KEY,
    gather_left,
    gather_right,
    is_broadcastable,
    plan_salt_grids,
)
from rewardlens.operators.stacking import union_by_name
from rewardlens.sources.schemas import (
    GRANT_LOGS,
    LEADS,
    LOG_ID,
    MEMBERS,
    PAYMENTS,
    REFERRALS,
    SOURCE_TABLES,
    TableSpec,
)
from rewardlens.sources.tables import Source, Tables, open_tables

# Growing tables that may have many rows per key, each with its join key in the referrals table.
_ONE_TO_MANY_JOINS = (
    (GRANT_LOGS, "referral_id"),
    (MEMBERS, "referrer_id"),
    (PAYMENTS, "transaction_id"),
)


def deduplicate_raw(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop duplicate raw rows. In log tables, rows that differ only by id are also duplicates."""
    if spec.is_log:
        return deduplicate_ignoring_id(cast_columns(raw_df, {LOG_ID: "bigint"}), LOG_ID)
    return raw_df.distinct()


def get_first_log_records(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the raw row with the smallest id per cleaned key, breaking ties on other columns."""
    tiebreakers = [
        column(name) for name in raw_df.columns if name not in (LOG_ID, spec.key)
    ]
    keyed_df = cast_columns(raw_df, {LOG_ID: "bigint"}).withColumn(
        spec.key, clean_text(col(spec.key))
    )
    return first_per_key(keyed_df, [spec.key], [asc_nulls_last(LOG_ID), *tiebreakers])


def get_latest_log_records(
    raw_df: DataFrame, grids: DataFrame | None = None
) -> DataFrame:
    """Return the deduplicated raw grant-log rows at each cleaned referral id's latest timestamp."""
    helper_columns = {
        GRID_KEY: clean_text(col(GRANT_LOGS.key)),
        "_at": typed_column(raw_df, "created_at", "timestamp"),
    }
    keyed_df = cast_columns(raw_df, {LOG_ID: "bigint"}).withColumns(helper_columns)
    latest_df = latest_per_key(keyed_df, [GRID_KEY], "_at", LOG_ID, grids)
    return latest_df.drop(*helper_columns) if grids is None else latest_df.drop("_at")


def clean_table(
    raw_df: DataFrame, spec: TableSpec, grids: DataFrame | None = None
) -> DataFrame:
    """Clean one source table according to its spec.

    If the salt ``grids`` for a join on the table's key are given, cleaning shares its shuffle.
    """
    if spec is LEADS:
        # Selecting one row per lead also removes duplicates.
        return clean_values(get_first_log_records(raw_df, spec), spec.types)

    if spec is GRANT_LOGS:
        # Duplicates share a timestamp, so only the latest rows need to be deduplicated.
        df = get_latest_log_records(raw_df, grids)
    else:
        df = deduplicate_raw(
            raw_df if grids is None else _partition_for_join(raw_df, spec, grids), spec
        )
    df = clean_values(df, spec.types, keep=[GRID_KEY])
    if grids is not None:
        # Both columns hold the same values, but Spark only tracks the partitioning on GRID_KEY.
        df = df.withColumn(spec.key, col(GRID_KEY)).drop(GRID_KEY)
    if spec is MEMBERS:
        return with_uppercase_club(df)
    return df


def _partition_for_join(
    raw_df: DataFrame, spec: TableSpec, grids: DataFrame
) -> DataFrame:
    if spec is MEMBERS:
        # No join reads the log id, and nulling it makes re-logged profiles exact duplicates.
        raw_df = raw_df.withColumn(LOG_ID, lit(None).cast("bigint"))
    partition_fn = gather_left if spec is REFERRALS else gather_right
    return partition_fn(raw_df, clean_text(col(spec.key)), grids)


def with_uppercase_club(members: DataFrame) -> DataFrame:
    """Convert ``homeclub`` to upper case, since member profiles use inconsistent casing."""
    return members.withColumn("homeclub", upper("homeclub"))


def with_payment_labels(payments: DataFrame) -> DataFrame:
    """Convert status and type to title case, and add each payment's time in its own time zone."""
    return payments.withColumns(
        {
            "transaction_status": initcap("transaction_status"),
            "transaction_type": initcap("transaction_type"),
            "transaction_at_local": wall_clock(
                "transaction_at", col("timezone_transaction")
            ),
        }
    )


def clean_tables(tables: Tables) -> dict[str, DataFrame]:
    """Return all seven cleaned tables, keyed by name."""
    tables.open_all()
    return {spec.name: clean_table(tables[spec], spec) for spec in SOURCE_TABLES}


def clean_for_joins(tables: Tables) -> dict[str, DataFrame]:
    """Like ``clean_tables``, but clean each large table in the shuffle of its enrichment join.

    These tables include salt columns, and their salt grids are returned under ``grids_table_name``.
    Referrals are cleaned in the shuffle of the grant-log join. Planning the grids takes two extra
    scans of the raw keys, so it is done only for tables read directly from files.
    """
    tables.open_all()
    grids = {}
    for spec, join_key in _ONE_TO_MANY_JOINS:
        if tables.are_files and not is_broadcastable(tables[spec]):
            grids[grids_table_name(spec)] = plan_salt_grids(
                tables[REFERRALS].select(clean_text(col(join_key))),
                tables[spec].select(clean_text(col(spec.key))),
            )

    def clean_with_grids(spec: TableSpec) -> DataFrame:
        right_spec = GRANT_LOGS if spec is REFERRALS else spec
        return clean_table(tables[spec], spec, grids.get(grids_table_name(right_spec)))

    return {spec.name: clean_with_grids(spec) for spec in SOURCE_TABLES} | grids


def grids_table_name(spec: TableSpec) -> str:
    """Return the key under which ``clean_for_joins`` stores the salt grids for a table's join."""
    return f"{spec.name}_grids"


def register_views(cleaned_tables: dict[str, DataFrame]) -> None:
    """Register each table as a temporary view under its own name."""
    for name, df in cleaned_tables.items():
        df.createOrReplaceTempView(name)


def clean_referrals(spark: SparkSession, source: Source) -> DataFrame:
    """Return referrals without exact duplicates, keeping earlier states and null ids."""
    return clean_table(open_tables(spark, source)[REFERRALS], REFERRALS)


def clean_grant_logs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each referral's latest grant-log rows, keeping all ties even if flags conflict."""
    return clean_table(open_tables(spark, source)[GRANT_LOGS], GRANT_LOGS)


def clean_members(spark: SparkSession, source: Source) -> DataFrame:
    """Return every distinct version of each member's profile, with its earliest log id."""
    return clean_table(open_tables(spark, source)[MEMBERS], MEMBERS)


def clean_leads(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first logged row for each sales lead."""
    return clean_table(open_tables(spark, source)[LEADS], LEADS)


def clean_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return payments without exact duplicates, with local time (null for unknown time zones)."""
    return with_payment_labels(
        clean_table(open_tables(spark, source)[PAYMENTS], PAYMENTS)
    )


def clean_table_set(spark: SparkSession, source: Source) -> DataFrame:
    """Clean all tables, register them as temporary views, and return row counts for each stage."""
    tables = open_tables(spark, source)
    register_views(clean_tables(tables))
    count_dfs = []
    for spec in SOURCE_TABLES:
        table_name = lit(spec.name).alias("table_name")
        payload_df = tables[spec].drop(LOG_ID) if spec.is_log else tables[spec]
        grouped_df = payload_df.groupBy(*map(column, payload_df.columns)).agg(
            count("*").alias("_copies")
        )
        raw_count = zeroifnull(F.sum("_copies")).alias("raw_rows")
        count_dfs += [
            grouped_df.agg(table_name, raw_count, count("*").alias("distinct_rows")),
            spark.table(spec.name).agg(table_name, count("*").alias("cleaned_rows")),
        ]
    stages = ("raw_rows", "distinct_rows", "cleaned_rows")
    return (
        union_by_name(count_dfs)
        .groupBy("table_name")
        .agg(*[F.sum(stage).alias(stage) for stage in stages])
    )
