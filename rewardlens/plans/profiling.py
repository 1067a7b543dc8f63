"""Data profiling for the raw tables: missing values, inferred types, hot keys and late data."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    struct,
    substring,
    trim,
    when,
)

from rewardlens.functions.clock import to_micros, micros_between, whole_seconds_between
from rewardlens.functions.logic import sum_where
from rewardlens.functions.parsing import matches_fully, parse_time
from rewardlens.functions.text import BLANK, NULL_TOKEN, clean_text, null_if_in
from rewardlens.operators.ordered import with_running_aggregates
from rewardlens.operators.stacking import unpivot_tables, union_by_name
from rewardlens.plans.entities import select_cleaned
from rewardlens.sources.schemas import (
    GRANT_LOGS,
    LOG_ID,
    MEMBERS,
    REFERRALS,
    SOURCE_TABLES,
)
from rewardlens.sources.tables import Source, open_tables

# Join keys monitored for data skew.
MONITORED_KEYS = (
    (GRANT_LOGS, ("user_referral_id",)),
    (REFERRALS, ("referrer_id", "transaction_id")),
    (MEMBERS, ("user_id",)),
)

# Candidate types for a string column, in order of preference, and the value types each accepts.
CANDIDATE_TYPES = {
    "int": ("int",),
    "bigint": ("int", "bigint"),
    "double": ("int", "bigint", "double"),
    "date": ("date",),
    "timestamp": ("date", "timestamp"),
    "boolean": ("boolean",),
}
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?"
)


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each raw column: nulls, blanks, null tokens, padding and exact distinct count."""
    tables = open_tables(spark, source).open_all()
    trimmed, weight = trim("value"), col("weight")
    value_counts = (
        unpivot_tables({spec.name: tables[spec] for spec in SOURCE_TABLES})
        .groupBy("table_name", "column_name", trimmed.alias("text"))
        .agg(
            F.sum(weight).alias("weight"),
            count_if(trimmed != col("value")).alias("padded"),
        )
    )
    text = col("text")
    cleaned_text = null_if_in(text, BLANK, NULL_TOKEN)
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum(weight).alias("row_count"),
        sum_where(text.isNull(), weight).alias("raw_nulls"),
        sum_where(text == BLANK, weight).alias("blanks"),
        sum_where(text == NULL_TOKEN, weight).alias("null_tokens"),
        sum_where(cleaned_text.isNotNull(), col("padded")).alias("padded"),
        count(cleaned_text).alias("distinct_values"),
        F.max(length(cleaned_text)).alias("max_length"),
    )


def _narrowest_type(value: Column) -> Column:
    """Return the first candidate type whose format the raw value matches exactly, or null."""
    number = when(matches_fully(value, r"[+-]?0*\d{1,19}"), value).try_cast("bigint")
    numeric_type = (
        when(number.between(-(2**31), 2**31 - 1), "int")
        .when(number.isNotNull(), "bigint")
        .otherwise("double")
    )
    is_temporal = (
        matches_fully(value, _TIMESTAMP_PATTERN) & parse_time(value).isNotNull()
    )
    temporal_type = when(
        is_temporal, when(length(value) == 10, "date").otherwise("timestamp")
    )
    return (
        when(substring(value, 5, 1) == "-", temporal_type)
        .when(lower(substring(value, 1, 6)).isin("true", "false"), "boolean")
        .when(matches_fully(value, r"[+-]?\d+(?:\.\d+)?"), numeric_type)
    )


def infer_column_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Infer each string column's type from all its values, and count the type mismatches.

    Spark's schema inference falls back to string at the first mismatch. This also reports the type
    that matches the most values, which distinguishes a typed column containing a few ``null``
    tokens from a true string column.
    """
    value = col("value")
    type_counts = (
        unpivot_tables(tables)
        .groupBy("table_name", "column_name", _narrowest_type(value).alias("kind"))
        .agg(count_if(value != BLANK).alias("values"))
    )
    candidates = [
        struct(
            sum_where(col("kind").isin(*accepted_types), col("values")).alias("fits"),
            lit(-index).alias("rank"),
            lit(name).alias("name"),
        )
        for index, (name, accepted_types) in enumerate(CANDIDATE_TYPES.items())
    ]
    column_stats = type_counts.groupBy("table_name", "column_name").agg(
        F.sum("values").alias("filled_values"), greatest(*candidates).alias("best")
    )
    closest_type = when(col("best.fits") > 0, col("best.name"))
    mismatch_count = col("filled_values") - col("best.fits")
    return column_stats.select(
        "table_name",
        "column_name",
        "filled_values",
        closest_type.alias("closest_type"),
        mismatch_count.alias("misfits"),
        coalesce(when(mismatch_count == 0, closest_type), lit("string")).alias(
            "inferred_type"
        ),
    )


def approx_hot_keys(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find skewed join key values, including null, in a single pass over each table.

    Every key with a frequency of at least ``share`` is reported, and none below half of that.
    Counts come from a fixed-size frequent-items sketch, which avoids shuffling by key.
    """
    tables = open_tables(spark, source)
    # Tracking this many items keeps the sketch error below a tenth of ``share``.
    top_k = int(2 / share)
    max_items_tracked = int(50 / share)
    table_sketches = []
    for spec, key_columns in MONITORED_KEYS:
        sketches = [
            struct(
                lit(name).alias("column_name"),
                call_function(
                    "approx_top_k",
                    coalesce(clean_text(col(name)), lit(BLANK)),
                    lit(top_k),
                    lit(max_items_tracked),
                ).alias("keys"),
            )
            for name in key_columns
        ]
        sketch_df = tables[spec].agg(
            count("*").alias("total_rows"), array(*sketches).alias("all")
        )
        table_sketches.append(
            sketch_df.select(
                lit(spec.name).alias("table_name"), "total_rows", inline("all")
            )
        )
    key_counts = union_by_name(table_sketches).select(
        "table_name", "column_name", "total_rows", inline("keys")
    )
    return key_counts.filter(col("count") >= 0.75 * share * col("total_rows")).select(
        "table_name",
        "column_name",
        null_if_in(col("item"), BLANK).alias("key_value"),
        col("count").alias("approx_rows"),
        "total_rows",
    )


def late_log_arrivals(
    spark: SparkSession, source: Source, tolerance: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return grant-log rows whose event time lags the high-water mark by more than ``tolerance``.

    Log IDs define the arrival order. The delays indicate the lookback window that an incremental
    or streaming run needs.
    """
    raw_logs = open_tables(spark, source)[GRANT_LOGS]
    logs = select_cleaned(
        raw_logs, GRANT_LOGS, LOG_ID, "user_referral_id", "created_at"
    ).distinct()
    logs_with_high_water = with_running_aggregates(
        logs.filter(isnotnull("created_at")),
        [],
        [LOG_ID],
        maxima={"high_water": col("created_at")},
    )
    late_logs = logs_with_high_water.filter(
        micros_between("created_at", "high_water") > to_micros(tolerance)
    )
    return late_logs.withColumn(
        "late_seconds", whole_seconds_between("created_at", "high_water")
    )
