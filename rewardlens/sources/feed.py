"""Parse and validate the referral feed: incremental deliveries of small, often malformed CSV files.

These functions operate on a batch or streaming DataFrame of lines (``file_name``, ``line_no``,
``line_text``). Each line is validated independently, so a malformed line does not affect others.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    trim,
    when,
    zeroifnull,
)

from rewardlens.functions.csv_lines import split_fields
from rewardlens.functions.logic import is_true
from rewardlens.functions.text import BLANK, null_if_in
from rewardlens.operators.cleaning import clean_values
from rewardlens.operators.stacking import union_by_name
from rewardlens.sources.schemas import FEED, REFERRALS
from rewardlens.sources.tables import Source, open_tables

EXPECTED_FIELD_COUNT = len(REFERRALS.columns)
REJECTED_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "reason": "string",
    "line_text": "string",
}


def parse_lines(lines_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each non-header line into raw referral columns, preserving ``passthrough_cols``.

    Short lines are padded with nulls and extra fields are dropped. ``field_count`` holds the
    original number of fields, or null if the quoting is malformed.
    """
    fields = [
        null_if_in(get("_fields", index), BLANK).alias(name)
        for index, name in enumerate(REFERRALS.columns)
    ]
    return (
        lines_df.filter(col("line_no") > 1)
        .withColumn("_fields", split_fields(col("line_text")))
        .select(
            *FEED.columns,
            *passthrough_cols,
            array_size("_fields").alias("field_count"),
            *fields
        )
    )


def _is_blank() -> Column:
    return zeroifnull(length(trim("line_text"))) == 0


def validate_lines(
    lines_df: DataFrame, *passthrough_cols: str, require_times: bool
) -> DataFrame:
    """Parse and clean each non-header line, recording its first validation failure in ``reason``.

    ``reason`` is null for valid lines.
    """
    reason = (
        when(_is_blank(), "blank")
        .when(isnull("field_count"), "bad_quoting")
        .when(col("field_count") < EXPECTED_FIELD_COUNT, "too_few_fields")
        .when(col("field_count") > EXPECTED_FIELD_COUNT, "too_many_fields")
        .when(isnull(REFERRALS.key), "missing_id")
    )
    if require_times:
        reason = reason.when(isnull("referral_at") | isnull("updated_at"), "bad_time")
    cleaned_df = clean_values(
        parse_lines(lines_df, *passthrough_cols), REFERRALS.types, keep=FEED.columns
    )
    return cleaned_df.withColumn("reason", reason)


def get_well_formed_referrals(lines_df: DataFrame) -> DataFrame:
    """Return raw referral rows from lines with valid quoting and the expected field count."""
    return (
        parse_lines(lines_df)
        .filter(col("field_count") == EXPECTED_FIELD_COUNT)
        .select(*REFERRALS.columns)
    )


def referral_feed_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Read the feed permissively into raw string columns, skipping blank and badly quoted lines."""
    lines_df = open_tables(spark, source)[FEED].filter(~_is_blank())
    return parse_lines(lines_df).filter(isnotnull("field_count")).drop("line_text")


def feed_file_health(spark: SparkSession, source: Source) -> DataFrame:
    """Report header validity and the missing, data and rejected line counts for each feed file.

    Fields are parsed by position, so a file with a different header could load into the wrong
    columns without any line failing validation.
    """
    lines_df = open_tables(spark, source)[FEED]
    header_matches = split_fields(col("line_text")) == lit(list(REFERRALS.columns))
    headers_df = lines_df.filter(col("line_no") == 1).select(
        *FEED.columns, header_matches.alias("as_expected")
    )
    return (
        union_by_name([headers_df, validate_lines(lines_df, require_times=True)])
        .groupBy("file_name")
        .agg(
            is_true(bool_and("as_expected")).alias("header_ok"),
            (F.max("line_no") - count("*")).alias("missing_lines"),
            count_if(col("line_no") > 1).alias("data_lines"),
            count("reason").alias("rejected_lines"),
        )
    )
