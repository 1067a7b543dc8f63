"""Streaming ingestion of the referral feed. Each distinct cleaned row is loaded exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from rewardlens.sources import folders
from rewardlens.sources.feed import REJECTED_COLUMNS, validate_lines
from rewardlens.sources.schemas import REFERRALS
from rewardlens.sources.stored import BatchTable
from rewardlens.streaming.runner import start_deduplicated

_QUARANTINE_COLUMNS = REJECTED_COLUMNS | {"file_digest": "string"}


def ingested_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of all distinct referral versions ingested from the feed."""
    return BatchTable(spark, folders.child(path, "referrals"), REFERRALS.columns)


def quarantine_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of rejected lines and their rejection reasons."""
    return BatchTable(spark, folders.child(path, "quarantine"), _QUARANTINE_COLUMNS)


def ingest_feed(
    lines: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Append new referrals from ``read_feed_stream`` to a table and quarantine invalid lines."""
    spark = lines.sparkSession
    is_valid = isnull("reason")
    # Valid rows are deduplicated by value, and rejected lines by file and position. Files are
    # identified by name and content, so only an exact redelivery adds nothing to the quarantine.
    validated_df = validate_lines(lines, "file_digest", require_times=False).select(
        when(is_valid, struct(*REFERRALS.columns)).alias("referral"),
        when(~is_valid, struct(*_QUARANTINE_COLUMNS)).alias("rejected"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for column, get_table in (
            ("referral", ingested_table),
            ("rejected", quarantine_table),
        ):
            get_table(spark, path).write(
                batch_df.filter(isnotnull(column)).select(f"{column}.*"), batch_id
            )

    return start_deduplicated(validated_df, path, write_batch, every)
