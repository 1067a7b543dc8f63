"""Shared helpers for streaming jobs: starting queries and deduplicating streams."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_or,
    current_timestamp,
    isnull,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from rewardlens.operators.stacking import union_by_name
from rewardlens.sources import folders
from rewardlens.sources.scratch import CompressedTable, ScratchTable

# Applied unless already set on the session. Spark's default state store keeps all state on heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each partition preallocates 4 MB of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Ensures distinct rows serialize to distinct JSON, regardless of the session time zone.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS G",
    "timeZone": "UTC",
}

BatchHandler = Callable[[DataFrame, int], None]


def start(
    df: DataFrame, path: str, handler: BatchHandler, every: str | None
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch's new or updated rows and its ID.

    If ``every`` is a trigger interval such as "1 minute", the query runs until stopped. Otherwise
    it processes the available data and terminates, which suits scheduled jobs. An interrupted
    batch is replayed with the same rows and batch ID.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update").foreachBatch(handler).trigger(**trigger)
    )
    with _temporary_defaults(df.sparkSession, STATE_SETTINGS):
        return writer.start(checkpointLocation=folders.child(path, "checkpoint"))


def with_materialized_batch(spark: SparkSession, handler: BatchHandler) -> BatchHandler:
    """Wrap a handler so it receives a materialized copy of each batch, on the caller's session.

    The handler can then read the batch multiple times, the planner knows its size, and joins use
    adaptive query execution, which Spark disables inside a stateful query.
    """

    def handle_materialized(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchTable(batch_df, spark) as materialized:
            handler(materialized.rows, batch_id)

    return handle_materialized


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new if all its occurrences have the same batch timestamp.
    """
    seen_at = current_timestamp()
    grouped = df.withColumn("_seen_at", seen_at).groupBy(*df.columns)
    is_new = F.min("_seen_at") == F.max("_seen_at")
    return grouped.agg(is_new.alias("_new")).filter("_new").drop("_new")


def start_deduplicated(
    df: DataFrame, path: str, handler: BatchHandler, every: str | None
) -> StreamingQuery:
    """Like ``start`` on ``deduplicate_stream``, but for wide rows: only digests are kept in state.

    The full rows bypass the state store, and each batch keeps one row per new digest.
    """
    spark, row = df.sparkSession, struct("*")
    digest = unhex(sha2(to_json(row, _LOSSLESS_JSON_OPTIONS), 256)).alias("digest")
    hashed_df = df.select(digest, row.alias("row"))

    def handle_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        # A record with a null row marks a digest that was not yet in the state store.
        is_unseen = bool_or(isnull("row")).alias("unseen")
        merged_df = batch_df.groupBy("digest").agg(
            any_value("row", True).alias("row"), is_unseen
        )
        with CompressedTable(
            merged_df.filter("unseen").select("row.*"), spark
        ) as materialized:
            handler(materialized.rows, batch_id)

    combined_df = union_by_name(
        [hashed_df, deduplicate_stream(hashed_df.select("digest"))]
    )
    return start(combined_df, path, handle_new_rows, every)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set. A query copies the session conf on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
