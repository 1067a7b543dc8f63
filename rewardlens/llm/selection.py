"""Select or exclude rows of a corpus without shuffling the text column.

A *locator* is a Parquet file path and a row index within it. Matching rows are identified from keys
and locators alone and stored as bitmaps with one bit per row, so the filter is exact and scales
with the number of keys. The bitmaps are sharded by file: each shard is broadcast to a scan of only
its own files, which bounds the broadcast size and still reads each file once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from rewardlens.functions.logic import is_true
from rewardlens.functions.text import column
from rewardlens.llm.corpus import materialize, text_hash
from rewardlens.operators.joins import join_evenly
from rewardlens.operators.stacking import union_by_name

LOCATOR_TYPE = "struct<file: string, row: bigint>"
# A bitmap covers 32,768 rows of a file in 4 KB, so a shard is 32 MB for up to 268 million rows.
BITMAPS_PER_SHARD = 8_192

# File paths are hashed into buckets (``slot``), so the driver collects bucket ids, never paths.
_FILE_HASH_BUCKETS = 1 << 16


def ensure_locatable(df: DataFrame) -> DataFrame:
    """Return rows that support ``row_locator``, materializing them unless backed by Parquet."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return df if _is_parquet_scan(plan) else materialize(df).rows


def get_parquet_path(df: DataFrame) -> str | None:
    """Return the source path if ``df`` is an unmodified Parquet scan, otherwise None."""
    plan = df._jdf.queryExecution().analyzed()
    if (
        not _is_parquet_scan(plan)
        or plan.relation().options().keys().mkString() != "path"
    ):
        return None
    path = plan.relation().options().apply("path")
    return path if df.sparkSession.read.parquet(path).dtypes == df.dtypes else None


def row_locator(df: DataFrame) -> Column:
    """Return the locator column for an ``ensure_locatable`` result or a Parquet file stream."""
    metadata = df.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def select_by_locators(
    df: DataFrame, locators: DataFrame, bitmaps_per_shard: int = BITMAPS_PER_SHARD
) -> DataFrame:
    """Select the rows of a locatable DataFrame listed in ``locators``, skipping other files."""
    return _filter_by_locators(df, locators, True, bitmaps_per_shard)


def exclude_keys(
    df: DataFrame,
    key: Column,
    excluded_keys: DataFrame,
    bitmaps_per_shard: int = BITMAPS_PER_SHARD,
) -> DataFrame:
    """Drop rows whose key is in the single-column ``excluded_keys``, preserving all columns."""
    df = ensure_locatable(df)
    keyed = df.select(key.alias("key"), row_locator(df).alias("locator"))
    excluded = join_evenly(keyed, excluded_keys.toDF("key").distinct(), ["key"], "semi")
    return _filter_by_locators(df, excluded.select("locator"), False, bitmaps_per_shard)


def exclude_rejected(
    docs: DataFrame, verdicts: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop the documents rejected in ``verdicts`` (``doc_id``, ``text_hash``, ``kept``)."""
    key = struct(
        column(id_col).cast("long").alias("doc_id"),
        text_hash(text_col).alias("text_hash"),
    )
    rejected_keys = verdicts.filter("NOT kept").select(struct("doc_id", "text_hash"))
    return exclude_keys(docs, key, rejected_keys)


def _is_parquet_scan(plan) -> bool:
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def _filter_by_locators(
    df: DataFrame, locators: DataFrame, keep_matches: bool, bitmaps_per_shard: int
) -> DataFrame:
    """Return the rows listed in ``locators`` if ``keep_matches``, otherwise all other rows."""
    positions = locators.select(*_bitmap_position_columns(column(locators.columns[0])))
    bitmaps = positions.groupBy("slot", "file", "page").agg(
        bitmap_construct_agg("bit").alias("bits")
    )
    bitmaps = materialize(bitmaps).rows
    indexed = df.select(
        struct("*").alias("row"), *_bitmap_position_columns(row_locator(df))
    )
    byte = conv(F.hex(col("bits").substr(shiftright("bit", 3) + 1, lit(1))), 16, 10)
    is_match = is_true(bit_get(byte.cast("int"), (col("bit") % 8).cast("int")) == 1)

    def filter_shard(predicate: str) -> DataFrame:
        shard = broadcast(bitmaps.filter(predicate).drop("slot"))
        joined = indexed.filter(predicate).join(shard, ["file", "page"], "left")
        return joined.filter(is_match == keep_matches).select("row.*")

    shards = _shards(bitmaps, bitmaps_per_shard)
    if keep_matches:
        predicates = [
            f"slot IN ({', '.join(map(str, buckets)) or 'NULL'})" for buckets in shards
        ]
    else:
        bounds = [0, *(buckets[0] for buckets in shards[1:]), _FILE_HASH_BUCKETS]
        predicates = [
            f"slot >= {low} AND slot < {high}" for low, high in zip(bounds, bounds[1:])
        ]
    if len(predicates) == 1:
        return filter_shard(predicates[0])
    # Materialize each shard's result before broadcasting the next shard.
    return union_by_name(
        [materialize(filter_shard(predicate)).rows for predicate in predicates]
    )


def _bitmap_position_columns(locator: Column) -> list[Column]:
    return [
        pmod(xxhash64(locator["file"]), _FILE_HASH_BUCKETS).alias("slot"),
        locator["file"].alias("file"),
        bitmap_bucket_number(locator["row"] + 1).alias("page"),
        bitmap_bit_position(locator["row"] + 1).alias("bit"),
    ]


def _shards(bitmaps: DataFrame, bitmaps_per_shard: int) -> list[list[int]]:
    """Pack the non-empty buckets, in order, into shards of at most ``bitmaps_per_shard`` bitmaps.

    A bucket that exceeds the limit gets its own shard.
    """
    shards, shard_size = [[]], 0
    for bucket, count in sorted(bitmaps.groupBy("slot").count().collect()):
        if shard_size and shard_size + count > bitmaps_per_shard:
            shards.append([])
            shard_size = 0
        shards[-1].append(bucket)
        shard_size += count
    return shards
