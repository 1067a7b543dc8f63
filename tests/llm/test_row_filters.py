"""Tests for filtering rows with sharded bitmaps without shuffling the text column."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, explode, lit, sha2

from rewardlens.llm import selection
from rewardlens.llm.selection import (
    ensure_locatable,
    row_locator,
    get_parquet_path,
    select_by_locators,
    exclude_keys,
)
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write six files of 40,000 rows, each spanning multiple bitmaps, with poorly compressible text."""
    path = tmp_path_factory.mktemp("filters") / "rows"
    text = sha2(col("id").cast("string"), 512).alias("text")
    spark.range(240_000, numPartitions=6).select("id", text).write.parquet(str(path))
    return path


def shuffled_bytes(spark) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def summary(df: DataFrame) -> tuple:
    return tuple(df.agg(count("*"), F.sum("id"), F.sum(crc32("text"))).first())


@pytest.mark.parametrize(
    "shard_bitmaps, least_shards", [(selection.BITMAPS_PER_SHARD, 1), (4, 3)]
)
def test_text_is_not_shuffled_regardless_of_shard_size(
    cluster_like, folder, shard_bitmaps, least_shards
):
    df = cluster_like.read.parquet(str(folder))
    excluded_keys_df = cluster_like.range(0, 240_000, 3)
    bytes_before = shuffled_bytes(cluster_like)
    filtered_df = exclude_keys(df, col("id"), excluded_keys_df, shard_bitmaps)
    assert summary(filtered_df) == summary(df.filter("id % 3 != 0"))
    assert 0 < shuffled_bytes(cluster_like) - bytes_before < 240_000 * 128 / 4
    assert (
        len({path.rpartition("/")[0] for path in filtered_df.inputFiles()})
        >= least_shards
    )


def test_exclude_keys_preserves_remaining_rows(spark):
    df = spark.range(60_000).select("id", lit("x").alias("key"))
    filtered_df = exclude_keys(df, col("id"), spark.range(0, 60_000, 2))
    assert filtered_df.agg(count("*"), F.min(col("id") % 2), F.max("key")).first() == (
        30_000,
        1,
        "x",
    )


def test_files_without_selected_rows_are_pruned(spark, tmp_path):
    spark.range(40, numPartitions=4).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    locators_df = spark.createDataFrame(
        df.filter("id IN (3, 9, 10)").select(row_locator(df)).toArrow()
    )
    for pruned_file in sorted((tmp_path / "rows").glob("part-*"))[2:]:
        pruned_file.write_bytes(b"Corrupted on purpose: reading this file would fail.")
    for shard_bitmaps in (1, 2):
        assert_same_rows(
            select_by_locators(df, locators_df, shard_bitmaps), [(3,), (9,), (10,)]
        )
    assert select_by_locators(df, locators_df.limit(0)).count() == 0


def test_only_rows_without_unique_locators_are_materialized(spark, folder):
    df = spark.read.parquet(str(folder))
    subset_df = df.filter("id < 2").select("id")
    assert ensure_locatable(subset_df) is subset_df
    assert (get_parquet_path(df), get_parquet_path(subset_df)) == (str(folder), None)
    exploded_df = subset_df.withColumn("copy", explode(lit([0, 1])))
    assert_same_rows(
        exclude_keys(exploded_df, col("copy"), spark.range(1)), [(0, 1), (1, 1)]
    )
