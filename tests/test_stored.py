"""Test persisted tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from rewardlens.sources import folders, scratch
from rewardlens.sources.scratch import ScratchTable
from rewardlens.sources.stored import MAX_PUSHDOWN_VALUES, BatchTable, KeyedTable
from tests.support.compare import assert_same_rows
from tests.support.session import create_df

COLUMNS = {"key": "string", "value": "int"}


def rows(spark, *pairs):
    return create_df(spark, pairs, "key string, value int")


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    table = KeyedTable(spark, tmp_path / "table", COLUMNS, ["key"])
    assert table.read().dtypes == list(COLUMNS.items())
    assert table.read().isEmpty()


def test_batch_writes_are_idempotent(spark, tmp_path):
    table = BatchTable(spark, tmp_path, COLUMNS)
    for batch_id, value in [(0, 1), (1, 2), (1, 2), (2, 2)]:
        table.write(rows(spark, ("a", value)), batch_id)
    assert_same_rows(table.read(), [("a", 1), ("a", 2), ("a", 2)])
    assert_same_rows(table.read(before=1), [("a", 1)])


def test_upsert_replaces_all_rows_for_each_key(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, COLUMNS, ["key"])
    table.write(rows(spark, ("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 1)))
    table.write(rows(spark, ("a", 3), (None, 4), (None, 4)))
    table.write(rows(spark, ("a", 5), ("c", 6)))
    assert_same_rows(table.read(), [("a", 5), ("b", 1), (None, 4), (None, 4), ("c", 6)])


def test_compaction_preserves_rows_and_tolerates_batch_replay(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, COLUMNS, ["key"], most_commits=2)
    for batch_id in (0, 1, 2, 2):
        table.write(
            rows(spark, ("a", batch_id), (f"only {batch_id}", batch_id)), batch_id
        )
    assert [(commit.batch, commit.is_snapshot) for commit in table.commits()] == [
        (2, True)
    ]
    assert_same_rows(
        table.read(), [("a", 2), ("only 0", 0), ("only 1", 1), ("only 2", 2)]
    )
    assert_same_rows(table.read(before=2), [("a", 1), ("only 0", 0), ("only 1", 1)])


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, COLUMNS, ["key"])
    table.write(rows(spark, ("a", 1)))
    table.write(rows(spark, ("a", 2)))
    # Simulate a crash after the data files were written but before the _SUCCESS marker.
    next(tmp_path.glob("00000001-*/_SUCCESS")).unlink()
    with pytest.raises(Exception, match="stopped"):
        table.write(
            spark.range(2).select(
                lit("a").alias("key"), raise_error("stopped").cast("int").alias("value")
            )
        )
    assert_same_rows(table.read(), [("a", 1)])
    table.write(rows(spark, ("a", 3)))
    assert_same_rows(table.read(), [("a", 3)])


def test_scratch_table_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with ScratchTable(spark.range(5), total=F.sum("id")) as table:
        assert table.seen == {"total": 10}
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_checkpoint_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = scratch.checkpoint(spark.range(5))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - paths_before) == 1
    assert checkpointed_df.count() == 5


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_folder_containment_uses_fully_qualified_paths(spark, tmp_path):
    assert folders.contains(spark, tmp_path.as_uri(), f"{tmp_path}/a/../b")
    assert not folders.contains(spark, f"{tmp_path}/data", f"{tmp_path}/database")


@pytest.mark.parametrize("wanted", [0, 3, MAX_PUSHDOWN_VALUES, MAX_PUSHDOWN_VALUES + 1])
def test_small_lookup_uses_data_skipping_on_clustered_table(spark, tmp_path, wanted):
    table = BatchTable(spark, tmp_path, {"key": "string"}, clustered_by="key")
    keys_df = spark.range(0, 100_000, numPartitions=1).selectExpr(
        "sha1(string(id)) AS key"
    )
    table.write(keys_df)
    matched_df = table.read_matching(keys_df.limit(wanted))
    assert len(matched_df.collect()) == wanted
    if wanted == 3:
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() < 10_000
