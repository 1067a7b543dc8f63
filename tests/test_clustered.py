"""Tests that the clustered copy syncs incrementally with its source files."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from rewardlens.sources.clustered import CLUSTER_KEY, ClusteredCopy
from rewardlens.sources.stored import BatchTable
from tests.support.compare import collect_rows


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


def deliver(inbox, name: str, keys: str) -> None:
    pq.write_table(pa.table({"key": [*keys, None]}), inbox / f"{name}.parquet")


def sync_and_get_keys(spark, inbox, **options) -> tuple[str, str]:
    """Sync the clustered copy and return all its keys and the keys in its latest commit."""
    source_df = spark.read.parquet(str(inbox))
    path = str(inbox.parent / "copy")
    table = ClusteredCopy(source_df, col("key"), path, **options).catch_up()
    dfs = table.read(), spark.read.parquet(table.commits()[-1].folder)
    return tuple(
        "".join(sorted(key for key, in collect_rows(df.select(CLUSTER_KEY))))
        for df in dfs
    )


def test_only_new_and_modified_files_are_copied(spark, inbox):
    deliver(inbox, "one", "ab")
    deliver(inbox, "two 100%", "cd")
    assert sync_and_get_keys(spark, inbox) == ("abcd", "abcd")
    deliver(inbox, "three", "e")
    assert sync_and_get_keys(spark, inbox) == ("abcde", "e")
    deliver(inbox, "two 100%", "xyz")
    assert sync_and_get_keys(spark, inbox) == ("abexyz", "xyz")
    (inbox / "one.parquet").unlink()
    assert sync_and_get_keys(spark, inbox) == ("exyz", "xyz")


def test_only_small_segments_are_compacted(spark, inbox):
    for name, keys in {"large": "abcdefgh", "small": "x", "last": "y"}.items():
        deliver(inbox, name, keys)
        actual = sync_and_get_keys(spark, inbox, most_segments=2)
    assert actual == ("abcdefghxy", "xy")


def test_failure_before_manifest_write_does_not_duplicate_rows(
    spark, inbox, monkeypatch
):
    deliver(inbox, "one", "ab")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BatchTable, "overwrite", lambda *_: 1 / 0)
        sync_and_get_keys(spark, inbox)
    deliver(inbox, "two", "c")
    assert sync_and_get_keys(spark, inbox) == ("abc", "abc")
