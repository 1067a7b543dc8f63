"""Parquet tables with atomic batch commits that stay readable if a job is interrupted.

Each write goes to a new directory named after its batch ID and becomes visible only once Spark
writes the ``_SUCCESS`` marker. Nothing is overwritten, renamed or deleted, so this also works on
object stores. Replaying a batch ID, as a restarted stream does, adds another copy, and readers use
the latest one. Concurrent writers are not supported.

A table can be *clustered* by a column. Its files are then sorted by that column, so selective
lookups can skip pages using Parquet statistics.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from rewardlens.functions.text import column
from rewardlens.operators.joins import keep_keys, lookup_sparse
from rewardlens.operators.sieve import keep_candidates
from rewardlens.sources import folders
from rewardlens.sources.schemas import to_ddl, empty_dataframe
from rewardlens.sources.scratch import COMPRESSION_OPTIONS

# Lookups with more values than this use a full scan, since they would touch most pages anyway.
MAX_PUSHDOWN_VALUES = 256
# Metadata column holding the ID of the batch that wrote each row.
BATCH = "_batch"

_VALUE_SAMPLE_SIZE = 4_096
_ROWS_PER_PAGE = 2_000
_COMMIT_MARKER_PATTERN = re.compile(r"(.*/(\d+)-(changes|snapshot)-\w+)/_SUCCESS")


class Commit(NamedTuple):
    """A completed write. A snapshot contains the full table as of its batch."""

    batch: int
    is_snapshot: bool
    folder: str


class BatchTable:
    """A table that is appended to in atomic batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        clustered_by: str | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.columns = dict(columns)
        self.clustered_by = clustered_by

    def commits(self, before: int | None = None) -> list[Commit]:
        """List the active commits, oldest first, optionally as of just before batch ``before``."""
        markers = folders.matching(
            self.spark, folders.child(self.path, "*", "_SUCCESS")
        )
        completed = sorted(
            Commit(int(match[2]), match[3] == "snapshot", match[1])
            for match in map(_COMMIT_MARKER_PATTERN.fullmatch, markers)
            if match and (before is None or int(match[2]) < before)
        )
        commits = list({commit.batch: commit for commit in completed}.values())
        snapshot_indices = [
            index for index, commit in enumerate(commits) if commit.is_snapshot
        ]
        return commits[max(snapshot_indices, default=0) :]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as of just before batch ``before``; empty if never written."""
        return self._scan(self.commits(before)).drop(BATCH)

    def read_matching(
        self, keys_df: DataFrame, before: int | None = None, *, exact: bool = True
    ) -> DataFrame:
        """Read the rows whose clustering key, which must be a string, appears in ``keys_df``.

        Callers that join on that key anyway can pass ``exact=False`` to avoid a shuffle. The result
        may then also include all rows for some other keys.
        """
        cluster_col = self.clustered_by
        values_df = keys_df.select(cluster_col).dropna()
        df = self.read(before)
        # distinct() requires a full shuffle, so check a sample of the values first.
        sample = values_df.limit(_VALUE_SAMPLE_SIZE).collect()
        if (
            len(sample) == _VALUE_SAMPLE_SIZE
            and len(set(sample)) <= MAX_PUSHDOWN_VALUES
        ):
            sample = values_df.distinct().limit(MAX_PUSHDOWN_VALUES + 1).collect()
        lookup_values = sorted({value for (value,) in sample})
        if len(lookup_values) <= MAX_PUSHDOWN_VALUES:
            return df.filter(_build_in_predicate(cluster_col, lookup_values))
        return (keep_keys if exact else keep_candidates)(
            df, column(cluster_col), values_df
        )

    def write(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows under ``batch_id``, which defaults to the next batch ID."""
        self._commit(rows, batch_id, "changes")

    def overwrite(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Replace the table's contents by committing the rows as a snapshot."""
        self._commit(rows, batch_id, "snapshot")

    def compact(self) -> None:
        """Compact the table into one snapshot. The storage layer can then expire older commits."""
        if commits := self.commits():
            df, cluster_col = self.read(), self.clustered_by
            df = (
                df.repartitionByRange(cluster_col)
                if cluster_col
                else df.hint("rebalance")
            )
            self.overwrite(df, commits[-1].batch)

    def _commit(self, rows: DataFrame, batch_id: int | None, commit_type: str) -> None:
        if batch_id is None:
            batch_id = max((commit.batch + 1 for commit in self.commits()), default=0)
        attempt = len(
            folders.matching(self.spark, folders.child(self.path, f"{batch_id:08d}-*"))
        )
        folder = folders.child(
            self.path, f"{batch_id:08d}-{commit_type}-{attempt:04d}_{uuid4().hex}"
        )
        output_df = rows.select(
            *map(column, self.columns), lit(batch_id).cast("bigint").alias(BATCH)
        )
        options = COMPRESSION_OPTIONS | {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"
        }
        if self.clustered_by:
            output_df = output_df.sortWithinPartitions(self.clustered_by)
            options["parquet.page.row.count.limit"] = _ROWS_PER_PAGE
        output_df.write.options(**options).parquet(folder)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        stored_columns = self.columns | {BATCH: "bigint"}
        if not commits:
            return empty_dataframe(self.spark, stored_columns)
        return self.spark.read.schema(to_ddl(stored_columns)).parquet(
            *[commit.folder for commit in commits]
        )


class KeyedTable(BatchTable):
    """A merge-on-read table in which each batch replaces all earlier rows with the same keys.

    Writes store only the changed rows, and reads filter out superseded rows. The table is compacted
    whenever it has more than ``most_commits`` commits. Key comparison is null-safe: nulls are equal
    to each other.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        most_commits: float = 32,
        clustered_by: str | None = None,
    ):
        super().__init__(spark, path, columns, clustered_by)
        self.keys = list(keys)
        self.most_commits = most_commits

    def read(self, before: int | None = None) -> DataFrame:
        commits = self.commits(before)
        df = self._scan(commits)
        if len(commits) > 1:
            key = struct(*self.keys).alias("_key")
            changed_keys_df = (
                self._scan(commits[1:]).groupBy(key).agg(F.max(BATCH).alias("_newest"))
            )
            df = lookup_sparse(df.select("*", key), changed_keys_df, "_key")
            df = df.filter(col(BATCH) == coalesce("_newest", BATCH))
        return df.select(*self.columns)

    def write(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows by key, compacting the table if needed."""
        super().write(rows, batch_id)
        if len(self.commits()) > self.most_commits:
            self.compact()


def stored_table(spark: SparkSession, path: str) -> BatchTable:
    """Open the table at a path, using the schema of its latest commit."""
    commits = BatchTable(spark, path, {}).commits()
    columns = (
        spark.read.parquet(commits[-1].folder).drop(BATCH).dtypes if commits else []
    )
    return BatchTable(spark, path, dict(columns))


def _build_in_predicate(col_name: str, values: Sequence[str]) -> str:
    """Build a balanced OR tree of equalities. Pushdown would reduce a long IN list to min/max."""
    if len(values) > 1:
        halves = values[: len(values) // 2], values[len(values) // 2 :]
        return (
            f"({' OR '.join(_build_in_predicate(col_name, half) for half in halves)})"
        )
    return (
        f"`{col_name}` = CAST(X'{values[0].encode().hex()}' AS STRING)"
        if values
        else "false"
    )
