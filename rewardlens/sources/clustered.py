"""A copy of a file-based table, clustered by key and updated incrementally from new files.

The copy consists of immutable *segments*, each written from a subset of the source files, and a
manifest recording which version of each file a segment contains. A segment is visible only once
the manifest references it. Rows from modified or deleted files are filtered out at read time, so
existing segments do not need to be rewritten.
"""

import re
from collections import Counter, defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, regexp_replace

from rewardlens.sources import folders
from rewardlens.sources.schemas import to_ddl
from rewardlens.sources.stored import BATCH, BatchTable

CLUSTER_KEY = "_cleaned_key"
# When the segment count would exceed this limit, the smaller half are compacted.
MAX_SEGMENTS = 32

_FILE = "_file"
# Spark formats file URI schemes inconsistently, so they are stripped before comparing paths.
_URI_SCHEME_PATTERN = "^[^:/]*:/*"
_MANIFEST_COLUMNS = {
    "file": "string",
    "size": "bigint",
    "modified": "bigint",
    "segment": "bigint",
}


class _ManifestEntry(NamedTuple):
    file: str
    size: int
    modified: int
    segment: int


class ClusteredCopy(BatchTable):
    """A copy of a table's rows with non-null keys, clustered by ``CLUSTER_KEY``.

    The source table must be a direct scan of its files, with no transformations applied.
    """

    def __init__(
        self,
        table: DataFrame,
        key: Column,
        path: str,
        most_segments: int = MAX_SEGMENTS,
    ):
        spark = table.sparkSession
        file_path = table.metadataColumn("_metadata")["file_path"]
        keyed_df = table.withColumns(
            {
                CLUSTER_KEY: key,
                _FILE: regexp_replace(file_path, _URI_SCHEME_PATTERN, ""),
            }
        )
        super().__init__(
            spark, folders.child(path, "segments"), dict(keyed_df.dtypes), CLUSTER_KEY
        )
        self._source = keyed_df
        self._most_segments = most_segments
        self._manifest = BatchTable(
            spark, folders.child(path, "manifest"), _MANIFEST_COLUMNS
        )
        self._entries = [
            _ManifestEntry(*row) for row in self._manifest.read().collect()
        ]
        versions = folders.get_file_versions(spark, table.inputFiles())
        self._versions = {
            re.sub(_URI_SCHEME_PATTERN, "", file): version
            for file, version in versions.items()
        }

    def catch_up(self) -> "ClusteredCopy":
        """Ingest new and modified files. An interrupted update is redone on the next run."""
        current_entries = list(filter(self._is_current, self._entries))
        if not (
            files_to_copy := self._versions.keys()
            - {entry.file for entry in current_entries}
        ):
            return self
        segment_sizes = Counter()
        for entry in current_entries:
            segment_sizes[entry.segment] += entry.size
        if len(segment_sizes) >= self._most_segments:
            segment_sizes = dict(segment_sizes.most_common(self._most_segments // 2))
            files_to_copy |= {
                entry.file
                for entry in current_entries
                if entry.segment not in segment_sizes
            }

        new_segment = max((entry.segment + 1 for entry in self._entries), default=0)
        self.write(
            self._source.filter(
                col(_FILE).isin(*files_to_copy) & isnotnull(CLUSTER_KEY)
            ),
            new_segment,
        )
        entries = [entry for entry in self._entries if entry.segment in segment_sizes]
        entries += [
            _ManifestEntry(file, *self._versions[file], new_segment)
            for file in files_to_copy
        ]
        manifest_table = pa.Table.from_pylist([entry._asdict() for entry in entries])
        self._manifest.overwrite(
            self.spark.createDataFrame(
                manifest_table, to_ddl(_MANIFEST_COLUMNS)
            ).coalesce(1)
        )
        self._entries = entries
        return self

    def read(self, before: int | None = None) -> DataFrame:
        """Return the copied rows, excluding those from source files since modified or deleted."""
        active_segments = set()
        stale_files = defaultdict(list)
        for entry in self._entries:
            if self._is_current(entry):
                active_segments.add(entry.segment)
            else:
                stale_files[entry.segment].append(entry.file)
        df = self._scan(
            [
                commit
                for commit in self.commits(before)
                if commit.batch in active_segments
            ]
        )
        for segment in active_segments & stale_files.keys():
            df = df.filter(
                (col(BATCH) != segment) | ~col(_FILE).isin(stale_files[segment])
            )
        return df.drop(BATCH, _FILE)

    def _is_current(self, entry: _ManifestEntry) -> bool:
        return self._versions.get(entry.file) == (entry.size, entry.modified)
