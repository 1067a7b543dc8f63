"""Materialize intermediate results in shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterable, Mapping
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rewardlens.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Spark's default codec, Snappy, only encodes repeats, so it barely compresses ids and phone numbers.
COMPRESSION_OPTIONS = {"compression": "zstd"}

# Directories created in the innermost active workspace, if any.
_CREATED_FOLDERS: ContextVar[set[str] | None] = ContextVar("made", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name one, because
    its machines cannot read each other's disks.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rewardlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, owned by the active ``Workspace``, if any."""
    folder = folders.child(get_shared_folder(spark), f"{prefix}-{uuid4().hex}")
    _track_folders([folder])
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory and return the checkpointed copy."""
    spark = rows.sparkSession
    shared_dir = get_shared_folder(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    # Spark reads the setting only at startup, and it may have been set since then.
    if not checkpoint_dir or not folders.contains(spark, shared_dir, checkpoint_dir):
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


class ScratchTable:
    """A temporary Parquet table: ``rows`` reads it back and ``seen`` holds the observed metrics.

    Iterative algorithms use this instead of ``checkpoint``. A checkpoint inherits the planner's
    size estimate, which every self-join squares. A table resets the estimate to its actual size,
    which also lets the planner broadcast it if and only if it is small.
    """

    _options: Mapping[str, str] = {}

    def __init__(
        self, rows: DataFrame, spark: SparkSession | None = None, **metrics: Column
    ):
        self._spark = spark or rows.sparkSession
        self._folder = new_scratch_path(self._spark, "scratch")
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        writer = (
            rows.observe(observation, *metric_cols) if metric_cols else rows
        ).write
        writer.options(**self._options).parquet(self._folder)
        self.rows = self._spark.read.schema(rows.schema).parquet(self._folder)
        self.seen = observation.get if metric_cols else {}

    def followed_by(self, rows: DataFrame, **metrics: Column) -> "ScratchTable":
        """Materialize the next iteration's state, then delete this table."""
        next_table = ScratchTable(rows, **metrics)
        self.discard()
        return next_table

    def discard(self) -> None:
        """Delete this table's directory. Its rows cannot be read afterwards."""
        _delete_folder(self._spark, self._folder)

    def __enter__(self) -> "ScratchTable":
        return self

    def __exit__(self, *_) -> None:
        self.discard()


class CompressedTable(ScratchTable):
    """A zstd-compressed scratch table for full referral or report rows."""

    _options = COMPRESSION_OPTIONS


class Workspace:
    """Context manager that deletes, on exit, the scratch directories this thread created in it.

    Operators return lazy DataFrames that still depend on their intermediate tables, so they cannot
    clean up themselves. Write results inside the block; those DataFrames are unreadable after it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()
        self._kept: set[str] = set()

    def keep(self, table: ScratchTable) -> ScratchTable:
        """Exclude a table from cleanup. Ownership passes to the enclosing workspace, if any."""
        self._kept.add(table._folder)
        return table

    def __enter__(self) -> "Workspace":
        self._token = _CREATED_FOLDERS.set(self._made)
        return self

    def __exit__(self, *_) -> None:
        _CREATED_FOLDERS.reset(self._token)
        _track_folders(self._made & self._kept)
        for folder in self._made - self._kept:
            _delete_folder(self._spark, folder)


def _track_folders(new_folders: Iterable[str]) -> None:
    if (created_folders := _CREATED_FOLDERS.get()) is not None:
        created_folders.update(new_folders)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = folders.resolve_path(spark, folder)
    fs.delete(hadoop_path, True)
