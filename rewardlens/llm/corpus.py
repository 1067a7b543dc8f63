"""Spark helpers shared by the corpus operators: column expressions and materialization."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, xxhash64

from rewardlens.functions.text import column
from rewardlens.sources import folders
from rewardlens.sources.scratch import ScratchTable

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(folders.child(folder, f"{name}.parquet"))


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(col_name).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` column."""
    return docs.select(
        column(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )


def text_hash(text_col: str) -> Column:
    """Hash the text, to distinguish rows with duplicate or null ids."""
    return xxhash64(text_or_empty(text_col))


def materialize(df: DataFrame, **metrics: Column) -> ScratchTable:
    """Write an intermediate result to shared scratch storage and clean up its shuffle files."""
    with _override_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return ScratchTable(df, **metrics)


def with_package_shipped(df: DataFrame) -> DataFrame:
    """Make this package importable on the executors, and return ``df`` unchanged."""
    _ship_package(df.sparkSession.sparkContext)
    return df


@cache
def _ship_package(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    if (
        not package_dir.is_dir()
    ):  # Imported from an archive that spark-submit already distributed.
        return
    staging_dir = Path(SparkFiles.getRootDirectory()) / f"outbox-{uuid4().hex}"
    staging_dir.mkdir()
    archive_path = staging_dir / f"{package_dir.name}-{uuid4().hex}.zip"
    with ZipFile(archive_path, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    context.addPyFile(str(archive_path))


@contextmanager
def _override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
