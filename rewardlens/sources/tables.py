"""Load raw source tables from a directory or from caller-supplied DataFrames."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from rewardlens.session import run_concurrently
from rewardlens.sources import folders
from rewardlens.sources.csv_files import (
    CsvValidationCache,
    read_csv,
    require_whole_records,
)
from rewardlens.sources.schemas import SOURCE_TABLES, MissingInputError, TableSpec


class Tables:
    """Raw tables indexed by spec. Each is loaded and validated lazily, on first access.

    ``are_files`` indicates that every table is an untransformed file scan. ``open_again`` replaces
    ``open_table`` after ``reopened`` and may cache validation results. ``newest_states`` holds the
    latest cleaned state of each referral, if it has been materialized for reuse.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[TableSpec], DataFrame],
        are_files: bool = False,
        open_again: Callable[[TableSpec], DataFrame] | None = None,
    ):
        self.spark, self.are_files = spark, are_files
        self._open_table = open_table
        self._open_again = open_again or open_table
        self._opened: dict[str, DataFrame] = {}
        self.newest_states: DataFrame | None = None

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        if spec.name not in self._opened:
            self._opened[spec.name] = spec.check(self._open_table(spec))
        return self._opened[spec.name]

    def open_all(self, specs: Sequence[TableSpec] = SOURCE_TABLES) -> "Tables":
        """Open tables concurrently, since each blocks on a file listing and a header read."""
        run_concurrently(
            self.spark, [partial(self.__getitem__, spec) for spec in specs]
        )
        return self

    def reopened(self) -> "Tables":
        """Return a copy that refreshes each table's file listing on next access."""
        return Tables(self.spark, self._open_again, self.are_files)

    def replacing(self, replacements: Mapping[str, DataFrame]) -> "Tables":
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(
            self.spark,
            lambda spec: (
                replacements[spec.name] if spec.name in replacements else self[spec]
            ),
        )


Source = str | PathLike | Mapping[str, DataFrame] | Tables
# Which CSV tables may have line breaks in quoted values: all, none, or those named.
Multiline = bool | Collection[str]
_RecordCheck = Callable[[DataFrame, str], None]


def open_tables(
    spark: SparkSession, source: Source, *, multiline: Multiline = False
) -> Tables:
    """Open tables from a directory or from a mapping of names to raw DataFrames.

    In a directory, each table is read from ``NAME.parquet``, falling back to ``NAME.csv``. CSV
    files with line breaks in quoted values are rejected unless ``multiline`` allows them.
    """
    if isinstance(source, Tables):
        return source

    def load_from_mapping(spec: TableSpec) -> DataFrame:
        if spec.name not in source:
            raise MissingInputError(f"there is no table {spec.name}")
        return source[spec.name]

    def load_from_folder(
        spec: TableSpec, check: _RecordCheck = require_whole_records
    ) -> DataFrame:
        path = folders.child(source, f"{spec.name}.parquet")
        if folders.exists(spark, path):
            return spark.read.parquet(path)
        return _read_export(spark, source, spec, multiline, check)

    if isinstance(source, Mapping):
        return Tables(spark, load_from_mapping)
    reload_table = partial(
        load_from_folder, check=CsvValidationCache().require_whole_records
    )
    return Tables(spark, load_from_folder, are_files=True, open_again=reload_table)


def load_csv_tables(
    spark: SparkSession, prefix: str, *, multiline: Multiline = False
) -> Tables:
    """Open the seven ``PREFIX/NAME.csv`` exports as strings; raise on a missing file or column."""
    read_table = partial(_read_export, spark, prefix, multiline=multiline)
    return Tables(spark, read_table, are_files=True).open_all()


def _read_export(
    spark: SparkSession,
    prefix: str,
    spec: TableSpec,
    multiline: Multiline,
    check: _RecordCheck = require_whole_records,
) -> DataFrame:
    path = folders.child(prefix, f"{spec.name}.csv")
    if not folders.exists(spark, path):
        raise MissingInputError(f"there is no table {spec.name} under {prefix}")
    if multiline if isinstance(multiline, bool) else spec.name in multiline:
        return read_csv(spark, path, multiline=True)
    df = spec.check(read_csv(spark, path))
    check(df, path)
    return df
