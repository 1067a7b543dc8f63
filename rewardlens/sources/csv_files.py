"""Read and write CSV files in the export dialect: header, commas, double quotes, backslash escapes."""

import gzip
import os
import shutil
from itertools import accumulate
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trim, unix_millis

from rewardlens.functions.csv_lines import is_complete_record
from rewardlens.sources import folders
from rewardlens.sources.scratch import Workspace, new_scratch_path, get_shared_folder

# Spark's defaults would truncate timestamps to milliseconds and trim whitespace around values.
_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Prevents Spark from writing the _SUCCESS marker.
_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


class MalformedCsvError(ValueError):
    """Raised when a CSV line is not a complete record and would be parsed incorrectly."""


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    infer_types: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file with a header, or a directory of such files. Empty fields become null.

    Without a schema, column names come from the header and all columns are strings. This preserves
    leading zeros in phone numbers and avoids the extra pass that ``infer_types`` needs. A header
    mismatch raises an error instead of misaligning columns. ``multiline`` allows line breaks in
    quoted values, but makes files unsplittable, so each is read by a single task.
    """
    reader = spark.read.options(
        header=True,
        enforceSchema=False,
        inferSchema=infer_types,
        multiLine=multiline,
        timeZone="UTC",
    )
    return reader.csv(str(path), schema=schema)


def require_whole_records(
    table: DataFrame, path: str, only_files: Column | None = None
) -> None:
    """Raise ``MalformedCsvError`` unless every non-blank line is a complete record of the table.

    ``only_files`` is a predicate on ``_metadata``; files that do not match are not opened.
    """
    line = col("value")
    field_count = len(table.columns)
    lines_df = table.sparkSession.read.text(str(path))
    lines_df = lines_df if only_files is None else lines_df.filter(only_files)
    malformed_df = lines_df.filter(
        (trim(line) != "") & ~is_complete_record(line, field_count)
    )
    example_file, malformed_count = malformed_df.agg(
        F.min("_metadata.file_path"), count("*")
    ).first()
    if malformed_count:
        raise MalformedCsvError(
            f"{malformed_count} lines have an open quote or not {field_count} fields, some of them in {example_file}; "
            "if quoted values hold line breaks, use --multiline"
        )


class CsvValidationCache:
    """Tracks which files passed validation, for tables that are opened repeatedly."""

    def __init__(self):
        self._passed: dict[tuple[str, int], dict[str, tuple[int, int]]] = {}

    def require_whole_records(self, table: DataFrame, path: str) -> None:
        """Validate files that are new or whose size or modification time has changed.

        Other files with the same modification time are revalidated too. Failures are not cached,
        so an invalid file keeps failing until it is fixed.
        """
        cache_key = str(path), len(table.columns)
        versions = folders.get_file_versions(table.sparkSession, table.inputFiles())
        unvalidated = versions.items() - self._passed.get(cache_key, {}).items()
        if mtimes := {mtime for _, (_, mtime) in unvalidated}:
            file_mtime = unix_millis("_metadata.file_modification_time")
            require_whole_records(table, path, file_mtime.isin(*mtimes))
        self._passed[cache_key] = versions


def write_csv(
    rows: DataFrame, path: str, *, files: int | None = None, replace: bool = False
) -> None:
    """Write CSV files with headers to a new directory, or overwrite one if ``replace`` is set.

    Nulls are written as empty fields. By default each task writes its own file. Setting ``files``
    repartitions the data, which adds a shuffle but preserves upstream parallelism.
    """
    writer = _csv_writer(rows.repartition(files) if files else rows)
    writer.csv(str(path), mode="overwrite" if replace else "errorifexists")


def write_single_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a directory with a single CSV file with a header, writing byte ranges in parallel.

    Parallel writes require both the output and shared directories to be on a mounted file system
    (``file:``). Elsewhere Hadoop allows only one writer per file, so one task computes all rows.
    """
    spark = rows.sparkSession
    output_dir = folders.mounted_path(spark, path)
    if not (output_dir and folders.mounted_path(spark, get_shared_folder(spark))):
        write_csv(rows.coalesce(1), path, replace=True)
        return

    with Workspace(spark):
        scratch_path = new_scratch_path(spark, "scratch")
        _csv_writer(rows).csv(scratch_path, header=False, compression="gzip")
        parts = sorted(folders.mounted_path(spark, scratch_path).glob("part-*"))

        # Spark clears the directory and writes the header. The file stays hidden until complete.
        _csv_writer(rows.limit(0)).options(**_NO_SUCCESS_MARKER_OPTIONS).csv(
            str(path), mode="overwrite"
        )
        [output_file] = output_dir.glob("part-*.csv")
        staging_file = output_file.rename(output_dir / f".spark-staging-{uuid4().hex}")
        # Remove Hadoop's checksum, which covers only the header.
        (output_dir / f".{output_file.name}.crc").unlink(missing_ok=True)
        _append_parts(spark, parts, staging_file)
        staging_file.rename(output_file)
        (output_dir / "_SUCCESS").touch()


def _csv_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.options(
        header=True, timeZone="UTC", **_TIME_FORMATS, **_KEEP_WHITESPACE_OPTIONS
    )


def _append_parts(spark: SparkSession, parts: list[Path], file: Path) -> None:
    """Decompress each part to its offset in the file, using one idempotent task per part."""

    def get_uncompressed_size(part: Path) -> int:
        with gzip.open(part) as src:
            return src.seek(0, os.SEEK_END)

    def copy_part(part_and_offset: tuple[Path, int]) -> None:
        part, offset = part_and_offset
        with gzip.open(part) as src, open(file, "r+b") as dst:
            dst.seek(offset)
            shutil.copyfileobj(src, dst)

    sc = spark.sparkContext
    num_tasks = max(len(parts), 1)
    part_sizes = sc.parallelize(parts, num_tasks).map(get_uncompressed_size).collect()
    *offsets, total_size = accumulate(part_sizes, initial=file.stat().st_size)
    os.truncate(file, total_size)
    sc.parallelize(list(zip(parts, offsets)), num_tasks).foreach(copy_part)
