"""Streaming file sources with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    split,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from rewardlens.sources.schemas import TableSpec

# By default, Spark ignores files more than a week older than the newest one.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


def read_table_stream(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    file_format: str = "csv",
    files_per_batch: int | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Stream a source table's raw rows from Parquet files or CSV files with headers."""
    reader = (
        _stream_reader(spark, files_per_batch)
        .schema(spec.raw_schema)
        .format(file_format)
    )
    if file_format == "csv":
        reader = reader.options(header=True, enforceSchema=False, multiLine=multiline)
    return reader.load(str(folder))


def read_feed_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed files as numbered lines, each with a ``file_digest`` hash of its file's lines.

    Line numbering requires reading each file whole. That suits the feed, which grows in file count
    rather than file size. For bulk exports, use ``read_table_stream``, which can split files.
    """
    files_df = (
        _stream_reader(spark, files_per_batch)
        .schema("value string")
        .text(str(folder), wholetext=True)
    )
    lines = split(regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    # The file name is URI-encoded. Escape plus signs so that they are not decoded as spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    hashed_df = files_df.select(
        file_name.alias("file_name"), lines.alias("lines")
    ).withColumn("file_digest", sha2(array_join("lines", "\n"), 256))
    exploded_df = hashed_df.select("*", posexplode("lines").alias("place", "line_text"))
    line_no = (col("place") + 1).cast("bigint")
    return exploded_df.select(
        "file_name", "file_digest", line_no.alias("line_no"), "line_text"
    )


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(recursiveFileLookup=True, **NO_FILE_AGE_LIMIT)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
