"""Streaming reward audit for incoming referrals."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rewardlens.functions.text import clean_text
from rewardlens.plans.audit import (
    GROWING_TABLE_JOINS,
    audited_rows,
    restrict_to_referrals,
)
from rewardlens.session import run_concurrently
from rewardlens.sources import folders
from rewardlens.sources.clustered import CLUSTER_KEY, ClusteredCopy
from rewardlens.sources.schemas import AUDITED_COLUMNS, REFERRALS, TableSpec
from rewardlens.sources.stored import BatchTable
from rewardlens.sources.tables import Source, Tables, open_tables
from rewardlens.streaming.runner import start_deduplicated


def audited_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of report rows for all referrals audited so far, without row ids."""
    return BatchTable(spark, folders.child(path, "report"), AUDITED_COLUMNS)


def audit_arrivals(
    referrals: DataFrame,
    standing: Source,
    path: str,
    as_of: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Audit a stream of raw referral rows against the six reference tables in ``standing``.

    Runs the batch audit on each micro-batch, using only the reference rows it can join to. Each
    batch sees the current contents of a reference directory; earlier batches are not re-audited.
    Exact duplicates of earlier raw rows are dropped.

    New files in growing tables are copied incrementally and clustered by the cleaned join key, so
    a small batch reads only a few Parquet pages. Likewise, while the stream runs, a CSV file is
    checked for malformed lines only when it is new or has changed.
    """
    spark = referrals.sparkSession
    tables = open_tables(spark, standing)

    def audit_batch(batch_df: DataFrame, batch_id: int) -> None:
        audited_df = audited_rows(
            spark, _load_affected_tables(tables.reopened(), batch_df, path), as_of
        )
        audited_table(spark, path).write(audited_df, batch_id)

    return start_deduplicated(referrals, path, audit_batch, every)


def _load_affected_tables(tables: Tables, batch_df: DataFrame, path: str) -> Tables:
    """Prune the tables to this batch's referrals and a small superset of the rows they join to."""
    if not tables.are_files:
        return restrict_to_referrals(tables, batch_df)

    def load_matching_rows(spec: TableSpec, join_key: str) -> tuple[str, DataFrame]:
        folder = folders.child(path, "standing", spec.name)
        clustered_copy = ClusteredCopy(
            tables[spec], clean_text(col(spec.key)), folder
        ).catch_up()
        keys_df = batch_df.select(clean_text(col(join_key)).alias(CLUSTER_KEY))
        return spec.name, clustered_copy.read_matching(keys_df, exact=False).drop(
            CLUSTER_KEY
        )

    pruned_tables = run_concurrently(
        tables.spark,
        [partial(load_matching_rows, *join) for join in GROWING_TABLE_JOINS],
    )
    return tables.replacing(dict(pruned_tables) | {REFERRALS.name: batch_df})
