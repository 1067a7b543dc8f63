"""Streaming referral activity metrics: hourly counts and per-member sessions.

Both jobs merge each micro-batch's new events into the table as it was *before* that batch. This
makes them idempotent: replaying a batch after a restart gives the same rows, with no double counts.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from rewardlens.functions.clock import (
    truncate_to_hour,
    to_micros,
    micros_between,
    period_index,
    add_micros,
)
from rewardlens.functions.logic import is_true
from rewardlens.operators.joins import join_evenly
from rewardlens.plans.entities import select_cleaned
from rewardlens.sources import folders
from rewardlens.sources.schemas import REFERRALS
from rewardlens.sources.stored import KeyedTable
from rewardlens.streaming.runner import (
    deduplicate_stream,
    with_materialized_batch,
    start,
)

SESSION_GAP = timedelta(minutes=30)

_HOURLY_COLUMNS = {
    "hour_start": "timestamp",
    "referral_source": "string",
    "referrals": "bigint",
}
_SESSION_COLUMNS = {
    "referrer_id": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "referrals": "bigint",
}


def hourly_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of distinct referral counts by hour and source."""
    keys = ["hour_start", "referral_source"]
    return KeyedTable(spark, folders.child(path, "hours"), _HOURLY_COLUMNS, keys)


def count_hourly_referrals(
    referrals: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Count streaming referrals by hour and source, ignoring duplicates and status updates."""
    table = hourly_table(referrals.sparkSession, path)
    events_df = (
        select_cleaned(
            referrals, REFERRALS, "referral_id", "referral_at", "referral_source"
        )
        .select(
            "referral_id",
            truncate_to_hour("referral_at").alias("hour_start"),
            "referral_source",
        )
        .dropna(subset=["referral_id", "hour_start"])
    )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        # The stored table grows with the time range covered, not with the number of referrals.
        stored_df = table.read(before=batch_id).withColumn("is_new", lit(False))
        increments_df = batch_df.select(
            *table.keys, lit(1).alias("referrals"), lit(True).alias("is_new")
        )
        totals_df = (
            increments_df.unionByName(stored_df)
            .groupBy(*table.keys)
            .agg(
                F.sum("referrals").alias("referrals"),
                bool_or("is_new").alias("changed"),
            )
        )
        table.write(totals_df.filter("changed"), batch_id)

    return start(deduplicate_stream(events_df), path, upsert_counts, every)


class _SessionTable(KeyedTable):
    """Filters out tombstones: zero-referral rows that mark sessions merged into an earlier one."""

    def read(self, before: int | None = None) -> DataFrame:
        return super().read(before).filter("referrals > 0")


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of per-member sessions, including open and single-referral sessions."""
    folder = folders.child(path, "sessions")
    keys = ["referrer_id", "started_at"]
    return _SessionTable(
        spark, folder, _SESSION_COLUMNS, keys, clustered_by="referrer_id"
    )


def track_sessions(
    referrals: DataFrame,
    path: str,
    gap: timedelta = SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize a stream of raw referral rows, ending a session after inactivity exceeds ``gap``.

    A late referral can bridge two stored sessions, which are then merged. Each batch rewrites only
    the sessions within ``gap`` of its time range for each referrer.
    """
    spark = referrals.sparkSession
    table = session_table(spark, path)
    events_df = select_cleaned(
        referrals, REFERRALS, "referrer_id", "referral_id", "referral_at"
    ).dropna()

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        bounds_df = batch_df.groupBy("referrer_id").agg(
            add_micros(F.min("referral_at"), -to_micros(gap)).alias("earliest"),
            add_micros(F.max("referral_at"), to_micros(gap)).alias("latest"),
        )
        affected_df = (
            join_evenly(
                table.read_matching(batch_df, before=batch_id),
                bounds_df,
                ["referrer_id"],
            )
            .filter("ended_at >= earliest AND started_at <= latest")
            .select(*_SESSION_COLUMNS)
        )
        merged_df = merge_spans(
            event_spans(batch_df, gap).unionByName(affected_df), gap
        )
        changes_df = merged_df.unionByName(affected_df.withColumn("referrals", lit(0)))
        max_aggs = [F.max(name).alias(name) for name in ("ended_at", "referrals")]
        table.write(changes_df.groupBy(*table.keys).agg(*max_aggs), batch_id)

    return start(
        deduplicate_stream(events_df),
        path,
        with_materialized_batch(spark, upsert_sessions),
        every,
    )


def event_spans(events_df: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate events into one span per referrer and time bucket of length ``gap``.

    Events in the same bucket always belong to the same session. This limits skew: the number of
    spans one task must sort is bounded by the time range, however many referrals a member has.
    """
    time_bucket = period_index(unix_micros("referral_at"), to_micros(gap))
    spans_df = events_df.groupBy("referrer_id", time_bucket).agg(
        F.min("referral_at").alias("started_at"),
        F.max("referral_at").alias("ended_at"),
        count("*").alias("referrals"),
    )
    return spans_df.select(*_SESSION_COLUMNS)


def merge_spans(spans_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each referrer's spans that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy("referrer_id").orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_id = count_if("opens").over(window)
    return (
        spans_df.withColumn(
            "opens",
            ~is_true(micros_between(prev_max_end, "started_at") <= to_micros(gap)),
        )
        .withColumn("sitting", session_id)
        .groupBy("referrer_id", "sitting")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("referrals").alias("referrals"),
        )
        .drop("sitting")
    )
