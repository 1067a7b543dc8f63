"""Upsert batches into tables that hold the latest state of each referral and member.

The latest row is determined by its column values, never by arrival time. Batches may therefore
arrive out of order, be split arbitrarily and be replayed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, lit

from rewardlens.functions.logic import is_true
from rewardlens.operators.dedup import first_per_key
from rewardlens.plans.entities import (
    clean_member_log,
    latest_state_order,
    select_cleaned,
)
from rewardlens.sources.feed import get_well_formed_referrals
from rewardlens.sources.schemas import LOG_ID, MEMBERS, REFERRALS
from rewardlens.sources.scratch import ScratchTable
from rewardlens.sources.stored import KeyedTable


def upsert_latest(
    table: KeyedTable, df: DataFrame, newest_first: Sequence[Column]
) -> None:
    """Upsert the latest incoming row per key, unless the stored row is at least as recent."""
    incoming = first_per_key(df, table.keys, newest_first)
    if not table.commits():
        table.overwrite(incoming)
        return
    # Materialise the batch so the planner knows whether it is small enough to broadcast.
    with ScratchTable(incoming) as batch:
        table.write(filter_newer_than_stored(table, batch.rows, newest_first))


def filter_newer_than_stored(
    table: KeyedTable, incoming: DataFrame, newest_first: Sequence[Column]
) -> DataFrame:
    """Return the incoming rows, one per key, that have a new key or supersede the stored row."""
    stored = table.read_matching(incoming).withColumn("_incoming", lit(False))
    candidates = stored.unionByName(incoming.withColumn("_incoming", lit(True)))
    latest = first_per_key(candidates, table.keys, [*newest_first, "_incoming"])
    return latest.filter("_incoming").drop("_incoming")


def referral_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the stored referral table, which has one cleaned row per id."""
    return KeyedTable(
        spark, path, REFERRALS.columns, [REFERRALS.key], clustered_by=REFERRALS.key
    )


def merge_referrals(spark: SparkSession, path: str, raw: DataFrame) -> None:
    """Merge raw referral rows, such as the base export. Rows without an id are ignored."""
    states = select_cleaned(raw, REFERRALS).filter(isnotnull(REFERRALS.key))
    upsert_latest(
        referral_table(spark, path), states, latest_state_order(states.columns)
    )


def merge_feed(spark: SparkSession, path: str, lines: DataFrame) -> None:
    """Merge the well-formed feed lines into the referral table."""
    merge_referrals(spark, path, get_well_formed_referrals(lines))


def open_member_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the member table. Deletes are kept as tombstones so late rows cannot undo them."""
    return KeyedTable(
        spark, path, MEMBERS.columns, [MEMBERS.key], clustered_by=MEMBERS.key
    )


def merge_member_log(spark: SparkSession, path: str, raw: DataFrame) -> None:
    """Apply raw rows of the member log as inserts, updates and deletes."""
    upsert_latest(open_member_table(spark, path), clean_member_log(raw), [desc(LOG_ID)])


def live_members(spark: SparkSession, path: str) -> DataFrame:
    """Return the stored members whose latest row is not marked as deleted."""
    return (
        open_member_table(spark, path)
        .read()
        .filter(~is_true(col("is_deleted")))
        .select(
            "user_id",
            col(LOG_ID).alias("last_log_id"),
            "name",
            "phone_number",
            "homeclub",
            "membership_expired_date",
        )
    )
