"""Streaming views of the grant log: current grant state per referral, and overdue grant alerts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rewardlens.functions.clock import (
    MICROS_PER_DAY,
    to_micros,
    period_index,
    add_micros,
)
from rewardlens.functions.logic import is_true
from rewardlens.operators.stacking import union_by_name
from rewardlens.plans.entities import (
    STATUS_ID,
    get_grant_events,
    summarize_grants,
    get_status_ids,
    select_cleaned,
)
from rewardlens.programme import SUCCESSFUL
from rewardlens.sources import folders
from rewardlens.sources.schemas import REFERRALS
from rewardlens.sources.stored import BatchTable, KeyedTable
from rewardlens.streaming.runner import with_materialized_batch, start

GRANT_DEADLINE = timedelta(hours=72)

_STATE_COLUMNS = {
    "referral_id": "string",
    "last_logged_at": "timestamp",
    "any_granted": "boolean",
    "all_granted": "boolean",
    "first_granted_at": "timestamp",
}
_DEADLINE_COLUMNS = {
    "referral_id": "string",
    "due_at": "timestamp",
    "first_granted_at": "timestamp",
    "is_open": "boolean",
    "due_day": "bigint",
}


def grant_state_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that holds the current grant state of each referral."""
    return KeyedTable(
        spark, folders.child(path, "states"), _STATE_COLUMNS, ["referral_id"]
    )


def track_grant_states(
    logs: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each referral's grant state from a stream of raw log rows.

    The state consists of min/max aggregates, so late or duplicate rows cannot regress it.
    """
    states_df = summarize_grants(get_grant_events(logs))
    return start(
        states_df, path, grant_state_table(logs.sparkSession, path).write, every
    )


def _deadline_table(spark: SparkSession, path: str) -> KeyedTable:
    table_path = folders.child(path, "alerts")
    return KeyedTable(
        spark, table_path, _DEADLINE_COLUMNS, ["referral_id"], clustered_by="due_day"
    )


def _day_number(timestamp: Column | str) -> Column:
    return period_index(unix_micros(timestamp), MICROS_PER_DAY)


def open_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Return the successful referrals whose reward was not granted by its deadline."""
    return (
        _deadline_table(spark, path).read().filter("is_open").drop("is_open", "due_day")
    )


def watch_overdue_grants(
    referrals: DataFrame,
    logs: DataFrame,
    statuses: DataFrame,
    path: str,
    deadline: timedelta = GRANT_DEADLINE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain an alerts table from raw referral and log streams and a static status table.

    Deadlines use the log's event time: a deadline has passed once any log row has a later
    timestamp. An alert is closed if a grant that was made before the deadline arrives late.
    """
    spark = referrals.sparkSession
    alerts_table = _deadline_table(spark, path)
    clock_table = BatchTable(spark, folders.child(path, "clock"), {"now": "timestamp"})

    successful_df = (
        select_cleaned(
            referrals,
            REFERRALS,
            "referral_id",
            "updated_at",
            STATUS_ID,
            "referral_reward_id",
        )
        .dropna()
        .join(get_status_ids(statuses, SUCCESSFUL), STATUS_ID, "semi")
    )
    progress_df = (
        union_by_name([successful_df, get_grant_events(logs)])
        .groupBy("referral_id")
        .agg(
            add_micros(F.min("updated_at"), to_micros(deadline)).alias("due_at"),
            F.min(when(col("granted"), col("logged_at"))).alias("first_granted_at"),
            F.max("logged_at").alias("now"),
        )
    )

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        times_df = union_by_name(
            [
                clock_table.read(before=batch_id).selectExpr("now", "now AS before"),
                batch_df,
            ]
        )
        max_times = times_df.agg(
            *[unix_micros(F.max(name)) for name in ("before", "now")]
        ).first()
        previous, now = (
            timestamp_micros(lit(micros).cast("bigint")) for micros in max_times
        )
        clock_table.overwrite(
            spark.range(0, 1, numPartitions=1).select(now.alias("now")), batch_id
        )
        not_granted_in_time = ~is_true(col("first_granted_at") <= col("due_at"))
        is_overdue = not_granted_in_time & is_true(col("due_at") < now)
        # Referrals outside this batch can also become overdue as event time advances. Their
        # deadlines fall between the previous and current event time, so only those days are read.
        due_day = col("due_day")
        newly_overdue_df = (
            alerts_table.read(before=batch_id)
            .filter(
                (previous.isNull() | (due_day >= _day_number(previous)))
                & (due_day <= _day_number(now))
            )
            .filter(is_overdue & ~col("is_open"))
            .join(batch_df, "referral_id", "anti")
        )
        updates_df = union_by_name(
            [batch_df.filter(isnotnull("due_at")), newly_overdue_df]
        )
        alerts_table.write(
            updates_df.withColumns(
                {"is_open": is_overdue, "due_day": _day_number("due_at")}
            ),
            batch_id,
        )

    return start(
        progress_df, path, with_materialized_batch(spark, upsert_alerts), every
    )
