"""Match payment claims to actual payments, regardless of arrival order.

Spark's stream-stream outer join requires a watermark, which would drop late rows, and it pairs
every claim for a payment ID with every payment row. This job persists both sides instead, and runs
an as-of join on the payment IDs present in each micro-batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from rewardlens.functions.clock import to_micros, micros_between
from rewardlens.functions.logic import is_true
from rewardlens.operators.stacking import union_by_name
from rewardlens.plans.entities import (
    get_payment_events,
    select_cleaned,
    with_next_payment,
)
from rewardlens.sources import folders
from rewardlens.sources.schemas import REFERRALS
from rewardlens.sources.stored import BatchTable, KeyedTable
from rewardlens.streaming.runner import with_materialized_batch, start

PAYMENT_WINDOW = timedelta(days=30)

_CLAIM_COLUMNS = {
    "referral_id": "string",
    "transaction_id": "string",
    "referral_at": "timestamp",
}
_PAYMENT_COLUMNS = {"transaction_id": "string", "paid_at": "timestamp"}


def match_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of claims, each with its first payment within the window, if any."""
    columns = _CLAIM_COLUMNS | {"paid_at": "timestamp", "matched": "boolean"}
    table_path = folders.child(path, "matches")
    keys = list(_CLAIM_COLUMNS)
    return KeyedTable(spark, table_path, columns, keys, clustered_by="transaction_id")


def match_payments(
    referrals: DataFrame,
    payments: DataFrame,
    path: str,
    window: timedelta = PAYMENT_WINDOW,
    every: str | None = None,
) -> StreamingQuery:
    """Match raw streams of referrals and payments.

    A payment matches if it is made strictly after the referral and within ``window`` of it.
    """
    spark = referrals.sparkSession
    matches_table = match_table(spark, path)
    payments_table = BatchTable(
        spark, folders.child(path, "payments"), _PAYMENT_COLUMNS, "transaction_id"
    )
    events_df = union_by_name(
        [
            select_cleaned(referrals, REFERRALS, *_CLAIM_COLUMNS).dropna(),
            get_payment_events(payments).dropna(),
        ]
    )

    def upsert_matches(batch_df: DataFrame, batch_id: int) -> None:
        payments_table.write(batch_df.filter(isnotnull("paid_at")), batch_id)
        claims_df = union_by_name(
            [
                matches_table.read_matching(batch_df, before=batch_id),
                batch_df.filter(isnull("paid_at")),
            ]
        )
        joined_df = with_next_payment(
            claims_df.select(*_CLAIM_COLUMNS).distinct(),
            payments_table.read_matching(batch_df),
            strictly=True,
        )
        is_within_window = is_true(
            micros_between("referral_at", "paid_at") <= to_micros(window)
        )
        match_columns = {
            "paid_at": when(is_within_window, col("paid_at")),
            "matched": is_within_window,
        }
        matches_table.write(joined_df.withColumns(match_columns), batch_id)

    return start(events_df, path, with_materialized_batch(spark, upsert_matches), every)
