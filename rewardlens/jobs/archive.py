"""Archive old closed referrals so that routine audits scan less data.

A closed referral is archived together with its grant logs and payments. A payment that is also
referenced by an open referral is kept in both stores, so each store can be audited independently.
"""

from collections.abc import Mapping
from contextlib import ExitStack
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit

from rewardlens.functions.clock import timestamp_literal
from rewardlens.functions.logic import is_true
from rewardlens.functions.text import clean_text
from rewardlens.operators.joins import flag_matches, join_evenly, lookup
from rewardlens.operators.stacking import union_by_name
from rewardlens.plans.entities import (
    STATUS_ID,
    current_referrals,
    get_grant_events,
    get_status_ids,
    select_cleaned,
)
from rewardlens.programme import FAILED, SUCCESSFUL
from rewardlens.session import run_concurrently
from rewardlens.sources import folders
from rewardlens.sources.schemas import (
    GRANT_LOGS,
    PAYMENTS,
    REFERRALS,
    STATUSES,
    TableSpec,
)
from rewardlens.sources.scratch import CompressedTable, new_scratch_path
from rewardlens.sources.stored import BatchTable
from rewardlens.sources.tables import Source, Tables, open_tables

DEFAULT_ARCHIVE_CUTOFF = datetime(2024, 1, 1, tzinfo=timezone.utc)
ACTIVE, ARCHIVE = "active", "archive"
ARCHIVED_TABLES = (REFERRALS, GRANT_LOGS, PAYMENTS)


class ReferralStores:
    """Active and archive stores for the raw referrals, grant logs and payments.

    The other four tables are read from ``source``. An archive run writes all six stored tables
    under one batch id, which becomes visible only once it is committed to the ledger. Readers
    therefore never see an interrupted run, and the next run overwrites its batch.
    """

    def __init__(self, spark: SparkSession, source: Source, path: str):
        self.spark, self.path = spark, path
        self._source = open_tables(spark, source).open_all([*ARCHIVED_TABLES, STATUSES])
        self._ledger = BatchTable(
            spark, folders.child(path, "ledger"), {"id": "bigint"}
        )

    def tables(self, store: str) -> Tables:
        """Return a store's tables as a source for the audit or any report."""
        next_batch_id = self._next_batch()
        return self._source.replacing(
            {
                spec.name: self._table(store, spec).read(next_batch_id)
                for spec in ARCHIVED_TABLES
            }
        )

    def load(self) -> None:
        """Initialize the active store from the source. Does nothing if already initialized."""
        if not self._next_batch():
            self._commit(
                {spec.name: self._source[spec] for spec in ARCHIVED_TABLES}, {}
            )

    def archive(self, cutoff: datetime = DEFAULT_ARCHIVE_CUTOFF) -> None:
        """Archive closed referrals whose last update, grant log and payment all precede the cutoff."""
        active_tables = self.tables(ACTIVE)
        with ExitStack() as stack:
            # Both stores are written from the flagged rows, so materialize to avoid recomputation.
            def materialize(df: DataFrame) -> DataFrame:
                return stack.enter_context(CompressedTable(df)).rows

            closed_ids_df = materialize(
                _find_closed_referrals(active_tables, timestamp_literal(cutoff))
            )
            referrals_df = materialize(
                _flag_rows_by_key(
                    active_tables[REFERRALS], REFERRALS, closed_ids_df, "_closed"
                )
            )
            logs_df = materialize(
                _flag_rows_by_key(
                    active_tables[GRANT_LOGS], GRANT_LOGS, closed_ids_df, "_closed"
                )
            )
            archived_payments_df = self.tables(ARCHIVE)[PAYMENTS]
            payments_df = materialize(
                _flag_payments(
                    active_tables[PAYMENTS], referrals_df, archived_payments_df
                )
            )
            active_dfs = {
                REFERRALS.name: referrals_df.filter("NOT _closed"),
                GRANT_LOGS.name: logs_df.filter("NOT _closed"),
                PAYMENTS.name: payments_df.filter("_open OR NOT _closed"),
            }
            archive_dfs = {
                REFERRALS.name: referrals_df.filter("_closed"),
                GRANT_LOGS.name: logs_df.filter("_closed"),
                PAYMENTS.name: payments_df.filter("_closed AND NOT _archived"),
            }
            self._commit(active_dfs, archive_dfs)

    def contents(self) -> DataFrame:
        """Return row counts by store, table and cleaned key."""
        return union_by_name(
            self.tables(store)[spec]
            .groupBy(
                lit(store).alias("store"),
                lit(spec.name).alias("table_name"),
                clean_text(col(spec.key)).alias("key_value"),
            )
            .agg(count("*").alias("stored_rows"))
            for store in (ACTIVE, ARCHIVE)
            for spec in ARCHIVED_TABLES
        )

    def _table(self, store: str, spec: TableSpec) -> BatchTable:
        table_path = folders.child(self.path, store, spec.name)
        return BatchTable(self.spark, table_path, dict(self._source[spec].dtypes))

    def _next_batch(self) -> int:
        return max((commit.batch + 1 for commit in self._ledger.commits()), default=0)

    def _commit(
        self, active_dfs: Mapping[str, DataFrame], archive_dfs: Mapping[str, DataFrame]
    ) -> None:
        # A batch that was never committed to the ledger is overwritten by reusing its id.
        batch_id, write_tasks = self._next_batch(), []
        for spec in ARCHIVED_TABLES:
            write_tasks.append(
                partial(
                    self._table(ACTIVE, spec).overwrite, active_dfs[spec.name], batch_id
                )
            )
            if archive_dfs:
                write_tasks.append(
                    partial(
                        self._table(ARCHIVE, spec).write,
                        archive_dfs[spec.name],
                        batch_id,
                    )
                )
        run_concurrently(self.spark, write_tasks)
        self._ledger.overwrite(self.spark.range(0, 1, numPartitions=1), batch_id)


def closed_referral_archive(
    spark: SparkSession,
    source: Source,
    cutoff: datetime = DEFAULT_ARCHIVE_CUTOFF,
    path: str | None = None,
) -> DataFrame:
    """Archive referrals closed before the cutoff and return row counts by store, table and key."""
    stores = ReferralStores(spark, source, path or new_scratch_path(spark, "stores"))
    stores.load()
    stores.archive(cutoff)
    return stores.contents()


def _find_closed_referrals(tables: Tables, cutoff: Column) -> DataFrame:
    final_statuses_df = union_by_name(
        get_status_ids(tables[STATUSES], status) for status in (SUCCESSFUL, FAILED)
    )
    inactive_df = current_referrals(tables, "updated_at", STATUS_ID).filter(
        col("updated_at") < cutoff
    )
    payments_df = select_cleaned(
        tables[PAYMENTS], PAYMENTS, "transaction_id", "transaction_at"
    )
    recent_payments_df = payments_df.filter(col("transaction_at") >= cutoff).select(
        "transaction_id"
    )
    referral_txns_df = select_cleaned(
        tables[REFERRALS], REFERRALS, "referral_id", "transaction_id"
    ).dropna()
    recent_activity_df = union_by_name(
        [
            get_grant_events(tables[GRANT_LOGS]).filter(col("logged_at") >= cutoff),
            join_evenly(
                referral_txns_df,
                recent_payments_df.distinct(),
                ["transaction_id"],
                "semi",
            ),
        ]
    )
    candidates_df = join_evenly(
        inactive_df, final_statuses_df, [STATUS_ID], "semi"
    ).select("referral_id")
    return join_evenly(
        candidates_df,
        recent_activity_df.select("referral_id").distinct(),
        ["referral_id"],
        "anti",
    )


def _flag_payments(
    raw_df: DataFrame, referrals: DataFrame, archived_df: DataFrame
) -> DataFrame:
    """Flag each payment as referenced by a closed referral, by an open one, or already archived."""
    join_key = clean_text(col(PAYMENTS.key)).alias("_key")
    flags = ("_closed", "_open", "_archived")
    references_df = union_by_name(
        [
            referrals.select(join_key, "_closed", (~col("_closed")).alias("_open")),
            archived_df.select(join_key, lit(True).alias("_archived")),
        ]
    )
    flags_df = references_df.groupBy("_key").agg(
        *[bool_or(flag).alias(flag) for flag in flags]
    )
    joined_df = lookup(
        raw_df.select("*", join_key),
        flags_df,
        ["_key"],
        spread_by=list(PAYMENTS.columns),
    )
    return joined_df.withColumns({flag: is_true(col(flag)) for flag in flags}).drop(
        "_key"
    )


def _flag_rows_by_key(
    raw_df: DataFrame, spec: TableSpec, keys: DataFrame, flag: str
) -> DataFrame:
    """Flag the raw rows whose cleaned key is in the first column of ``keys``."""
    keyed_df = raw_df.withColumn("_key", clean_text(col(spec.key)))
    lookup_df = keys.toDF("_key", *keys.columns[1:])
    return flag_matches(
        keyed_df, lookup_df, ["_key"], flag, spread_by=list(spec.columns)
    ).drop("_key")
