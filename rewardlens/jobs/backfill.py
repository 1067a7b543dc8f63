"""Resumable backfill of the audit report into a table partitioned by month."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
)

from rewardlens.functions.clock import format_month
from rewardlens.functions.rules import verdict_counts
from rewardlens.plans.audit import with_row_ids
from rewardlens.sources import folders
from rewardlens.sources.schemas import (
    REPORT_COLUMNS,
    REPORT_ID,
    VERDICT,
    to_ddl,
    empty_dataframe,
)
from rewardlens.sources.scratch import COMPRESSION_OPTIONS, CompressedTable
from rewardlens.sources.stored import BatchTable

MONTH_COLUMN = "referral_month"
UNKNOWN_MONTH = "unknown"

log = logging.getLogger(__name__)


class RowCountError(RuntimeError):
    """Raised when a written month partition does not have the expected row count or maximum id."""


class MonthlyReport:
    """Audit report stored as a Parquet table partitioned by month.

    The data is in ``path/rows``, and ``path/ledger`` tracks the committed months. A month is
    removed from the ledger before it is written and committed only after its row count has been
    verified, so partitions left incomplete by an interrupted run are rewritten on the next one.
    The write methods take audited rows without ids, as returned by ``plans.audit.audited_rows``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.rows_path = folders.child(path, "rows")
        self._ledger = BatchTable(
            spark,
            folders.child(path, "ledger"),
            {MONTH_COLUMN: "string", "last_id": "bigint"},
        )

    def finished_months(self) -> dict[str, int]:
        """Return the maximum row id of each committed month."""
        return dict(self._ledger.read().collect())

    def backfill(
        self, audited_df: DataFrame, most_months: int | None = None
    ) -> list[str]:
        """Publish the months that are not yet committed, oldest first, and return them."""
        committed_months = self.finished_months()
        pending_df = _with_month_column(audited_df).filter(
            ~col(MONTH_COLUMN).isin(list(committed_months))
        )
        return self._publish(pending_df, committed_months, most_months)

    def republish(self, audited_df: DataFrame, months: Collection[str]) -> list[str]:
        """Overwrite the given months, leaving all other partitions unchanged."""
        retained_months = {
            month: last_id
            for month, last_id in self.finished_months().items()
            if month not in months
        }
        return self._publish(
            _with_month_column(audited_df).filter(col(MONTH_COLUMN).isin(list(months))),
            retained_months,
        )

    def read(self) -> DataFrame:
        """Read the rows of all committed months."""
        return self._stored(self.finished_months())

    def summary(self) -> DataFrame:
        """Return row, referral and verdict counts for each committed month."""
        return (
            self.read()
            .groupBy(MONTH_COLUMN)
            .agg(
                count("*").alias("report_rows"),
                count_distinct("referral_id").alias("referrals"),
                *verdict_counts(col(VERDICT)),
            )
        )

    def _publish(
        self,
        df: DataFrame,
        retained_months: dict[str, int],
        most_months: int | None = None,
    ) -> list[str]:
        with CompressedTable(
            with_row_ids(df, above=max(retained_months.values(), default=0))
        ) as report:
            expected_stats = dict(
                sorted(_collect_month_stats(report.rows).items())[:most_months]
            )
            self._record(retained_months)
            # Rebalance for evenly sized output files; a skewed month is split across tasks.
            output_df = report.rows.filter(
                col(MONTH_COLUMN).isin(list(expected_stats))
            ).hint("rebalance", MONTH_COLUMN)
            writer = output_df.write.option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy(MONTH_COLUMN)
            writer.options(**COMPRESSION_OPTIONS).parquet(
                self.rows_path, mode="overwrite"
            )

        actual_stats = _collect_month_stats(self._stored(expected_stats))
        if actual_stats != expected_stats:
            raise RowCountError(
                f"expected {expected_stats} but found {actual_stats} under {self.rows_path}"
            )
        self._record(
            retained_months
            | {month: last_id for month, (_, last_id) in actual_stats.items()}
        )
        log.info("Published %d months to %s", len(actual_stats), self.rows_path)
        return list(expected_stats)

    def _stored(self, months: Collection[str]) -> DataFrame:
        schema = REPORT_COLUMNS | {MONTH_COLUMN: "string"}
        if not months:
            return empty_dataframe(self.spark, schema)
        df = self.spark.read.schema(to_ddl(schema)).parquet(self.rows_path)
        return df.filter(col(MONTH_COLUMN).isin(list(months)))

    def _record(self, last_id_by_month: dict[str, int]) -> None:
        entries = arrays_zip(
            lit(list(last_id_by_month)).cast("array<string>").alias(MONTH_COLUMN),
            lit(list(last_id_by_month.values())).cast("array<bigint>").alias("last_id"),
        )
        self._ledger.overwrite(
            self.spark.range(0, 1, numPartitions=1).select(inline(entries))
        )


def _with_month_column(audited_df: DataFrame) -> DataFrame:
    return audited_df.withColumn(
        MONTH_COLUMN, coalesce(format_month(col("referral_at")), lit(UNKNOWN_MONTH))
    )


def _collect_month_stats(report_df: DataFrame) -> dict[str, tuple[int, int]]:
    """Collect each month's row count and maximum id. Only one row per month reaches the driver."""
    stats_df = report_df.groupBy(MONTH_COLUMN).agg(count("*"), F.max(REPORT_ID))
    return {
        month: (row_count, last_id) for month, row_count, last_id in stats_df.collect()
    }
