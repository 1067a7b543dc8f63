"""Incrementally update the published audit as new referral files arrive."""

import math
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, isnull, lit, pmod, when, zeroifnull

from rewardlens.jobs.audit_date import StoredAuditDate
from rewardlens.jobs.merges import filter_newer_than_stored
from rewardlens.operators.dedup import first_per_key
from rewardlens.operators.joins import lookup
from rewardlens.plans.audit import audited_rows, restrict_to_referrals, with_row_ids
from rewardlens.plans.entities import current_referrals, latest_state_order
from rewardlens.plans.verdicts import get_referral_outcomes
from rewardlens.programme import PERIOD_CLOSE
from rewardlens.session import run_concurrently
from rewardlens.sources import folders
from rewardlens.sources.feed import REJECTED_COLUMNS, validate_lines
from rewardlens.sources.schemas import FEED, REFERRALS, REPORT_COLUMNS, REPORT_ID
from rewardlens.sources.scratch import CompressedTable, Workspace, new_scratch_path
from rewardlens.sources.stored import BatchTable, KeyedTable
from rewardlens.sources.tables import Source, Tables, open_tables

# The source file and line of a stored referral; null for rows from the base export.
_LINEAGE_COLUMNS = {"file_name": "string", "line_no": "bigint"}
_MAX_COMMITS = 32


class IncrementalAuditStore:
    """Stores the referrals, audit report and quarantine tables under one path.

    Each batch writes all three with the same batch number and commits the referrals last. The other
    two are read only up to the referrals' latest batch, so all three stay consistent if a run fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        def open_table(
            name: str, columns: dict[str, str], *keys: str, **options: str
        ) -> KeyedTable:
            return KeyedTable(
                spark, folders.child(path, name), columns, keys, math.inf, **options
            )

        key = REFERRALS.key
        outcome_columns = {REFERRALS.key: "string", "outcome_before": "string"}
        self._spark = spark
        self._date = StoredAuditDate(spark, path)
        self._referrals = open_table(
            "referrals", REFERRALS.columns | _LINEAGE_COLUMNS, key, clustered_by=key
        )
        self._report = open_table("report", REPORT_COLUMNS, key)
        self._quarantine = open_table("quarantine", REJECTED_COLUMNS, *REJECTED_COLUMNS)
        self._first_outcomes = BatchTable(
            spark, folders.child(path, "first_outcomes"), outcome_columns
        )

    def take_in(
        self, source: Source, lines: DataFrame, as_of: date | None = None
    ) -> None:
        """Validate a batch of feed lines, upsert the valid ones and audit the changed referrals.

        The first call also loads and audits the source's current referrals as a baseline, and pins
        the audit date. Files may arrive in any order or batching, and may be replayed.
        """
        tables = open_tables(self._spark, source).open_all()
        as_of = self._date.settle(as_of)
        with Workspace(self._spark):
            if not self._next_batch():
                self._store_base(tables, as_of)
            self._store_batch(tables, validate_lines(lines, require_times=True), as_of)
        if len(self._referrals.commits()) > _MAX_COMMITS:
            for table in (self._quarantine, self._report, self._referrals):
                table.compact()

    def referrals(self) -> DataFrame:
        """Return each referral's latest state with its source ``file_name`` and ``line_no``."""
        return self._referrals.read()

    def report(self) -> DataFrame:
        """Return the audit report for the stored referrals."""
        return self._report.read(before=self._next_batch())

    def quarantine(self) -> DataFrame:
        """Return the distinct rejected lines with their rejection reasons."""
        return self._quarantine.read(before=self._next_batch())

    def changes(self) -> DataFrame:
        """Return each referral's change type, source line, and baseline and current outcomes."""
        df = self.referrals().select(REFERRALS.key, *_LINEAGE_COLUMNS)
        for outcomes in (
            self._first_outcomes.read(),
            get_referral_outcomes(outcome_after=self.report()),
        ):
            df = lookup(df, outcomes, [REFERRALS.key])
        change_type = (
            when(isnull("outcome_before"), "new")
            .when(isnull("line_no"), "unchanged")
            .otherwise("updated")
        )
        return df.select(REFERRALS.key, change_type.alias("change"), *df.columns[1:])

    def _next_batch(self) -> int:
        return max(
            (commit.batch + 1 for commit in self._referrals.commits()), default=0
        )

    def _store_base(self, tables: Tables, as_of: date) -> None:
        base = CompressedTable(
            current_referrals(tables, *list(REFERRALS.columns)[1:])
        ).rows
        audited = audited_rows(
            self._spark, tables.replacing({REFERRALS.name: base}), as_of
        )
        self._report.overwrite(with_row_ids(audited), 0)
        self._first_outcomes.overwrite(
            get_referral_outcomes(outcome_before=self._report.read()), 0
        )
        null_lineage = {
            name: lit(None).cast(data_type)
            for name, data_type in _LINEAGE_COLUMNS.items()
        }
        self._referrals.overwrite(base.withColumns(null_lineage), 0)

    def _store_batch(self, tables: Tables, validated: DataFrame, as_of: date) -> None:
        batch_id = self._next_batch()
        validated = CompressedTable(validated).rows
        # Break ties in favour of the base export, then by lowest file name and line number.
        order = [
            *latest_state_order(list(REFERRALS.columns)),
            *map(asc_nulls_first, _LINEAGE_COLUMNS),
        ]
        accepted = validated.filter("reason IS NULL").select(*self._referrals.columns)
        incoming = CompressedTable(first_per_key(accepted, [REFERRALS.key], order)).rows
        changed = CompressedTable(
            filter_newer_than_stored(self._referrals, incoming, order)
        ).rows

        audited = audited_rows(
            self._spark,
            restrict_to_referrals(tables, changed.drop(*_LINEAGE_COLUMNS)),
            as_of,
        )
        max_id = self.report().agg(zeroifnull(F.max(REPORT_ID))).first()[0]
        rejected = (
            validated.filter("reason IS NOT NULL").select(*REJECTED_COLUMNS).distinct()
        )
        writes = (
            (self._quarantine, rejected),
            (self._report, with_row_ids(audited, max_id)),
        )
        run_concurrently(
            self._spark, [partial(table.write, df, batch_id) for table, df in writes]
        )
        self._referrals.write(changed, batch_id)


def delivery_audit_job(
    spark: SparkSession,
    source: Source,
    as_of: date | None = PERIOD_CLOSE,
    path: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Ingest the feed into the stored audit and trace new or updated referrals to their source lines.

    Files are hash-partitioned into ``batches`` batches, each committed independently. Returns every
    stored referral's ``change`` and its outcome in the baseline and the latest report.
    """
    tables = open_tables(spark, source)
    store = IncrementalAuditStore(spark, path or new_scratch_path(spark, "deliveries"))
    for batch in range(batches):
        store.take_in(
            tables, tables[FEED].filter(pmod(F.hash(FEED.key), batches) == batch), as_of
        )
    return store.changes()
