"""Incrementally refresh a stored audit report by re-auditing only the affected referrals."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rewardlens.functions.text import clean_text
from rewardlens.jobs.audit_date import StoredAuditDate
from rewardlens.operators.cleaning import cast_columns
from rewardlens.operators.joins import flag_matches
from rewardlens.operators.sieve import flag_candidates
from rewardlens.plans.audit import audited_rows, restrict_to_referrals
from rewardlens.programme import resolve_audit_date
from rewardlens.session import run_concurrently
from rewardlens.sources import folders
from rewardlens.sources.schemas import (
    AUDITED_COLUMNS,
    GRANT_LOGS,
    PAYMENTS,
    REFERRALS,
    MissingInputError,
    TableSpec,
)
from rewardlens.sources.scratch import ScratchTable
from rewardlens.sources.stored import BatchTable, KeyedTable
from rewardlens.sources.tables import Source, Tables, open_tables

# New log rows and payments affect report rows only through these two join keys. Replacing rows
# by the composite key is correct even when one of them is null.
_REPLACE_KEYS = ("referral_id", "transaction_id")
_INCREMENTAL_TABLES = (GRANT_LOGS, PAYMENTS)


def report_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the stored report table, which has no row ids."""
    return KeyedTable(spark, path, AUDITED_COLUMNS, _REPLACE_KEYS)


def build_report(
    spark: SparkSession, source: Source, path: str, as_of: date | None = None
) -> None:
    """Audit the source as of a date (today by default), overwriting any existing report.

    Incremental deliveries stored with the previous report are also cleared.
    """
    tables = open_tables(spark, source).open_all()
    as_of = resolve_audit_date(as_of)
    stored_date = StoredAuditDate(spark, path)
    report = report_table(spark, path)
    # Clearing the date marks the report as incomplete, so an interrupted rebuild cannot be refreshed.
    if report.commits():
        stored_date.write(None)
    report.overwrite(audited_rows(spark, tables, as_of))
    for spec in _INCREMENTAL_TABLES:
        if (deliveries := _open_delivery_table(tables, spec, path)).commits():
            deliveries.overwrite(tables[spec].limit(0))
    stored_date.write(as_of)


def refresh_report(
    spark: SparkSession,
    source: Source,
    path: str,
    new_logs: DataFrame,
    new_payments: DataFrame,
    as_of: date | None = None,
) -> int:
    """Re-audit the raw referral rows affected by new logs or payments, and return their count.

    The new rows are stored alongside the report and included in all later refreshes, whether or not
    ``source`` also contains them. The report's stored audit date is used, and a different ``as_of``
    is rejected. A refresh is idempotent, so it is safe to rerun after a success or a failure.
    """
    stored_date = StoredAuditDate(spark, path)
    if stored_date.read() is None:
        raise MissingInputError(
            f"there is no report to refresh under {path}; build it first"
        )
    as_of = stored_date.settle(as_of)
    tables = open_tables(spark, source).open_all()

    def append_and_union(spec: TableSpec, new_rows: DataFrame) -> DataFrame:
        deliveries = _open_delivery_table(tables, spec, path)
        deliveries.write(cast_columns(new_rows, deliveries.columns))
        return tables[spec].unionByName(deliveries.read())

    tasks = [
        partial(append_and_union, *pair)
        for pair in zip(_INCREMENTAL_TABLES, (new_logs, new_payments))
    ]
    updated_tables = dict(
        zip((spec.name for spec in _INCREMENTAL_TABLES), run_concurrently(spark, tasks))
    )
    affected = find_affected_referrals(tables[REFERRALS], new_logs, new_payments)
    with ScratchTable(affected, length=count("*")) as referrals:
        if referrals.seen["length"]:
            audit_inputs = restrict_to_referrals(
                tables.replacing(updated_tables), referrals.rows
            )
            report_table(spark, path).write(audited_rows(spark, audit_inputs, as_of))
        return referrals.seen["length"]


def _open_delivery_table(tables: Tables, spec: TableSpec, path: str) -> BatchTable:
    table_path = folders.child(path, "delivered", spec.name)
    return BatchTable(tables.spark, table_path, dict(tables[spec].dtypes))


def find_affected_referrals(
    referrals: DataFrame, new_logs: DataFrame, new_payments: DataFrame
) -> DataFrame:
    """Return the raw referral rows that match a new log row or reference a new payment."""
    join_specs = (
        ("referral_id", new_logs, GRANT_LOGS.key, "_logged"),
        ("transaction_id", new_payments, PAYMENTS.key, "_paid"),
    )
    # Most referrals are unaffected, so pre-filter to avoid shuffling them in the joins.
    for left_key, new_rows, right_key, flag_column in join_specs:
        new_keys = new_rows.select(clean_text(col(right_key)).alias("_key")).dropna()
        referrals = flag_candidates(
            referrals, clean_text(col(left_key)), new_keys, flag_column
        )
    referrals = referrals.filter("_logged OR _paid").drop("_logged", "_paid")
    for left_key, new_rows, right_key, flag_column in join_specs:
        referrals = flag_matches(
            referrals.withColumn("_key", clean_text(col(left_key))),
            new_rows.select(clean_text(col(right_key)).alias("_key")),
            ["_key"],
            flag_column,
            spread_by=["referral_id", "referee_id"],
        )
    return referrals.filter("_logged OR _paid").drop("_key", "_logged", "_paid")
