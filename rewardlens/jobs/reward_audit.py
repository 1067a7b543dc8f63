"""End-to-end audit job that reads seven CSV exports and writes one CSV report."""

import logging
import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from rewardlens.functions.clock import is_known_zone
from rewardlens.plans.audit import apply_audit_rules, with_row_ids
from rewardlens.plans.cleaned import clean_for_joins, clean_tables, register_views
from rewardlens.plans.enrichment import ENRICHED_VIEW, UNKNOWN_ZONE, enrich
from rewardlens.session import use_environment_credentials
from rewardlens.sources import folders
from rewardlens.sources.csv_files import read_csv, write_csv, write_single_csv
from rewardlens.sources.schemas import PAYMENTS, REPORT_COLUMNS, SOURCE_TABLES, to_ddl
from rewardlens.sources.scratch import CompressedTable
from rewardlens.sources.tables import Multiline, load_csv_tables

DEFAULT_INPUT = "data"
DEFAULT_OUTPUT = "result"

# Spark's CSV part files, plus the marker, checksum and staging files from complete or failed writes.
_REPORT_FILE_PATTERN = re.compile(
    r"part-\d+.*\.csv|_SUCCESS|\..*\.crc|_temporary|__magic.*|\.spark-staging.*"
)

log = logging.getLogger(__name__)


class UnknownZoneError(ValueError):
    """A payment referenced by a referral has an unknown time zone and cannot be audited."""


class UnsafeOutputError(ValueError):
    """The output directory contains something other than a previous report."""


def run_reward_audit(
    spark: SparkSession,
    input_prefix: str = DEFAULT_INPUT,
    output_path: str = DEFAULT_OUTPUT,
    *,
    as_of: date | None = None,
    single_file: bool = True,
    multiline: Multiline = False,
) -> int:
    """Audit ``input_prefix/NAME.csv`` as of a date (today by default); return the report row count.

    The output directory is overwritten with a single CSV file with a header, regardless of size. The
    file is written in parallel on a mounted file system and by a single task elsewhere. With
    ``single_file=False``, each task writes its own file. Nothing is overwritten until the full report
    has been computed, so invalid input leaves the previous report intact. The cleaned tables and the
    enriched referrals are registered as temporary views.
    """
    use_environment_credentials(spark)
    _validate_output_path(spark, output_path, input_prefix)

    log.info("Reading the exports under %s", input_prefix)
    tables = load_csv_tables(spark, input_prefix, multiline=multiline)
    cleaned = clean_for_joins(tables)
    enriched = enrich(
        cleaned | {PAYMENTS.name: _with_unknown_zone(cleaned[PAYMENTS.name])}
    )
    audited = with_row_ids(apply_audit_rules(enriched, as_of, UNKNOWN_ZONE))

    with CompressedTable(
        audited, length=count("*"), unplaced=count(UNKNOWN_ZONE)
    ) as report:
        if report.seen["unplaced"]:
            payment, zone = (
                report.rows.select("transaction_id", UNKNOWN_ZONE).dropna().first()
            )
            raise UnknownZoneError(f"payment {payment} has the unknown zone {zone!r}")
        register_views(
            clean_tables(tables) | {ENRICHED_VIEW: enriched.drop(UNKNOWN_ZONE)}
        )
        row_count = report.seen["length"]
        report_df = report.rows.drop(UNKNOWN_ZONE)
        if single_file:
            write_single_csv(report_df, output_path)
        else:
            write_csv(report_df, output_path, replace=True)
    log.info("Wrote %d report rows to %s", row_count, output_path)
    return row_count


def _validate_output_path(
    spark: SparkSession, output_path: str, input_prefix: str
) -> None:
    """Raise if the output directory contains the input or anything other than a previous report."""
    for spec in SOURCE_TABLES:
        if folders.contains(
            spark, output_path, folders.child(input_prefix, f"{spec.name}.csv")
        ):
            raise UnsafeOutputError(
                f"replacing {output_path} would destroy the input {spec.name}"
            )
    for name in folders.list_folder(spark, output_path):
        if not _REPORT_FILE_PATTERN.fullmatch(name):
            raise UnsafeOutputError(
                f"{output_path} holds {name}, which is no part of a report"
            )


def _with_unknown_zone(payments: DataFrame) -> DataFrame:
    """Add a column holding the payment's time zone if it is unknown. A null zone is allowed."""
    zone = col("timezone_transaction")
    return payments.withColumn(UNKNOWN_ZONE, when(~is_known_zone(zone), zone))


def read_report(
    spark: SparkSession, output_path: str, *, multiline: bool = False
) -> DataFrame:
    """Read a report written by this job, applying the report schema."""
    return read_csv(spark, output_path, to_ddl(REPORT_COLUMNS), multiline=multiline)
