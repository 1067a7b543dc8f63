"""Command-line interface. Runs the audit when no command is given."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from inspect import getdoc, signature

from pyspark.sql import DataFrame, SparkSession

from rewardlens.catalog import REPORTS, STORED_TABLES, STREAMS, TOPICS, Report
from rewardlens.jobs import merges, refresh
from rewardlens.jobs.audit_date import AuditDateError, StoredAuditDate
from rewardlens.jobs.backfill import MonthlyReport
from rewardlens.jobs.reward_audit import (
    DEFAULT_INPUT,
    DEFAULT_OUTPUT,
    UnknownZoneError,
    UnsafeOutputError,
    run_reward_audit,
)
from rewardlens.plans.audit import audited_rows
from rewardlens.session import build_session, use_environment_credentials
from rewardlens.sources import folders
from rewardlens.sources.csv_files import MalformedCsvError, write_csv
from rewardlens.sources.schemas import (
    FEED,
    GRANT_LOGS,
    MEMBERS,
    PAYMENTS,
    REFERRALS,
    STATUSES,
    MissingInputError,
    TableSpec,
)
from rewardlens.sources.streams import read_feed_stream, read_table_stream
from rewardlens.sources.tables import Tables, open_tables

_SETTING_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
}
# Errors caused by invalid input or options. These are logged without a stack trace.
_USER_ERRORS = (
    AuditDateError,
    MalformedCsvError,
    MissingInputError,
    UnknownZoneError,
    UnsafeOutputError,
)

log = logging.getLogger("rewardlens")


def _open_input_tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    return open_tables(spark, options.input, multiline=options.multiline)


def _write_output(df: DataFrame, options: argparse.Namespace) -> None:
    if options.format == "csv":
        write_csv(df, options.output)
    else:
        df.write.parquet(options.output)


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> None:
    run_reward_audit(
        spark,
        options.input,
        options.output,
        as_of=options.as_of,
        single_file=not options.many_files,
        multiline=options.multiline,
    )


def _parse_report_arguments(report: Report, options: argparse.Namespace) -> dict:
    """Build the report's keyword arguments from the audit date and the ``--set`` values.

    Each ``--set`` value is parsed as the type of its parameter's default.
    """
    defaults = {
        name: param.default
        for name, param in list(signature(report).parameters.items())[2:]
    }
    kwargs = {"as_of": options.as_of} if "as_of" in defaults else {}
    for setting in options.set:
        name, _, raw_value = setting.partition("=")
        if name not in defaults:
            valid_names = ", ".join(defaults) or "no settings"
            raise SystemExit(f"{options.name} takes {valid_names}, not {name}")
        kwargs[name] = _SETTING_PARSERS.get(type(defaults[name]), str)(raw_value)
    return kwargs


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    report = REPORTS[options.name]
    _write_output(
        report(
            spark,
            _open_input_tables(spark, options),
            **_parse_report_arguments(report, options),
        ),
        options,
    )


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    df = STORED_TABLES[options.name](spark, options.input)
    if not df.inputFiles():
        raise MissingInputError(
            f"nothing is stored as {options.name} under {options.input}"
        )
    _write_output(df, options)


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    monthly_report = MonthlyReport(spark, options.output)
    tables = _open_input_tables(spark, options).open_all()
    as_of = StoredAuditDate(spark, options.output).settle(options.as_of)
    audited_df = audited_rows(spark, tables, as_of)
    if options.replace:
        monthly_report.republish(audited_df, options.replace)
    else:
        monthly_report.backfill(audited_df, options.most_months)


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = _open_input_tables(spark, options)
    path = options.output
    if options.delivery is None:
        refresh.build_report(spark, tables, path, options.as_of)
    else:
        new_tables = open_tables(spark, options.delivery, multiline=options.multiline)
        refresh.refresh_report(
            spark,
            tables,
            path,
            new_tables[GRANT_LOGS],
            new_tables[PAYMENTS],
            options.as_of,
        )


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> None:
    merge_fn, spec = {
        "referrals": (merges.merge_referrals, REFERRALS),
        "feed": (merges.merge_feed, FEED),
        "members": (merges.merge_member_log, MEMBERS),
    }[options.table]
    merge_fn(spark, options.output, _open_input_tables(spark, options)[spec])


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    def read_stream(spec: TableSpec) -> DataFrame:
        input_dir = folders.child(options.inbox, spec.name)
        max_files = options.files_per_batch
        if spec is FEED:
            return read_feed_stream(spark, input_dir, max_files)
        return read_table_stream(
            spark, input_dir, spec, "csv", max_files, multiline=options.multiline
        )

    job_kwargs = {}
    if options.name == "audit":
        job_kwargs = {
            "standing": _open_input_tables(spark, options),
            "as_of": options.as_of,
        }
    elif options.name == "overdue":
        job_kwargs = {"statuses": _open_input_tables(spark, options)[STATUSES]}
    job, specs = STREAMS[options.name]
    query = job(
        *map(read_stream, specs), path=options.output, every=options.every, **job_kwargs
    )
    query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "-i",
        "--input-data-prefix-path",
        dest="input",
        default=DEFAULT_INPUT,
        help="folder or URI that holds the source tables (default: %(default)s)",
    )
    common_parser.add_argument(
        "-o",
        "--output-path",
        dest="output",
        default=DEFAULT_OUTPUT,
        help="folder or URI to write to (default: %(default)s)",
    )
    common_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="audit date (default: today)"
    )
    common_parser.add_argument(
        "--multiline", action="store_true", help="allow line breaks in CSV values"
    )

    parser = argparse.ArgumentParser(prog="rewardlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        return subparser

    audit_parser = add_command(
        "audit", _run_audit, "audit seven CSV exports and replace the CSV report"
    )
    audit_parser.add_argument(
        "--many-files", action="store_true", help="let each task write a file"
    )

    subparsers.add_parser("list", help="list the reports")
    report_parser = add_command("report", _report, "write one report to a new folder")
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="a name from 'list'"
    )
    report_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the report",
    )

    export_parser = add_command(
        "export", _run_export, "copy the stored table in -i to a new folder of files"
    )
    export_parser.add_argument(
        "name", choices=STORED_TABLES, help="the job or stream that stored it"
    )
    for output_parser in (report_parser, export_parser):
        output_parser.add_argument(
            "--format", choices=["csv", "parquet"], default="csv"
        )

    backfill_parser = add_command(
        "backfill", _run_backfill, "publish the report by month; resumes after a stop"
    )
    backfill_parser.add_argument(
        "--most-months", type=int, help="stop after so many months"
    )
    backfill_parser.add_argument(
        "--replace", nargs="+", metavar="YYYY-MM", help="publish these again"
    )

    refresh_parser = add_command(
        "refresh", _run_refresh, "store the report, or bring a stored one up to date"
    )
    refresh_parser.add_argument(
        "--delivery", help="folder with the new grant logs and payments"
    )

    merge_parser = add_command(
        "merge", _run_merge, "merge a batch into a stored table of newest states"
    )
    merge_parser.add_argument("table", choices=["referrals", "feed", "members"])

    stream_parser = add_command(
        "stream", _run_stream, "keep a stored table up to date from arriving CSV files"
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder with a subfolder per streamed table"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in such batches"
    )
    return parser


def _list_reports() -> None:
    for topic, reports in TOPICS.items():
        print(topic)
        for name, report in reports.items():
            print(f"  {name:32}{getdoc(report).splitlines()[0]}")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. A caller-provided session is not stopped."""
    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv or (argv[0].startswith("-") and argv[0] not in ("-h", "--help")):
        argv.insert(0, "audit")
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_reports()
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    session = spark or build_session(f"rewardlens {options.command}")
    try:
        use_environment_credentials(session)
        options.run(session, options)
    except _USER_ERRORS as error:
        log.error("%s", error)
        return 1
    finally:
        if spark is None:
            session.stop()
    return 0
