"""Tests for the merge, backfill, refresh, quarantine and export jobs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size

from rewardlens.cli import main
from rewardlens.jobs import backfill, merges, refresh
from rewardlens.jobs.audit_date import StoredAuditDate
from rewardlens.jobs.backfill import MonthlyReport
from rewardlens.jobs.export import report_pseudonymized_export
from rewardlens.jobs.quarantine import (
    VALIDATED_TABLES,
    referral_feed_quarantine,
    source_quarantine,
)
from rewardlens.plans.audit import audited_rows
from rewardlens.programme import PERIOD_CLOSE
from rewardlens.sources.schemas import (
    AUDITED_COLUMNS,
    FEED,
    GRANT_LOGS,
    MEMBERS,
    PAYMENTS,
    REFERRALS,
    REPORT_ID,
)
from rewardlens.sources.scratch import checkpoint
from rewardlens.sources.tables import open_tables
from tests.support.compare import run_sql, assert_same_rows, collect_rows
from tests.support.session import create_raw_df
from tests.support.tables import write_tables

LATEST_STATES_SQL = """
    WITH all_states AS (FROM user_referrals UNION ALL FROM sound_lines)
    FROM (WITH user_referrals AS (FROM all_states), {shared}
          SELECT * EXCLUDE (referral_day, referral_month) FROM current_referrals)
"""


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


def test_referral_merges_are_order_independent_and_idempotent(spark, tmp_path, mess):
    tables = open_tables(spark, mess)
    late_df, early_df = (
        tables[FEED].filter(f"file_name {op} 'delivery 2'") for op in (">", "<")
    )
    merges.merge_feed(spark, tmp_path, late_df)
    merges.merge_referrals(spark, tmp_path, tables[REFERRALS])
    merges.merge_feed(spark, tmp_path, early_df)
    merges.merge_feed(spark, tmp_path, late_df)

    table = merges.referral_table(spark, tmp_path)
    assert_same_rows(table.read(), run_sql(mess, LATEST_STATES_SQL))
    assert spark.read.parquet(table.commits()[-1].folder).isEmpty()


def test_only_newer_record_restores_deleted_member(spark, tmp_path):
    def apply_changes(*changes):
        log_rows = [
            {
                "id": log_id,
                "user_id": user_id,
                "is_deleted": is_deleted,
                "homeclub": "north",
            }
            for log_id, user_id, is_deleted in changes
        ]
        merges.merge_member_log(
            spark, tmp_path, create_raw_df(spark, MEMBERS.name, log_rows)
        )
        active_df = merges.live_members(spark, tmp_path)
        return sorted(
            collect_rows(active_df.select("user_id", "last_log_id", "homeclub"))
        )

    initial_rows = apply_changes((1, "a", "f"), (2, "b", None), (3, None, "f"))
    assert initial_rows == [("a", 1, "NORTH"), ("b", 2, "NORTH")]
    assert apply_changes((9, "a", "t"), (10, "b", "f")) == [("b", 10, "NORTH")]
    assert apply_changes((5, "a", "f"), (4, "b", "t")) == [("b", 10, "NORTH")]
    assert apply_changes((11, " a", "f")) == [("a", 11, "NORTH"), ("b", 10, "NORTH")]


@pytest.fixture(scope="module")
def audited(spark, mess):
    return checkpoint(audited_rows(spark, mess, PERIOD_CLOSE))


def test_backfill_resumes_and_overwrites_individual_partitions(
    spark, tmp_path, mess, audited
):
    table = MonthlyReport(spark, tmp_path)
    first_months = table.backfill(audited, most_months=2)
    initial_mtimes = get_parquet_mtimes(tmp_path / "rows")
    later_months = table.backfill(audited)
    assert (
        len(first_months) == 2
        and first_months + later_months == sorted({*first_months, *later_months})
        and later_months[-1] == "unknown"
    )
    assert initial_mtimes.items() <= get_parquet_mtimes(tmp_path / "rows").items()
    assert table.backfill(audited) == []

    mtimes_before = get_parquet_mtimes(tmp_path / "rows")
    table.republish(audited, [first_months[0]])
    changed_files = (
        mtimes_before.items() ^ get_parquet_mtimes(tmp_path / "rows").items()
    )
    assert {file.parent.name for file, _ in changed_files} == {
        f"referral_month={first_months[0]}"
    }

    stored_df = table.read()
    assert_same_rows(stored_df.select(*AUDITED_COLUMNS), run_sql(mess, "FROM report"))
    assert stored_df.select(REPORT_ID).distinct().count() == stored_df.count()
    assert table.summary().agg(F.sum("report_rows")).first()[0] == stored_df.count()


def test_month_failing_row_count_check_is_reprocessed(
    spark, tmp_path, audited, monkeypatch
):
    table = MonthlyReport(spark, tmp_path)
    months = table.backfill(audited)
    read_stored = MonthlyReport._stored
    with monkeypatch.context() as patch, pytest.raises(backfill.RowCountError):
        patch.setattr(
            MonthlyReport,
            "_stored",
            lambda self, target_months: read_stored(self, target_months).offset(1),
        )
        table.republish(audited, months[:1])
    assert sorted(table.finished_months()) == months[1:]
    assert table.backfill(audited) == months[:1]


def test_incremental_refreshes_match_full_audit(spark, tmp_path, mess_rows, mess):
    logs = mess_rows[GRANT_LOGS.name]
    payments = mess_rows[PAYMENTS.name]

    def build_source(offset: int):
        initial_rows = {
            GRANT_LOGS.name: logs[offset:],
            PAYMENTS.name: payments[offset:],
        }
        return open_tables(spark, mess).replacing(
            {
                name: create_raw_df(spark, name, rows)
                for name, rows in initial_rows.items()
            }
        )

    def apply_batch(start: int, stop: int) -> int:
        batch_dfs = (
            create_raw_df(spark, GRANT_LOGS.name, logs[start:stop]),
            create_raw_df(spark, PAYMENTS.name, payments[start:stop]),
        )
        return refresh.refresh_report(spark, build_source(60), tmp_path, *batch_dfs)

    refresh.build_report(spark, build_source(60), tmp_path, PERIOD_CLOSE)
    apply_batch(10, 60)
    assert (
        0
        < apply_batch(0, 10)
        == apply_batch(0, 10)
        < len(mess_rows[REFERRALS.name]) / 2
    )
    assert apply_batch(0, 0) == 0
    assert_same_rows(
        refresh.report_table(spark, tmp_path).read(), run_sql(mess, "FROM report")
    )


def test_refresh_updates_referrals_with_null_id(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "tables",
        user_referrals=[{"transaction_id": "t1"}, {"transaction_id": "t2"}],
    )
    batch_dir = write_tables(
        tmp_path / "delivery",
        paid_transactions=[{"transaction_id": "t1 ", "transaction_status": "PAID"}],
    )
    command = ["refresh", "-i", input_dir, "-o", str(tmp_path / "report")]
    assert main(command, spark) == main([*command, "--delivery", batch_dir], spark) == 0
    stored_df = refresh.report_table(spark, tmp_path / "report").read()
    assert_same_rows(
        stored_df.select("transaction_id", "transaction_status"),
        [("t1", "Paid"), ("t2", None)],
    )


@pytest.mark.parametrize("job, again", [("refresh", "--delivery"), ("backfill", "-i")])
def test_stored_report_preserves_audit_date(spark, tmp_path, job, again):
    input_dir = write_tables(tmp_path / "tables")
    output_path = str(tmp_path / "report")
    command = [job, "-i", input_dir, "-o", output_path]
    assert main([*command, "--as-of", "2024-06-01"], spark) == 0
    assert main([*command, again, input_dir, "--as-of", "2024-06-02"], spark) == 1
    assert main([*command, again, input_dir], spark) == 0
    assert StoredAuditDate(spark, output_path).read() == PERIOD_CLOSE


def test_incremental_refresh_requires_existing_report(spark, tmp_path, mess):
    assert (
        main(["refresh", "-i", mess, "-o", str(tmp_path), "--delivery", mess], spark)
        == 1
    )
    assert not list(tmp_path.iterdir())


def test_quarantine_stores_every_source_row_once_and_unchanged(spark, tmp_path, mess):
    source_quarantine(spark, mess, str(tmp_path))
    for spec in VALIDATED_TABLES:
        stored_df = spark.read.parquet(str(tmp_path / spec.name))
        assert_same_rows(
            stored_df.select(*spec.columns), open_tables(spark, mess)[spec]
        )
        outcomes_df = stored_df.select("outcome", array_size("faults") > 0).distinct()
        assert_same_rows(outcomes_df, [("passed", False), ("quarantined", True)])


def test_every_feed_line_is_accepted_or_rejected(spark, tmp_path, mess, mess_rows):
    rejected_df = referral_feed_quarantine(spark, mess, str(tmp_path))
    accepted_df = spark.read.parquet(str(tmp_path / "accepted"))
    assert accepted_df.dtypes == list(REFERRALS.columns.items())
    num_data_lines = sum(line["line_no"] > 1 for line in mess_rows[FEED.name])
    assert accepted_df.count() + rejected_df.count() == num_data_lines
    assert rejected_df.select("reason").distinct().count() == 6


def test_export_contains_no_plaintext_names_or_phones(spark, tmp_path):
    # The names and phone numbers are synthetic.
    input_dir = write_tables(
        tmp_path / "tables",
        user_referrals=[
            {
                "referrer_id": "u1",
                "referee_name": "Zed Quux",
                "referee_phone": "(0099) 123-456789",
            }
        ],
        user_logs=[
            {"user_id": "u1", "name": "Xu Wolf", "phone_number": "0099123456789"}
        ],
    )
    export_df = report_pseudonymized_export(
        spark, input_dir, str(tmp_path / "export"), salt="pepper"
    )
    [row] = export_df.collect()
    assert row.referrer_phone_token == row.referee_phone_token is not None
    csv_text = "".join(file.read_text() for file in (tmp_path / "export").glob("*.csv"))
    assert row.referee_name_token in csv_text
    assert not any(plaintext in csv_text for plaintext in ("Zed", "Wolf", "123456789"))
