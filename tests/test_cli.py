"""Tests for the command-line interface. All people and payments are synthetic."""

from pathlib import Path

import pytest

from rewardlens.catalog import STORED_TABLES, STREAMS
from rewardlens.cli import main
from rewardlens.sources.csv_files import read_csv
from rewardlens.sources.schemas import AUDITED_COLUMNS, GRANT_LOGS
from rewardlens.streaming.grants import grant_state_table
from tests.support.compare import run_sql, assert_same_rows, collect_rows
from tests.support.tables import write_csv_tables


@pytest.fixture
def run(spark):
    """Return a function that runs a CLI command on the test session and returns its exit code."""
    return lambda *args: main([str(arg) for arg in args], spark)


def test_list_prints_report_descriptions(capsys):
    assert main(["list"]) == 0
    assert "What becomes of sales leads" in capsys.readouterr().out


def test_report_is_written_as_csv(spark, run, tmp_path, mess):
    output_path = tmp_path / "leads"
    assert run("report", "clean_leads", "-i", mess, "-o", output_path) == 0
    assert (
        read_csv(spark, output_path).count()
        == run_sql(mess, "SELECT count(*) FROM leads")[0][0]
    )


def test_report_validates_and_applies_parameters(spark, run, tmp_path, mess):
    command = ["report", "top_referrers_by_club", "-i", mess, "-o", tmp_path / "best"]
    with pytest.raises(SystemExit, match="takes places, not seats"):
        run(*command, "--set", "seats=1")
    assert run(*command, "--set", "places=1", "--format", "parquet") == 0
    assert {
        row.place for row in spark.read.parquet(str(tmp_path / "best")).collect()
    } == {1}


def test_multiline_flag_preserves_embedded_newlines(spark, run, tmp_path):
    input_path = write_csv_tables(
        tmp_path / "data", user_referrals=[{"referee_name": "two\nlines"}]
    )
    output_path = tmp_path / "referrals"
    assert (
        run(
            "report",
            "clean_referrals",
            "-i",
            input_path,
            "-o",
            output_path,
            "--multiline",
        )
        == 0
    )
    names_df = read_csv(spark, output_path, multiline=True).select("referee_name")
    assert collect_rows(names_df) == [("two\nlines",)]


def test_merged_members_are_exported(spark, run, tmp_path, mess):
    table_path = tmp_path / "table"
    output_path = tmp_path / "members"
    assert run("merge", "members", "-i", mess, "-o", table_path) == 0
    assert (
        run(
            "export",
            "members",
            "-i",
            table_path,
            "-o",
            output_path,
            "--format",
            "parquet",
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(output_path)).select("user_id", "last_log_id"),
        run_sql(
            mess, "SELECT user_id, id FROM current_members WHERE is_deleted IS NOT TRUE"
        ),
    )


def test_resumed_backfill_exports_full_report(spark, run, tmp_path, mess):
    table_path = tmp_path / "table"
    output_path = tmp_path / "report"
    backfill_command = [
        "backfill",
        "-i",
        mess,
        "-o",
        table_path,
        "--as-of",
        "2024-06-01",
    ]
    assert run(*backfill_command, "--most-months", 1) == run(*backfill_command) == 0
    assert (
        run(
            "export",
            "backfill",
            "-i",
            table_path,
            "-o",
            output_path,
            "--format",
            "parquet",
        )
        == 0
    )
    exported_df = spark.read.parquet(str(output_path)).select(*AUDITED_COLUMNS)
    assert_same_rows(exported_df, run_sql(mess, "FROM report"))


def test_every_stream_can_be_exported():
    assert set(STREAMS) <= set(STORED_TABLES)


@pytest.mark.parametrize("name", STORED_TABLES)
def test_export_fails_when_table_is_missing(run, tmp_path, name):
    assert run("export", name, "-i", tmp_path, "-o", tmp_path / "out") == 1
    assert not (tmp_path / "out").exists()


def test_csv_backlog_is_streamed_in_micro_batches(spark, run, tmp_path):
    input_dir = tmp_path / GRANT_LOGS.name
    table_path = tmp_path / "table"
    input_dir.mkdir()
    for i, line in enumerate(["1,r1,2024-05-01,yes", "2,r2,2024-05-02,no"]):
        Path(input_dir, f"{i}.csv").write_text(
            f"{','.join(GRANT_LOGS.columns)}\n{line}\n"
        )
    assert (
        run(
            "stream",
            "grants",
            "--inbox",
            tmp_path,
            "-o",
            table_path,
            "--files-per-batch",
            1,
        )
        == 0
    )
    assert len(grant_state_table(spark, table_path).commits()) == 2

    assert run("export", "grants", "-i", table_path, "-o", tmp_path / "states") == 0
    states_df = read_csv(spark, tmp_path / "states").select(
        "referral_id", "all_granted"
    )
    assert_same_rows(states_df, [("r1", "true"), ("r2", "false")])
