"""Test writing a single CSV file with parallel tasks. All IDs and strings are synthetic."""

import pytest
from pyspark.sql.functions import col, get, lit, size, timestamp_micros

from rewardlens.jobs.reward_audit import read_report, run_reward_audit
from rewardlens.sources import csv_files, folders
from rewardlens.sources.csv_files import write_csv, write_single_csv
from tests.support.session import list_scratch_folders
from tests.support.tables import write_csv_tables
from tests.support.volume import measured
from tests.test_reward_audit_job import EDGE_CASE_TEXTS, list_report_files


def create_edge_case_df(spark):
    """Return a DataFrame of CSV edge cases in five partitions, the second of which is empty."""
    texts = lit([*EDGE_CASE_TEXTS, "two\nlines", "", None])
    df = spark.range(5_000, numPartitions=5).filter("id NOT BETWEEN 1000 AND 1999")
    text = get(texts, (col("id") % size(texts)).cast("int"))
    return df.select("id", text.alias("a, text"), timestamp_micros("id").alias("at"))


def test_report_is_written_by_multiple_tasks(cluster_like, tmp_path):
    referrals = [{"referral_id": f"r{i}"} for i in range(50)]
    input_dir = write_csv_tables(tmp_path / "data", user_referrals=referrals)
    with measured(cluster_like) as metrics:
        run_reward_audit(cluster_like, input_dir, tmp_path / "result")
    assert metrics.last_stage_tasks > 1
    assert len(list_report_files(tmp_path / "result")) == 1
    assert read_report(cluster_like, tmp_path / "result").count() == 50


@pytest.mark.parametrize("mounted", [True, False])
@pytest.mark.parametrize("condition", ["true", "false"])
def test_output_matches_single_task_write(
    spark, tmp_path, monkeypatch, mounted, condition
):
    if not mounted:
        monkeypatch.setattr(folders, "mounted_path", lambda spark, path: None)
    df = create_edge_case_df(spark).filter(condition)
    output_dir = tmp_path / "100% of it"
    folders_before = list_scratch_folders(spark)
    write_single_csv(df, output_dir)
    write_csv(df.coalesce(1), tmp_path / "serial")
    [merged_file], [serial_file] = list_report_files(output_dir), list_report_files(
        tmp_path / "serial"
    )
    assert merged_file.read_bytes() == serial_file.read_bytes()
    assert folders.list_folder(spark, output_dir) == ["_SUCCESS", merged_file.name]
    assert list_scratch_folders(spark) == folders_before


def test_failed_write_leaves_no_visible_output(spark, tmp_path, monkeypatch):
    def raise_os_error(*_):
        raise OSError("stopped")

    output_dir = tmp_path / "result"
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(csv_files, "_append_parts", raise_os_error)
        write_single_csv(create_edge_case_df(spark), output_dir)
    assert [
        file.name for file in output_dir.iterdir() if not file.name.startswith(".")
    ] == []

    input_dir = write_csv_tables(
        tmp_path / "data", user_referrals=[{"referral_id": "r1"}]
    )
    assert (
        run_reward_audit(spark, input_dir, output_dir)
        == read_report(spark, output_dir).count()
        == 1
    )
    assert len(list(output_dir.iterdir())) == 2
