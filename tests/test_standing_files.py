"""Test that a stream's static CSV inputs are validated once rather than on every micro-batch."""

import os
from pathlib import Path

import pytest

from rewardlens.sources.csv_files import MalformedCsvError
from rewardlens.sources.schemas import STATUSES
from rewardlens.sources.tables import open_tables

WHOLE, BROKEN = "1,Berhasil", '1,"erhasil'


@pytest.fixture
def export(tmp_path) -> Path:
    folder = tmp_path / "in box" / f"{STATUSES.name}.csv"
    folder.mkdir(parents=True)
    return folder


def deliver(export_dir: Path, name: str, line: str, mtime: int) -> None:
    (export_dir / name).write_text(f"id,description\n{line}\n")
    os.utime(export_dir / name, (mtime, mtime))


def test_validated_file_is_not_rescanned_when_new_file_arrives(spark, export):
    tables = open_tables(spark, export.parent)
    deliver(export, "one.csv", WHOLE, 2_000)
    tables.reopened()[STATUSES]
    # Corrupt the file but preserve its size and mtime, so only a rescan would detect the change.
    deliver(export, "one.csv", BROKEN, 2_000)
    deliver(export, "two 100%.csv", WHOLE, 3_000)
    assert len(tables.reopened()[STATUSES].inputFiles()) == 2
    with pytest.raises(MalformedCsvError):
        open_tables(spark, export.parent)[STATUSES]


@pytest.mark.parametrize(
    ("name", "line", "written"),
    [
        ("two.csv", BROKEN, 1_000),
        ("one.csv", BROKEN, 3_000),
        ("one.csv", "1,2,3", 2_000),
    ],
    ids=[
        "new with an old date",
        "rewritten at the same size",
        "rewritten at the same time",
    ],
)
def test_malformed_file_is_rejected_until_fixed(spark, export, name, line, written):
    tables = open_tables(spark, export.parent)
    deliver(export, "one.csv", WHOLE, 2_000)
    tables.reopened()[STATUSES]
    deliver(export, name, line, written)
    for _ in range(2):
        with pytest.raises(MalformedCsvError, match=name):
            tables.reopened()[STATUSES]
    deliver(export, name, WHOLE, 4_000)
    assert {row.description for row in tables.reopened()[STATUSES].collect()} == {
        "Berhasil"
    }
