"""End-to-end tests of the CSV audit job. All people, payments and credentials are synthetic."""

import csv
from datetime import datetime
from pathlib import Path

import pytest

from rewardlens.cli import main
from rewardlens.functions.csv_lines import is_complete_record
from rewardlens.jobs.reward_audit import UnknownZoneError, read_report, run_reward_audit
from rewardlens.plans.profiling import infer_column_types
from rewardlens.programme import PERIOD_CLOSE
from rewardlens.session import CREDENTIAL_VARIABLES, use_environment_credentials
from rewardlens.sources.csv_files import MalformedCsvError, read_csv, write_csv
from rewardlens.sources.schemas import REPORT_COLUMNS, MissingInputError
from tests.support.compare import run_sql, assert_same_rows, collect_rows
from tests.support.session import evaluate_column_function, create_df
from tests.support.tables import STATUS_ROWS, write_csv_tables, write_tables

EDGE_CASE_TEXTS = [
    'Li, "Bo"',
    "back\\slash",
    "end,\\",
    '\\"',
    '"',
    "\ttab\t",
    " pad ",
    "Zoë 😀",
    "#1",
    "\\N",
]


def build_small_tables(**overrides) -> dict:
    return {
        "user_referrals": [
            {
                "referral_id": "r1",
                "referee_phone": "0812",
                "transaction_id": "t1",
                "user_referral_status_id": "1",
            },
            {
                "referral_id": "r2",
                "referral_at": "2024-05-01T05:00:00.123456Z",
                "referee_name": '\tLi, "Bö"',
            },
        ],
        "paid_transactions": [
            {"transaction_id": "t1", "timezone_transaction": "Asia/Makassar"},
            {"transaction_id": "unclaimed", "timezone_transaction": "Bad/Zone"},
        ],
        "user_referral_statuses": STATUS_ROWS,
    } | overrides


def list_report_files(folder: Path) -> list[Path]:
    return sorted(folder.glob("*.csv"))


def test_written_report_matches_reference_sql(spark, tmp_path, mess_rows):
    # CSV cannot distinguish empty strings from nulls, and the job rejects unknown time zones.
    unknown_zones = {"asia/jakarta", "Asia/Nowhere", "NULL"}
    tables = {
        name: [
            {column: value if value != "" else None for column, value in row.items()}
            for row in rows
            if (row.get("timezone_transaction") or "").strip() not in unknown_zones
        ]
        for name, rows in mess_rows.items()
    }
    input_dir = write_csv_tables(tmp_path / "csv", **tables)
    output_dir = tmp_path / "result"
    row_count = run_reward_audit(
        spark, Path(input_dir).as_uri(), output_dir.as_uri(), as_of=PERIOD_CLOSE
    )

    [file] = list_report_files(output_dir)
    assert next(csv.reader(file.open(encoding="utf-8"))) == list(REPORT_COLUMNS)
    rows = collect_rows(read_report(spark, output_dir))
    assert len({row[0] for row in rows} - {None}) == len(rows) == row_count
    assert_same_rows(
        [row[1:] for row in rows],
        run_sql(write_tables(tmp_path / "parquet", **tables), "FROM report"),
    )


def test_rerun_overwrites_previous_report(spark, tmp_path):
    output_dir = tmp_path / "result"
    run_reward_audit(
        spark, write_csv_tables(tmp_path / "first", **build_small_tables()), output_dir
    )
    assert_same_rows(
        read_report(spark, output_dir).select(
            "referral_at", "referee_name", "referee_phone", "is_business_logic_valid"
        ),
        [
            (None, None, "0812", True),
            (datetime(2024, 5, 1, 12, 0, 0, 123456), '\tLi, "Bö"', None, None),
        ],
    )
    assert spark.sql("SELECT count(*) FROM user_referrals").first()[0] == 2

    multiline_tables = build_small_tables(
        user_referrals=[{"referral_id": "r3", "referee_name": "two\nlines"}]
    )
    input_dir = write_csv_tables(tmp_path / "second", **multiline_tables)
    with pytest.raises(MalformedCsvError, match="--multiline"):
        run_reward_audit(spark, input_dir, output_dir)
    assert read_report(spark, output_dir).count() == 2

    run_reward_audit(spark, input_dir, output_dir, multiline={"user_referrals"})
    assert len(list_report_files(output_dir)) == 1
    names_df = read_report(spark, output_dir, multiline=True).select("referee_name")
    assert collect_rows(names_df) == [("two\nlines",)]


def test_multi_file_output_is_opt_in(cluster_like, tmp_path):
    referrals = [{"referral_id": f"r{i}"} for i in range(50)]
    input_dir = write_csv_tables(tmp_path / "data", user_referrals=referrals)
    argv = ["-i", input_dir, "-o", str(tmp_path / "result")]
    assert main([*argv, "--many-files"], cluster_like) == 0
    assert len(list_report_files(tmp_path / "result")) > 1
    assert main(argv, cluster_like) == 0
    assert len(list_report_files(tmp_path / "result")) == 1
    assert read_report(cluster_like, tmp_path / "result").count() == 50


def test_is_complete_record_accepts_only_well_formed_lines(spark):
    valid_lines = ["a,b", ",", '"a,\\"",b', 'a"b,"c""d"', '"\\\\",']
    malformed_lines = ["a", "a,b,c", 'a,"b', '"a,b"', '"a\\",b']
    actual = evaluate_column_function(
        spark, lambda line: is_complete_record(line, 2), valid_lines + malformed_lines
    )
    assert actual == [True] * len(valid_lines) + [False] * len(malformed_lines)


def test_rerun_after_interrupted_write_produces_one_complete_report(spark, tmp_path):
    output_dir = tmp_path / "result"
    (output_dir / "_temporary" / "0").mkdir(parents=True)
    (output_dir / "part-00007.csv").write_text("referral_details_id,referr")
    row_count = run_reward_audit(
        spark, write_csv_tables(tmp_path / "data", **build_small_tables()), output_dir
    )
    assert (
        len(list_report_files(output_dir)) == 1
        and not (output_dir / "_temporary").exists()
    )
    assert read_report(spark, output_dir).count() == row_count == 2


def test_invalid_input_preserves_previous_report(spark, tmp_path):
    output_dir = tmp_path / "result"
    output_dir.mkdir()
    (output_dir / "part-00000.csv").write_text("kept")

    unknown_zone_tables = build_small_tables(
        paid_transactions=[{"transaction_id": " t1", "timezone_transaction": "WIB?"}]
    )
    with pytest.raises(UnknownZoneError, match="WIB"):
        run_reward_audit(
            spark,
            write_csv_tables(tmp_path / "zone", **unknown_zone_tables),
            output_dir,
        )

    input_dir = Path(write_csv_tables(tmp_path / "broken", **build_small_tables()))
    (input_dir / "referral_rewards.csv").write_text("id\n1\n")
    with pytest.raises(MissingInputError, match="reward_value"):
        run_reward_audit(spark, input_dir, output_dir)
    assert main(["-i", str(tmp_path / "nowhere"), "-o", str(output_dir)], spark) == 1

    assert [file.read_text() for file in output_dir.iterdir()] == ["kept"]


def test_rejects_output_path_containing_input(spark, tmp_path):
    input_dir = write_csv_tables(tmp_path / "data", **build_small_tables())
    with pytest.raises(ValueError, match="would destroy the input"):
        run_reward_audit(spark, input_dir, tmp_path)


@pytest.mark.parametrize("name", ["thesis.txt", "accounts.csv", "_drafts"])
def test_rejects_output_path_containing_unrelated_files(spark, tmp_path, name):
    (tmp_path / "home").mkdir()
    (tmp_path / "home" / name).write_text("kept")
    with pytest.raises(ValueError, match=name):
        run_reward_audit(spark, write_csv_tables(tmp_path / "data"), tmp_path / "home")


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    input_dir = Path(write_csv_tables(tmp_path / "data", **build_small_tables()))
    (input_dir / "user_referral_statuses.csv").write_text(
        "note,description,id\r\nx,Menunggu,01\r\n"
    )
    argv = [
        "-i",
        str(input_dir),
        "-o",
        str(tmp_path / "result"),
        "--as-of",
        "2024-06-01",
    ]
    assert main(argv, spark) == 0
    assert_same_rows(
        read_report(spark, tmp_path / "result").select("referral_status"),
        [("Menunggu",), (None,)],
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    df = create_df(
        spark,
        [(text, text) for text in EDGE_CASE_TEXTS] + [(None, None)],
        "first string, last string",
    )
    write_csv(df, tmp_path, files=3, replace=True)
    assert len(list_report_files(tmp_path)) == 3
    assert_same_rows(read_csv(spark, tmp_path), df)


def test_schema_inference_is_opt_in(spark, tmp_path):
    file = tmp_path / "table.csv"
    file.write_text("phone,share,at\n0812,0.5,2024-05-01T05:00:00Z\n")
    assert collect_rows(read_csv(spark, file)) == [
        ("0812", "0.5", "2024-05-01T05:00:00Z")
    ]
    assert collect_rows(read_csv(spark, file, infer_types=True)) == [
        (812, 0.5, datetime(2024, 5, 1, 5))
    ]


def test_column_types_are_inferred_from_all_values(spark, tmp_path):
    columns = {
        "small": (["1", "-02", ""], (2, "int", 0, "int")),
        "large": (["1", "2147483648", "+3"], (3, "bigint", 0, "bigint")),
        "huge": (["1.5", "9" * 20, "2"], (3, "double", 0, "double")),
        "days": (["2024-02-29", "2023-02-29", "2024-01-01"], (3, "date", 1, "string")),
        "times": (
            ["2024-01-01", "2024-01-01 10:00:00.5+07:00", "2024-01-01T10:00"],
            (3, "timestamp", 1, "string"),
        ),
        "flags": (["TRUE", "false", "null"], (3, "boolean", 1, "string")),
        "padded": ([" 1", "1.", "yes"], (3, None, 3, "string")),
        "unfilled": (["", "", ""], (0, None, 0, "string")),
    }
    lines = [columns, *zip(*[values for values, _ in columns.values()])]
    (tmp_path / "table.csv").write_text("\n".join(",".join(line) for line in lines))
    assert_same_rows(
        infer_column_types({"table": read_csv(spark, tmp_path / "table.csv")}),
        [("table", name, *expected) for name, (_, expected) in columns.items()],
    )


def test_environment_credentials_require_both_access_and_secret_key(spark):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert not use_environment_credentials(spark, {"AWS_ACCESS_KEY": "made-up"})
    assert hadoop_conf.get("fs.s3a.access.key") is None
    credentials = {"AWS_ACCESS_KEY": "made-up", "AWS_SECRET_ACCESS_KEY": "fake"}
    try:
        assert use_environment_credentials(spark, credentials)
        assert [hadoop_conf.get(config_key) for config_key in CREDENTIAL_VARIABLES] == [
            "made-up",
            "fake",
        ]
    finally:
        for config_key in CREDENTIAL_VARIABLES:
            hadoop_conf.unset(config_key)
