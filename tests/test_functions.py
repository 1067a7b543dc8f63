"""Tests for column functions on individual values. The malformed strings are synthetic."""

import hashlib
from datetime import date, datetime
from functools import partial

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rewardlens.functions import clock, parsing, text
from rewardlens.functions.csv_lines import split_fields
from rewardlens.operators.cleaning import clean_values, cast_columns
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.session import evaluate_column_function, create_df, settings
from tests.support.tables import csv_line

few_examples = hypothesis_settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)

CASES = {
    text.clean_text: {
        " a ": "a",
        "  ": None,
        "": None,
        " null ": None,
        "NULL": "NULL",
        "Null": "Null",
        "\ta ": "\ta",
        "\u00a0a\u00a0": "\u00a0a\u00a0",
        "a  b": "a  b",
        None: None,
    },
    text.phone_digits: {"(0099) 1-2": "009912", "n/a": None, "١٢3": "3", None: None},
    text.comparable_name: {"ÄNA   Li": "äna li", "A\t\tB": "a\t\tb"},
    parsing.parse_time: {
        "2024-05-01T19:22:16.000+07:00": datetime(2024, 5, 1, 12, 22, 16),
        "2024-05-01T19:22:16-03:30": datetime(2024, 5, 1, 22, 52, 16),
        "2024-05-01T19:22:16.123456789Z": datetime(2024, 5, 1, 19, 22, 16, 123456),
        "\t2024-05-01 19:22:16 \r\n": datetime(2024, 5, 1, 19, 22, 16),
        "2024-05-01 19:22:16 UTC": datetime(2024, 5, 1, 19, 22, 16),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-05-01 19:22": datetime(2024, 5, 1, 19, 22),
        " 2024-05-01 ": datetime(2024, 5, 1),
        "2023-02-29": None,
        "2024-05-01T24:00:00": None,
        "2024-05-01T10:00:00+25:00": None,
        "0000-00-00 00:00:00": None,
        "31/05/2024": None,
        "10:15:00": None,
        "today": None,
        "null": None,
        "\u00a02024-05-01": None,
        None: None,
    },
    parsing.parse_date: {
        "2024-02-29": date(2024, 2, 29),
        " 2024-05-01T23:30:00-07:00\t": date(2024, 5, 1),
        "2024-05-01 10:00:00": date(2024, 5, 1),
        "2024-05-01 soon": None,
        "2023-02-29": None,
        "9/2/2024": None,
        "2024": None,
    },
    parsing.parse_flag: {
        **dict.fromkeys(["t", "TRUE", "Y", " yes\t", "1"], True),
        **dict.fromkeys(["F", "false", "n", " no ", "0"], False),
        **dict.fromkeys(["maybe", "2", "", "null", "tt", None]),
    },
    parsing.parse_integer: {
        "02": 2,
        " +7\t": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(["2147483648", "1.0", "1e2", "٣", "1 2", "null", "-"]),
    },
    parsing.parse_reward_days: {
        "10 days": 10,
        "60 days free": 60,
        "-5 days": -5,
        "2.5 days": 2,
        "3.  days": 3,
        **dict.fromkeys(
            [
                "1 day",
                "10 Days",
                "10days",
                "10",
                "up to 10 days",
                "99999999999 days",
                None,
            ]
        ),
    },
    clock.is_known_zone: {
        "Asia/Jakarta": True,
        "America/Argentina/Buenos_Aires": True,
        **dict.fromkeys(
            ["asia/jakarta", "Asia/Nowhere", "local time", "Asia/Jakarta\t", "", None],
            False,
        ),
    },
    split_fields: {
        "a,,b": ["a", "", "b"],
        "": [""],
        '"a,b","",c,': ["a,b", "", "c", ""],
        r'"say \"hi\"","back\\","keep\n",raw\ ': [
            'say "hi"',
            "back\\",
            "keep\\n",
            "raw\\ ",
        ],
        '"' + "long, " * 50_000 + '\\""': ["long, " * 50_000 + '"'],
        **dict.fromkeys(['"open,b', 'a"b,c', '"a"b,c', ' "a",b', '"a""b"', r'"a\"']),
    },
}

MODES = {
    "ansi": {"spark.sql.ansi.enabled": "true"},
    "legacy": {"spark.sql.ansi.enabled": "false"},
    "interpreted": {
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    },
}


@pytest.mark.parametrize("mode", MODES)
@pytest.mark.parametrize("function", CASES, ids=lambda func: func.__name__)
def test_results_are_consistent_across_execution_modes(spark, function, mode):
    with settings(spark, MODES[mode]):
        actual = evaluate_column_function(spark, function, list(CASES[function]))
    assert dict(zip(CASES[function], actual)) == CASES[function]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/New_York"])
def test_time_functions_ignore_session_time_zone(spark, zone):
    # Daylight saving time ends in New York at 06:00 UTC on this date.
    timestamp = parsing.parse_time(lit("2024-11-03 06:30:00"))
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        time_zones = ["Asia/Makassar", "Asia/Jayapura", "Bad/Zone", None]
        assert evaluate_column_function(
            spark, partial(clock.wall_clock, timestamp), time_zones
        ) == [
            datetime(2024, 11, 3, 14, 30),
            datetime(2024, 11, 3, 15, 30),
            None,
            None,
        ]
        derived_df = spark.range(1).select(
            clock.truncate_to_hour(timestamp),
            clock.add_micros(timestamp, -clock.MICROS_PER_DAY),
            clock.format_local_month(parsing.parse_time(lit("2023-12-31 17:00:00"))),
        )
        assert collect_rows(derived_df) == [
            (datetime(2024, 11, 3, 6), datetime(2024, 11, 2, 6, 30), "2024-01")
        ]


def test_period_index_rounds_down_before_the_epoch(spark):
    periods = evaluate_column_function(
        spark,
        lambda value: clock.period_index(value.cast("bigint"), 10),
        ["-11", "-10", "9"],
    )
    assert periods == [-2, -1, 0]


def test_timestamp_literal_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="no time zone"):
        clock.timestamp_literal(datetime(2024, 1, 1))


def test_pseudonyms_are_salted_hashes(spark):
    expected = hashlib.sha256("pepper:Änä".encode()).hexdigest()
    salted_hash = partial(text.pseudonym, salt="pepper:")
    assert evaluate_column_function(spark, salted_hash, ["Änä", None]) == [
        expected,
        None,
    ]


def test_casting_typed_input_ignores_session_time_zone(spark):
    df = create_df(
        spark,
        [(2, datetime(2024, 5, 1, 12), 1.0)],
        "flag int, at timestamp_ntz, amount double",
    )
    typed_df = cast_columns(
        df, {"flag": "boolean", "at": "timestamp", "amount": "int", "absent": "date"}
    )
    assert collect_rows(typed_df) == [(True, datetime(2024, 5, 1, 12), 1)]


@few_examples
@given(
    st.lists(
        st.lists(st.text('a ,"\\é\t', max_size=5), min_size=1, max_size=4), max_size=30
    )
)
def test_split_fields_round_trips_csv_lines(spark, records):
    assert (
        evaluate_column_function(
            spark, split_fields, [csv_line(record) for record in records]
        )
        == records
    )


@few_examples
@given(
    st.lists(st.tuples(*[st.none() | st.text(" \tnul1y", max_size=6)] * 3), max_size=30)
)
def test_clean_values_is_idempotent(spark, records):
    types = {"number": "int", "flag": "boolean"}
    cleaned_df = clean_values(
        create_df(spark, records, "word string, number string, flag string"), types
    )
    assert_same_rows(clean_values(cleaned_df, types), cleaned_df)
