"""Test ordered operators against Python references, using groups that span many partitions."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from rewardlens.operators.ordered import (
    consecutive_runs,
    exact_percentiles,
    as_of_join,
    with_running_aggregates,
)
from tests.support.compare import assert_same_rows
from tests.support.session import create_df

SCHEMA = "key string, place int, value int"


def group_by_key(rows: list[tuple]) -> dict:
    groups = {}
    for row in sorted(rows, key=lambda row: row[1]):
        groups.setdefault(row[0], []).append(row)
    return groups


@pytest.fixture(params=[1, 2])
def rows(request) -> list[tuple]:
    """Return skewed rows, with about half under one hot key and some under a null key."""
    rng = random.Random(request.param)
    keys = ["hot"] * 6 + [None, None, "a", "b", "y", "z"]
    return [
        (rng.choice(keys), position, rng.choice([None, 1, 1, 1, 5, -3]))
        for position in range(300)
    ]


def test_running_aggregates(cluster_like, rows):
    expected = []
    for group in group_by_key(rows).values():
        values = [value for _, _, value in group]
        non_null = [value for value in values if value is not None]
        for count, row in enumerate(group):
            preceding = [value for value in values[:count] if value is not None]
            expected.append(
                (
                    *row,
                    count,
                    sum(preceding),
                    max(preceding, default=None),
                    sum(non_null),
                )
            )
    value = col("value")
    actual_df = with_running_aggregates(
        create_df(cluster_like, rows, SCHEMA),
        ["key"],
        ["place"],
        sums={"count": lit(1), "sum": value},
        maxima={"peak": value},
        totals={"total": value},
    )
    assert_same_rows(actual_df, expected)


def test_running_aggregates_without_keys(cluster_like, rows):
    actual_df = with_running_aggregates(
        create_df(cluster_like, rows, SCHEMA), [], ["place"], sums={"count": lit(1)}
    )
    assert_same_rows(actual_df, [(*row, row[1]) for row in rows])


def test_hot_key_is_split_across_partitions(cluster_like):
    df = cluster_like.range(7_000).withColumn("key", lit("hot"))
    numbered_df = with_running_aggregates(df, ["key"], ["id"], sums={"count": lit(1)})
    partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
        count_if(col("count") == col("id"))
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 7_000
    assert max(sizes) < 3_500


@pytest.mark.parametrize(
    "steady", [False, True], ids=["changing", "one run through all slices"]
)
def test_consecutive_runs(cluster_like, rows, steady):
    rows = [
        (key, position, 1 if steady and key == "hot" else value)
        for key, position, value in rows
    ]
    expected = []
    for key, group in group_by_key(rows).items():
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[2])]
        starts = [run[0][1] for run in runs] + [None]
        expected += [
            (
                key,
                run_number,
                run[0][2],
                starts[run_number - 1],
                starts[run_number],
                len(run),
            )
            for run_number, run in enumerate(runs, 1)
        ]
    assert_same_rows(
        consecutive_runs(
            create_df(cluster_like, rows, SCHEMA), ["key"], "place", ["value"]
        ),
        expected,
    )


def test_as_of_join(cluster_like, rows):
    events = [
        (key, None if position % 50 == 0 else position // 10, value)
        for key, position, value in rows
    ]
    probes = [
        (key, as_of)
        for key in ("hot", "a", "unseen", None)
        for as_of in (None, -1, 0, 7, 7, 18, 99)
    ]
    expected = []
    for key, as_of in probes:
        matched_values = [
            value
            for event_key, event_time, value in events
            if None not in (key, as_of, event_time, value)
            and event_key == key
            and event_time <= as_of
        ]
        expected.append(
            (key, as_of, sum(matched_values), max(matched_values, default=None))
        )
    actual_df = as_of_join(
        create_df(cluster_like, probes, "key string, place int"),
        create_df(cluster_like, events, SCHEMA),
        "key",
        "place",
        sums={"sum": col("value")},
        maxima={"peak": col("value")},
    )
    assert_same_rows(actual_df, expected)


def test_exact_percentiles(cluster_like, rows):
    rows = [
        (key, position // 3 if value else None) for key, position, value in rows
    ] + [("single", 4)]
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.99, "most": 1.0}
    expected = []
    for key in {key for key, _ in rows}:
        values = [
            value for row_key, value in rows if row_key == key and value is not None
        ]
        percentiles = np.quantile(values, list(quantiles.values())).tolist()
        expected.append((key, len(values), float(np.mean(values)), *percentiles))
    actual_df = exact_percentiles(
        create_df(cluster_like, rows, "key string, value int"),
        ["key"],
        "value",
        quantiles,
    )
    assert_same_rows(actual_df, expected)
