"""Tests that skew-aware joins match plain joins and balance hot keys across partitions."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from rewardlens.operators import joins
from rewardlens.operators.joins import flag_matches, join_evenly, lookup, lookup_all
from rewardlens.plans.cleaned import clean_grant_logs
from rewardlens.plans.enrichment import WEIGHT, clean_and_enrich_weighted
from rewardlens.plans.steps import joining
from rewardlens.sources.schemas import GRANT_LOGS, MEMBERS, PAYMENTS, REFERRALS
from rewardlens.sources.tables import open_tables
from tests.support.compare import assert_same_rows
from tests.support.session import get_final_plan, create_df, settings

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture
def sides(cluster_like):
    rng = random.Random(3)
    left_rows = [
        (i, rng.choice(["hot", "hot", "same", "a", "b", "left only", None]))
        for i in range(60)
    ]
    right_rows = [
        (rng.choice(["hot"] * 5 + ["a", "b", "right only", None]), i) for i in range(60)
    ]
    # Identical rows get the same salt, which leaves the key's other salt buckets empty.
    right_rows += [("same", 0)] * 20
    return (
        create_df(cluster_like, left_rows, "row int, key string"),
        create_df(cluster_like, right_rows, "key string, value int"),
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "semi", "anti"])
def test_join_evenly_matches_plain_join(sides, how):
    left_df, right_df = sides
    actual_df = join_evenly(left_df, right_df, ["key"], how)
    assert_same_rows(
        actual_df, left_df.join(right_df, "key", how).select(*actual_df.columns)
    )


@pytest.mark.parametrize("most_crowded_keys", [1_000, 1])
def test_lookup_all_matches_left_join(sides, monkeypatch, most_crowded_keys):
    monkeypatch.setattr(joins, "MOST_CROWDED_KEYS", most_crowded_keys)
    left_df, right_df = sides
    actual_df = lookup_all(
        left_df, right_df, ["key"], spread_by=["row"], pairs_per_salt=4
    )
    assert actual_df.columns == ["row", "key", "value"]
    assert_same_rows(
        actual_df, left_df.join(right_df, "key", "left").select(*actual_df.columns)
    )


def test_lookup_condition_filters_matches_but_keeps_left_rows(sides):
    left_df, right_df = sides
    condition = when(col("row") > 5, col("row") < 30)
    expected_df = left_df.join(
        right_df, (left_df.key == right_df.key) & condition, "left"
    ).select("row", left_df.key, "value")
    assert_same_rows(
        lookup(left_df, right_df, ["key"], spread_by=["row"], only_if=condition),
        expected_df,
    )


def test_flag_matches_does_not_duplicate_rows(sides):
    left_df, right_df = sides
    expected = [
        (row_id, key, key in ("hot", "same", "a", "b"))
        for row_id, key in left_df.collect()
    ]
    assert_same_rows(flag_matches(left_df, right_df, ["key"], "found"), expected)


def test_null_keys_are_balanced_across_partitions(cluster_like):
    left_df = cluster_like.range(7_000).withColumn(
        "key", when(col("id") < 100, col("id"))
    )
    right_df = cluster_like.range(100).selectExpr("id AS key", "id AS value")
    assert (
        largest_task_share(lookup(left_df, right_df, ["key"], spread_by=["id"])) < 0.2
    )


def test_hot_right_key_is_balanced_across_partitions(cluster_like):
    left_df = cluster_like.range(3).selectExpr("id AS key")
    right_df = cluster_like.range(7_000).selectExpr("0L AS key", "id AS value")
    assert (
        largest_task_share(lookup_all(left_df, right_df, ["key"], pairs_per_salt=100))
        < 0.3
    )


def generate_raw_df(spark, spec, length: int, **column_exprs: str):
    """Generate raw rows from SQL expressions over the row index ``id``; other columns are null."""
    columns = dict.fromkeys(spec.columns, "NULL") | column_exprs
    select_exprs = [
        f"CAST({expr} AS STRING) AS {name}" for name, expr in columns.items()
    ]
    return spark.range(length).selectExpr(*select_exprs)


@pytest.mark.parametrize(
    "query, side, values",
    [
        (
            joining.referrals_with_referrer,
            MEMBERS,
            {"id": "id", "user_id": "0", "name": "id"},
        ),
        (
            joining.referrals_with_payment,
            PAYMENTS,
            {"transaction_id": "0", "transaction_type": "id"},
        ),
    ],
)
def test_two_sided_skew_is_balanced_across_partitions(
    cluster_like, query, side, values
):
    referral_exprs = {"referral_id": "id", "referrer_id": "0", "transaction_id": "0"}
    tables = {
        REFERRALS.name: generate_raw_df(
            cluster_like, REFERRALS, 5_000, **referral_exprs
        ),
        side.name: generate_raw_df(cluster_like, side, 2_000, **values),
    }
    with settings(cluster_like, {"spark.sql.shuffle.partitions": "32"}):
        assert largest_task_share(query(cluster_like, tables)) < 0.2


@pytest.mark.parametrize("query", [clean_grant_logs, joining.referrals_with_latest_log])
def test_tied_log_rows_are_balanced_and_preserved(cluster_like, query):
    log_exprs = {
        "id": "id",
        "user_referral_id": "if(id % 3 = 0, 0, id)",
        "created_at": "'31/05/' || id",
    }
    tables = {
        REFERRALS.name: generate_raw_df(
            cluster_like, REFERRALS, 90_000, referral_id="id"
        ),
        GRANT_LOGS.name: generate_raw_df(cluster_like, GRANT_LOGS, 90_000, **log_exprs),
    }
    with settings(cluster_like, {"spark.sql.shuffle.partitions": "32"}):
        actual_df = query(cluster_like, tables)
        assert largest_task_share(actual_df) < 0.2
        assert actual_df.count() == (
            90_000 if query is clean_grant_logs else 90_000 + 29_999
        )


def test_weighted_enrichment_avoids_fan_out_on_name_only_changes(spark, empty):
    tables = open_tables(spark, empty).replacing(
        {
            REFERRALS.name: generate_raw_df(
                spark, REFERRALS, 30, referral_id="id", referrer_id="0"
            ),
            MEMBERS.name: generate_raw_df(
                spark, MEMBERS, 500, id="id", user_id="0", name="id"
            ),
        }
    )
    assert clean_and_enrich_weighted(tables).agg(count("*"), F.sum(WEIGHT)).first() == (
        30,
        30 * 500,
    )


@pytest.mark.parametrize("join", [lookup, lookup_all, join_evenly])
def test_aqe_splits_hot_left_key_when_right_side_is_aggregated(cluster_like, join):
    left_df = cluster_like.range(30_000, numPartitions=8).selectExpr(
        "sha1(string(id)) AS row", "if(id % 3 = 0, 0, id) AS key"
    )
    right_df = (
        cluster_like.range(30_000).groupBy((col("id") % 20_000).alias("key")).count()
    )
    with settings(cluster_like, AGGRESSIVE_SKEW_JOIN_CONF):
        assert "skew=true" in get_final_plan(join(left_df, right_df, ["key"]))
