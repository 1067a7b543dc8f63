"""Large tables are deduplicated within their join shuffles. All IDs and names are synthetic."""

import pytest
from pyspark.sql.functions import col, length, lit

from rewardlens.jobs.reward_audit import run_reward_audit
from rewardlens.operators import dedup, joins
from rewardlens.plans import audit, cleaned, enrichment
from rewardlens.plans.steps import joining
from rewardlens.sources.schemas import GRANT_LOGS, MEMBERS, PAYMENTS, REFERRALS
from tests.support.compare import run_sql, assert_same_rows
from tests.support.session import create_raw_df
from tests.support.tables import write_csv_tables, write_tables
from tests.support.volume import measured, measure_query
from tests.test_joins import largest_task_share

NUM_ROWS = 1_000
# Each of the three joins counts keys and shuffles rows on both sides. Ranking the log adds one
# more key count.
NUM_REQUIRED_ROWS = (3 * 2 * 2 + 1) * NUM_ROWS


def build_matched_tables() -> dict:
    """Build tables in which each referral matches one log row, one referrer and one payment."""
    keys = [str(i) for i in range(NUM_ROWS)]
    tables = {
        spec.name: [{spec.key: key} for key in keys]
        for spec in (GRANT_LOGS, MEMBERS, PAYMENTS)
    }
    join_keys = ("referral_id", "referrer_id", "transaction_id")
    return tables | {REFERRALS.name: [dict.fromkeys(join_keys, key) for key in keys]}


@pytest.fixture(scope="module")
def matched(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("matched"), **build_matched_tables())


@pytest.mark.parametrize(
    "query",
    [
        enrichment.referral_enrichment,
        joining.referrals_with_all_sides,
        audit.audit_report,
    ],
)
def test_deduplication_adds_no_extra_shuffle(cluster_like, matched, query):
    with measured(cluster_like) as metrics:
        assert len(query(cluster_like, matched).collect()) == NUM_ROWS
    assert metrics.shuffled_rows <= NUM_REQUIRED_ROWS


def test_key_counting_shuffles_few_bytes_per_key(cluster_like):
    keys_df = cluster_like.range(100 * NUM_ROWS, numPartitions=2).selectExpr(
        "uuid() AS key"
    )
    metrics = measure_query(joins.plan_salt_grids(keys_df, keys_df.limit(0)))
    assert metrics.shuffled_bytes < 11 * 100 * NUM_ROWS


def test_tied_log_rows_are_balanced_by_join_salt_grids(cluster_like, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_SALT", 10)
    monkeypatch.setattr(dedup, "CROWDED_ROWS", 10)
    tied_rows = [
        {GRANT_LOGS.key: "a", "is_reward_granted": str(i)} for i in range(NUM_ROWS)
    ]
    logs_df = create_raw_df(cluster_like, GRANT_LOGS.name, tied_rows)
    keys_df = logs_df.select(GRANT_LOGS.key)
    latest_df = cleaned.get_latest_log_records(
        logs_df, joins.plan_salt_grids(keys_df.limit(0), keys_df)
    )
    assert largest_task_share(latest_df) < 0.3
    assert_same_rows(latest_df.select(*logs_df.columns), logs_df)


def test_csv_input_is_deduplicated_within_join_shuffles(cluster_like, tmp_path):
    prefix = write_csv_tables(tmp_path / "exports", **build_matched_tables())
    with measured(cluster_like) as metrics:
        assert (
            run_reward_audit(cluster_like, prefix, str(tmp_path / "report")) == NUM_ROWS
        )
    assert metrics.shuffled_rows < 1.01 * NUM_REQUIRED_ROWS
    for spec in (REFERRALS, GRANT_LOGS, MEMBERS, PAYMENTS):
        assert cluster_like.table(spec.name).columns == list(spec.columns)


@pytest.mark.parametrize("crowded_rows", [2, 10_000])
def test_salting_hot_keys_preserves_join_results(
    cluster_like, mess, monkeypatch, crowded_rows
):
    monkeypatch.setattr(joins, "PAIRS_PER_SALT", 1)
    monkeypatch.setattr(joins, "key_digest", lambda keys: length(keys[0]))
    monkeypatch.setattr(dedup, "CROWDED_ROWS", crowded_rows)
    actual_df = enrichment.referral_enrichment(cluster_like, mess)
    assert_same_rows(actual_df, run_sql(mess, "SELECT * FROM enriched"))


@pytest.mark.parametrize(
    "gather, key",
    [(joins.gather_left, "a"), (joins.gather_left, None), (joins.gather_right, "a")],
)
def test_one_sided_skew_is_balanced_across_partitions(
    cluster_like, monkeypatch, gather, key
):
    monkeypatch.setattr(joins, "PAIRS_PER_SALT", 10)
    df = cluster_like.range(NUM_ROWS).withColumn("key", lit(key).cast("string"))
    skewed_df = df.select("key")
    empty_df = df.select("key").limit(0)
    join_inputs = (
        (skewed_df, empty_df) if gather is joins.gather_left else (empty_df, skewed_df)
    )
    shuffled_df = gather(df, col("key"), joins.plan_salt_grids(*join_inputs))
    assert largest_task_share(shuffled_df) < 0.3
    assert_same_rows(shuffled_df.select("id", "key"), df)


@pytest.mark.parametrize("gather", [joins.gather_left, joins.gather_right])
def test_duplicates_are_removed_before_the_shuffle(cluster_like, gather):
    ids_df = cluster_like.range(100 * NUM_ROWS, numPartitions=2)
    df = ids_df.selectExpr("'a' AS key", "id % 3 AS `a.note`")
    empty_df = df.select("key").limit(0)
    shuffled_df = gather(df, col("key"), joins.plan_salt_grids(empty_df, empty_df))
    metrics = measure_query(shuffled_df)
    assert metrics.shuffled_rows == 2 and metrics.shuffled_bytes < NUM_ROWS
    assert_same_rows(shuffled_df.select("`a.note`"), [(0,), (1,), (2,)])
