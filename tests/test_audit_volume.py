"""Test that the audit's cleaning and joins avoid unnecessary shuffling. All IDs are synthetic."""

import pytest

from rewardlens.jobs import export
from rewardlens.operators import dedup
from rewardlens.operators.joins import lookup_all
from rewardlens.plans import audit, enrichment
from rewardlens.plans.cleaned import clean_table
from rewardlens.plans.steps import joining
from rewardlens.sources.schemas import GRANT_LOGS, PAYMENTS, REFERRALS
from rewardlens.sources.tables import open_tables
from tests.support.compare import assert_same_rows
from tests.support.volume import measured, measure_query
from tests.test_joins import generate_raw_df

NUM_ROWS = 1_000


@pytest.mark.parametrize(
    "query",
    [
        export.report_pseudonymized_export,
        enrichment.enriched_rows,
        enrichment.referral_enrichment,
        joining.referrals_with_all_sides,
        audit.audit_report,
    ],
)
def test_null_transaction_ids_skip_payment_join_shuffle(cluster_like, empty, query):
    def count_shuffled_rows(transaction_id_expr: str) -> int:
        key_exprs = {"referral_id": "id", "transaction_id": transaction_id_expr}
        referrals_df = generate_raw_df(cluster_like, REFERRALS, NUM_ROWS, **key_exprs)
        payments_df = generate_raw_df(cluster_like, PAYMENTS, 1, transaction_id="id")
        tables = {REFERRALS.name: referrals_df, PAYMENTS.name: payments_df}
        with measured(cluster_like) as metrics:
            rows = query(
                cluster_like, open_tables(cluster_like, empty).replacing(tables)
            ).collect()
        assert len(rows) == NUM_ROWS
        return metrics.shuffled_rows

    assert (
        count_shuffled_rows("0") - count_shuffled_rows("if(id < 100, 0, NULL)")
        >= 0.8 * NUM_ROWS
    )


def test_null_key_rows_that_bypass_join_are_preserved(cluster_like):
    left_df = cluster_like.range(60).selectExpr(
        "id", "string(nullif(id % 4, 1)) AS key"
    )
    right_df = cluster_like.range(30).selectExpr(
        "string(nullif(id % 3, 1)) AS key", "id AS value"
    )
    result_df = lookup_all(
        left_df, right_df, ["key"], spread_by=["id"], pairs_per_salt=4, often_null=True
    )
    assert result_df.columns == ["id", "key", "value"]
    assert_same_rows(
        result_df, left_df.join(right_df, "key", "left").select(*result_df.columns)
    )


def test_log_deduplication_reuses_ranking_shuffle(cluster_like):
    logs_df = generate_raw_df(
        cluster_like, GRANT_LOGS, 2 * NUM_ROWS, id="id", user_referral_id="id div 2"
    )
    cleaned_df = clean_table(logs_df, GRANT_LOGS)
    # Expect one shuffle record per key for counting, plus one per row for ranking.
    assert measure_query(cleaned_df).shuffled_rows < 3.1 * NUM_ROWS
    assert_same_rows(cleaned_df.select("id"), [(2 * i,) for i in range(NUM_ROWS)])


def test_hot_key_duplicates_are_dropped_before_shuffle(cluster_like, monkeypatch):
    monkeypatch.setattr(dedup, "CROWDED_ROWS", 5)
    df = cluster_like.range(6 * NUM_ROWS, numPartitions=2).selectExpr(
        "id",
        "nullif(id % 2, 0) AS key",
        "nullif(id % 3, 0) AS at",
        "id % 12 < 6 AS flag",
    )
    latest_df = dedup.latest_per_key(df, ["key"], "at", "id")
    assert measure_query(latest_df).shuffled_rows < 100
    assert_same_rows(latest_df.select("id"), [(2,), (5,), (8,), (11,)])
