"""Tests that the approximate reports stay within their error bounds of the exact results."""

import math
from collections import defaultdict

import pytest

from rewardlens.jobs.reach import approx_programme_reach
from rewardlens.plans.histories import DELAY_QUANTILES, approx_grant_delay_quantiles
from rewardlens.plans.profiling import approx_hot_keys
from tests.support.compare import run_sql, assert_same_rows, collect_rows
from tests.support.tables import write_tables


@pytest.fixture(params=["sample", "mess"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def check_hot_keys(spark, input_dir) -> dict:
    exact_rows = run_sql(
        input_dir,
        """
        SELECT table_name, column_name, as_text(value), count(*),
               sum(count(*)) OVER (PARTITION BY table_name, column_name)
        FROM raw_cells
        WHERE table_name || '.' || column_name IN ('user_referral_logs.user_referral_id',
            'user_referrals.referrer_id', 'user_referrals.transaction_id', 'user_logs.user_id')
        GROUP BY 1, 2, 3
        """,
    )
    estimates = {
        row[:3]: row[3:] for row in collect_rows(approx_hot_keys(spark, input_dir))
    }
    assert set(estimates) <= {row[:3] for row in exact_rows if row[3] >= 0.005 * row[4]}
    for *key, count, total in exact_rows:
        if tuple(key) in estimates or count >= 0.01 * total:
            estimate, reported_total = estimates[tuple(key)]
            assert reported_total == total
            assert abs(estimate - count) <= math.ceil(0.005 * total)
    return estimates


def test_hot_keys(spark, folder):
    assert ("user_referrals", "transaction_id", None) in check_hot_keys(spark, folder)


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    keys = (
        ["early"] * 600
        + [f"member {i}" for i in range(58_550)]
        + ["late"] * 600
        + ["lukewarm"] * 250
    )
    estimates = check_hot_keys(
        spark, write_tables(tmp_path, user_logs=[{"user_id": key} for key in keys])
    )
    assert {key for _, _, key in estimates} == {"early", "late"}


@pytest.mark.parametrize("accuracy", [100, 10_000])
def test_grant_delay_quantiles(spark, folder, accuracy):
    delays_by_month = defaultdict(list)
    for month, seconds in run_sql(
        folder,
        """
        SELECT referral_month, min(epoch_us(created_at) - epoch_us(referral_at)) // 1000000
        FROM current_referrals JOIN grant_log ON user_referral_id = referral_id
        WHERE is_reward_granted AND created_at >= referral_at
        GROUP BY referral_id, referral_month
        """,
    ):
        delays_by_month[month].append(seconds)
    actual_rows = approx_grant_delay_quantiles(spark, folder, accuracy).collect()
    expected_counts = {month: len(delays) for month, delays in delays_by_month.items()}
    assert {row.referral_month: row.referrals for row in actual_rows} == expected_counts
    for row in actual_rows:
        sorted_delays, count = (
            sorted(delays_by_month[row.referral_month]),
            row.referrals,
        )
        for name, quantile in DELAY_QUANTILES.items():
            ranks = [
                rank
                for rank, value in enumerate(sorted_delays, 1)
                if value == row[name]
            ]
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_programme_reach(spark, folder, tmp_path):
    exact_rows = run_sql(
        folder,
        """
        SELECT ['month_source', 'month', NULL, 'total'][1 + grouping(month, referral_source)],
               month, referral_source, count(DISTINCT referrer_id), count(DISTINCT referee_id)
        FROM (SELECT *, strftime(at_home(referral_at), '%Y-%m') AS month FROM referrals)
        WHERE referral_at IS NOT NULL
        GROUP BY ROLLUP (month, referral_source)
        """,
    )
    first_run = collect_rows(approx_programme_reach(spark, folder, str(tmp_path)))
    estimates = {row[:3]: row[3:] for row in first_run}
    assert set(estimates) == {row[:3] for row in exact_rows}
    for row in exact_rows:
        assert all(
            abs(approx - exact) <= max(0.05 * exact, 2)
            for approx, exact in zip(estimates[row[:3]], row[3:])
        )

    second_run = collect_rows(approx_programme_reach(spark, folder, str(tmp_path)))
    assert_same_rows([row[:3] for row in second_run], list(estimates))
    assert all(
        row[3:] == pytest.approx(estimates[row[:3]], rel=0.02) for row in second_run
    )
