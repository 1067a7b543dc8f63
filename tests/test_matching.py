"""Compare sweep-line matching and the range join with brute-force reference implementations."""

import random

import pytest
from pyspark.sql.functions import count

from rewardlens.operators import matching, ranges
from rewardlens.plans import integrity
from tests.support.cases import payment, referral, tables
from tests.support.compare import assert_same_rows
from tests.support.session import create_df

SEEKERS = "key int, id string, at long, since long"
OFFERS = "key int, id string, at long"


def greedy_match(seekers: list[tuple], offers: list[tuple]) -> list[tuple]:
    candidate_pairs = sorted(
        (end - offer_time, seeker_id, offer_id)
        for seeker_key, seeker_id, end, start in seekers
        for offer_key, offer_id, offer_time in offers
        if seeker_key == offer_key and start < offer_time <= end
    )
    matches, matched_offers = {}, set()
    for _, seeker_id, offer_id in candidate_pairs:
        if seeker_id not in matches and offer_id not in matched_offers:
            matches[seeker_id] = offer_id
            matched_offers.add(offer_id)
    return list(matches.items())


@pytest.fixture
def passes(monkeypatch) -> list:
    calls, original_sweep = [], matching._swept
    monkeypatch.setattr(
        matching,
        "_swept",
        lambda sliced_df: calls.append(1) or original_sweep(sliced_df),
    )
    return calls


def test_match_latest_with_small_slices_equals_greedy_matching(spark, passes):
    rng = random.Random(1)
    seekers = [
        (n % 2, f"s{n}", rng.randrange(40), rng.randrange(-20, 30)) for n in range(300)
    ]
    offers = [(n % 2, "é" * (n % 3) + str(n), rng.randrange(40)) for n in range(240)]
    actual_df = matching.match_latest(
        create_df(
            spark, [*seekers, (None, "no key", 9, 0), (0, "no start", 9, None)], SEEKERS
        ),
        create_df(spark, [*offers, (None, "no key", 5), (0, "no time", None)], OFFERS),
        slice_rows=60,
    )
    assert_same_rows(actual_df, greedy_match(seekers, offers))
    assert len(passes) > 1


@pytest.mark.parametrize(
    "slice_rows, most_passes", [(matching.SLICE_ROWS, 1), (1_000, 4)]
)
def test_match_latest_converges_in_few_passes_under_contention(
    spark, passes, slice_rows, most_passes
):
    seekers = [(0, f"s{n}", 2_000, n * 37 % 900) for n in range(1_000)]
    offers = [(0, f"o{n}", n) for n in range(1_200)]
    input_dfs = create_df(spark, seekers, SEEKERS), create_df(spark, offers, OFFERS)
    assert_same_rows(
        matching.match_latest(*input_dfs, slice_rows), greedy_match(seekers, offers)
    )
    assert len(passes) <= most_passes


def test_range_join_returns_exactly_the_points_in_each_interval(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(ranges, "_POINTS_PER_PART", 4)
    rng, values = random.Random(2), [None, *range(12)]
    intervals = [
        (rng.choice([None, 1, 2]), *rng.choices(values, k=2)) for _ in range(60)
    ] * 2
    points = [(rng.choice([None, 1, 2, 3]), rng.choice(values)) for _ in range(90)]
    actual_df = ranges.join_within(
        create_df(cluster_like, intervals, "key int, low long, high long"),
        create_df(cluster_like, points, "key int, at long"),
        ["key"],
    )
    expected = [
        (key, low, high, point)
        for key, low, high in intervals
        for point_key, point in points
        if None not in (key, low, high, point)
        and key == point_key
        and low <= point <= high
    ]
    assert_same_rows(actual_df, expected)


def test_clock_mismatch_joins_only_mismatched_pairs_for_hot_transaction(
    spark, monkeypatch
):
    pair_counts = []

    def counting_join(*args):
        pairs_df = ranges.join_within(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(integrity, "join_within", counting_join)
    referral_times = {f"r{n}": f"2024-05-01 09:59:59.{n:03}" for n in range(500)}
    referral_times |= {"between": "2024-05-01 10:30:00", "last year": "2023-05-09"}
    source = tables(
        spark,
        user_referrals=[
            referral(key, ts, transaction_id="t") for key, ts in referral_times.items()
        ],
        paid_transactions=[
            payment(
                "t", f"2024-05-01 10:00:00.{n:03}", timezone_transaction="Asia/Makassar"
            )
            for n in range(400)
        ],
    )
    actual_df = integrity.payment_clock_mismatch(spark, source)
    mismatch_groups = actual_df.groupBy(
        "referral_id", "true_order", "clock_order", "year_ignored"
    )
    assert_same_rows(
        mismatch_groups.agg(count("*")),
        [
            ("between", "before", "after", False, 400),
            ("last year", "after", "after", True, 400),
        ],
    )
    assert pair_counts == [800]
