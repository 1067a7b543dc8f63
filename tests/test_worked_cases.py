"""Test reports on small synthetic datasets against hand-computed or brute-force results."""

import random
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, dayofmonth, lit

from rewardlens.jobs.archive import ACTIVE, ARCHIVE, ReferralStores
from rewardlens.jobs.review_queue import reward_review_queue
from rewardlens.plans import (
    fraud,
    histories,
    monitoring,
    performance,
    profiling,
    verdicts,
)
from rewardlens.plans.audit import audited_rows
from rewardlens.plans.reconciliation import unclaimed_payment_matches
from rewardlens.programme import PERIOD_CLOSE
from rewardlens.sources.stored import BatchTable
from tests.support.cases import (
    build_earned_reward_tables,
    log,
    member,
    payment,
    referral,
    tables,
)
from tests.support.compare import run_sql, assert_same_rows


def test_velocity_window_includes_one_hour_boundary(spark):
    referral_times = {
        "a": "10:00:00",
        "b": "10:30:00",
        "c": "11:00:00",
        "d": "11:30:01",
    }
    rows = [
        referral(key, f"2024-05-01 {time}", referrer_id="u")
        for key, time in referral_times.items()
    ]
    result_df = fraud.referral_velocity(
        spark, tables(spark, user_referrals=rows), threshold=3
    )
    assert_same_rows(result_df.select("referral_id", "referrals_1h"), [("c", 3)])


def test_log_row_is_late_only_when_delay_exceeds_one_hour(spark):
    logs = [
        log("r", f"2024-05-01 {time}") for time in ("12:00:00", "11:00:00", "10:59:59")
    ]
    result_df = profiling.late_log_arrivals(
        spark, tables(spark, user_referral_logs=logs)
    )
    assert_same_rows(result_df.select("id", "late_seconds"), [(3, 3601)])


def test_rolling_windows_cover_7_and_28_days(spark):
    rows = [referral("a", "2024-04-01"), referral("b", "2024-04-29")]
    trend_df = performance.daily_referral_trend(
        spark, tables(spark, user_referrals=rows)
    )
    day = dayofmonth("referral_day")
    assert_same_rows(
        trend_df.filter(day.isin(7, 8, 28, 29)).select(
            day, "referrals_7d", "referrers_28d"
        ),
        [(7, 1, 1), (8, 0, 1), (28, 0, 1), (29, 1, 1)],
    )


def test_ungranted_rewards_are_classified_into_four_states(spark):
    logs = [log("b", granted="f"), log("c"), log("c", granted="?"), log("d"), log("e")]
    source = build_earned_reward_tables(
        spark, "abcde", user_referral_logs=[*logs, log("d", "2024-05-04", "f")]
    )
    assert_same_rows(
        histories.ungranted_rewards(spark, source).select("referral_id", "state"),
        [("a", "no_log"), ("b", "never_granted"), ("c", "disputed"), ("d", "revoked")],
    )


def test_transition_duration_starts_at_first_row_with_previous_status(spark):
    states = [("a", 1, "1"), ("a", 2, "1"), ("a", 3, "2"), ("b", 1, "1"), ("b", 2, "2")]
    rows = [
        referral(key, f"2024-05-0{day}", user_referral_status_id=status)
        for key, day, status in states
    ]
    result_df = histories.status_transitions(spark, tables(spark, user_referrals=rows))
    assert_same_rows(result_df, [(1, 2, 2, 36.0)])


def test_ledger_carries_running_balance_across_local_months(spark):
    logs = [
        log("a", "2024-04-30 16:59:59"),
        log("a", "2024-04-30 17:00:00", "f"),
        log("b"),
    ]
    assert_same_rows(
        histories.reward_ledger(
            spark,
            build_earned_reward_tables(
                spark, "ab", user_referral_logs=[*logs, log("b")]
            ),
        ),
        [("NORTH", "2024-04", 10, 0, 10), ("NORTH", "2024-05", 10, 10, 10)],
    )


def test_referral_is_attributed_to_club_of_earliest_payment(spark):
    payment_cases = [("a", "02", "south"), ("a", "03", "north"), ("b", "02", "South")]
    payments = [
        payment(key, f"2024-05-{day}", transaction_location=club)
        for key, day, club in payment_cases
    ]
    result_df = performance.cross_club_referrals(
        spark, build_earned_reward_tables(spark, "abc", paid_transactions=payments)
    )
    assert_same_rows(result_df, [("NORTH", "SOUTH", 2, 20)])


def test_lead_referred_under_another_source_is_uncredited(spark):
    leads = [
        {"lead_id": key, "source_category": "Event", "created_at": "2024-01-09"}
        for key in "xyz"
    ]
    rows = [
        referral(
            "a", referee_id="x", referral_source="Lead", user_referral_status_id="1"
        ),
        referral("b", referee_id="y", referral_source="User Sign Up"),
    ]
    result_df = performance.lead_funnel(
        spark, tables(spark, user_referrals=rows, lead_log=leads)
    )
    assert_same_rows(result_df, [("2024-01", "Event", 3, 2, 1, 1)])


def test_referee_outcomes_track_conversion_to_referrer(spark):
    rows = [referral(key, referee_id=referee) for key, referee in zip("abc", "bxy")]
    source = tables(
        spark, user_referrals=rows, user_logs=[member("b"), member("x", "2024-06-01")]
    )
    assert_same_rows(
        performance.referee_outcomes(spark, source), [("2024-05", None, 3, 2, 1, 1)]
    )


def test_expiring_rewards_window_includes_day_30(spark):
    expiry_dates = {
        "a": "2024-06-01",
        "b": "2024-06-02",
        "c": "2024-07-01",
        "d": "2024-07-02",
    }
    source = build_earned_reward_tables(
        spark, "abcd", user_logs=[member(*item) for item in expiry_dates.items()]
    )
    expected = [("b", "b", 10, date(2024, 6, 2)), ("c", "c", 10, date(2024, 7, 1))]
    assert_same_rows(verdicts.expiring_rewards(spark, source), expected)


def test_current_profile_resolves_conflict_caused_by_superseded_profile(spark):
    source = build_earned_reward_tables(
        spark, "ab", user_logs=[member("a", "2024-01-01"), member("a"), member("b")]
    )
    assert_same_rows(
        verdicts.superseded_row_effects(spark, source), [("a", "conflict", "valid")]
    )


def test_only_same_year_rule_changes_verdict_for_payment_one_year_late(spark):
    source = build_earned_reward_tables(
        spark, "ab", paid_transactions=[payment("a", "2025-05-02"), payment("b")]
    )
    assert_same_rows(
        verdicts.rule_change_effects(spark, source), [("same_year", True, None, 1, 1)]
    )


def test_refund_is_reported_unless_followed_by_new_payment(spark):
    refunds = [payment(key, "2024-05-09", "REFUNDED") for key in "ab"]
    source = build_earned_reward_tables(
        spark,
        "abc",
        paid_transactions=[*map(payment, "abc"), *refunds, payment("b", "2024-05-10")],
    )
    expected = [("a", "a", "a", 10, datetime(2024, 5, 3), datetime(2024, 5, 9))]
    assert_same_rows(histories.refunded_rewards(spark, source), expected)


def test_drift_equal_to_threshold_does_not_alert(spark):
    categories_by_month = {
        "01": ["Online"] * 100,
        "02": ["Online"] * 97 + [None] * 3,
        "03": ["online"],
    }
    leads = [
        {"created_at": f"2024-{month}-15", "source_category": category}
        for month, categories in categories_by_month.items()
        for category in categories
    ]
    result_df = monitoring.source_drift_check(spark, tables(spark, lead_log=leads))
    assert_same_rows(
        result_df.drop("table_name", "column_name"),
        [
            ("2024-01", 100, None, None, False),
            ("2024-02", 100, 0.03, 1, False),
            ("2024-03", 1, 1.0, 1, True),
        ],
    )


def test_grant_and_repeat_referral_windows_include_upper_bound(spark):
    repeat_times = {
        "a": "2024-04-07",
        "b": "2024-04-07 00:00:01",
        "c": "2024-01-08",
        "d": "2024-02-01",
    }
    rows = [referral(key, "2024-01-01") for key in repeat_times]
    rows += [
        referral(key * 2, referral_at, referrer_id=key, user_referral_status_id="1")
        for key, referral_at in repeat_times.items()
    ]
    logs = [
        log("a", "2024-01-08"),
        log("b", "2024-01-02"),
        log("c", "2024-01-08 00:00:01"),
    ]
    source = tables(
        spark,
        user_referrals=[*rows, referral("e", "2024-01-02")],
        user_referral_logs=logs,
    )
    assert_same_rows(
        monitoring.reward_grant_effect(spark, source), [(None, 2, 3, 0.5, 1 / 3)]
    )


def test_review_queue_ranks_by_findings_and_reward_days_per_club(spark, tmp_path):
    rows = [
        referral("a", referee_id="a", referee_phone="1"),
        referral(
            "b",
            "2024-05-01 01:00:00",
            referee_id="c",
            referee_phone="1",
            transaction_id="a",
        ),
        referral("c", referee_id="b", referral_reward_id="2"),
        referral("d", transaction_id=None),
        referral("e"),
        referral("f", referee_id="f"),
    ]
    source = build_earned_reward_tables(
        spark,
        "abcdef",
        user_referrals=rows,
        user_logs=[*map(member, "abcef"), member("d", club="south")],
        user_referral_logs=[*map(log, "abcdef"), log("f", granted="f")],
    )
    stale_table = BatchTable(spark, tmp_path, {"referral_id": "string"})
    stale_table.write(spark.range(1).select(lit("old").alias("referral_id")))
    assert_same_rows(
        reward_review_queue(spark, source, path=str(tmp_path)).drop("referrer_id"),
        [
            ("b", "NORTH", 1, "valid", 10, "shared_payment,repeat,ring"),
            ("c", "NORTH", 2, "valid", 30, "ring"),
            ("a", "NORTH", 3, "valid", 10, "self"),
            ("d", "SOUTH", 1, "invalid", 10, "audit"),
        ],
    )


def test_union_of_active_and_archive_matches_full_audit_after_failure(
    spark, tmp_path, mess, monkeypatch
):
    stores = ReferralStores(spark, mess, str(tmp_path))
    stores.load()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(stores._ledger, "overwrite", lambda *_: 1 / 0)
        stores.archive(datetime.fromisoformat("2024-05-03T00:00:00+00:00"))
    assert stores.contents().filter(col("store") == ARCHIVE).count() == 0
    for day in ("2024-03-15", "2024-05-20"):
        stores.archive(datetime.fromisoformat(f"{day}T00:00:00+00:00"))
    active_df, archived_df = (
        audited_rows(spark, stores.tables(store), PERIOD_CLOSE)
        for store in (ACTIVE, ARCHIVE)
    )
    assert stores.contents().filter(col("store") == ARCHIVE).count() > 0
    assert_same_rows(active_df.union(archived_df), run_sql(mess, "FROM report"))


def test_unclaimed_payments_are_greedily_matched_to_closest_referrals(spark):
    rng = random.Random(5)

    def random_day() -> datetime:
        return datetime(2024, 5, rng.randint(1, 25))

    unmatched_referrals = {
        f"r{n:02}": (rng.choice("ab"), random_day(), random_day()) for n in range(30)
    }
    unclaimed_payments = {
        f"t{n:02}": (rng.choice("ab"), random_day()) for n in range(24)
    }
    candidate_pairs = sorted(
        (end - paid_at, referral_id, transaction_id, paid_at)
        for referral_id, (club, start, end) in unmatched_referrals.items()
        for transaction_id, (location, paid_at) in unclaimed_payments.items()
        if club == location and start < paid_at <= end
    )
    matches = {}
    for _, referral_id, transaction_id, paid_at in candidate_pairs:
        if (
            referral_id not in matches
            and (transaction_id, paid_at) not in matches.values()
        ):
            matches[referral_id] = (transaction_id, paid_at)

    rows = [
        referral(
            key, str(start), updated_at=str(end), referrer_id=club, transaction_id=None
        )
        for key, (club, start, end) in unmatched_referrals.items()
    ]
    payments = [
        payment(key, str(paid_at), transaction_location=club)
        for key, (club, paid_at) in unclaimed_payments.items()
    ]
    source = tables(
        spark,
        user_referrals=[*rows, referral("claimed")],
        user_logs=[member(club, club=club) for club in "ab"],
        paid_transactions=[
            *payments * 2,
            payment("claimed", "2024-05-12", transaction_location="a"),
        ],
    )
    candidate_counts = Counter(key for _, key, _, _ in candidate_pairs)
    expected = [
        (key, candidate_counts[key], *matches.get(key, (None, None)))
        for key in unmatched_referrals
    ]
    assert_same_rows(unclaimed_payment_matches(spark, source), expected)
