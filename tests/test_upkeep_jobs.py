"""Test output and idempotency of incremental load, correction, timezone and audit trail jobs."""

from datetime import datetime

import pytest

from rewardlens.jobs.corrections import corrected_log, grant_correction_job
from rewardlens.jobs.deliveries import IncrementalAuditStore
from rewardlens.jobs.trails import referral_audit_trail, read_audit_trails
from rewardlens.jobs.zone_repair import payment_zone_repair
from rewardlens.plans.verdicts import referral_verdicts
from rewardlens.programme import PERIOD_CLOSE
from rewardlens.sources.schemas import (
    FEED,
    REFERRALS,
    REPORT_COLUMNS,
    REPORT_ID,
    VERDICT,
)
from rewardlens.sources.stored import stored_table
from tests.support.cases import build_earned_reward_tables, log, payment, referral
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.session import create_raw_df
from tests.support.tables import csv_line


def create_feed_df(spark, file_name: str, *rows: dict):
    lines = [
        "header",
        *(csv_line([row.get(column) for column in REFERRALS.columns]) for row in rows),
    ]
    feed_rows = [
        dict(zip(FEED.columns, (file_name, *line))) for line in enumerate(lines, 1)
    ]
    return create_raw_df(spark, FEED.name, feed_rows)


def test_incremental_load_is_consistent_after_failure_and_out_of_order_files(
    spark, tmp_path, monkeypatch
):
    source = build_earned_reward_tables(spark, "ab")
    store = IncrementalAuditStore(spark, str(tmp_path))
    failed_referral = referral(
        "b", updated_at="2024-05-09", user_referral_status_id="3"
    )
    first_feed_df = create_feed_df(spark, "1.csv", referral("a"), failed_referral)
    second_feed_df = create_feed_df(
        spark, "2.csv", failed_referral, referral("c"), referral("d", "never")
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store._referrals, "write", lambda *_: 1 / 0)
        store.take_in(source, second_feed_df, PERIOD_CLOSE)
    assert_same_rows(
        store.report().select("referral_id", VERDICT), [("a", True), ("b", True)]
    )
    assert store.quarantine().count() == 0

    store.take_in(source, second_feed_df)
    store.take_in(source, first_feed_df.union(second_feed_df))
    assert_same_rows(
        store.changes(),
        [
            ("a", "unchanged", None, None, "valid", "valid"),
            ("b", "updated", "1.csv", 3, "valid", "invalid"),
            ("c", "new", "2.csv", 3, None, "invalid"),
        ],
    )
    assert_same_rows(store.quarantine().drop("line_text"), [("2.csv", 4, "bad_time")])
    ids = collect_rows(store.report().select(REPORT_ID))
    assert (
        store.report().dtypes == list(REPORT_COLUMNS.items())
        and len(set(ids)) == len(ids) == 3
    )


def test_grant_corrections_resolve_referrals_and_are_idempotent(spark, tmp_path):
    # a is earned and granted, b and c are earned but not granted, d was paid too early,
    # and e is undecided.
    logs = [log("a"), log("b", "2024-07-01 10:00:00.5+07:00", "f"), log("d"), log("e")]
    payments = [
        *map(payment, "abc"),
        payment("d", "2024-04-01"),
        payment("e", status="REFUNDED"),
    ]
    source = build_earned_reward_tables(
        spark, "abcde", user_referral_logs=logs, paid_transactions=payments
    )
    expected = [
        ("b", "grant", 5, datetime(2024, 7, 1, 3, 0, 1, 500_000), 10),
        ("c", "grant", 6, datetime(2024, 6, 1), 10),
        ("d", "revoke", 7, datetime(2024, 6, 1), 10),
    ]
    for _ in range(2):
        assert_same_rows(
            grant_correction_job(spark, source, path=str(tmp_path)), expected
        )

    corrected_log_df = corrected_log(spark, str(tmp_path))
    assert_same_rows(corrected_log_df.filter("id < 5"), source["user_referral_logs"])
    verdicts_df = referral_verdicts(
        spark, source | {"user_referral_logs": corrected_log_df}
    )
    assert_same_rows(
        verdicts_df.select("referral_id", "outcome"),
        list(zip("abcde", ["valid", "valid", "valid", "invalid", "undecided"])),
    )


def test_timezone_repair_uses_most_frequent_timezone_of_distinct_payments(
    spark, tmp_path
):
    def make_payment(
        transaction_id: str, location: str | None, timezone: str | None
    ) -> dict:
        return payment(
            transaction_id, transaction_location=location, timezone_transaction=timezone
        )

    valid_rows = [make_payment("x", "Bali", "Asia/Jayapura")] * 3
    valid_rows += [make_payment(key, "bali ", " Asia/Makassar") for key in "yz"]
    invalid_rows = [make_payment("a", "BALI", None)] * 2 + [
        make_payment("b", None, "Mars/Olympus")
    ]
    source = build_earned_reward_tables(
        spark, "ab", paid_transactions=valid_rows + invalid_rows
    )
    path = str(tmp_path)
    assert_same_rows(
        payment_zone_repair(spark, source, path=path),
        [("a", "BALI", None, "Asia/Makassar", datetime(2024, 5, 2, 8), 1)] * 2
        + [("b", None, "Mars/Olympus", None, None, 0)],
    )
    repaired_rows = (
        valid_rows
        + [make_payment("a", "BALI", "Asia/Makassar")] * 2
        + [make_payment("b", None, None)]
    )
    first_run_df = stored_table(spark, path).read()
    payment_zone_repair(spark, source | {"paid_transactions": first_run_df}, path=path)
    for stored_df in (first_run_df, stored_table(spark, path).read()):
        assert_same_rows(
            stored_df, create_raw_df(spark, "paid_transactions", repaired_rows)
        )


def test_audit_trail_is_deduplicated_and_ordered_after_rerun(spark, tmp_path):
    lead_fields = {"referral_source": "Lead", "referee_id": "p"}
    referral_rows = [
        referral("a", user_referral_status_id="1", **lead_fields),
        referral("a ", updated_at="2024-05-02", **lead_fields),
        referral("b", referee_id="p"),
    ]
    source = build_earned_reward_tables(
        spark,
        "ab",
        user_referrals=referral_rows,
        user_referral_logs=[
            log("a"),
            log("a"),
            log("a", granted="?"),
            log("a", "soon", "f"),
        ],
        lead_log=[
            {"lead_id": "p", "source_category": "Event", "created_at": "2024-05-01"}
        ],
    )
    for _ in range(2):
        referral_audit_trail(spark, source, str(tmp_path))
    may_1, may_2, may_3 = (datetime(2024, 5, day) for day in (1, 2, 3))
    events = [
        ("lead", may_1, "Event"),
        ("referred", may_1, "Lead"),
        ("status", may_1, "Menunggu"),
        ("payment", may_2, "Paid"),
        ("status", may_2, "Berhasil"),
        ("grant", may_3, "true"),
        ("grant", may_3, None),
        ("grant", None, "false"),
    ]
    expected = [
        ("a", sequence_number, *event)
        for sequence_number, event in enumerate(events, 1)
    ]
    assert_same_rows(read_audit_trails(spark, str(tmp_path), ["a"]), expected)
