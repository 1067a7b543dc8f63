"""Check streaming jobs against brute-force results, with restarts, replays and late data."""

from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq

from rewardlens.cli import main
from rewardlens.programme import PERIOD_CLOSE
from rewardlens.sources.schemas import FEED, GRANT_LOGS, PAYMENTS, REFERRALS, STATUSES
from rewardlens.sources.streams import read_feed_stream, read_table_stream
from rewardlens.sources.tables import open_tables
from rewardlens.streaming import activity, audit, grants, ingest, payments
from tests.support.compare import run_sql, assert_same_rows, collect_rows
from tests.support.session import create_raw_df
from tests.support.tables import STATUS_ROWS, create_arrow_table, write_tables


class StreamingJobHarness:
    """Run a streaming job repeatedly, adding files to its input directories between runs."""

    def __init__(self, spark, base_dir: Path, job, *specs):
        self.spark = spark
        self.job = job
        self.path = str(base_dir / "job")
        self.inboxes = {spec.name: (spec, base_dir / spec.name) for spec in specs}
        for _, input_dir in self.inboxes.values():
            input_dir.mkdir()

    def deliver(self, **tables) -> None:
        for name, rows in tables.items():
            input_dir = self.inboxes[name][1]
            pq.write_table(
                create_arrow_table(name, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )

    def resume(self) -> None:
        streams = [
            read_table_stream(self.spark, input_dir, spec, "parquet", files_per_batch=1)
            for spec, input_dir in self.inboxes.values()
        ]
        self.job(*streams, path=self.path).awaitTermination()

    def forget_last_batch(self) -> None:
        """Delete the last checkpoint commit to simulate a crash after the tables were written."""
        commits_dir = Path(self.path, "checkpoint", "commits")
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def replay(self, tables: dict) -> str:
        """Process the tables in three batches, with a restart that replays the second batch."""
        for batch_index in range(3):
            self.deliver(
                **{name: tables[name][batch_index::3] for name in self.inboxes}
            )
            if batch_index == 1:
                self.resume()
                self.forget_last_batch()
        self.resume()
        return self.path


def test_hourly_counts(spark, tmp_path, mess, mess_rows):
    path = StreamingJobHarness(
        spark, tmp_path, activity.count_hourly_referrals, REFERRALS
    ).replay(mess_rows)
    referrals = run_sql(
        mess, "SELECT referral_id, referral_at, referral_source FROM referrals"
    )
    entries = {
        (referral_id, referral_at.replace(minute=0, second=0, microsecond=0), source)
        for referral_id, referral_at, source in referrals
        if referral_id and referral_at
    }
    counts = Counter(entry[1:] for entry in entries)
    assert_same_rows(
        activity.hourly_table(spark, path).read(),
        [(*key, count) for key, count in counts.items()],
    )


def test_sessions(spark, tmp_path, mess, mess_rows):
    path = StreamingJobHarness(
        spark, tmp_path, activity.track_sessions, REFERRALS
    ).replay(mess_rows)
    events = run_sql(
        mess, "SELECT DISTINCT referrer_id, referral_at, referral_id FROM referrals"
    )
    sessions, gap = [], timedelta(minutes=30)
    for referrer_id, referral_at, _ in sorted(filter(all, events)):
        if (
            sessions
            and sessions[-1][0] == referrer_id
            and referral_at - sessions[-1][2] <= gap
        ):
            sessions[-1][2:] = referral_at, sessions[-1][3] + 1
        else:
            sessions.append([referrer_id, referral_at, referral_at, 1])
    assert_same_rows(activity.session_table(spark, path).read(), sessions)


def test_late_referral_merges_two_sessions(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, activity.track_sessions, REFERRALS)
    for event_times, expected in ((["10:00", "11:00"], [1, 1]), (["10:30"], [3])):
        rows = [
            {
                "referral_id": time,
                "referrer_id": "u",
                "referral_at": f"2024-05-01 {time}:00",
            }
            for time in event_times
        ]
        harness.deliver(user_referrals=rows)
        harness.resume()
        sessions = activity.session_table(spark, harness.path).read().collect()
        assert [session.referrals for session in sessions] == expected


def test_grant_states(spark, tmp_path, mess, mess_rows):
    path = StreamingJobHarness(
        spark, tmp_path, grants.track_grant_states, GRANT_LOGS
    ).replay(mess_rows)
    logs = run_sql(
        mess, "SELECT user_referral_id, created_at, is_reward_granted FROM grant_log"
    )
    histories = defaultdict(list)
    for referral_id, created_at, granted in logs:
        histories[referral_id].append((created_at, bool(granted)))
    histories.pop(None)
    expected = []
    for referral_id, history in histories.items():
        latest_at = max((ts for ts, _ in history if ts), default=None)
        latest_flags = [granted for ts, granted in history if ts == latest_at]
        first_granted_at = min(
            (ts for ts, granted in history if ts and granted), default=None
        )
        expected.append(
            (
                referral_id,
                latest_at,
                any(latest_flags),
                all(latest_flags),
                first_granted_at,
            )
        )
    assert_same_rows(grants.grant_state_table(spark, path).read(), expected)


def test_alerts_open_as_event_time_advances_and_close_on_late_arriving_grant(
    spark, tmp_path
):
    job = partial(
        grants.watch_overdue_grants,
        statuses=create_raw_df(spark, STATUSES.name, STATUS_ROWS),
    )
    harness = StreamingJobHarness(spark, tmp_path, job, REFERRALS, GRANT_LOGS)

    def get_open_alerts_after(*logs):
        rows = [
            dict(zip(("user_referral_id", "created_at", "is_reward_granted"), log))
            for log in logs
        ]
        harness.deliver(user_referral_logs=rows)
        harness.resume()
        return sorted(
            row.referral_id for row in grants.open_alerts(spark, harness.path).collect()
        )

    successful_referral = {
        "updated_at": "2024-05-01",
        "user_referral_status_id": "2",
        "referral_reward_id": "1",
    }
    harness.deliver(
        user_referrals=[
            successful_referral | {"referral_id": "late"},
            successful_referral | {"referral_id": "timely"},
            successful_referral
            | {"referral_id": "pending", "user_referral_status_id": "1"},
            successful_referral
            | {"referral_id": "unrewarded", "referral_reward_id": "null"},
        ]
    )
    assert get_open_alerts_after(("other", "2024-05-04 00:00:00", "f")) == []
    assert get_open_alerts_after((None, "2024-05-04 00:00:01", "f")) == [
        "late",
        "timely",
    ]
    harness.forget_last_batch()
    late_arrivals = ("timely", "2024-05-04 00:00:00", "t"), (
        "late",
        "2024-05-04 00:00:01",
        "t",
    )
    assert get_open_alerts_after(*late_arrivals) == ["late"]


def test_payment_matches(spark, tmp_path, mess, mess_rows):
    path = StreamingJobHarness(
        spark, tmp_path, payments.match_payments, REFERRALS, PAYMENTS
    ).replay(mess_rows)
    paid_rows = run_sql(mess, "FROM paid_rows")
    claims = run_sql(
        mess, "SELECT DISTINCT referral_id, transaction_id, referral_at FROM referrals"
    )
    expected = []
    for claim in filter(all, claims):
        _, transaction_id, referral_at = claim
        paid_times_in_window = [
            paid_at
            for key, paid_at in paid_rows
            if key == transaction_id
            and referral_at < paid_at <= referral_at + timedelta(days=30)
        ]
        expected.append(
            (
                *claim,
                min(paid_times_in_window, default=None),
                bool(paid_times_in_window),
            )
        )
    assert_same_rows(payments.match_table(spark, path).read(), expected)


def test_streaming_audit_matches_batch_audit(spark, tmp_path, mess, mess_rows):
    job = partial(audit.audit_arrivals, standing=mess, as_of=PERIOD_CLOSE)
    path = StreamingJobHarness(spark, tmp_path, job, REFERRALS).replay(mess_rows)
    assert_same_rows(
        audit.audited_table(spark, path).read(), run_sql(mess, "FROM report")
    )


def test_audit_rereads_static_tables_for_each_micro_batch(spark, tmp_path):
    static_dir = tmp_path / "standing"
    job = partial(
        audit.audit_arrivals, standing=open_tables(spark, write_tables(static_dir))
    )
    harness = StreamingJobHarness(spark, tmp_path, job, REFERRALS)
    for referral_id, status in (("early", "PAID"), ("late", "REFUNDED")):
        payment = {"transaction_id": "t1", "transaction_status": status}
        write_tables(static_dir, paid_transactions=[payment])
        harness.deliver(
            user_referrals=[{"referral_id": referral_id, "transaction_id": "t1"}]
        )
        harness.resume()
    audited_df = audit.audited_table(spark, harness.path).read()
    assert_same_rows(
        audited_df.select("referral_id", "transaction_status"),
        [("early", "Paid"), ("late", "Refunded")],
    )


def test_feed_ingestion_deduplicates_redelivered_files(
    spark, tmp_path, mess, mess_rows
):
    files = defaultdict(str)
    for line in mess_rows[FEED.name]:
        files[line["file_name"]] += line["line_text"] + "\n"
    input_dir = tmp_path / "inbox" / FEED.name
    path = str(tmp_path / "job")
    (input_dir / "again").mkdir(parents=True)
    file_names = sorted(files)

    for name in file_names[2:]:
        (input_dir / name).write_text(files[name], encoding="utf-8")
    ingest.ingest_feed(
        read_feed_stream(spark, input_dir, files_per_batch=1), path
    ).awaitTermination()
    for name in file_names:
        (input_dir / "again" / name).write_text(
            files[name], encoding="utf-8", newline="\r\n"
        )
    assert (
        main(["stream", "feed", "--inbox", str(input_dir.parent), "-o", path], spark)
        == 0
    )

    valid_rows_sql = """
        WITH delivered AS (FROM sound_lines)
        FROM (WITH user_referrals AS (FROM delivered), {shared}
              SELECT DISTINCT * FROM referrals WHERE referral_id IS NOT NULL)
    """
    invalid_lines_sql = """
        SELECT file_name, line_no, line_text FROM feed_fields
        WHERE field_count IS DISTINCT FROM 11 OR as_text(referral_id) IS NULL
    """
    assert_same_rows(
        ingest.ingested_table(spark, path).read(), run_sql(mess, valid_rows_sql)
    )
    quarantined_df = ingest.quarantine_table(spark, path).read().select(*FEED.columns)
    assert_same_rows(quarantined_df, run_sql(mess, invalid_lines_sql))


def test_identical_malformed_lines_from_different_files_are_all_quarantined(
    spark, tmp_path
):
    files = {f"d1/{i}.csv": "header\n\nx" for i in range(12)}
    files |= {"d2/0.csv": "header\n\ny", "d3/1.csv": files["d1/1.csv"]}
    for name, content in files.items():
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_text(content)
    ingest.ingest_feed(
        read_feed_stream(spark, tmp_path / "inbox"), tmp_path / "job"
    ).awaitTermination()
    blank_lines_df = (
        ingest.quarantine_table(spark, tmp_path / "job").read().filter("line_no = 2")
    )
    assert_same_rows(
        blank_lines_df.select("file_name"), [(f"{i}.csv",) for i in [0, *range(12)]]
    )


def test_csv_stream_uses_declared_schema(spark, tmp_path):
    input_dir = tmp_path / GRANT_LOGS.name
    input_dir.mkdir()
    (input_dir / "first.csv").write_text(
        ",".join(GRANT_LOGS.columns) + "\n1,r1,2024-05-01,yes\n"
    )
    command = [
        "stream",
        "grants",
        "--inbox",
        str(tmp_path),
        "-o",
        str(tmp_path / "job"),
    ]
    assert main(command, spark) == 0
    states_df = grants.grant_state_table(spark, tmp_path / "job").read()
    assert collect_rows(states_df.select("referral_id", "all_granted")) == [
        ("r1", True)
    ]


def test_uses_rocksdb_state_store_without_changing_session_config(spark, tmp_path):
    config_key = "spark.sql.streaming.stateStore.providerClass"
    original_provider = spark.conf.get(config_key)
    harness = StreamingJobHarness(
        spark, tmp_path, grants.track_grant_states, GRANT_LOGS
    )
    harness.deliver(user_referral_logs=[{"user_referral_id": "r1"}])
    harness.resume()
    assert "RocksDB" in Path(harness.path, "checkpoint", "offsets", "0").read_text()
    assert spark.conf.get(config_key) == original_provider
