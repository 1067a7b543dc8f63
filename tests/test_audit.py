"""Example-based tests for the audit. All members, referees and payments are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import explode, lit, rand, trim

from rewardlens.functions.rules import RewardRules
from rewardlens.plans import cleaned
from rewardlens.plans.audit import (
    audit_report,
    audited_rows,
    closing_audit_report,
    restrict_to_referrals,
    reward_rule_flags,
)
from rewardlens.plans.enrichment import referral_enrichment
from rewardlens.programme import PERIOD_CLOSE
from rewardlens.sources.schemas import (
    REFERRALS,
    REPORT_COLUMNS,
    SOURCE_TABLES,
    MissingInputError,
)
from rewardlens.sources.tables import open_tables
from tests.support.compare import run_sql, assert_same_rows, collect_rows
from tests.support.session import create_raw_df, settings
from tests.support.tables import write_tables

# Baseline for an earned reward. Each case below is (overrides, expected rule flags, verdict).
EARNED_BASELINE = {
    "status": "Berhasil",
    "reward": "10 days",
    "claims": True,
    "paid": "PAID",
    "type": "NEW",
    "paid_at": "2024-05-03 05:00:00",
    "zone": "Asia/Jakarta",
    "expiry": "2024-12-31",
    "deleted": "false",
    "granted": "true",
}
NO_PAYMENT = dict.fromkeys(["paid", "type", "paid_at", "zone"])
CASES = {
    "earned": ({}, "earned", True),
    "pending": (
        {"status": "Menunggu", "reward": None, "claims": False},
        "no_reward_due",
        True,
    ),
    "failed but paid": (
        {"status": "Tidak Berhasil", "reward": None},
        "no_reward_due paid_without_reward",
        True,
    ),
    "pending and paid early": (
        {"status": "Menunggu", "reward": None, "paid_at": "2024-05-01 04:00:00"},
        "no_reward_due payment_before_referral",
        True,
    ),
    "paid a year later": ({"paid_at": "2025-05-03 05:00:00"}, "earned", True),
    "earlier but further east": (
        {"paid_at": "2024-05-01 04:00:00", "zone": "Asia/Jayapura"},
        "earned",
        True,
    ),
    "pending with a reward": ({"status": "Menunggu"}, "reward_without_success", False),
    "status in lower case": ({"status": "berhasil"}, "reward_without_success", False),
    "no claim": ({"claims": False}, "reward_without_transaction", False),
    "paid without status": (
        {"status": None, "reward": None},
        "paid_without_reward",
        False,
    ),
    "zero days": ({"reward": "0 days"}, "success_without_reward", False),
    "one day": (
        {"reward": "1 day"},
        "paid_without_reward success_without_reward",
        False,
    ),
    "paid early": (
        {"paid_at": "2024-05-01 04:00:00"},
        "payment_before_referral",
        False,
    ),
    "refused": ({"granted": "false"}, "reward_not_granted", False),
    "never logged": ({"granted": None}, "reward_not_granted", False),
    "expires on the audit date": ({"expiry": "2024-06-01"}, "", None),
    "deleted": ({"deleted": "true"}, "", None),
    "unknown referrer": ({"expiry": None, "deleted": None}, "", None),
    "paid at the same instant": ({"paid_at": "2024-05-01 05:00:00"}, "", None),
    "paid in the next local month": ({"paid_at": "2024-05-31 17:00:00"}, "", None),
    "no zone": ({"zone": None}, "", None),
    "unknown zone": ({"zone": "Bad/Zone"}, "", None),
    "unmatched claim": (NO_PAYMENT, "", None),
    "rejoined": ({"type": "REJOIN"}, "", None),
    "refunded": ({"paid": "refunded"}, "", None),
    "negative days": ({"reward": "-5 days"}, "", None),
    "pending with zero days": ({"status": "Menunggu", "reward": "0 days"}, "", None),
    "no status": ({"status": None}, "", None),
}


def build_case_tables(*, keep_empty_rows: bool) -> dict[str, list[dict]]:
    """Build one referral per case, omitting all-null lookup rows unless ``keep_empty_rows``."""
    tables = {spec.name: [] for spec in SOURCE_TABLES}
    for index, (case_name, (overrides, _, _)) in enumerate(CASES.items()):
        case, key = EARNED_BASELINE | overrides, str(index)
        tables["user_referrals"].append(
            {
                "referral_id": case_name,
                "referral_at": "2024-05-01T05:00:00Z",
                "referrer_id": key,
                "user_referral_status_id": key,
                "referral_reward_id": key,
                "transaction_id": key if case["claims"] else "null",
            }
        )
        lookup_specs = {
            "user_referral_statuses": ({"id": key}, {"description": "status"}),
            "referral_rewards": ({"id": key}, {"reward_value": "reward"}),
            "user_referral_logs": (
                {"user_referral_id": case_name},
                {"is_reward_granted": "granted"},
            ),
            "user_logs": (
                {"user_id": key},
                {"membership_expired_date": "expiry", "is_deleted": "deleted"},
            ),
            "paid_transactions": (
                {"transaction_id": key},
                {
                    "transaction_status": "paid",
                    "transaction_type": "type",
                    "transaction_at": "paid_at",
                    "timezone_transaction": "zone",
                },
            ),
        }
        for table_name, (join_keys, column_mapping) in lookup_specs.items():
            values = {column: case[field] for column, field in column_mapping.items()}
            if keep_empty_rows or any(values.values()):
                tables[table_name].append(join_keys | values)
    return tables


@pytest.mark.parametrize(
    "keep_empty_rows", [True, False], ids=["null values", "missing rows"]
)
def test_rule_flags_and_verdicts_match_expected(spark, tmp_path, keep_empty_rows):
    data_dir = write_tables(
        tmp_path, **build_case_tables(keep_empty_rows=keep_empty_rows)
    )
    actual = {
        row.referral_id: (
            " ".join(name for name in RewardRules().flags() if row[name]),
            row.verdict,
        )
        for row in reward_rule_flags(spark, data_dir).collect()
    }
    assert actual == {
        name: (flags, verdict) for name, (_, flags, verdict) in CASES.items()
    }


def test_audit_date_defaults_to_today(spark, tmp_path):
    tables = build_case_tables(keep_empty_rows=True)
    tables["user_logs"][0]["membership_expired_date"] = str(
        date.today() - timedelta(days=2)
    )
    data_dir = write_tables(tmp_path, **tables)

    def get_verdict(*as_of):
        report_df = audit_report(spark, data_dir, *as_of)
        return (
            report_df.filter("referral_id = 'earned'").first().is_business_logic_valid
        )

    assert get_verdict() is None
    assert get_verdict(date.today() - timedelta(days=3)) is True


def test_joins_fan_out_on_log_ties_and_member_versions_but_not_leads(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        user_referrals=[
            {
                "referral_id": "r1",
                "referrer_id": "u1",
                "referee_id": "l1",
                "referral_source": "Lead",
            },
            {
                "referral_id": "r2",
                "referee_id": "l1",
                "referral_source": "User Sign Up",
            },
            {"referral_id": "r3", "referee_id": "nobody", "referral_source": "Lead"},
            {"referral_id": None, "referee_id": "l1", "referral_source": "Kiosk"},
        ],
        user_referral_logs=[
            {
                "user_referral_id": "r1",
                "created_at": "2024-05-01 10:00:00",
                "is_reward_granted": "t",
            },
            {
                "user_referral_id": "r1",
                "created_at": "2024-05-01 10:00:00",
                "is_reward_granted": "f",
            },
            {
                "user_referral_id": "r2",
                "created_at": "2024-05-01 10:00:00",
                "is_reward_granted": "f",
            },
            {
                "user_referral_id": "r2",
                "created_at": "2024-05-01 09:00:00",
                "is_reward_granted": "t",
            },
            {
                "user_referral_id": None,
                "created_at": "2024-05-01 09:00:00",
                "is_reward_granted": "t",
            },
        ],
        user_logs=[
            {"user_id": "u1", "homeclub": club} for club in ("café", "café", "north")
        ],
        lead_log=[
            {"id": 10, "lead_id": "l1", "source_category": "Offline"},
            {"id": 9, "lead_id": " l1", "source_category": "Event"},
        ],
    )
    columns = [
        "referral_id",
        "referral_source_category",
        "referrer_homeclub",
        "reward_granted_at",
    ]
    granted_at = datetime(2024, 5, 1, 17)
    assert_same_rows(
        audit_report(spark, data_dir).select(*columns),
        [
            *[
                ("r1", "Event", club, ts)
                for club in ("CAFÉ", "NORTH")
                for ts in (granted_at, None)
            ],
            ("r2", "Online", None, None),
            ("r3", None, None, None),
            (None, None, None, None),
        ],
    )


def test_deduplicates_before_cleaning_values(spark):
    members = [{"user_id": "u1", "name": name} for name in ("Ana", "Ana", "Ana ")]
    result_df = cleaned.clean_members(
        spark, {"user_logs": create_raw_df(spark, "user_logs", members)}
    )
    assert_same_rows(result_df.select("id", "name"), [(1, "Ana"), (3, "Ana")])


def test_null_timestamps_rank_last(spark):
    logs = [
        {
            "user_referral_id": referral_id,
            "created_at": created_at,
            "is_reward_granted": flag,
        }
        for referral_id, created_at, flag in [
            ("a", "2024-05-01", "t"),
            ("a", None, "f"),
            ("b", "junk", "t"),
            ("b", None, "f"),
        ]
    ]
    result_df = cleaned.clean_grant_logs(
        spark, {"user_referral_logs": create_raw_df(spark, "user_referral_logs", logs)}
    )
    assert sorted(row.id for row in result_df.collect()) == [1, 3, 4]


def test_extra_columns_affect_deduplication_and_propagate_to_enriched_view(
    spark, empty
):
    tables = open_tables(spark, empty)
    base_df = create_raw_df(spark, REFERRALS.name, [{"referral_id": "r1"}])
    extended_df = base_df.withColumn(
        "desk.note", explode(lit(["a", " b "]))
    ).withColumn("created_at", lit("2024-05-01"))
    enriched_df = referral_enrichment(
        spark, tables.replacing({REFERRALS.name: extended_df})
    )
    assert_same_rows(
        enriched_df.select("`desk.note`", "created_at"),
        [(note, datetime(2024, 5, 1)) for note in "ab"],
    )


def test_error_names_missing_table_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError, match="user_referrals"):
        cleaned.clean_referrals(spark, tmp_path)
    with pytest.raises(MissingInputError, match="referee_name"):
        cleaned.clean_referrals(
            spark,
            {
                REFERRALS.name: create_raw_df(spark, REFERRALS.name, []).drop(
                    "referee_name"
                )
            },
        )


def test_report_has_expected_schema_and_unique_ids(cluster_like, sample):
    report_df = closing_audit_report(cluster_like, sample)
    assert report_df.dtypes == list(REPORT_COLUMNS.items())
    rows = collect_rows(report_df)
    assert len({row[0] for row in rows} - {None}) == len(rows)
    assert_same_rows([row[1:] for row in rows], run_sql(sample, "SELECT * FROM report"))


def test_audit_is_invariant_to_row_order_duplicates_and_ansi_mode(spark, mess):
    tables = open_tables(spark, mess)
    duplicated_tables = {
        spec.name: tables[spec].union(tables[spec]).orderBy(rand(1))
        for spec in SOURCE_TABLES
    }
    with settings(
        spark,
        {"spark.sql.ansi.enabled": "false", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_same_rows(
            audited_rows(spark, duplicated_tables, PERIOD_CLOSE),
            run_sql(mess, "SELECT * FROM report"),
        )


def test_audit_of_referral_subset_matches_filtered_report(spark, mess):
    tables = open_tables(spark, mess)
    lead_referrals_df = tables[REFERRALS].filter(trim("referral_source") == "Lead")
    assert_same_rows(
        audited_rows(
            spark, restrict_to_referrals(tables, lead_referrals_df), PERIOD_CLOSE
        ),
        run_sql(mess, "SELECT * FROM report WHERE referral_source = 'Lead'"),
    )


def test_cleaned_tables_and_enriched_view_are_queryable_with_sql(spark, mess):
    cleaned.clean_table_set(spark, mess)
    referral_enrichment(spark, mess)
    assert_same_rows(
        spark.sql("SELECT * FROM lead_log"), run_sql(mess, "SELECT * FROM leads")
    )
    assert (
        spark.table("cleaned_data").count()
        == run_sql(mess, "SELECT count(*) FROM enriched")[0][0]
    )
