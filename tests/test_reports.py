"""Compare every report that has a plain SQL equivalent with that query's result in DuckDB."""

import pytest

from rewardlens.catalog import REPORTS, TOPICS
from rewardlens.plans.profiling import column_profile
from rewardlens.plans.sql import get_report_sql
from rewardlens.sources.feed import feed_file_health
from rewardlens.sources.schemas import FEED, REFERRALS, SOURCE_TABLES
from tests.support.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.support.session import create_raw_df

REPORTS_WITH_SQL = [name for name, report in REPORTS.items() if get_report_sql(report)]
AUDIT_STEPS = TOPICS["Single steps of the audit"]
FULL_REPORTS = [name for name in REPORTS_WITH_SQL if name not in AUDIT_STEPS]

# Tested separately because they are approximate, have unspecified IDs or are multi-step algorithms.
REPORTS_WITHOUT_SQL = {
    "audit_report",
    "audited_rows",
    "closing_audit_report",
    "approx_hot_keys",
    "approx_grant_delay_quantiles",
    "approx_programme_reach",
    "reward_review_queue",
    "unclaimed_payment_matches",
    *TOPICS["Models"],
}


def test_every_reference_query_returns_rows_on_dirty_data(mess):
    connection = connect_duckdb(mess)
    results = {
        name: connection.sql(get_report_sql(REPORTS[name])).to_arrow_table()
        for name in REPORTS_WITH_SQL
    }
    assert [name for name, table in results.items() if not table.num_rows] == []


@pytest.mark.parametrize("name", FULL_REPORTS)
def test_matches_sql_on_sample_data(spark, sample, name):
    assert_matches_sql(
        REPORTS[name](spark, sample), get_report_sql(REPORTS[name]), sample
    )


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_matches_sql_on_dirty_data(cluster_like, mess, name):
    assert_matches_sql(
        REPORTS[name](cluster_like, mess), get_report_sql(REPORTS[name]), mess
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_table_set",
        "daily_referral_trend",
        "grant_state_periods",
        "identity_clusters",
        "payment_delay_percentiles",
        "referral_downline",
        "referral_lineage",
        "referral_rings",
        "referrer_concentration",
        "referrer_influence",
        "similar_referee_names",
        "source_quarantine",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty, name):
    assert_matches_sql(
        REPORTS[name](spark, empty), get_report_sql(REPORTS[name]), empty
    )


def test_column_profile_includes_empty_tables(spark, empty):
    columns = [(spec.name, name) for spec in SOURCE_TABLES for name in spec.columns]
    assert_same_rows(
        column_profile(spark, empty),
        [(*column, 0, 0, 0, 0, 0, 0, None) for column in columns],
    )


def test_feed_health_detects_header_mismatch_and_missing_lines(spark):
    columns = list(REFERRALS.columns)
    files = {"reordered": {1: ",".join(reversed(columns)), 2: ""}, "cut": {3: "a,b"}}
    lines = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, file_lines in files.items()
        for line_no, text in file_lines.items()
    ]
    assert_same_rows(
        feed_file_health(spark, {FEED.name: create_raw_df(spark, FEED.name, lines)}),
        [("reordered", False, 0, 1, 1), ("cut", False, 2, 1, 1)],
    )
