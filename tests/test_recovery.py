"""Test that results are unchanged when an executor fails and its shuffle output is lost."""

import pytest

from rewardlens.catalog import REPORTS
from rewardlens.sources.schemas import REPORT_ID
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.session import get_persisted_rdd_ids, drop_first_map_outputs


@pytest.mark.parametrize(
    "name",
    [
        "closing_audit_report",
        "audit_review_sample",
        "grant_state_periods",
        "late_log_arrivals",
        "referral_velocity",
        "identity_clusters",
    ],
)
def test_lost_shuffle_output_is_recomputed_with_same_result(cluster_like, mess, name):
    persisted_before = get_persisted_rdd_ids(cluster_like)
    report_df = REPORTS[name](cluster_like, mess).drop(REPORT_ID)
    drop_first_map_outputs(cluster_like)
    expected = collect_rows(report_df)
    assert expected and get_persisted_rdd_ids(cluster_like) <= persisted_before
    assert drop_first_map_outputs(cluster_like) > 0
    assert_same_rows(report_df, expected)
