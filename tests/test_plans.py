"""Test physical plan properties that affect performance at scale."""

import re
from functools import partial
from itertools import pairwise

import pytest
from pyspark.sql.functions import broadcast

from rewardlens.catalog import REPORTS
from rewardlens.operators.joins import lookup_all
from rewardlens.plans import enrichment
from rewardlens.plans.cleaned import clean_table
from rewardlens.plans.enrichment import with_payment, with_referrer
from rewardlens.plans.entities import current_referrals
from rewardlens.sources.schemas import MEMBERS, PAYMENTS, REFERRALS
from rewardlens.sources.tables import open_tables
from tests.support.session import get_final_plan, get_initial_plan


@pytest.mark.parametrize(
    "name",
    [
        "audit_report",
        "verdict_rollup",
        "column_profile",
        "orphan_references",
        "referral_feed_scan",
        "grant_state_at_payment",
        "daily_referral_trend",
        "referral_velocity",
        "similar_referee_names",
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(cluster_like, mess, name):
    plan = get_initial_plan(REPORTS[name](cluster_like, mess))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def find_unbounded_broadcasts(plan: str) -> list[str]:
    """Return broadcast inputs that are not a top-N limit, ignoring Filter and Project nodes."""
    nodes = [line.lstrip(" :+-") for line in plan.splitlines()]
    nodes = [node for node in nodes if not node.startswith(("Filter", "Project"))]
    return [
        child
        for node, child in pairwise(nodes)
        if node.startswith("BroadcastExchange")
        and not child.startswith("TakeOrderedAndProject")
    ]


def test_audit_forces_only_bounded_broadcasts(cluster_like, mess):
    plan = get_initial_plan(REPORTS["audit_report"](cluster_like, mess))
    assert "BroadcastExchange" in plan
    assert find_unbounded_broadcasts(plan) == []
    assert "SinglePartition" not in plan


def test_detects_unbounded_broadcast(cluster_like):
    df = cluster_like.range(9)
    assert find_unbounded_broadcasts(
        get_initial_plan(df.join(broadcast(df.where("id > 1")), "id"))
    )


@pytest.mark.parametrize("join", [with_referrer, with_payment])
def test_hot_key_detection_does_not_rescan_tables(
    cluster_like, mess, monkeypatch, join
):
    monkeypatch.setattr(enrichment, "lookup_all", partial(lookup_all, pairs_per_salt=2))
    tables = open_tables(cluster_like, mess)
    lookup_spec = MEMBERS if join is with_referrer else PAYMENTS
    plan = get_final_plan(
        join(
            clean_table(tables[REFERRALS], REFERRALS),
            clean_table(tables[lookup_spec], lookup_spec),
        )
    )
    assert "BroadcastHashJoin" in plan
    assert plan.count("FileScan") == 2


@pytest.mark.parametrize(
    "name, step",
    [
        ("clean_grant_logs", "partial_max"),
        ("clean_leads", "WindowGroupLimit .* Partial"),
    ],
)
def test_rows_are_partially_deduplicated_before_shuffle(spark, mess, name, step):
    assert re.search(step, get_initial_plan(REPORTS[name](spark, mess)))


def test_current_referrals_prunes_unused_columns(spark, mess):
    plan = get_initial_plan(current_referrals(open_tables(spark, mess), "referrer_id"))
    assert "referrer_id" in plan
    assert "referee_name" not in plan
