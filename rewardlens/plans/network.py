"""Referral graph analyses: sponsor lineage, referral rings, identity resolution and PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    isnull,
    posexplode,
    struct,
    when,
)

from rewardlens.functions.text import phone_digits
from rewardlens.operators.components import (
    connected_components,
    strongly_connected_components,
    join_node_attributes,
)
from rewardlens.operators.forests import compute_subtree_stats, find_roots
from rewardlens.operators.joins import join_evenly
from rewardlens.operators.pagerank import pagerank
from rewardlens.plans.entities import current_referrals, select_cleaned
from rewardlens.sources.schemas import MEMBERS, REFERRALS
from rewardlens.sources.scratch import ScratchTable
from rewardlens.sources.tables import Source, Tables, open_tables


def _exclude_self_referrals(tables: Tables) -> DataFrame:
    referrals = current_referrals(tables, "referral_at", "referrer_id", "referee_id")
    return referrals.filter("referrer_id != referee_id")


def _links(tables: Tables, src: str, dst: str) -> DataFrame:
    edges = _exclude_self_referrals(tables).select(
        col(src).alias("src"), col(dst).alias("dst")
    )
    return ScratchTable(edges.distinct()).rows


def _build_referral_forest(tables: Tables) -> DataFrame:
    """Return one ``node`` per person, with their earliest referrer as ``parent``."""
    referral = struct(
        isnull("referral_at"), "referral_at", "referral_id", "referrer_id"
    )
    nodes = _exclude_self_referrals(tables).select(
        referral.alias("claim"),
        posexplode(array("referrer_id", "referee_id")).alias("role", "node"),
    )
    first_referral = F.min(when(col("role") == 1, col("claim")))
    return nodes.groupBy("node").agg(first_referral["referrer_id"].alias("parent"))


def referral_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's sponsor, root ancestor and depth in the referral tree.

    Root and generation are null for people in a sponsor cycle and for their descendants.
    """
    return find_roots(_build_referral_forest(open_tables(spark, source))).select(
        col("node").alias("person_id"),
        col("parent").alias("sponsor_id"),
        col("root").alias("root_id"),
        col("depth").cast("int").alias("generation"),
    )


def referral_downline(spark: SparkSession, source: Source) -> DataFrame:
    """Count each sponsor's direct referees and total descendants."""
    subtree_stats = compute_subtree_stats(
        _build_referral_forest(open_tables(spark, source))
    )
    return subtree_stats.filter("children > 0").select(
        col("node").alias("person_id"),
        col("children").alias("direct_referees"),
        col("descendants").alias("downline"),
        col("height").cast("int").alias("depth"),
    )


def referral_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Find people in referral rings: strongly connected components of the referral graph."""
    edges = _links(open_tables(spark, source), "referrer_id", "referee_id")
    components = ScratchTable(strongly_connected_components(edges)).rows
    # Every node in a ring has an outgoing edge within it, so internal edges cover all its nodes.
    rings = (
        join_node_attributes(edges, components, "component")
        .filter("at_src = at_dst")
        .groupBy(col("at_src").alias("component"))
        .agg(
            F.min("src").alias("ring_id"),
            count_distinct("src").alias("ring_size"),
            count("*").alias("ring_links"),
        )
    )
    return join_evenly(components, rings, ["component"]).select(
        col("node").alias("person_id"), "ring_id", "ring_size", "ring_links"
    )


def identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster member and referee ids by shared phone numbers to find likely duplicate people."""
    tables = open_tables(spark, source)
    member_phones = select_cleaned(tables[MEMBERS], MEMBERS, "user_id", "phone_number")
    referee_phones = select_cleaned(
        tables[REFERRALS], REFERRALS, "referee_id", "referee_phone"
    )
    node_phones = ScratchTable(
        member_phones.union(referee_phones)
        .select(
            col("user_id").alias("node"),
            phone_digits(col("phone_number")).alias("phone"),
        )
        .distinct()
        .dropna()
    ).rows
    # Link all users of a phone number to one hub node to avoid generating every pair.
    hubs = node_phones.groupBy("phone").agg(
        F.min("node").alias("dst"), count("*").alias("users")
    )
    edges = join_evenly(
        node_phones, hubs.filter("users > 1"), ["phone"]
    ).withColumnRenamed("node", "src")
    components = ScratchTable(connected_components(edges)).rows
    clusters = (
        join_evenly(node_phones, components, ["node"])
        .groupBy("component")
        .agg(
            F.min("node").alias("cluster_id"),
            count_distinct("node").alias("cluster_size"),
            count_distinct("phone").alias("cluster_phones"),
        )
    )
    return join_evenly(components, clusters, ["component"]).select(
        col("node").alias("person_id"), "cluster_id", "cluster_size", "cluster_phones"
    )


def referrer_influence(
    spark: SparkSession, source: Source, iterations: int = 15
) -> DataFrame:
    """Compute PageRank over edges from referees to their referrers; the scores sum to 1."""
    edges = _links(open_tables(spark, source), "referee_id", "referrer_id")
    return pagerank(edges, iterations).toDF("person_id", "influence", "direct_referees")
