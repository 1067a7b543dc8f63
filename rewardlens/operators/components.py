"""Connected and strongly connected components of a graph given as ``src`` and ``dst`` columns.

Both algorithms rank nodes by a hash of their id. Hashed ranks are independent of the graph
topology, which keeps the number of iterations near-logarithmic even on long chains.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from rewardlens.operators.forests import find_roots
from rewardlens.operators.joins import join_evenly, lookup
from rewardlens.operators.stacking import union_by_name
from rewardlens.sources.scratch import ScratchTable

# Trimming continues while an iteration retains at most this fraction of the edges.
_TRIM_RATIO_THRESHOLD = 0.5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a member's id.

    Uses randomised contraction: each iteration maps every node to the lowest-ranked node in its
    neighbourhood, shrinking the graph by a constant fraction, until no edges remain
    (Bögeholz, Brand and Todor, ICDE 2020).
    """
    mappings = []
    edges, edge_count = _checkpoint_edges(
        edges.select("src", "dst").filter("src != dst")
    )
    while edge_count or not mappings:
        min_rank = least(_rank("src", len(mappings)), _rank("dst", len(mappings)))
        mapping = (
            edges.select(
                explode(array("src", "dst")).alias("node"), min_rank.alias("best")
            )
            .groupBy("node")
            .agg(F.min("best")["id"].alias("component"))
        )
        mappings.append(mapping)
        labelled_edges = join_node_attributes(edges, mapping, "component")
        contracted = labelled_edges.filter("at_src != at_dst").select(
            least("at_src", "at_dst").alias("src"),
            greatest("at_src", "at_dst").alias("dst"),
        )
        edges, edge_count = _checkpoint_edges(contracted.distinct())

    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        labels = lookup(mapping, resolved, ["component"]).select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a cycle of two or more nodes with its ``component``.

    Computes each node's lowest-ranked ancestor and descendant, including the node itself. If they
    are the same node, its id becomes the component label. Members of a component always share
    both values, so edges whose endpoints differ on either are dropped before the next iteration.
    """
    edges = edges.select("src", "dst").filter("src != dst")
    label_dfs = [edges.limit(0).toDF("node", "component")]
    for iteration in count():
        edges, edge_count = _trim_edges(edges)
        if edge_count and iteration:
            edges, edge_count = _prune_dangling_chains(edges)
        if not edge_count:
            break
        best = _propagate_best_ranks(edges, iteration)
        is_resolved = col("best.upstream") == col("best.downstream")
        label_dfs.append(
            best.filter(is_resolved).select(
                "node", col("best.upstream").alias("component")
            )
        )
        edges = join_node_attributes(edges, best.filter(~is_resolved), "best").filter(
            "at_src = at_dst"
        )
        edges, edge_count = _checkpoint_edges(edges.select("src", "dst"))
        if not edge_count:
            break
    # Drop singleton components, which arise when a lowest-ranked node lies between cycles.
    labels = union_by_name(label_dfs)
    nontrivial_components = (
        labels.filter("node != component").select("component").distinct()
    )
    return join_evenly(labels, nontrivial_components, ["component"], "semi")


def join_node_attributes(
    edges: DataFrame, nodes: DataFrame, attribute_col: str
) -> DataFrame:
    """Return the edges between ``nodes``, adding ``attribute_col`` as ``at_src`` and ``at_dst``."""
    for endpoint in ("src", "dst"):
        attributes = nodes.select(
            col("node").alias(endpoint), col(attribute_col).alias(f"at_{endpoint}")
        )
        edges = join_evenly(edges, attributes, [endpoint])
    return edges


def _rank(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("id")
    )


def _checkpoint_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    checkpoint = ScratchTable(edges, edges=F.count("*"))
    return checkpoint.rows, checkpoint.seen["edges"]


def _trim_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Iteratively drop edges whose ``src`` has no incoming edge or ``dst`` has no outgoing edge.

    In a referral graph this removes nearly all edges.
    """
    checkpoint = None
    while True:
        with_incoming = edges.select(col("dst").alias("src")).distinct()
        with_outgoing = edges.select(col("src").alias("dst")).distinct()
        non_sink_edges = join_evenly(edges, with_outgoing, ["dst"], "semi")
        prev_count, keep = (
            (checkpoint.seen["edges"], checkpoint.followed_by)
            if checkpoint
            else (None, ScratchTable)
        )
        checkpoint = keep(
            join_evenly(non_sink_edges, with_incoming, ["src"], "semi"),
            edges=F.count("*"),
        )
        edges = checkpoint.rows
        edge_count = checkpoint.seen["edges"]
        if not edge_count or (
            prev_count and edge_count > _TRIM_RATIO_THRESHOLD * prev_count
        ):
            return edges, edge_count


def _prune_dangling_chains(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop entire chains that start at a source or end at a sink, which trimming only shortens.

    In each direction, a node's parent is its only predecessor, or itself if it has several. Nodes
    whose parent pointers lead to a node with no predecessor cannot be on a cycle.
    """
    arcs = _to_bidirectional(edges).select(
        struct("forward", col("node").alias("id")).alias("before"),
        struct("forward", col("onward").alias("id")).alias("node"),
    )
    min_predecessor = F.min("before")
    max_predecessor = F.max("before")
    parents = (
        union_by_name([arcs, arcs.select(col("before").alias("node"))])
        .groupBy("node")
        .agg(
            when(min_predecessor != max_predecessor, col("node"))
            .otherwise(min_predecessor)
            .alias("parent")
        )
    )
    rootless_nodes = find_roots(parents).filter(isnull("root"))
    cycle_candidates = (
        rootless_nodes.groupBy(col("node.id").alias("node")).count().filter("count = 2")
    )
    return _checkpoint_edges(
        join_node_attributes(edges, cycle_candidates, "count").select("src", "dst")
    )


def _to_bidirectional(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, node, onward)"
    )


def _propagate_best_ranks(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with ``best``: its lowest-ranked ``upstream`` and ``downstream`` nodes.

    Ranks propagate in both directions in each iteration. In addition to receiving messages from
    its neighbours, a node takes the ``best`` value of its current best node (pointer jumping),
    which speeds up convergence on long chains.
    """
    arcs = _to_bidirectional(edges)
    state = (
        edges.select(explode(array("src", "dst")).alias("node"))
        .distinct()
        .select(explode(lit([True, False])).alias("forward"), "node")
        .withColumns({"best": _rank("node", seed), "improved": lit(True)})
    )
    checkpoint = None
    while checkpoint is None or checkpoint.seen["improved"]:
        messages = join_evenly(
            state.filter("improved"), arcs, ["forward", "node"]
        ).select("forward", col("onward").alias("node"), "best")
        pointer_jumps = join_evenly(
            state.select("forward", "node", col("best.id").alias("via")),
            state.select("forward", col("node").alias("via"), "best"),
            ["forward", "via"],
        )
        candidates = union_by_name(
            [state.withColumn("held", col("best")), messages, pointer_jumps]
        )
        next_state = candidates.groupBy("forward", "node").agg(
            F.min("best").alias("best"),
            (F.min("best") < F.min("held")).alias("improved"),
        )
        keep = checkpoint.followed_by if checkpoint else ScratchTable
        checkpoint = keep(next_state, improved=count_if("improved"))
        state = checkpoint.rows

    is_forward = col("forward")
    best_id = col("best.id")
    return state.groupBy("node").agg(
        struct(
            F.max(when(is_forward, best_id)).alias("upstream"),
            F.max(when(~is_forward, best_id)).alias("downstream"),
        ).alias("best")
    )
