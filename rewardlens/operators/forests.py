"""Forest traversal by pointer jumping, so a chain of length n takes about log2(n) iterations.

The input has one row per ``node`` with its ``parent``, null for a root; every parent is also a
node. The input may contain cycles. Nodes in or below a cycle have no root, and are detected when
an iteration resolves no further nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rewardlens.operators.joins import join_evenly, lookup
from rewardlens.operators.stacking import union_by_name
from rewardlens.sources.scratch import ScratchTable


def find_roots(parents: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``depth``. Both are null if the node has no root."""
    is_root = isnull("parent")
    is_resolved = col("arrived")
    metrics = {"arrived": count_if(is_resolved), "waiting": count_if(~is_resolved)}
    initial = parents.select(
        "node",
        "parent",
        coalesce("parent", "node").alias("top"),
        (~is_root).cast("bigint").alias("steps"),
        is_root.alias("arrived"),
    )
    # Each iteration rewrites only the unresolved nodes.
    resolved_dfs = []
    state = ScratchTable(initial, **metrics)
    while state.seen["arrived"] and state.seen["waiting"]:
        ancestors = union_by_name([*resolved_dfs, state.rows]).select(
            col("node").alias("top"), struct("top", "steps", "arrived").alias("above")
        )
        next_state = join_evenly(
            state.rows.filter(~is_resolved), ancestors, ["top"]
        ).select(
            "node",
            "parent",
            "above.top",
            (col("steps") + col("above.steps")).alias("steps"),
            "above.arrived",
        )
        resolved_dfs.append(state.rows.filter(is_resolved))
        state = ScratchTable(next_state, **metrics)
    return union_by_name([*resolved_dfs, state.rows]).select(
        "node",
        "parent",
        when(is_resolved, col("top")).alias("root"),
        when(is_resolved, col("steps")).alias("depth"),
    )


def compute_subtree_stats(parents: DataFrame) -> DataFrame:
    """Compute ``children``, ``descendants`` and ``height`` for each node that has a root.

    When ``jump`` points to the ancestor exactly ``stride`` levels up, a node's statistics cover
    that many levels of its subtree. Merging in the statistics of the nodes that jump to it
    doubles the number of levels covered.
    """
    active_count = count("jump")
    initial = parents.select(
        "node",
        col("parent").alias("jump"),
        lit(0).cast("bigint").alias("children"),
        lit(1).cast("bigint").alias("size"),
        lit(0).cast("bigint").alias("height"),
    )
    state = ScratchTable(initial, climbing=active_count)
    stride, prev_active_count = 1, None
    while state.seen["climbing"] not in (0, prev_active_count):
        nodes = state.rows
        next_jumps = nodes.select(
            col("node").alias("jump"), col("jump").alias("next_jump")
        )
        own_stats = lookup(nodes, next_jumps, ["jump"], spread_by=["node"]).drop("jump")
        descendant_stats = nodes.filter(isnotnull("jump")).select(
            col("jump").alias("node"),
            lit(int(stride == 1)).alias("children"),
            "size",
            (col("height") + stride).alias("height"),
        )
        next_state = (
            union_by_name([own_stats, descendant_stats])
            .groupBy("node")
            .agg(
                F.max("next_jump").alias("jump"),
                F.sum("children").alias("children"),
                F.sum("size").alias("size"),
                F.max("height").alias("height"),
            )
        )
        stride = 2 * stride
        prev_active_count = state.seen["climbing"]
        state = state.followed_by(next_state, climbing=active_count)
    return state.rows.filter(isnull("jump")).select(
        "node", "children", (col("size") - 1).alias("descendants"), "height"
    )
