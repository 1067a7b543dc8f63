"""PageRank over a graph of distinct ``src`` to ``dst`` edges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from rewardlens.operators.joins import join_evenly
from rewardlens.operators.stacking import union_by_name
from rewardlens.sources.scratch import ScratchTable


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each ``node`` with its ``in_links`` and ``score`` after exactly ``iterations`` steps.

    Scores start uniform, and a dangling node distributes its score over all nodes.

    Each iteration adds the same amount to every node and propagates existing scores by one hop. A
    score is therefore a weighted sum of frontiers, where frontier k is the distribution of one unit
    of mass per node after k hops. Frontiers shrink quickly in a forest, so later iterations touch
    few rows, whereas standard power iteration updates every node each time.
    """
    out_weights = edges.groupBy("src").agg((1 / count("*")).alias("share"))
    transitions = ScratchTable(
        join_evenly(edges.select("src", "dst"), out_weights, ["src"])
    )
    endpoints = transitions.rows.selectExpr(
        "stack(2, src, 0L, dst, 1L) AS (node, in_links)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum("in_links").alias("in_links"), lit(1.0).alias("mass")
    )

    total_mass = zeroifnull(F.sum("mass"))
    frontiers = [ScratchTable(nodes, mass=total_mass)]
    while len(frontiers) <= iterations and frontiers[-1].seen["mass"]:
        src_mass = frontiers[-1].rows.select(col("node").alias("src"), "mass")
        next_frontier = (
            join_evenly(transitions.rows, src_mass, ["src"])
            .groupBy(col("dst").alias("node"))
            .agg(F.sum(col("mass") * col("share")).alias("mass"))
        )
        frontiers.append(ScratchTable(next_frontier, mass=total_mass))
    transitions.discard()

    weights = _wave_weights(
        [frontier.seen["mass"] for frontier in frontiers], iterations, damping
    )
    weighted = [
        frontier.rows.withColumn("mass", col("mass") * weight)
        for frontier, weight in zip(frontiers, weights)
    ]
    return (
        union_by_name(weighted)
        .groupBy("node")
        .agg(F.sum("mass").alias("score"), F.sum("in_links").alias("in_links"))
    )


def _wave_weights(
    masses: Sequence[float], iterations: int, damping: float
) -> list[float]:
    """Compute each frontier's weight in the final score from the frontiers' total masses."""
    if not masses[0]:
        return [0.0]
    weights: list[float] = []
    for _ in range(iterations + 1):
        damped_weights = [damping * weight for weight in weights][: len(masses) - 1]
        propagated_mass = sum(
            weight * mass for weight, mass in zip(damped_weights, masses[1:])
        )
        # Scores sum to 1, so any mass not propagated along an edge is redistributed uniformly.
        weights = [(1 - propagated_mass) / masses[0], *damped_weights]
    return weights
