"""Shared similarity join helpers for splitting skewed groups and finding connected components.

Each row of ``visits`` assigns a ``node`` with a ``weight`` to a candidate ``group`` whose members
must be compared. ``known`` is the node's current component. A *tile* is a partition of a group
with a total weight of about ``capacity``, and a *cell* is the set of nodes one task compares.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from rewardlens.llm.corpus import with_package_shipped, materialize
from rewardlens.operators.components import connected_components
from rewardlens.operators.joins import join_evenly, lookup, lookup_all
from rewardlens.operators.stacking import union_by_name

# Approximate number of hub-to-hub edges contracted per task.
EDGES_PER_TASK = 2_000_000


def set_weight(size: Column | str, capacity: int) -> Column:
    """Return a set's size, with a minimum of ``capacity // 1000`` to bound the pairs per cell."""
    return greatest(size, lit(capacity // 1000)).alias("weight")


def label() -> Column:
    """Return the ``component`` of a ``node``, defaulting to the node itself if it has no edges."""
    return coalesce("component", "node")


def assign_tiles(visits: DataFrame, keys: list[str], capacity: int) -> DataFrame:
    """Hash-partition each key's rows into as many ``tiles`` as their total weight requires."""
    tile_counts_df = visits.groupBy(*keys).agg(
        ceil(F.sum("weight") / capacity).alias("tiles")
    )
    tile = pmod(xxhash64("node"), col("tiles"))
    return join_evenly(visits, tile_counts_df, keys).withColumn("tile", tile)


def assign_initial_cells(visits: DataFrame, capacity: int) -> DataFrame:
    """Assign each tile a ``cell`` that also includes a quarter of the nodes in its two child tiles.

    A single-tile group is compared exhaustively. In a larger group, this connects the members if
    they are near-duplicates of each other, at a cost linear in the group size.
    """
    parent_tile = when(pmod(xxhash64("node", lit(1)), 4) == 0, shiftright("tile", 1))
    target_tiles = explode(
        array_distinct(array_compact(array("tile", parent_tile)))
    ).alias("host")
    tiled_df = assign_tiles(visits, ["group"], capacity).select(
        "node", "group", target_tiles
    )
    return tiled_df.select(
        xxhash64("group", "host").alias("cell"), "node", col("node").alias("known")
    )


def flag_minority_components(visits: DataFrame) -> DataFrame:
    """Flag rows outside their group's heaviest component as ``stray``, and sum their weight.

    Any edge that merges two components has at least one flagged endpoint.
    """
    component_weights_df = visits.groupBy("group", "known").agg(
        F.sum("weight").alias("weight")
    )
    group_stats_df = component_weights_df.groupBy("group").agg(
        F.max(struct("weight", "known"))["known"].alias("main"),
        (F.sum("weight") - F.max("weight")).alias("stray_weight"),
    )
    joined_df = join_evenly(visits, group_stats_df, ["group"])
    return joined_df.withColumn("stray", col("known") != col("main")).drop("main")


def assign_pairing_cells(flagged_df: DataFrame, capacity: int) -> DataFrame:
    """Assign cells so that each ``stray`` row is compared with its entire group.

    In a cell with two different tiles, one of them is flagged as ``host``.
    """
    tiled = assign_tiles(flagged_df, ["group", "stray"], capacity)
    tiled = materialize(
        tiled.select("group", "node", "known", struct("stray", "tile").alias("own"))
    )
    pairs_df = build_tile_pairs(tiled.rows.select("group", "own").distinct())
    assignments_df = join_evenly(tiled.rows, pairs_df, ["group", "own"])
    return assignments_df.selectExpr("cell", "node", "known", "own < other AS host")


def build_tile_pairs(tiles_df: DataFrame) -> DataFrame:
    """Return the ``own`` and ``other`` tile pairs to compare per ``group``, with their ``cell``.

    ``own`` is a struct that includes the fields ``stray`` and ``tile``.
    """
    tiles_df = materialize(tiles_df).rows
    pairs_df = lookup_all(
        tiles_df.filter("own.stray"),
        tiles_df.withColumnRenamed("own", "other"),
        ["group"],
    )
    tile_keys = [struct(f"{side}.stray", f"{side}.tile") for side in ("own", "other")]
    cells_df = pairs_df.withColumn(
        "cell", xxhash64("group", least(*tile_keys), greatest(*tile_keys))
    )
    symmetrize_expr = "stack(2, own, other, true, other, own, NOT other.stray) AS (own, other, is_new)"
    return (
        cells_df.selectExpr("group", "cell", symmetrize_expr)
        .filter("is_new")
        .drop("is_new")
    )


def star_connected_components(links: DataFrame, contract: bool = True) -> DataFrame:
    """Compute ``connected_components`` for a graph whose edges all point to a few hubs.

    Each node is labelled with its smallest hub, leaving a much smaller hub-to-hub graph. A node has
    at most one hub per prefix token or cell, so the adjacency lists are short. Each task then
    contracts its partition of that graph into stars again before the iterative algorithm runs.
    """
    edges_df = links.selectExpr("explode(array(src, dst)) AS src", "dst")
    adjacency = materialize(
        edges_df.groupBy("src").agg(collect_set("dst").alias("hubs")),
        bridges=F.sum(F.size("hubs") - 1),
    )
    min_hub = array_min("hubs")
    labels_df = adjacency.rows.select(
        col("src").alias("node"), min_hub.alias("component")
    )
    if not adjacency.seen["bridges"]:
        return labels_df
    hub_edges_df = adjacency.rows.select(
        min_hub.alias("src"), explode("hubs").alias("dst")
    )
    hub_edges_df = with_package_shipped(hub_edges_df.filter("src != dst").distinct())
    if not contract:
        return materialize(
            _relabel_components(labels_df, connected_components(hub_edges_df))
        ).rows
    partitioned_df = hub_edges_df.repartition(
        math.ceil(adjacency.seen["bridges"] / EDGES_PER_TASK)
    )
    contracted_df = partitioned_df.mapInArrow(_contract_edges, "src long, dst long")
    return materialize(
        _relabel_components(
            labels_df, star_connected_components(contracted_df, contract=False)
        )
    ).rows


def merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components connected by ``links`` and return each ``node``'s new ``component``."""
    links = materialize(links, links=count("*"))
    if not links.seen["links"]:
        return labels
    merged_df = star_connected_components(links.rows)
    return union_by_name(
        [
            _relabel_components(labels, merged_df),
            join_evenly(merged_df, labels, ["node"], "anti"),
        ]
    )


def with_group_representative(members: DataFrame) -> DataFrame:
    """Add each document's ``component_id``, ``group_size`` and ``kept`` flag.

    Input rows have a ``doc_id``, a ``text_hash`` and a ``group``, which is null for singletons.
    """
    members = materialize(members).rows
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    representatives_df = (
        members.filter("group IS NOT NULL")
        .groupBy("group")
        .agg(F.min(sort_key).alias("first"), count("*").alias("members"))
    )
    representative = coalesce("first", sort_key)
    return lookup(
        members, representatives_df, ["group"], spread_by=["doc_id", "text_hash"]
    ).withColumns(
        {
            "component_id": representative["doc_id"],
            "group_size": coalesce("members", lit(1)),
            "kept": representative == sort_key,
        }
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node to the smallest node in its connected component within this partition."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [edges["src"].to_numpy(), edges["dst"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"src": nodes, "dst": nodes[roots]})


def _relabel_components(labels: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Replace each ``component`` that is a ``node`` in ``mapping_df`` with that node's component."""
    joined_df = lookup(labels, mapping_df.toDF("component", "name"), ["component"])
    return joined_df.select("node", coalesce("name", "component").alias("component"))
