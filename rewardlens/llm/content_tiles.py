"""Upper levels of a signature tree, used to partition a neighbourhood too large for one task.

Templated pages share rare shingles without being similar. This module partitions them by content
and prunes partition pairs with an upper bound on their overlap before the token sets are shuffled
for comparison.

1. Tokens that occur in nearly the same sets, such as those of one paragraph, form a *class*. A
   set's *profile* lists its classes, rarest first, with its token count in each.
2. A tree node, or *group*, holds the sets that could have a given sequence of classes as their
   first classes in common with another set. Each child extends the sequence by one class. A set
   is assigned to a child only if it can still reach the threshold without the skipped classes,
   given the set sizes in that child. Groups with fewer than two components are dropped, and a
   group is split only if that lowers its cost.
3. The leaf groups are sorted by set size and divided into tiles. Each tile has a size range and
   the bitwise OR of its sets' class bitmaps. Pruning is applied tile to tile and then set to tile,
   and a set is sent only to the tiles that pass.

The bounds hold for any grouping of tokens into classes, so pruning causes no false negatives.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rewardlens.llm.arrays import flatten_column, lists
from rewardlens.llm.corpus import materialize
from rewardlens.llm.linking import build_tile_pairs, flag_minority_components
from rewardlens.operators.joins import join_evenly
from rewardlens.operators.ordered import with_running_aggregates
from rewardlens.operators.stacking import union_by_name

# Split a group only if the total cost of its children is at most this fraction of its own.
_SPLIT_COST_RATIO = 0.75
_BITMAP_WORDS = 16
# Per set, ``matched`` counts the tokens in its group's classes and ``rest`` those in later classes.
# ``need`` is the minimum overlap required for a link.
_SET_COLUMNS = ("node", "known", "size", "weight", "need")


def assign_candidate_cells(
    members_df: DataFrame, threshold_pct: int, capacity: int
) -> DataFrame:
    """Return assignments (``cell``, ``node``, ``known``) that co-locate every cross-component link.

    The input has ``node``, ``area``, ``known`` (component label), ``size``, ``weight`` and ``tokens``.
    """
    profiles = materialize(_build_token_profiles(members_df), sets=count("*"))
    if profiles.seen["sets"]:
        leaves = materialize(
            _find_leaf_assignments(profiles.rows, threshold_pct, capacity),
            visits=count("*"),
        )
        if leaves.seen["visits"]:
            return _assign_leaf_tiles(
                leaves.rows, profiles.rows, threshold_pct, capacity
            )
    return members_df.select(col("area").alias("cell"), "node", "known").limit(0)


def _build_token_profiles(members_df: DataFrame) -> DataFrame:
    """Build each member's ``classes`` array from the tokens it shares with another component.

    Each class has an ``id``, its token count in this set (``tokens``), and the token count of this
    and all later classes (``onward``). Each array ends with an empty sentinel class, which groups
    the sets that have no further class in common.
    """
    columns = ["node", "area", "known", "size", "weight"]
    schema = ", ".join(f"{name} long" for name in columns) + ", tokens array<long>"
    members_df = materialize(
        members_df.select(*columns, "tokens").mapInArrow(_unpack_token_lists, schema)
    ).rows
    postings_df = members_df.select("node", "known", explode("tokens").alias("token"))

    # Tokens with the same min and max node hash are likely to occur in nearly the same sets.
    node_hash = xxhash64("node")
    frequency_bucket = floor(log2(count("*")))
    classes_df = postings_df.groupBy("token").agg(
        frequency_bucket.alias("rarity"),
        xxhash64(frequency_bucket, F.min(node_hash), F.max(node_hash)).alias("id"),
        (F.min("known") != F.max("known")).alias("mixed"),
    )
    grouped_postings = join_evenly(
        postings_df, classes_df.filter("mixed"), ["token"]
    ).groupBy("node", "rarity", "id")
    suffix_sum = expr(
        "sum(tokens) OVER (PARTITION BY node ORDER BY rarity DESC, id DESC)"
    )
    sorted_classes = sort_array(
        collect_list(struct("onward", "id", "tokens")), asc=False
    )
    sentinel = expr("named_struct('onward', 0L, 'id', 0L, 'tokens', 0L)")
    profiles_df = (
        grouped_postings.agg(count("*").alias("tokens"))
        .withColumn("onward", suffix_sum)
        .groupBy("node")
        .agg(array_append(sorted_classes, sentinel).alias("classes"))
    )
    return join_evenly(profiles_df, members_df.drop("tokens"), ["node"])


def _unpack_token_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack the 128-bit fingerprints into lists, keeping the first 64 bits of each."""
    for batch in batches:
        int64_values, offsets = flatten_column(batch["tokens"], np.int64)
        tokens = lists(int64_values[::2].copy(), offsets // 2)
        yield batch.drop_columns("tokens").append_column("tokens", tokens)


def _find_leaf_assignments(
    profiles_df: DataFrame, threshold_pct: int, capacity: int
) -> DataFrame:
    """Assign sets to leaf groups (those not worth splitting), descending one level per iteration."""
    size = col("size")
    max_overlap = col("matched") + col("rest")
    candidates_df = profiles_df.withColumns(
        {
            "need": ceil(threshold_pct * size / 100),
            "parent": col("area"),
            "parent_cost": lit(math.inf),
            "group": col("area"),
            "matched": lit(0).cast("long"),
            "rest": col("classes")[0]["onward"],
        }
    )
    leaf_dfs = []
    assignments_df = candidates_df.limit(0)
    while True:
        groups_df = materialize(_groups(candidates_df, capacity)).rows
        unsplit_df = groups_df.groupBy("parent").agg(
            (F.sum("cost") > _SPLIT_COST_RATIO * F.max("parent_cost")).alias("dear")
        )
        unsplit_df = unsplit_df.filter("dear").select("parent")
        leaf_dfs.append(
            join_evenly(assignments_df, unsplit_df.toDF("group"), ["group"], "semi")
        )

        children_df = join_evenly(
            groups_df.drop("parent_cost"), unsplit_df, ["parent"], "anti"
        )
        min_overlap = greatest(
            "need",
            ceil(threshold_pct * (size + col("smallest")) / (100 + threshold_pct)),
        )
        joined_df = join_evenly(
            candidates_df, children_df, ["parent", "group"]
        ).withColumn("need", min_overlap)
        feasible_df = joined_df.filter(max_overlap >= col("need"))
        level = materialize(
            feasible_df.select("group", "cost", *_SET_COLUMNS, "matched", "rest"),
            n=count("*"),
        )
        if not level.seen["n"]:
            return union_by_name(
                df.select("group", *_SET_COLUMNS, max_overlap.alias("most"))
                for df in leaf_dfs
            )
        assignments_df = level.rows
        candidates_df = materialize(
            _expand_to_child_groups(level.rows, profiles_df)
        ).rows


def _groups(candidates_df: DataFrame, capacity: int) -> DataFrame:
    """Return the groups with multiple components. ``cost`` is the weight shuffled to compare a group."""
    components_df = candidates_df.groupBy("parent", "group", "known").agg(
        F.sum("weight").alias("weight"),
        F.min("size").alias("size"),
        F.max("parent_cost").alias("parent_cost"),
    )
    num_minority_tiles = greatest(
        (F.sum("weight") - F.max("weight")) / capacity, lit(1.0)
    )
    groups_df = components_df.groupBy("parent", "group").agg(
        (F.sum("weight") * num_minority_tiles).alias("cost"),
        F.min("size").alias("smallest"),
        F.max("parent_cost").alias("parent_cost"),
        count("*").alias("components"),
    )
    return groups_df.filter("components > 1").drop("components")


def _expand_to_child_groups(
    assignments_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Explode each assignment into one row per child group in which the set can reach the threshold."""

    def is_feasible(token_class: Column) -> Column:
        return token_class["onward"].between(col("need") - col("matched"), col("rest"))

    joined_df = join_evenly(
        assignments_df, profiles_df.select("node", "classes"), ["node"]
    )
    return joined_df.withColumn(
        "next", explode(F.filter("classes", is_feasible))
    ).selectExpr(
        *_SET_COLUMNS,
        "group AS parent",
        "cost AS parent_cost",
        "xxhash64(group, next.id) AS group",
        "matched + next.tokens AS matched",
        "next.onward - next.tokens AS rest",
    )


def _assign_leaf_tiles(
    leaves_df: DataFrame, profiles_df: DataFrame, threshold_pct: int, capacity: int
) -> DataFrame:
    running_sums = {"before": col("weight")}
    ordered_df = with_running_aggregates(
        flag_minority_components(leaves_df),
        ["group", "stray"],
        ["size", "node"],
        sums=running_sums,
    )
    tiled_df = materialize(
        ordered_df.withColumn("tile", floor(col("before") / capacity))
    ).rows
    tiled_df = join_evenly(tiled_df, profiles_df.select("node", "classes"), ["node"])

    tiles_df = tiled_df.groupBy("group", "stray", "tile").agg(
        F.min("size").alias("size"),
        F.max("most").alias("most"),
        array(*[bit_or(_build_bitmap_word(i)) for i in range(_BITMAP_WORDS)]).alias(
            "bitmap"
        ),
    )
    signatures_df = tiles_df.select("group", struct(*tiles_df.columns[1:]).alias("own"))
    pairs_df = build_tile_pairs(signatures_df).filter(
        _may_link(col("own.most"), col("own.size"), threshold_pct)
    )
    pairs_df = pairs_df.select("group", "own.stray", "own.tile", "other", "cell")

    def add_if_shared(acc: Column, token_class: Column) -> Column:
        bit = get("other.bitmap", _bitmap_word_index(token_class["id"])).bitwiseAND(
            _bit_mask(token_class["id"])
        )
        return acc + when(bit != 0, token_class["tokens"]).otherwise(0)

    max_overlap = least(
        "most", aggregate("classes", lit(0).cast("long"), add_if_shared)
    )
    assignments_df = join_evenly(tiled_df, pairs_df, ["group", "stray", "tile"])
    return assignments_df.filter(
        _may_link(max_overlap, col("size"), threshold_pct)
    ).select("cell", "node", "known")


def _bitmap_word_index(class_id: Column) -> Column:
    return pmod(shiftright(class_id, 6), _BITMAP_WORDS).cast("int")


def _bit_mask(class_id: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(class_id, 64).cast("int")
    )


def _build_bitmap_word(word_idx: int) -> Column:
    class_ids = F.filter(
        "classes.id", lambda class_id: _bitmap_word_index(class_id) == word_idx
    )
    return aggregate(
        class_ids,
        lit(0).cast("long"),
        lambda acc, class_id: acc.bitwiseOR(_bit_mask(class_id)),
    )


def _may_link(max_overlap: Column, min_size: Column, threshold_pct: int) -> Column:
    """Check whether a set within these bounds can reach the Jaccard threshold with tile ``other``."""
    overlap = least(max_overlap, "other.most")
    min_union = greatest(min_size, overlap) + greatest("other.size", overlap) - overlap
    return 100 * overlap >= threshold_pct * min_union
