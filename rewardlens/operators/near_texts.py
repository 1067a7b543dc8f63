"""Exact search for strings at edit distance one, without an all-pairs comparison per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    sqrt,
    struct,
    substring,
    xxhash64,
)

from rewardlens.operators.joins import join_evenly
from rewardlens.sources.scratch import checkpoint


def find_one_edit_pairs(rows: DataFrame, key: str, text_col: str) -> DataFrame:
    """Pair same-key rows whose strings differ by one inserted, deleted or substituted code point.

    Strings must be non-null and distinct within a key. The result has the key and both rows' other
    columns with the suffixes ``_a`` and ``_b``; the string that sorts first is ``a``.

    Two strings differ by a substitution if deleting the same position makes them equal, and by an
    insertion if a deletion turns one into the other. Joining on hashes of those deletion variants
    produces only true pairs, barring hash collisions, regardless of group size.
    """
    indexed = checkpoint(rows.withColumn("_id", monotonically_increasing_id()))
    candidates = checkpoint(
        indexed.join(_find_candidate_edit_positions(indexed, key, text_col), "_id")
    )

    row_struct = struct(text_col, *[name for name in rows.columns if name != text_col])
    pairs = _meetings(candidates, key, text_col)
    for id_col in ("_id", "_other"):
        rows_by_id = candidates.select(
            col("_id").alias(id_col), row_struct.alias(f"{id_col}_row")
        )
        pairs = join_evenly(pairs, rows_by_id, [id_col])

    left = col("_id_row")
    right = col("_other_row")
    # Compare the actual strings to rule out hash collisions.
    variants_match = _delete_char_at(left[text_col], "_gap") == _delete_char_at(
        right[text_col], "_other_gap"
    )
    sides = {"a": least(left, right), "b": greatest(left, right)}
    return pairs.filter((left[key] == right[key]) & variants_match).select(
        left[key].alias(key),
        *[
            side[name].alias(f"{name}_{suffix}")
            for name in rows.columns
            if name != key
            for suffix, side in sides.items()
        ],
    )


def _delete_char_at(text: Column | str, position_col: str) -> Column:
    return overlay(text, lit(""), position_col, lit(1))


def _meetings(candidates: DataFrame, key: str, text_col: str) -> DataFrame:
    """Return id pairs whose hashes match after deleting positions ``_gap`` and ``_other_gap``."""
    position = col("_gap")
    # Deleting any character of a repeated run gives the same string, so only the first counts as
    # an insertion.
    is_run_start = (position == 1) | (
        substring(text_col, position, 1) != substring(text_col, position - 1, 1)
    )
    deletions = checkpoint(
        candidates.filter(F.length(text_col) > 0)
        .withColumn("_gap", explode("_gaps"))
        .select(
            "_id",
            "_gap",
            is_run_start.alias("_opens_run"),
            xxhash64(key, _delete_char_at(text_col, "_gap")).alias("_hash"),
        )
    )
    other_deletions = deletions.selectExpr(
        "_id AS _other", "_gap AS _other_gap", "_gap", "_hash"
    )
    originals = candidates.select(
        col("_id").alias("_other"),
        (F.length(text_col) + 1).alias("_other_gap"),
        xxhash64(key, text_col).alias("_hash"),
    )
    substitutions = join_evenly(deletions, other_deletions, ["_hash", "_gap"]).filter(
        "_id < _other"
    )
    insertions = join_evenly(deletions.filter("_opens_run"), originals, ["_hash"])
    return substitutions.unionByName(insertions).select(
        "_id", "_gap", "_other", "_other_gap"
    )


def _find_candidate_edit_positions(
    indexed: DataFrame, key: str, text_col: str
) -> DataFrame:
    """Return the ids of rows that may have a match, each with its possible edit positions.

    Two matching strings are equal outside one block of the shorter string. Each string is therefore
    hashed with each block removed, once as the shorter side and once as the longer. A typical name
    has about two blocks. A string of length n has about sqrt(n), for a total cost of O(n ** 1.5)
    instead of the O(n ** 2) of deleting every position.
    """
    length = F.length(text_col)
    shorter_len = col("_shorter")
    prefix_len = col("_head")
    block_size = greatest(ceil(2 * sqrt(shorter_len)).cast("int"), lit(1))
    suffix_len = greatest(shorter_len - prefix_len - block_size, lit(0))
    blocks = (
        indexed.withColumn("_shorter", explode(array(length, length - 1)))
        .filter(shorter_len >= 0)
        .withColumn("_head", explode(sequence(lit(0), shorter_len, block_size)))
        .filter((prefix_len < shorter_len) | (prefix_len == 0))
        .select(
            "_id",
            (prefix_len + 1).alias("_first"),
            (length - suffix_len).alias("_last"),
            xxhash64(
                key,
                shorter_len,
                prefix_len,
                F.left(text_col, prefix_len),
                F.right(text_col, suffix_len),
            ).alias("_rest"),
        )
    )
    shared_hashes = blocks.groupBy("_rest").count().filter("count > 1").select("_rest")
    positions = array_distinct(flatten(collect_list(sequence("_first", "_last"))))
    return (
        join_evenly(blocks, shared_hashes, ["_rest"], "semi")
        .groupBy("_id")
        .agg(positions.alias("_gaps"))
    )
