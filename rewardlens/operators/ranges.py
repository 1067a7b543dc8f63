"""A range join that materializes only matching pairs.

Joining on the key and then filtering builds the cross product of both sides for every key. Instead,
points and span endpoints are merged in sort order. This assigns each point a row number and each
span a range of row numbers, so the pairs come from an equi-join on the row number.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    xxhash64,
)

from rewardlens.operators.joins import join_evenly
from rewardlens.operators.ordered import with_running_aggregates
from rewardlens.operators.stacking import union_by_name
from rewardlens.sources.scratch import ScratchTable

# A span with more points than this is split across tasks.
_POINTS_PER_PART = 10_000


def join_within(spans: DataFrame, points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each span to every point with the same key where ``low <= at <= high``.

    Apart from the keys, the two sides must not share a column name. Nulls never match.
    """
    indexed_spans = spans.filter("low <= high").withColumn(
        "_id", monotonically_increasing_id()
    )
    indexed_spans = ScratchTable(indexed_spans).rows
    endpoints = indexed_spans.selectExpr(
        *keys, "_id", "stack(2, low, -1, high, 1) AS (at, _side)"
    )
    span_keys = indexed_spans.select(*keys).distinct()
    candidate_points = join_evenly(points.dropna(subset="at"), span_keys, keys, "semi")
    tagged_points = candidate_points.withColumns(
        {"_side": lit(0), "_id": xxhash64(*points.columns)}
    )

    is_point = col("_side") == 0
    point_counts = {"_number": is_point.cast("int")}
    merged = with_running_aggregates(
        union_by_name([endpoints, tagged_points]),
        keys,
        ["at", "_side", "_id"],
        sums=point_counts,
    )
    point_ranges = (
        merged.filter(~is_point)
        .groupBy("_id")
        .agg(F.min("_number").alias("_first"), (F.max("_number") - 1).alias("_last"))
    )
    chunks = (
        join_evenly(indexed_spans, point_ranges.filter("_first <= _last"), ["_id"])
        .withColumn(
            "_first", explode(sequence("_first", "_last", lit(_POINTS_PER_PART)))
        )
        .repartition("_id", "_first")
    )
    row_numbers = sequence(
        "_first", least("_last", col("_first") + _POINTS_PER_PART - 1)
    )
    pairs = join_evenly(
        chunks.select(*spans.columns, explode(row_numbers).alias("_number")),
        merged.filter(is_point).select(*points.columns, "_number"),
        [*keys, "_number"],
    )
    return pairs.drop("_number")
