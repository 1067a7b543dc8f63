"""Greedy one-to-one matching of seekers to the latest preceding offers, by a time-ordered sweep.

In time order, a key's unmatched offers form a stack, and a seeker pops the top one if it is recent
enough. Rows are split into slices of bounded size, which are swept in parallel. A seeker whose
slice has an empty stack is retried in another pass, along with the remaining offers, and the slice
boundaries shift by half a slice. A backlog of seekers therefore costs one pass per half slice of
its length, and no single task ever holds a whole hot key or a long backlog.
"""

from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    translate,
    when,
)

from rewardlens.operators.ordered import with_running_aggregates
from rewardlens.operators.stacking import union_by_name
from rewardlens.sources.schemas import to_ddl
from rewardlens.sources.scratch import ScratchTable

SLICE_ROWS = 500_000


def match_latest(
    seekers: DataFrame, offers: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return each matched ``seeker`` with its ``offer``.

    Seekers have a ``key``, a string ``id`` and the integer times ``since`` and ``at``; offers have
    the same columns except ``since``. An offer is eligible for a seeker with the same key if its
    time is in the seeker's interval ``(since, at]``. The result is equivalent to sorting eligible
    pairs by time difference, seeker id and offer id, then greedily accepting each pair whose sides
    are both still unmatched. Rows containing a null never match.
    """
    if slice_rows < 2:
        raise ValueError("a slice must have room for a seeker and an offer")
    is_seeker = isnotnull("since")
    tiebreaker = col("id")
    sort_cols = {
        "seeks": is_seeker,
        "turn": when(is_seeker, tiebreaker).otherwise(_descending_sort_key(tiebreaker)),
    }
    sides = seekers.select("key", "id", "at", "since"), offers.select("key", "id", "at")
    unmatched = union_by_name(side.dropna() for side in sides)
    matches = []
    for iteration in count():
        numbered = with_running_aggregates(
            unmatched.withColumns(sort_cols),
            ["key"],
            ["at", *sort_cols],
            sums={"place": lit(1)},
            maxima={"latest": when(~is_seeker, col("at"))},
        )
        candidates = numbered.filter(~is_seeker | (col("latest") > col("since"))).drop(
            "latest", *sort_cols
        )
        offset = iteration % 2 * (slice_rows // 2)
        sliced = candidates.withColumn(
            "slice", floor((col("place") + offset) / slice_rows)
        )
        result = ScratchTable(
            _swept(sliced), waiting=count_if(is_seeker & isnull("offer"))
        )
        matches.append(
            result.rows.filter("offer IS NOT NULL").selectExpr("id AS seeker", "offer")
        )
        if not result.seen["waiting"]:
            return union_by_name(matches)
        unmatched = result.rows.filter("offer IS NULL").select(*unmatched.columns)


def _swept(sliced: DataFrame) -> DataFrame:
    """Return each slice's matched seekers with their ``offer``, plus the rows left to retry."""

    def match_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        has_prior_slice, offer_stack, assignments = (
            table["slice"][0].as_py() > 0,
            [],
            {},
        )
        times = table["at"].to_pylist()
        start_times = table["since"].to_pylist()
        for index, since in enumerate(start_times):
            if since is None:
                offer_stack.append(index)
            elif offer_stack and times[offer_stack[-1]] > since:
                assignments[index] = offer_stack.pop()
            elif has_prior_slice and not offer_stack:
                assignments[index] = None
        assignments |= dict.fromkeys(offer_stack)
        row_indices, offer_indices = (
            pa.array(indices, pa.int64())
            for indices in (assignments.keys(), assignments.values())
        )
        return table.take(row_indices).append_column(
            "offer", table["id"].take(offer_indices)
        )

    schema = to_ddl(dict(sliced.dtypes) | {"offer": "string"})
    return sliced.groupBy("key", "slice").applyInArrow(match_slice, schema)


def _descending_sort_key(text: Column) -> Column:
    """Return a key that sorts in reverse: complemented hex digits plus a higher terminator."""
    hex_digits = "0123456789ABCDEF"
    return concat(translate(F.hex(text), hex_digits, hex_digits[::-1]), lit("G"))
