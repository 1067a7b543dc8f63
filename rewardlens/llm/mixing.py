"""Mix sources to target weights, with a cap on the number of epochs per source.

A word budget is split among the sources by weight. Allocations above a source's cap are clamped and
the excess is redistributed until all fit. Each source then repeats all its documents a whole number
of times, and samples documents for one extra copy, in seeded order, until it reaches its target.
Only built-in Spark functions are used.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from rewardlens.functions.text import column
from rewardlens.llm.corpus import WORD_PATTERN, materialize, text_or_empty
from rewardlens.llm.selection import ensure_locatable, row_locator
from rewardlens.operators.joins import join_evenly
from rewardlens.operators.ordered import with_running_aggregates


class SourceMix:
    """Sampling plan of copies per document. Planning scans the corpus once and shuffles no text.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence
    assigned round-robin to the sources in code point order, null last. The budget is ``share``
    times the corpus word count; if it exceeds the combined caps, every source stops at its cap.

    Null is treated as a regular source. Null and empty texts have size 0, and a source of size 0 is
    not sampled. Documents are never truncated, so a source can miss its target by up to half a
    document. This also holds for rows with the same id and text: each counts separately, and only
    as many as fit get an extra copy. Null ids need no special handling. Other columns, regardless of
    their names, are only passed through by ``documents``. Empty input gives empty results. The mix
    is deterministic for a given seed.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Mapping[str | None, float] | Sequence[float],
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
        share: float = 1.0,
        most_epochs: float = 3.0,
        seed: int = 0,
    ):
        self._docs = docs = ensure_locatable(docs)
        # Duplicate rows get the same hash, so the row locator breaks ties.
        sample_hash = xxhash64(
            lit(seed), column(id_col), text_or_empty(text_col)
        ).alias("lot")
        self._placing = [
            # Wrap the source in a struct to make the join key null-safe.
            struct(column(source_col).cast("string").alias("source")).alias("key"),
            struct(sample_hash, xxhash64(row_locator(docs)).alias("place")).alias(
                "draw"
            ),
        ]
        word_count = (
            regexp_count(text_or_empty(text_col), lit(WORD_PATTERN))
            .cast("long")
            .alias("size")
        )
        doc_sizes = docs.select(
            column(id_col).cast("long").alias("doc_id"), word_count, *self._placing
        )
        materialized = materialize(doc_sizes, words=zeroifnull(F.sum("size")))
        self._sizes = materialized.rows

        sources = self._sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        sources = materialize(_with_weights(sources, weights)).rows
        targets = water_fill(sources, share * materialized.seen["words"], most_epochs)
        self._plan = materialize(_with_cutoffs(targets, self._sizes, most_epochs)).rows

    def sources(self) -> DataFrame:
        """Return each ``source`` with its ``source_size``, ``weight`` and ``target`` word count."""
        return self._plan.select("key.source", "source_size", "weight", "target")

    def allocation(self) -> DataFrame:
        """Return each row's ``size``, source totals, number of ``copies`` and words ``taken``."""
        return join_evenly(self._sizes, self._plan, ["key"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (_num_copies() * col("size")).alias("taken"),
            _num_copies().alias("copies"),
            "key.source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with all input columns and one row per allocated copy."""
        keyed_docs = self._docs.select(struct("*").alias("row"), *self._placing)
        repeats = explode(array_repeat(lit(0), _num_copies().cast("int")))
        return (
            join_evenly(keyed_docs, self._plan, ["key"])
            .select("row", repeats)
            .select("row.*")
        )


def water_fill(sources: DataFrame, budget: float, most_epochs: float) -> DataFrame:
    """Add each source's ``target`` by water-filling on its ``source_size`` and ``weight``.

    The level is the number of words allocated per unit of weight. Each iteration clamps the sources
    that reach their cap at the current level, then raises the level to redistribute the excess.
    """
    cap = float(most_epochs) * col("source_size")
    weight = col("weight")
    level, prev_num_clamped = 0.0, None
    while True:
        is_clamped = cap <= level * weight
        num_clamped, clamped_words, unclamped_weight = sources.agg(
            count_if(is_clamped),
            F.sum(when(is_clamped, cap)),
            F.sum(when(~is_clamped, weight)),
        ).first()
        if num_clamped == prev_num_clamped or not unclamped_weight:
            return sources.withColumn("target", least(cap, level * weight))
        level = max(level, (budget - (clamped_words or 0)) / unclamped_weight)
        prev_num_clamped = num_clamped


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    source = col("key.source")
    if isinstance(weights, Mapping):
        weight_cases = [
            when(source.eqNullSafe(name), w) for name, w in zip(weights, values)
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    with_null_flag = sources.withColumn("unnamed", source.isNull())
    ranked = with_running_aggregates(
        with_null_flag, [], ["unnamed", "key"], sums={"place": lit(1)}
    )
    weight = get(lit(values), (col("place") % len(values)).cast("int"))
    return ranked.select(*sources.columns, weight.alias("weight"))


def _with_cutoffs(
    targets: DataFrame, doc_sizes: DataFrame, most_epochs: float
) -> DataFrame:
    """Add the full epoch count (``whole``) and the last ``draw`` to get an extra copy (``cutoff``).

    Running totals are computed in slices, so the largest source is not processed by a single task.
    """
    epochs = least(try_divide("target", "source_size"), lit(float(most_epochs)))
    full_epochs = when(col("source_size") > 0, floor(epochs + 1e-12)).otherwise(0)
    plan = targets.withColumn("whole", full_epochs)

    running_totals = with_running_aggregates(
        doc_sizes.drop("doc_id"), ["key"], ["draw"], sums={"before": col("size")}
    )
    remaining_words = col("target") - col("whole") * col("source_size")
    fits_target = col("before") + col("size") / 2 < remaining_words
    cutoff = F.max(when(fits_target, col("draw"))).alias("cutoff")
    return join_evenly(running_totals, plan, ["key"]).groupBy(*plan.columns).agg(cutoff)


def _num_copies() -> Column:
    return col("whole") + when(col("draw") <= col("cutoff"), 1).otherwise(0)
