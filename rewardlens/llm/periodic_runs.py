"""Detect and collapse periodic runs, where a text repeats the same word sequence consecutively.

A run of period q contains a long range in which every word equals the word q positions later.
Sampling one position per range length finds every run, and over all periods this costs a harmonic
number of positions per word. Where the two words match, a run-length grammar of the text gives the
exact longest common extension in both directions. No hashing or shuffle is needed.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from rewardlens.llm.arrays import (
    TokenizedTexts,
    binary,
    lists,
    lengths_to_offsets,
    split_batches,
    concat_ranges,
)
from rewardlens.llm.corpus import with_package_shipped, select_id_and_text
from rewardlens.llm.recompression import recompress

MIN_RUN_WORDS = 24
MIN_REPEATS = 3

# Batch sizes: grid positions held in memory at once, and extension queries run together.
_GRID_POSITIONS = 1 << 21
_QUERIES = 1 << 15
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string, "
    "runs array<struct<start: long, length: long, period: long>>"
)


def collapse_periodic_runs(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shortest: int = MIN_RUN_WORDS,
    repeats: int = MIN_REPEATS,
) -> DataFrame:
    """Return each row's ``runs``, and its ``text`` with every run collapsed to its first period.

    A run is a maximal periodic span of at least ``shortest`` words that is at least ``repeats``
    times as long as its smallest period. Runs have a ``start`` (zero-based word index), ``length``
    and ``period``, may overlap or nest, and are sorted by start and then period. The remaining words
    are joined by single spaces; ``n_words`` and ``n_removed`` count the original and removed words.

    Null and empty texts have no words and no runs. Texts of any length are searched in full, for all
    periods. The output has one row per input row, including duplicates and null ids, so empty input
    gives empty output. Other columns are ignored, regardless of their names.
    """
    if repeats < 2:
        raise ValueError("a run must have at least two repeats")

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield _collapse_batch(batch, shortest, repeats)

    return with_package_shipped(select_id_and_text(docs, id_col, text_col)).mapInArrow(
        collapse_batches, _RESULT_SCHEMA
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the first run with the highest length-to-period ratio, or null if there are none."""

    def max_by_ratio(best: Column, run: Column) -> Column:
        has_higher_ratio = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_higher_ratio, run).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_ratio)


def find_runs(
    word_ids: np.ndarray, doc_offsets: np.ndarray, shortest: int, repeats: int
) -> np.ndarray:
    """Return (start, end, period) for all runs in concatenated texts, sorted by start and period."""
    run_batches = [np.empty((0, 3), np.int64)]
    if not len(word_ids):
        return run_batches[0]
    grammar = recompress(word_ids)
    # For each position, the end and period of a previously found run that covers it.
    known_ends = np.zeros(len(word_ids), np.int64)
    known_periods = np.ones(len(word_ids), np.int64)
    for positions, periods in _iter_candidates(
        word_ids, doc_offsets, shortest, repeats
    ):
        # Inside a known run, skip multiples of its period: they would only find the same run.
        is_new = (positions + periods >= known_ends[positions]) | (
            periods % known_periods[positions] > 0
        )
        positions = positions[is_new]
        periods = periods[is_new]
        next_doc = np.searchsorted(doc_offsets, positions, "right")
        starts = positions - grammar.extensions_back(positions, positions + periods)
        ends = positions + periods + grammar.extensions(positions, positions + periods)
        starts = np.maximum(starts, doc_offsets[next_doc - 1])
        ends = np.minimum(ends, doc_offsets[next_doc])
        is_run = ends - starts >= np.maximum(shortest, repeats * periods)
        run_batches.append(
            _deduplicate_runs(np.column_stack([starts, ends, periods])[is_run])
        )
        for start, end, period in run_batches[-1].tolist():
            known_ends[start:end], known_periods[start:end] = end, period
    runs = _deduplicate_runs(np.concatenate(run_batches))
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _iter_candidates(
    word_ids: np.ndarray, doc_offsets: np.ndarray, shortest: int, repeats: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of grid positions and periods where the word recurs one period later."""
    word_counts = np.diff(doc_offsets)
    max_periods = np.where(word_counts >= shortest, word_counts // repeats, 0)
    doc_starts = np.repeat(doc_offsets[:-1], max_periods)
    periods = concat_ranges(np.ones_like(max_periods), max_periods)
    # The grid step is the number of consecutive words that recur in a period's shortest run.
    steps = np.maximum(shortest, repeats * periods) - periods
    grid_sizes = (np.repeat(word_counts, max_periods) - periods) // steps
    chunk_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(grid_sizes)[:-1] // _GRID_POSITIONS, prepend=-1)
    )
    for chunk in (
        slice(*bounds) for bounds in pairwise([*chunk_starts, len(grid_sizes)])
    ):
        doc_start, step, period = (
            np.repeat(values[chunk], grid_sizes[chunk])
            for values in (doc_starts, steps, periods)
        )
        positions = (
            doc_start
            - 1
            + step * concat_ranges(np.ones_like(grid_sizes[chunk]), grid_sizes[chunk])
        )
        matches = np.flatnonzero(word_ids[positions] == word_ids[positions + period])
        for i in range(0, len(matches), _QUERIES):
            yield positions[matches[i : i + _QUERIES]], period[
                matches[i : i + _QUERIES]
            ]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep the smallest period per (start, end), since its multiples find the same span."""
    runs = runs[np.argsort(runs[:, 2], kind="stable")]
    return runs[np.unique(runs[:, 0] << 32 | runs[:, 1], return_index=True)[1]]


def _collapse_batch(
    batch: pa.RecordBatch, shortest: int, repeats: int
) -> pa.RecordBatch:
    words = TokenizedTexts(batch["text"])
    word_ids = binary(*words.single_spaced).dictionary_encode().indices.to_numpy()
    starts, ends, periods = find_runs(
        word_ids, words.bounds, shortest, repeats
    ).T.copy()

    start_counts, end_counts = (
        np.bincount(positions, minlength=len(word_ids) + 1)
        for positions in (starts + periods, ends)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    run_offsets = np.searchsorted(starts, words.bounds)
    fields = [
        starts - np.repeat(words.bounds[:-1], np.diff(run_offsets)),
        ends - starts,
        periods,
    ]
    runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": np.diff(lengths_to_offsets(is_removed)[words.bounds]),
            "text": words.without(is_removed),
            "runs": lists(runs, run_offsets),
        }
    )
