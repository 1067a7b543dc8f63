"""Substring deduplication: remove passages that also appear in an earlier document.

A count-min sketch first finds the word windows that may be repeated, with no false negatives. Only
those candidates are grouped, by a 128-bit fingerprint of their words, to find the earliest document
containing each. Each block of documents deduplicates locally and sends one entry per window, so a
very common passage does not skew the task that groups it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rewardlens.llm.arrays import (
    FINGERPRINT_DTYPE,
    TokenizedTexts,
    lists,
    factorize_fingerprints,
    lengths_to_offsets,
    hash_windows,
)
from rewardlens.llm.corpus import select_id_and_text
from rewardlens.llm.exchange import FAN_OUT, Records
from rewardlens.llm.sketch import (
    BLOCK_BYTES,
    DocumentBlocks,
    FrequencyEstimates,
    apply_with_estimates,
)

WINDOW_WORDS = 13

_MAX_INT64 = np.iinfo(np.int64).max
# ``places`` holds the index of each window's first word within its block.
_WINDOW_DTYPES = {
    "places": np.uint32,
    "fingerprints": FINGERPRINT_DTYPE,
    "owners": np.int64,
    "lost": bool,
}
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string, "
    "removed array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every window of ``width`` words that also appears in a document with a smaller id.

    Windows are matched against the original input, not the deduplicated text. The result has
    ``doc_id``, ``n_words``, ``n_removed``, the remaining words joined by single spaces as ``text``,
    and the ``removed`` word index ranges, end exclusive.

    Null and empty texts have no words, and long texts are not truncated. A passage repeated only
    within one document is kept. Rows with the same id, such as duplicate rows, are not deduplicated
    against each other, and null ids sort last. Each input row produces one output row, and empty
    input gives empty output. Other columns are ignored, regardless of name.
    """
    blocks = DocumentBlocks(
        select_id_and_text(docs, id_col, text_col), block_bytes, fan_out
    )
    num_shards, (requests, responses) = blocks.shards, blocks.exchanges(
        _WINDOW_DTYPES, {"places": np.uint32}
    )

    def hash_block_windows(block: pa.Table) -> np.ndarray:
        words = TokenizedTexts(block["text"])
        return hash_windows(words.hashes(), words.window_starts(width), width)

    def send_candidates(block: pa.Table, estimates: FrequencyEstimates) -> pa.Table:
        sender = block["block"][0].as_py()
        candidates = _find_candidate_windows(block, estimates, width)
        shard_keys = np.where(
            candidates["lost"], sender, candidates["fingerprints"].view(np.int64)[::2]
        )
        return requests.post(sender, shard_keys % num_shards, **candidates)

    def find_duplicates(messages: pa.Table) -> pa.Table:
        senders, candidates = requests.open(messages)
        is_duplicate = candidates["lost"] | _is_duplicate_window(
            candidates["fingerprints"], candidates["owners"]
        )
        shard = messages["target"][0].as_py()
        return responses.post(
            shard, senders[is_duplicate], places=candidates["places"][is_duplicate]
        )

    def remove_duplicates(block: pa.Table, messages: pa.Table) -> pa.Table:
        return _remove_windows(block, responses.open(messages)[1]["places"], width)

    shard_inputs = requests.deliver(
        apply_with_estimates(
            blocks, hash_block_windows, send_candidates, requests.schema
        )
    )
    duplicates = shard_inputs.groupBy("target").applyInArrow(
        find_duplicates, responses.schema
    )
    return blocks.apply_with(
        responses.deliver(duplicates), remove_duplicates, _RESULT_SCHEMA
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block's rows deterministically, independent of shuffle order."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _find_candidate_windows(
    block: pa.Table, estimates: FrequencyEstimates, width: int
) -> Records:
    """Return the windows that may be repeated, each with its document id.

    Windows already known to be duplicates within the block are flagged as ``lost``. They need no
    grouping, and are zeroed out so that they take almost no space in the shuffle.
    """
    block = _sort_block(block)
    words = TokenizedTexts(block["text"])
    window_starts = words.window_starts(width)
    window_starts = window_starts[
        estimates.of(hash_windows(words.hashes(), window_starts, width)) > 1
    ]
    fingerprints = words.fingerprints(window_starts, window_starts + width)
    doc_ids = np.repeat(block["doc_id"].fill_null(_MAX_INT64).to_numpy(), words.counts)[
        window_starts
    ]
    is_duplicate = _is_duplicate_window(fingerprints, doc_ids)
    fingerprints[is_duplicate], doc_ids[is_duplicate] = (
        bytes(FINGERPRINT_DTYPE.itemsize),
        0,
    )
    return {
        "places": window_starts,
        "fingerprints": fingerprints,
        "owners": doc_ids,
        "lost": is_duplicate,
    }


def _is_duplicate_window(fingerprints: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose fingerprint also appears with a smaller document id."""
    groups = factorize_fingerprints(fingerprints)
    min_doc_ids = np.full(len(doc_ids), _MAX_INT64)
    np.minimum.at(min_doc_ids, groups, doc_ids)
    return doc_ids > min_doc_ids[groups]


def _remove_windows(block: pa.Table, window_starts: np.ndarray, width: int) -> pa.Table:
    block = _sort_block(block)
    words = TokenizedTexts(block["text"])
    deltas = np.zeros(len(words.starts) + 1, np.int32)
    deltas[window_starts] += 1
    deltas[window_starts + width] -= 1
    removed = np.cumsum(deltas[:-1]) > 0

    # Merge consecutive removed words into ranges, splitting at document boundaries.
    in_range = np.zeros(len(deltas), bool)
    in_range[1:-1] = removed[1:] & removed[:-1]
    in_range[words.bounds] = False
    starts = np.flatnonzero(removed & ~in_range[:-1])
    ends = np.flatnonzero(removed & ~in_range[1:]) + 1
    range_offsets = np.searchsorted(starts, words.bounds)
    doc_starts = np.repeat(words.bounds[:-1], np.diff(range_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": words.counts,
            "n_removed": np.diff(lengths_to_offsets(removed)[words.bounds]),
            "text": words.without(removed),
            "removed": lists(spans, range_offsets),
        }
    )
