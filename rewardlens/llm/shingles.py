"""Represent texts as sets of shingles: word n-grams with ASCII letters lowercased.

A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from rewardlens.llm.arrays import (
    TokenizedTexts,
    factorize_fingerprints,
    lengths_to_offsets,
    concat_ranges,
    hash_windows,
)

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def shingle_set(text: bytes, width: int) -> set[bytes]:
    """Return the shingles of a single text as byte strings."""
    words = text.lower().split()
    return set(map(b" ".join, zip(*(words[i:] for i in range(min(width, len(words)))))))


class Shingles:
    """The distinct shingles of each text in a column. Those of row ``r`` start at ``offsets[r]``.

    ``hashes`` are fast 64-bit hashes, sorted within each row. Equal shingles have equal hashes, but
    collisions can be crafted, so equality must be confirmed with ``fingerprints``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, width: int):
        self._words = words = TokenizedTexts(texts, _LOWERCASE_TABLE)
        widths = np.minimum(words.counts, width)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        offsets = lengths_to_offsets(counts)
        word_starts = concat_ranges(words.bounds[:-1], counts)
        self._widths = np.repeat(widths, counts)

        word_hashes = words.hashes()
        hashes = np.empty(len(word_starts), np.uint64)
        for shingle_width in np.unique(widths[widths > 0]).tolist():
            width_mask = self._widths == shingle_width
            hashes[width_mask] = hash_windows(
                word_hashes, word_starts[width_mask], shingle_width
            )
        order = np.empty(len(word_starts), np.int64)
        for start, stop in pairwise(offsets.tolist()):
            order[start:stop] = start + hashes[start:stop].argsort()
        hashes = hashes[order]
        self._firsts = word_starts[order]

        same_as_prev = np.zeros(len(hashes) + 1, bool)
        same_as_prev[1:-1] = hashes[1:] == hashes[:-1]
        same_as_prev[offsets] = False
        is_distinct = ~(same_as_prev[:-1] | same_as_prev[1:])
        collisions = np.flatnonzero(~is_distinct)
        dedup_keys = offsets.searchsorted(
            collisions, "right"
        ) << 32 | factorize_fingerprints(self.fingerprints(collisions))
        is_distinct[collisions[np.unique(dedup_keys, return_index=True)[1]]] = True

        self._firsts, self._widths = (
            self._firsts[is_distinct],
            self._widths[is_distinct],
        )
        self.hashes = hashes[is_distinct]
        self.offsets = lengths_to_offsets(is_distinct)[offsets]

    def fingerprints(self, indices: np.ndarray) -> np.ndarray:
        """Return a 128-bit fingerprint of the bytes of each shingle at the given indices."""
        word_starts = self._firsts[indices]
        return self._words.fingerprints(
            word_starts, word_starts + self._widths[indices]
        )
