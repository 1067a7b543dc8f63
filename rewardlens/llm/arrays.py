"""Task-side helpers shared by the corpus operators for processing Arrow columns as flat numpy arrays."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# Approximate amount of text a task processes at a time, to bound its memory usage.
CHUNK_BYTES = 2 << 20

FINGERPRINT_DTYPE = np.dtype("V16")
SPACE_BYTE = 0x20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 32


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        split_points = np.flatnonzero(
            np.diff(lengths_to_offsets(lengths)[:-1] // target_bytes, prepend=-1)
        )
        for start, stop in pairwise([*split_points, len(batch)]):
            yield batch.slice(start, stop - start)


def release_memory() -> None:
    """Return unused Arrow and numpy memory to the OS, since a reused worker would otherwise hold it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the offsets of their runs."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first], np.append(
        np.flatnonzero(is_first), len(sorted_values)
    )


def factorize_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    """Dictionary-encode fingerprints, so that equal fingerprints get the same integer code."""
    buffers = [None, pa.py_buffer(fingerprints.view(np.uint8))]
    values = pa.Array.from_buffers(
        pa.binary(FINGERPRINT_DTYPE.itemsize), len(fingerprints), buffers
    )
    return values.dictionary_encode().indices.to_numpy()


def flatten_column(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the content of a string or binary column as a flat array, along with its row offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    content = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return content, (offsets - offsets[0]) // content.itemsize


def binary(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from a flat array and row offsets. Inverse of ``flatten_column``."""
    buffers = [
        None,
        *map(pa.py_buffer, (offsets * np.int64(content.itemsize), content.view("B"))),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def as_text(values: pa.Array) -> pa.StringArray:
    """Decode a binary column as UTF-8, replacing invalid bytes with U+FFFD."""
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in values.to_pylist()]
        )


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes, which delimit words."""
    return (data == SPACE_BYTE) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_windows(word_hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the window of ``width`` words at each start index."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    window_hashes = word_hashes[:num_windows].copy()
    for offset in range(1, width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += word_hashes[offset : offset + num_windows]
    return splitmix64(window_hashes[starts])


class TokenizedTexts:
    """A text column split on whitespace, with words stored as byte ranges of a single buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and row ``r`` has the words from ``bounds[r]`` up to
    ``bounds[r + 1]``. ``translation`` is an optional byte-to-byte lookup table applied to ``data``.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, translation: np.ndarray | None = None
    ):
        lines = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        data, self.offsets = flatten_column(lines)
        self.data = data if translation is None else translation[data]
        word_boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Short words are hashed in vectorized 8-byte steps."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
        pending = np.arange(len(lengths))
        for byte_offset in range(0, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - byte_offset
            excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
            block = uint64_view[self.starts[pending] + byte_offset] << excess_bits
            hashes[pending] = splitmix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        for word_idx in pending:
            hashes[word_idx] = xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one row."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    @cached_property
    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """A buffer of all words, each followed by a single space, and the word offsets into it."""
        keep_mask = ~is_space(self.data)
        data = self.data.copy()
        keep_mask[self.ends], data[self.ends] = True, SPACE_BYTE
        return data[keep_mask], lengths_to_offsets(self.ends - self.starts + 1)

    def fingerprints(
        self, word_starts: np.ndarray, word_stops: np.ndarray
    ) -> np.ndarray:
        """Return a 128-bit fingerprint of each range of words, with whitespace normalized."""
        normalized, offsets = self.single_spaced
        view = memoryview(normalized)
        digests = bytearray()
        for start, end in zip(offsets[word_starts].data, offsets[word_stops].data):
            digests += xxh3_128_digest(view[start:end])
        return np.frombuffer(digests, FINGERPRINT_DTYPE)

    def without(self, drop_mask: np.ndarray) -> pa.StringArray:
        """Drop the masked words and join each row's remaining words with single spaces."""
        normalized, offsets = self.single_spaced
        lengths = np.diff(offsets)
        offsets = lengths_to_offsets(lengths * ~drop_mask)[self.bounds]
        filtered_texts = binary(normalized[np.repeat(~drop_mask, lengths)], offsets)
        return pc.ascii_rtrim(filtered_texts.view(pa.string()), " ")
