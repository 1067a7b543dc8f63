"""Load byte-level BPE tokenizers and cache token ids to avoid re-encoding repeated words."""

import json
import os
from collections.abc import Callable, Iterable
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from rewardlens.llm.arrays import (
    SPACE_BYTE,
    as_text,
    binary,
    flatten_column,
    is_space,
    lists,
    lengths_to_offsets,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CACHED_CHUNKS = 500_000

_ADDED_TOKEN_OPTIONS = ("lstrip", "rstrip", "single_word")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0xC2, 0x9A, 0x80, 0x81]


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file, defaulting to the one in ``TOKENIZER_DIR``.

    Raises ``ValueError`` if the file does not define a plain byte-level BPE tokenizer.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    tokenizer_json = path.read_text(encoding="utf-8")
    if not _is_plain_byte_level(json.loads(tokenizer_json)):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(tokenizer_json)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[option] for token in added_tokens for option in _ADDED_TOKEN_OPTIONS
        )
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
    )


class ChunkCache:
    """Encodes texts chunk by chunk and caches the token ids of the most frequently used chunks.

    A chunk is a word with its leading whitespace or delimiters (see ``delimiter_mask``). Byte-level
    tokenizers never merge a word with the following ones, so concatenating the chunks' token ids
    gives exactly the same result as encoding the whole text.
    """

    def __init__(
        self,
        encode_chunks: Callable[[pa.StringArray], pa.ListArray],
        delimiter_mask: np.ndarray,
    ):
        self._encode_chunks = encode_chunks
        self._marks = delimiter_mask
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = flatten_column(texts)
        is_boundary = find_word_ends(data, self._marks)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = binary(data, boundaries).dictionary_encode()
        cache_indices = self._look_up(chunks.dictionary)
        token_ids = self._ids.take(cache_indices[chunks.indices.to_numpy()])
        self._uses[cache_indices] += 1
        self._forget_rare_chunks()
        return lists(
            token_ids.values,
            token_ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _look_up(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, encoding and inserting cache misses."""
        input_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = chunks.filter(cache_indices < 0)
        if len(misses):
            cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
                len(misses)
            )
            token_ids = self._encode_chunks(as_text(misses))
            self._chunks = pa.concat_arrays([self._chunks, misses])
            self._ids = pa.concat_arrays([self._ids, token_ids])
            self._uses = np.concatenate([self._uses, np.zeros(len(misses), np.int64)])
        return cache_indices

    def _forget_rare_chunks(self) -> None:
        byte_lengths = pc.binary_length(self._chunks).to_numpy()
        costs = 1 + byte_lengths // 32
        if costs.sum() > CACHED_CHUNKS:
            priority_order = np.argsort(-self._uses / costs, kind="stable")
            retained = priority_order[
                lengths_to_offsets(costs[priority_order])[1:] <= CACHED_CHUNKS * 2 // 3
            ]
            self._chunks, self._ids = self._chunks.take(retained), self._ids.take(
                retained
            )
            self._uses = self._uses[retained]


def build_delimiter_mask(added_tokens: Iterable[str]) -> np.ndarray:
    """Build a mask of the bytes that end a word: ASCII punctuation not used in any added token."""
    delimiters = set(punctuation).difference(*added_tokens)
    return np.isin(np.arange(256), list(map(ord, delimiters)))


def find_word_ends(data: np.ndarray, delimiter_mask: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte offsets at which a word ends.

    A word ends where whitespace follows a character known not to be whitespace, or where a
    delimiter follows an ASCII letter.
    """
    is_end = np.zeros(len(data) + 1, bool)
    is_end[2:-1] = is_space(data[2:]) & (data[1:-1] > SPACE_BYTE)
    after_multibyte = np.flatnonzero(is_end[1:] & (data >= 0x80)) + 1
    is_end[after_multibyte] = ~np.isin(data[after_multibyte - 2], _UNICODE_SPACE_BYTES)

    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    after_letters = (
        np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & (data[1:] > SPACE_BYTE)) + 1
    )
    is_end[after_letters] = delimiter_mask[data[after_letters]]
    return is_end
