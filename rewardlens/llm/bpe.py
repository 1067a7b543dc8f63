"""Byte-pair encoding and decoding, with the same results as the ``tokenizers`` library.

Each word has a segment tree over the ranks of its adjacent pairs. The root holds the leftmost
lowest-ranked pair; merging it updates three leaves and their ancestors, so a word of n bytes
takes O(n log n) steps. The trees for a batch of words are updated together with vectorized numpy
operations, and the last few words are finished in a scalar loop.
"""

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce
from tokenizers.pre_tokenizers import ByteLevel

from rewardlens.functions.text import column
from rewardlens.llm.arrays import (
    as_text,
    binary,
    flatten_column,
    lists,
    lengths_to_offsets,
    split_batches,
    concat_ranges,
    release_memory,
)
from rewardlens.llm.corpus import with_package_shipped, select_id_and_text
from rewardlens.llm.vocabulary import (
    ChunkCache,
    build_delimiter_mask,
    broadcast_tokenizer,
)

# Byte-level pre-tokenization: splits text into words, which are then merged independently.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Outside the Latin, Greek and Cyrillic blocks, letter classification varies by Unicode version.
_UNSTABLE_CHAR_PATTERN = regex.compile("[^\u0000-ԯ]")
_SEPARATOR_ID = -1
# Below this many words, a vectorized numpy step is slower than a plain Python loop.
_MIN_VECTORIZED_BATCH = 16
# Amount of text to encode at a time. The words and their trees use many times as much memory.
_CHUNK_BYTES = 1 << 20


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``, plus ``decoded`` text if ``decode_again`` is set.

    Special tokens are not added, but any that appear literally in the text are encoded as their
    ids. Null and empty texts produce an empty list, and texts are never truncated. Each input row
    produces one output row, including duplicates and rows with a null id; empty input produces
    empty output. All other columns are ignored, regardless of name.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(definition.value)
        release_memory()
        for batch in split_batches(batches, _CHUNK_BYTES):
            ids = codec.encode(batch["text"])
            decoded = {"decoded": codec.decode(ids)} if decode_again else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids} | decoded)
        release_memory()

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if decode_again else ""
    )
    return with_package_shipped(select_id_and_text(docs, id_col, text_col)).mapInArrow(
        encode_batches, schema
    )


def decode(
    encoded: DataFrame,
    tokenizer_path: str | None = None,
    *,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Decode each row's token ids, including special tokens, and return ``doc_id`` and ``text``.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    definition = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(definition.value)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    ids_df = encoded.select(
        column(id_col).cast("long").alias("doc_id"),
        coalesce(column(ids_col), array()).cast("array<int>").alias("ids"),
    )
    return with_package_shipped(ids_df).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


class MergeRules:
    """A tokenizer's BPE merge rules: token id pairs in rank order, and the merged id of each."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged_ids: np.ndarray):
        self._pairs = pd.Index(left << 32 | right)
        self._ranks = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
        self._merged = merged_ids
        self._no_rank = len(merged_ids)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges within each word; return the resulting ids and the id count per word."""
        symbols = symbols.copy()
        offsets = lengths_to_offsets(lengths)
        depths = np.frexp(lengths)[1]
        for depth in np.unique(depths[lengths > 1]).tolist():
            word_indices = np.flatnonzero(depths == depth)
            symbol_indices = concat_ranges(offsets[word_indices], lengths[word_indices])
            grid_indices = concat_ranges(
                np.arange(len(word_indices)) << depth, lengths[word_indices]
            )
            grid = np.full(len(word_indices) << depth, _SEPARATOR_ID)
            grid[grid_indices] = symbols[symbol_indices]
            self._merge_rows(grid, depth)
            symbols[symbol_indices] = grid[grid_indices]
        keep_mask = symbols != _SEPARATOR_ID
        return symbols[keep_mask], np.diff(lengths_to_offsets(keep_mask)[offsets])

    def _merge_rows(self, grid: np.ndarray, depth: int) -> None:
        """Merge in place. Each row of 2^depth cells holds one word and at least one trailing separator."""
        width = 1 << depth
        grid_indices = np.arange(len(grid))
        next_pos = grid_indices + 1
        prev_pos = grid_indices - 1
        next_pos[width - 1 :: width] -= 1
        prev_pos[::width] += width

        def compute_leaf_keys(positions: np.ndarray) -> np.ndarray:
            ranks = self._pairs.get_indexer(
                grid[positions] << 32 | grid[next_pos[positions]]
            )
            return np.where(ranks < 0, self._no_rank, ranks) << depth | positions & (
                width - 1
            )

        # One row per word: node 1 is the root, and node k has children 2k and 2k + 1.
        trees = np.empty((len(grid) >> depth, 2 * width), np.int64)
        trees[:, width:] = compute_leaf_keys(grid_indices).reshape(-1, width)
        for level in reversed(range(depth)):
            children = trees[:, 2 << level : 4 << level]
            trees[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        nodes = trees.ravel()
        roots = trees[:, 1]
        active_words = np.arange(len(trees))
        while (
            len(
                active_words := active_words[
                    roots[active_words] >> depth < self._no_rank
                ]
            )
            >= _MIN_VECTORIZED_BATCH
        ):
            left = active_words << depth | roots[active_words] & (width - 1)
            right = next_pos[left]
            grid[left], grid[right] = (
                self._merged[roots[active_words] >> depth],
                _SEPARATOR_ID,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left

            changed = np.concatenate([prev_pos[left], left, right])
            tree_offset = changed >> depth << (depth + 1)
            node = width | changed & (width - 1)
            nodes[tree_offset + node] = compute_leaf_keys(changed)
            for _ in range(depth):
                min_key = np.minimum(
                    nodes[tree_offset + node], nodes[tree_offset + (node ^ 1)]
                )
                node >>= 1
                nodes[tree_offset + node] = min_key

        for word_idx in active_words.tolist():
            word_slice = slice(word_idx << depth, (word_idx + 1) << depth)
            links = [
                (pointers[word_slice] - word_slice.start).tolist()
                for pointers in (next_pos, prev_pos)
            ]
            grid[word_slice] = self._finish(
                grid[word_slice].tolist(), *links, trees[word_idx].tolist()
            )

    def _finish(
        self,
        symbols: list[int],
        next_pos: list[int],
        prev_pos: list[int],
        tree: list[int],
    ) -> list[int]:
        """Apply the remaining merges to a single word, resuming from its current segment tree."""
        width = len(symbols)
        depth = len(symbols).bit_length() - 1
        while (rank := tree[1] >> depth) < self._no_rank:
            left = tree[1] & (width - 1)
            right = next_pos[left]
            symbols[left], symbols[right] = self._merged.item(rank), _SEPARATOR_ID
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for pos in (prev_pos[left], right, left):
                pair = symbols[pos] << 32 | symbols[next_pos[pos]]
                node = width | pos
                min_key = self._ranks.get(pair, self._no_rank) << depth | pos
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    if tree[node ^ 1] < min_key:
                        min_key = tree[node ^ 1]
                    node >>= 1
        return symbols


class BpeCodec:
    """Encodes and decodes Arrow columns using a ``tokenizers`` JSON definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"]
        byte_to_char = _bytes_to_unicode()
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = MergeRules(*np.array(rules, np.int64).reshape(-1, 3).T)
        self._byte_ids = np.array([vocabulary[char] for char in byte_to_char])

        self._added = pa.array(list(added_tokens), pa.string())
        self._added_ids = np.array(list(added_tokens.values()), np.int64)
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._find_added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._library_splitter = ByteLevel(add_prefix_space=False)
        self._cache = ChunkCache(
            self._encode_chunks, build_delimiter_mask(added_tokens)
        )

        char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
        token_bytes = [b""] * (2 + max([*vocabulary.values(), *added_tokens.values()]))
        for token, token_id in (vocabulary | added_tokens).items():
            is_byte_level = all(char in char_to_byte for char in token)
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._cache.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        data, offsets = flatten_column(
            self._spellings.take(np.minimum(flat_ids.view(np.uint32), unknown_id))
        )
        return as_text(
            binary(data, offsets[lengths_to_offsets(ids.value_lengths().to_numpy())])
        )

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        word_lists = pa.array(
            list(map(self._split, chunks.to_pylist())), pa.list_(pa.string())
        )
        data, offsets = flatten_column(word_lists.values)
        symbols = self._byte_ids[data]
        lengths = np.diff(offsets)

        added_token_indices = (
            pc.index_in(word_lists.values, self._added).fill_null(-1).to_numpy()
        )
        added_positions = np.flatnonzero(added_token_indices >= 0)
        symbols[offsets[added_positions]] = self._added_ids[
            added_token_indices[added_positions]
        ]
        symbols = np.delete(
            symbols,
            concat_ranges(offsets[added_positions] + 1, lengths[added_positions] - 1),
        )
        lengths[added_positions] = 1

        ids, counts = self._merges.apply(symbols, lengths)
        return lists(
            ids.astype(np.int32),
            lengths_to_offsets(counts)[word_lists.offsets.to_numpy()],
        )

    def _split(self, chunk: str) -> list[str]:
        words = []
        for i, part in enumerate(self._find_added.split(chunk)):
            if i % 2:
                words.append(part)
            elif part.isascii() or not _UNSTABLE_CHAR_PATTERN.search(part):
                words += _PRETOKENIZE_PATTERN.findall(part)
            else:
                words += [
                    part[start:end]
                    for _, (start, end) in self._library_splitter.pre_tokenize_str(part)
                ]
        return words


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> BpeCodec:
    """Return one codec per Python worker, so that its chunk cache is reused across tasks."""
    return BpeCodec(definition)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise a code point from U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]
