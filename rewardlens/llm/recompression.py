"""Run-length grammar recompression (Jeż, 2015) and longest common extensions (I, 2017).

Two steps alternate until one symbol remains. Block compression replaces each run of a single
symbol. Pair compression partitions the symbols into left and right sets, and replaces each
adjacent left-right pair. Both depend only on a symbol's neighbours, so equal substrings are parsed
identically except for a few symbols per round at their boundaries. A longest common extension
(LCE) query is therefore answered exactly in a number of steps proportional to the grammar's height.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from rewardlens.llm.arrays import run_length_encode, splitmix64


class RunLengthGrammar(NamedTuple):
    """Symbol ``s`` expands to ``left[s]``, then ``right[s]`` repeated up to length ``lengths[s]``.

    In a block rule, both are the same symbol. Symbols of length 1 are terminals, and ``root``
    expands to the full sequence. No path from the root to a terminal has more than ``height`` rules.
    """

    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    root: int
    height: int

    def extensions(
        self, positions_a: np.ndarray, positions_b: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest common prefix starting at each pair of positions."""
        cursors_a = _Cursors(self, positions_a)
        cursors_b = _Cursors(self, positions_b)
        match_lengths = np.zeros(len(positions_a), np.int64)
        queries = np.arange(len(positions_a))
        while len(
            queries := queries[
                cursors_a.has_more(queries) & cursors_b.has_more(queries)
            ]
        ):
            (symbols_a, repeats_a), (symbols_b, repeats_b) = cursors_a.top(
                queries
            ), cursors_b.top(queries)
            is_match = symbols_a == symbols_b
            lengths_a = self.lengths[symbols_a]
            lengths_b = self.lengths[symbols_b]
            repeats = np.minimum(repeats_a, repeats_b)[is_match]
            match_lengths[queries[is_match]] += repeats * lengths_a[is_match]
            cursors_a.skip(queries[is_match], repeats)
            cursors_b.skip(queries[is_match], repeats)

            needs_expansion = ~is_match & (lengths_a + lengths_b > 2)
            cursors_a.open(queries[needs_expansion & (lengths_a >= lengths_b)])
            cursors_b.open(queries[needs_expansion & (lengths_a <= lengths_b)])
            queries = queries[is_match | needs_expansion]
        return match_lengths

    def extensions_back(
        self, positions_a: np.ndarray, positions_b: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest common suffix ending before each pair of positions."""
        reversed_grammar = self._replace(left=self.right, right=self.left)
        end = self.lengths[self.root]
        return reversed_grammar.extensions(end - positions_a, end - positions_b)


def recompress(terminals: np.ndarray) -> RunLengthGrammar:
    """Build the grammar for a non-empty sequence of terminals numbered from 0."""
    rules = _Rules(terminals)
    sequence = terminals.astype(np.int64)
    height = 0
    while len(sequence) > 1:
        sequence = _compress_pairs(
            _compress_blocks(sequence, rules), rules, seed=height
        )
        height += 2
    return RunLengthGrammar(*rules.table[:, : rules.count], sequence[0], height)


def _compress_blocks(sequence: np.ndarray, rules: "_Rules") -> np.ndarray:
    sequence, offsets = run_length_encode(sequence)
    run_lengths = np.diff(offsets)
    block_indices = np.flatnonzero(run_lengths > 1)
    codes, uniques = pd.factorize(
        sequence[block_indices] << 32 | run_lengths[block_indices]
    )
    sequence[block_indices] = (
        rules.add(uniques >> 32, uniques >> 32, (uniques & 0xFFFFFFFF) - 1) + codes
    )
    return sequence


def _compress_pairs(sequence: np.ndarray, rules: "_Rules", seed: int) -> np.ndarray:
    """Replace left-right pairs. Assigning sides by hash shrinks the sequence by 25% on average."""
    is_left = (
        splitmix64(sequence.view(np.uint64) + np.uint64(seed << 32)).view(np.int64) < 0
    )
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    codes, uniques = pd.factorize(
        sequence[pair_starts] << 32 | sequence[pair_starts + 1]
    )
    sequence[pair_starts] = rules.add(uniques >> 32, uniques & 0xFFFFFFFF, 1) + codes
    return np.delete(sequence, pair_starts + 1)


class _Rules:
    """Rule table (``left``, ``right``, ``lengths``) preallocated for a rule per input position."""

    def __init__(self, terminals: np.ndarray):
        self.count = int(terminals.max()) + 1
        self.table = np.ones((3, self.count + len(terminals)), np.int32)

    def add(
        self, left: np.ndarray, right: np.ndarray, repeats: np.ndarray | int
    ) -> int:
        """Append rules with consecutive new symbol ids, and return the first id."""
        first_id, lengths = self.count, self.table[2]
        self.count += len(left)
        self.table[:, first_id : self.count] = (
            left,
            right,
            lengths[left] + repeats * lengths[right],
        )
        return first_id


class _Cursors:
    """A stack of (symbol, repeat count) per query, representing the suffix from its position."""

    def __init__(self, grammar: RunLengthGrammar, positions: np.ndarray):
        self._grammar = grammar
        max_depth = grammar.height + 3
        self._symbols, self._times = np.empty((2, max_depth * len(positions)), np.int32)
        self._floors = max_depth * np.arange(len(positions))
        self._tops = self._floors.copy()
        self._symbols[self._tops], self._times[self._tops] = grammar.root, 1

        remaining = positions.astype(np.int64)
        queries = np.arange(len(positions))
        while len(queries := queries[remaining[queries] > 0]):
            symbols, repeats = self.top(queries)
            full_repeats = np.minimum(
                repeats, remaining[queries] // grammar.lengths[symbols]
            )
            remaining[queries] -= full_repeats * grammar.lengths[symbols]
            self.skip(queries, full_repeats)
            self.open(queries[full_repeats == 0])

    def has_more(self, queries: np.ndarray) -> np.ndarray:
        return self._tops[queries] >= self._floors[queries]

    def top(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tops = self._tops[queries]
        return self._symbols[tops], self._times[tops]

    def skip(self, queries: np.ndarray, repeats: np.ndarray | int) -> None:
        tops = self._tops[queries]
        self._times[tops] -= repeats
        self._tops[queries] -= self._times[tops] == 0

    def open(self, queries: np.ndarray) -> None:
        """Expand one repeat of the top symbol into the right-hand side of its rule."""
        (symbols, _), lengths = self.top(queries), self._grammar.lengths
        left = self._grammar.left[symbols]
        right = self._grammar.right[symbols]
        self.skip(queries, 1)
        self._tops[queries] += 2
        tops = self._tops[queries]
        self._symbols[tops], self._times[tops] = left, 1
        self._symbols[tops - 1] = right
        self._times[tops - 1] = (lengths[symbols] - lengths[left]) // lengths[right]
