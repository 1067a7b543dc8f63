"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000).

Frequent adjacent pairs are repeatedly replaced with new symbols. Each pass replaces many pairs at
once, preferring the more frequent of two that overlap, until no pair is frequent enough for a rule.

An infrequent pair is a permanent boundary: any pair later formed across it can occur only where
that pair did. Each pass therefore counts only the pairs that were frequent in the previous pass.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from rewardlens.llm.arrays import lengths_to_offsets

# A rule costs about four symbols of storage, so replacing rarer pairs would not save space.
MIN_PAIR_COUNT = 5

_SEPARATOR_ID = -1
_MAGIC = b"RPG1"


class Grammar(NamedTuple):
    """A grammar where symbol ``s`` is token id ``terminals[s]`` or rule ``s - len(terminals)``.

    A rule expands to its ``left`` symbol followed by its ``right`` symbol, ``lengths`` ids in total.
    """

    terminals: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)`` without expanding symbols outside that range."""
        num_terminals = len(self.terminals)
        symbol_lengths = np.concatenate(
            [np.ones(num_terminals, np.int64), self.lengths.astype(np.int64)]
        )
        symbols = self.sequence.astype(np.int64)
        offsets = lengths_to_offsets(symbol_lengths[symbols])
        total_length = offsets[-1]
        offsets = offsets[:-1] - start
        token_ids = np.empty(
            max((total_length if stop is None else min(stop, total_length)) - start, 0),
            np.uint32,
        )
        while len(symbols):
            if len(token_ids) < total_length:
                in_range = (offsets < len(token_ids)) & (
                    offsets + symbol_lengths[symbols] > 0
                )
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            is_terminal = symbols < num_terminals
            terminal_idx = np.flatnonzero(is_terminal)
            nonterminal_idx = np.flatnonzero(~is_terminal)
            token_ids[offsets[terminal_idx]] = self.terminals[symbols[terminal_idx]]
            rules = symbols[nonterminal_idx] - num_terminals
            offsets = offsets[nonterminal_idx]
            symbols = np.concatenate(
                [self.left[rules], self.right[rules]], dtype=np.int64
            )
            offsets = np.concatenate(
                [offsets, offsets + symbol_lengths[symbols[: len(rules)]]]
            )
        return token_ids

    def to_bytes(self) -> bytes:
        """Serialize as ``RPG1``, each array's length and item size, then the arrays (little-endian)."""
        arrays = [
            a.astype(np.min_scalar_type(a.max(initial=0)).newbyteorder("<"))
            for a in self
        ]
        header = np.array([(len(array), array.itemsize) for array in arrays], "<u8")
        return b"".join(
            [_MAGIC, header.tobytes(), *(array.tobytes() for array in arrays)]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Grammar":
        """Deserialize a grammar written by ``to_bytes``."""
        if not data.startswith(_MAGIC):
            raise ValueError("these bytes are not a compressed token shard")
        header = np.frombuffer(data, "<u8", 2 * len(cls._fields), len(_MAGIC))
        arrays, offset = [], len(_MAGIC) + header.nbytes
        for count, itemsize in header.reshape(-1, 2).tolist():
            arrays.append(np.frombuffer(data, f"<u{itemsize}", count, offset))
            offset += count * itemsize
        return cls(*arrays)


def compress(token_ids: np.ndarray) -> Grammar:
    """Losslessly compress token ids until no pair occurs ``MIN_PAIR_COUNT`` times or more."""
    sequence, terminals = pd.factorize(token_ids)
    symbol_lengths = np.ones(len(terminals), np.int64)
    rules = [np.empty(0, np.int64)]
    # Positions of the left and right symbols of each remaining candidate pair.
    left_pos = np.arange(len(sequence) - 1)
    right_pos = np.arange(1, len(sequence))
    while len(left_pos):
        pair_codes, pairs = _factorize_pairs(
            sequence[left_pos], sequence[right_pos], len(symbol_lengths)
        )
        overlaps = right_pos[:-1] == left_pos[1:]
        priorities = _pair_priorities(pair_codes, overlaps)
        merge_idx = _find_local_maxima(priorities, overlaps)
        is_frequent = (
            np.bincount(pair_codes[merge_idx], minlength=len(pairs)) >= MIN_PAIR_COUNT
        )
        merge_idx = merge_idx[is_frequent[pair_codes[merge_idx]]]

        sequence[left_pos[merge_idx]] = (
            len(symbol_lengths) - 1 + np.cumsum(is_frequent)
        )[pair_codes[merge_idx]]
        sequence[right_pos[merge_idx]] = _SEPARATOR_ID
        overlapping_idx = merge_idx[np.append(overlaps, False)[merge_idx]]
        left_pos[overlapping_idx + 1] = left_pos[overlapping_idx]
        priorities[merge_idx] = 0
        remaining_idx = np.flatnonzero(priorities >= MIN_PAIR_COUNT << 32)
        left_pos = left_pos[remaining_idx]
        right_pos = right_pos[remaining_idx]

        rules.append(new_rules := pairs[is_frequent])
        symbol_lengths = np.concatenate(
            [
                symbol_lengths,
                symbol_lengths[new_rules >> 32]
                + symbol_lengths[new_rules & 0xFFFFFFFF],
            ]
        )
    pairs = np.concatenate(rules)
    sequence = sequence[sequence != _SEPARATOR_ID]
    return Grammar(
        terminals,
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        symbol_lengths[len(terminals) :],
        sequence,
    )


def _factorize_pairs(
    left: np.ndarray, right: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a code for each pair, and the distinct pairs packed as ``left << 32 | right``."""
    symbol_bits = num_symbols.bit_length()
    index_bits = len(left).bit_length()
    if 2 * symbol_bits + index_bits > 63:
        return pd.factorize(left << 32 | right)
    # When a pair and its index fit in one int64, sorting is faster than hashing.
    keys = (left << symbol_bits | right) << index_bits
    keys |= np.arange(len(keys))
    keys.sort()
    order = keys & (1 << index_bits) - 1
    keys >>= index_bits
    is_first = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_first[1:])
    pair_codes = np.empty(len(keys), np.int64)
    pairs = keys[np.flatnonzero(is_first)]
    pair_codes[order] = np.cumsum(is_first) - 1
    return pair_codes, pairs >> symbol_bits << 32 | pairs & (1 << symbol_bits) - 1


def _pair_priorities(pair_codes: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
    """Return priorities with the pair count in the high 32 bits and a tiebreaker in the low 32.

    Ties are broken by a hash of the pair, so a repeated passage has local maxima throughout. In a
    run of one symbol, only alternate occurrences are counted, and those get the higher priority.
    """
    repeat_idx = np.flatnonzero(overlaps & (pair_codes[1:] == pair_codes[:-1])) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeat_idx, prepend=-1) > 1, repeat_idx - 1, 0)
    )
    excluded_idx = repeat_idx[(repeat_idx - run_starts) % 2 == 1]
    counts = np.bincount(pair_codes)
    np.subtract.at(counts, pair_codes[excluded_idx], 1)
    tiebreak = np.arange(len(counts)) * 0x4F1BBCDD & 0x7FFFFFFF
    priorities = (counts << 32 | tiebreak << 1 | 1)[pair_codes]
    priorities[excluded_idx] -= 1
    return priorities


def _find_local_maxima(priorities: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
    """Return the indices of pairs with a higher priority than their overlapping neighbours."""
    is_increasing = priorities[1:] > priorities[:-1]
    is_maximum = np.ones(len(priorities), bool)
    is_maximum[1:] = is_increasing | ~overlaps
    is_maximum[:-1] &= ~(is_increasing & overlaps)
    return np.flatnonzero(is_maximum)
