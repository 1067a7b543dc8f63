"""Tests for recompression and periodic run detection, validated against word-by-word comparison."""

import hashlib
from fractions import Fraction
from itertools import product
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rewardlens.llm import periodic_runs, queries
from rewardlens.llm.periodic_runs import collapse_periodic_runs, find_runs
from rewardlens.llm.recompression import recompress
from tests.llm.support import make_corpus, edge_case_rows, generate_text, split_words
from tests.support.compare import assert_same_rows

PHRASES = st.tuples(
    st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 7)
)
REPETITIVE_SEQUENCES = st.lists(PHRASES, max_size=6).map(
    lambda phrases: [x for p, k in phrases for x in p * k]
)


def find_runs_brute_force(
    words: list, min_length: int = 24, min_repeats: int = 3
) -> list[tuple]:
    """Return (start, length, period) for each run by trying every period at every position."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        is_match = np.r_[False, symbols[period:] == symbols[:-period], False]
        starts, stops = np.flatnonzero(np.diff(is_match)).reshape(-1, 2).T
        is_run = stops - starts + period >= max(min_length, min_repeats * period)
        for start, stop in zip(starts[is_run].tolist(), stops[is_run].tolist()):
            periods.setdefault((start, stop - start + period), period)
    return sorted(
        ((*run, period) for run, period in periods.items()), key=lambda run: run[::2]
    )


def expected_run_digests(doc_id: int | None, words: list[str]) -> tuple:
    runs = find_runs_brute_force(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    serialized = (
        "".join(f"{start},{length},{period}\n" for start, length, period in runs),
        " ".join(word for i, word in enumerate(words) if i not in dropped_positions),
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(s.encode()).hexdigest() for s in serialized),
    )


def fibonacci_word(length: int) -> list[int]:
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current


@settings(max_examples=40, deadline=None)
@given(REPETITIVE_SEQUENCES.filter(len))
def test_longest_common_extensions_match_brute_force(symbols):
    grammar = recompress(np.array(symbols))
    pairs = list(product(range(len(symbols) + 1), repeat=2))
    expected_forward = [len(commonprefix([symbols[a:], symbols[b:]])) for a, b in pairs]
    expected_backward = [
        len(commonprefix([symbols[:a][::-1], symbols[:b][::-1]])) for a, b in pairs
    ]
    assert grammar.extensions(*np.array(pairs).T).tolist() == expected_forward
    assert grammar.extensions_back(*np.array(pairs).T).tolist() == expected_backward


def test_repetitive_sequence_compresses_to_small_shallow_grammar():
    grammar = recompress(np.array(fibonacci_word(100_000) + [2] * 100_000))
    assert len(grammar.lengths) < 500 and grammar.height < 200


@settings(max_examples=150, deadline=None)
@given(
    st.lists(REPETITIVE_SEQUENCES, max_size=4), st.integers(0, 24), st.integers(2, 4)
)
def test_runs_match_brute_force_and_respect_text_boundaries(
    texts, min_length, min_repeats
):
    offsets = np.cumsum([0, *map(len, texts)])
    runs = find_runs(
        np.array([x for text in texts for x in text], int),
        offsets,
        min_length,
        min_repeats,
    )
    assert runs.tolist() == [
        [offset + start, offset + start + length, period]
        for offset, text in zip(offsets, texts)
        for start, length, period in find_runs_brute_force(
            text, min_length, min_repeats
        )
    ]


def test_nested_runs_match_brute_force_with_small_batches(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_GRID_POSITIONS", 700)
    monkeypatch.setattr(periodic_runs, "_QUERIES", 90)
    symbols = fibonacci_word(900) + ([0] * 30 + [1]) * 12
    runs = find_runs(np.array(symbols), np.array([0, len(symbols)]), 24, 3).tolist()
    assert [
        (start, end - start, period) for start, end, period in runs
    ] == find_runs_brute_force(symbols)


def test_collapsed_documents_match_brute_force(spark):
    rows = [
        (1, generate_text(1, 5) + " buy  now\t" * 12 + generate_text(2, 5)),
        (2, "no " * 23),
        (3, "no " * 24 + "No " * 24),
        (4, f"{generate_text(4, 9)}\n" * 3),
        (5, f"{'é ' * 30}{'😀 x ' * 30}" * 3),
        (6, f"{generate_text(6, 3_000)} " * 3),
        (7, "again " * 5_000),
        *edge_case_rows(),
    ]
    expected = [
        expected_run_digests(doc_id, split_words(text)) for doc_id, text in rows
    ]
    assert_same_rows(queries.periodic_run_digests(make_corpus(spark, rows)), expected)
    first_row = collapse_periodic_runs(make_corpus(spark, rows[:1])).first()
    assert first_row == (
        1,
        34,
        22,
        f"{generate_text(1, 5)} buy now {generate_text(2, 5)}",
        [(5, 24, 2)],
    )
    assert collapse_periodic_runs(make_corpus(spark, [])).count() == 0
