"""Tests for spelling variant detection, validated against brute-force pairwise comparison."""

import random
import re
from collections import Counter

import pytest

from rewardlens.llm.spelling import extract_words, find_spelling_variants
from tests.llm.support import make_corpus, edge_case_rows
from tests.support.compare import assert_same_rows
from tests.support.session import create_df


def extract_letter_sequences(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(longer) - len(shorter) > 1 or left == right:
        return False
    mismatch_idx = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        longer[mismatch_idx + 1 :]
        == shorter[mismatch_idx + (len(shorter) == len(longer)) :]
    )


def expected_spelling_variants(
    occurrences: list[str], shortest: int = 7, fewest: int = 2
) -> list[tuple]:
    counts = {
        w: n
        for w, n in Counter(occurrences).items()
        if len(w) >= shortest and n >= fewest
    }
    neighbors = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


@pytest.mark.parametrize("stretch_letters", [2, 9], ids=["stretches", "whole words"])
def test_dense_vocabulary_variants_match_brute_force(spark, stretch_letters):
    rng = random.Random(stretch_letters)
    words = ["".join(rng.choices("aab😀", k=rng.randint(0, 7))) for _ in range(700)]
    occurrences = [
        word for word in words for _ in range(rng.choice([1, 1, 1, 10, 100]))
    ]
    words_df = create_df(
        spark,
        [(word, "x") for word in [*occurrences, None]],
        "`a.b` string, word string",
    )
    variants_df = find_spelling_variants(
        words_df,
        word_col="a.b",
        shortest=0,
        fewest_uses=1,
        stretch_letters=stretch_letters,
    )
    assert_same_rows(
        variants_df, expected_spelling_variants(occurrences, shortest=0, fewest=1)
    )


def test_handles_correction_chains_ties_mixed_case_and_long_words(cluster_like):
    rows = [
        (1, "Referral, " * 200 + "refferal referal " * 20 + "refera1 referak referak"),
        (2, "bicycles bicycled " * 20 + "bicycle BICYCLE Éclairs éclairs"),
        (2, "Éclairs éclairs once-only shorts shorts short short"),
        (3, f"{'x' * 20_000} {'x' * 9_000}y{'x' * 11_000} " * 2),
        *[row for row in edge_case_rows() if row[0] != 903],
    ]
    variants_df = find_spelling_variants(extract_words(make_corpus(cluster_like, rows)))
    expected = expected_spelling_variants(
        [word for _, text in rows for word in extract_letter_sequences(text)]
    )
    assert ("referak", "referal", "referral", 2, 1, 20) in expected
    assert ("bicycle", "bicycled", "bicycled", 2, 2, 20) in expected
    assert_same_rows(variants_df, expected)


def test_empty_input_returns_no_variants(spark):
    assert find_spelling_variants(extract_words(make_corpus(spark, []))).count() == 0
