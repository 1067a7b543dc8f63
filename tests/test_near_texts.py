"""Test edit-distance-1 matching against a brute-force pairwise comparison on synthetic strings."""

import random
from itertools import combinations, product

import pytest

from rewardlens.operators.near_texts import find_one_edit_pairs
from tests.support.compare import assert_same_rows
from tests.support.session import create_df


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def check(spark, rows: list[tuple[str, str]]) -> int:
    expected = [
        (left_key, left, right)
        for (left_key, left), (right_key, right) in combinations(sorted(rows), 2)
        if left_key == right_key and is_one_edit_apart(left, right)
    ]
    assert_same_rows(
        find_one_edit_pairs(
            create_df(spark, rows, "key string, text string"), "key", "text"
        ),
        expected,
    )
    return len(expected)


def test_matches_brute_force_for_all_short_strings(cluster_like):
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé😀", repeat=length)
    ]
    rows = [("all", text) for text in texts] + [("few", text) for text in texts[::5]]
    assert check(cluster_like, rows) > 500


def test_finds_edit_at_every_position_and_length(cluster_like):
    """Each pair has its own key, so a third string cannot cause it to become a candidate."""
    letters = "abcdefghijklmnopqrstuvwxyzé😀0123456789"
    pairs = [
        (
            letters[:length],
            letters[:position] + "Z" + letters[position + num_replaced : length],
        )
        for length in range(len(letters))
        for num_replaced in (0, 1)
        for position in range(length + 1 - num_replaced)
    ]
    rows = [(str(pair_id), text) for pair_id, pair in enumerate(pairs) for text in pair]
    assert check(cluster_like, rows) == len(pairs)


@pytest.mark.parametrize("length", [3_000, 60_000])
def test_long_strings_are_compared_without_truncation(spark, length):
    base = "".join(random.Random(4).choices("abcdé ", k=length))
    variants = {
        base,
        "Z" + base[1:],
        base + "Z",
        base[:1_499] + base[1_500:],
        base[:2_000] + "Z" + base[2_000:],
    }
    two_edit_variants = {"Z" + base[1:-1] + "Z", base[:10] + "YZ" + base[12:]}
    rows = [("one", text) for text in variants | two_edit_variants] + [
        ("other", base[1:])
    ]
    assert check(spark, rows) >= 4
