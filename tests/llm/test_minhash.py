"""Tests for MinHash deduplication, validated against brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rewardlens.llm import queries
from rewardlens.llm.collisions import InvertedLists, connect_matches
from rewardlens.llm.minhash import match_threshold, minhash_duplicates, compute_minhash
from rewardlens.llm.shingles import Shingles
from tests.llm.similarity import (
    HASH_COLLISION_ROWS,
    make_edited_copies,
    expected_near_duplicate_groups,
    make_templated_pages,
)
from tests.llm.support import make_corpus, edge_case_rows, generate_text
from tests.support.compare import assert_same_rows, collect_rows


def build_inverted_lists(token_sets: list, threshold: int) -> InvertedLists:
    tokens = np.array([token for token_set in token_sets for token in token_set], int)
    return InvertedLists(tokens, np.cumsum([0, *map(len, token_sets)]), threshold)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sets(st.integers(0, 14)), max_size=20), st.integers(1, 9))
def test_prefix_merge_finds_exactly_the_sets_meeting_collision_threshold(
    token_sets, threshold
):
    index = build_inverted_lists(token_sets, threshold)
    for probe, probe_tokens in enumerate(token_sets):
        matches = index.matching(probe, *index.merge_prefix(probe, probe)).tolist()
        assert matches == [
            i for i in range(probe) if len(probe_tokens & token_sets[i]) >= threshold
        ]


def test_near_duplicate_group_needs_one_verification_per_member():
    token_sets = [[*range(100), 1_000 + member] for member in range(300)]
    verified_pairs = []
    labels = connect_matches(
        build_inverted_lists(token_sets, 80),
        np.arange(300),
        0,
        lambda *pair: not verified_pairs.append(pair),
    )
    assert not labels.any() and len(verified_pairs) == 299


def test_collision_counts_follow_binomial_distribution():
    texts = [
        generate_text(seed, length) for seed in range(2_000) for length in (40, 50)
    ]
    signatures = (
        compute_minhash(Shingles(pa.array(texts), 1), 128)
        .values.to_numpy()
        .reshape(-1, 2, 128)
    )
    collisions = (signatures[:, 0] == signatures[:, 1]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=0.5)
    assert collisions.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.15)
    assert collisions.min() > match_threshold(128, 80, 1e-9) + 5


def test_match_threshold_is_highest_allowed_by_false_negative_rate():
    # With four signature coordinates at 50% similarity, P(at most one collision) = 5/16.
    assert [match_threshold(4, 50, miss_rate) for miss_rate in (0.3, 5 / 16)] == [1, 2]
    assert match_threshold(4, 100, 0) == 4
    with pytest.raises(ValueError, match="more coordinates"):
        match_threshold(4, 50, 0.01)


@pytest.mark.parametrize("tile_shingles", [200_000, 300], ids=["whole", "tiled"])
def test_near_duplicate_groups_match_brute_force(spark, tile_shingles):
    rows = (
        make_edited_copies()
        + edge_case_rows()
        + HASH_COLLISION_ROWS
        + [(None, generate_text(905, 60))] * 40
    )
    rows += [
        (1_000 + doc_id, text)
        for doc_id, text in make_templated_pages(40, pool=9, words=60)
    ]
    groups_df = minhash_duplicates(
        make_corpus(spark, rows), tile_shingles=tile_shingles
    )
    assert_same_rows(
        groups_df.drop("kept", "text_hash"), expected_near_duplicate_groups(rows)
    )
    assert (
        groups_df.filter("doc_id < 900 AND kept != (doc_id = component_id)").count()
        == 0
    )


def test_sample_groups_match_brute_force(spark, sample):
    rows = collect_rows(
        pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (doc_id, n, component_id, doc_id == component_id, size)
        for doc_id, n, component_id, size in expected_near_duplicate_groups(rows, 4)
    ]
    assert_same_rows(queries.minhash_groups(spark, sample), expected)


def test_empty_input_returns_no_rows(spark):
    assert minhash_duplicates(make_corpus(spark, [])).count() == 0
