"""Test BPE and the token store for parity with ``tokenizers`` and for lossless round trips."""

import hashlib
import json
import zlib
from collections import Counter
from itertools import accumulate, pairwise, product
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rewardlens.llm import bpe, queries, token_store, vocabulary
from rewardlens.llm.grammar import MIN_PAIR_COUNT, Grammar, compress
from rewardlens.llm.token_store import read_tokens, write_tokens
from tests.llm.support import TOKENIZER_PATH, make_corpus, edge_case_rows, generate_text
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.session import create_df

REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
CODEC = bpe.BpeCodec(Path(TOKENIZER_PATH).read_text())
STORE_ENCODER = token_store._get_encoder(Path(TOKENIZER_PATH).read_text())
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u1680\u2003\u2028\u205f\u3000'saé1²東😀.",
    "<|endoftext|>",
    "'ll",
    "<|",
]


def reference_token_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=8,
    )
)
def test_encoding_matches_reference_and_round_trips(texts):
    ids = CODEC.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference_token_ids(text) for text in texts]
    assert CODEC.decode(ids).to_pylist() == texts
    assert STORE_ENCODER.encode(pa.array(texts, pa.string())).equals(ids)


def test_unicode_splitting_matches_reference():
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 97),
        *range(0xE000, 0x32000, 41),
    ]
    texts = [f"a{chr(code)}1 {chr(code)}  {chr(code)}'s" for code in code_points]
    assert CODEC.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(text) for text in texts
    ]


@pytest.mark.parametrize(
    "added", [[], ["a.s", "[tool_call]"]], ids=["plain", "added tokens"]
)
def test_punctuation_splitting_matches_reference(added):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    tokenizer.add_special_tokens(added)
    fragments = [*"as.'1é \n\u00a0", "[tool_call]", "<|endoftext|>"]
    texts = [
        *map("".join, product(fragments, repeat=4)),
        *(f"it{p}s{p}{p} x" for p in punctuation),
    ]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    for encoder in (
        bpe.BpeCodec(tokenizer.to_str()),
        token_store._get_encoder(tokenizer.to_str()),
    ):
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_cache_encodes_word_once_regardless_of_trailing_punctuation():
    encoded_chunks = []

    def encode_chunks(chunks: pa.StringArray) -> pa.ListArray:
        encoded_chunks.extend(chunks.to_pylist())
        return pa.array([[0]] * len(chunks), pa.list_(pa.int32()))

    cache = vocabulary.ChunkCache(encode_chunks, vocabulary.build_delimiter_mask([]))
    cache.encode(pa.array([" club club, club.", " club!"]))
    assert encoded_chunks == [" club", ",", ".", "!"]


def test_leftmost_lowest_rank_pair_merges_first():
    merges = bpe.MergeRules(
        np.array([1, 0, 3]), np.array([2, 0, 0]), np.array([4, 3, 5])
    )
    ids, counts = merges.apply(
        np.array([0, 0, 0, 1, 2, 0, 0, 0, 0, 7]), np.array([5, 4, 1])
    )
    assert (ids.tolist(), counts.tolist()) == ([5, 4, 3, 3, 7], [2, 2, 1])


def test_long_word_encoding_matches_reference():
    texts = [generate_text(1, 20_000).replace(" ", ""), "ab" * 30_000]
    assert CODEC.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(text) for text in texts
    ]


def test_full_cache_does_not_change_results(monkeypatch):
    monkeypatch.setattr(vocabulary, "CACHED_CHUNKS", 30)
    codec = bpe.BpeCodec(Path(TOKENIZER_PATH).read_text())
    for seed in (1, 2, 1):
        assert codec.encode(pa.array([generate_text(seed, 90)])).to_pylist() == [
            reference_token_ids(generate_text(seed, 90))
        ]


def test_encodes_and_decodes_edge_case_rows(spark):
    encoded_df = bpe.encode(make_corpus(spark, edge_case_rows()))
    assert collect_rows(encoded_df) == [
        (doc_id, reference_token_ids(text)) for doc_id, text in edge_case_rows()
    ]
    assert collect_rows(bpe.decode(encoded_df)) == [
        (doc_id, text or "") for doc_id, text in edge_case_rows()
    ]
    assert bpe.decode(bpe.encode(make_corpus(spark, []))).count() == 0


def test_decode_tolerates_invalid_token_ids(spark):
    truncated_ids = reference_token_ids("😀")[:1]
    df = create_df(
        spark,
        [(1, None), (2, [64, None, -1, 10**6, 65]), (3, truncated_ids)],
        "doc_id long, ids array<int>",
    )
    assert collect_rows(bpe.decode(df)) == [
        (1, ""),
        (2, "ab"),
        (3, REFERENCE_TOKENIZER.decode(truncated_ids)),
    ]


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    path = tmp_path / "lower.json"
    path.write_text(
        json.dumps(
            json.loads(REFERENCE_TOKENIZER.to_str())
            | {"normalizer": {"type": "Lowercase"}}
        )
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(make_corpus(spark, []), str(path))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 70_000]), max_size=400),
    st.integers(0, 400),
    st.integers(0, 400),
)
def test_serialized_grammar_expands_any_slice_to_original_ids(ids, start, stop):
    grammar = Grammar.from_bytes(compress(np.array(ids, np.int32)).to_bytes())
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


def max_pair_count(sequence: np.ndarray) -> int:
    """Return the highest number of non-overlapping occurrences of any adjacent pair."""
    counts, next_start = Counter(), {}
    for index, pair in enumerate(pairwise(sequence.tolist())):
        if index >= next_start.get(pair, 0):
            counts[pair], next_start[pair] = counts[pair] + 1, index + 2
    return max(counts.values(), default=0)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 12))))
def test_compression_replaces_all_frequent_pairs(runs):
    ids = [token_id for pattern, count in runs for token_id in pattern * count]
    grammar = compress(np.array(ids, np.int32))
    assert grammar.expand().tolist() == ids
    assert max_pair_count(grammar.sequence) < MIN_PAIR_COUNT


def test_sample_shard_is_fully_compressed(sample):
    texts = (
        pq.read_table(f"{sample}/documents.parquet")["text"]
        .combine_chunks()
        .fill_null("")
    )
    ids = STORE_ENCODER.encode(texts).values.to_numpy()[: token_store.SHARD_TOKENS]
    grammar = compress(ids)
    assert np.array_equal(grammar.expand(), ids)
    assert max_pair_count(grammar.sequence) < MIN_PAIR_COUNT


def test_repetition_is_compressed_by_nested_rules():
    grammar = compress(np.tile(np.arange(100, dtype=np.int32), 300))
    assert len(grammar.to_bytes()) < 1_000
    assert grammar.lengths.max() >= 100


def test_store_sorts_edge_case_rows_and_supports_range_reads(cluster_like, tmp_path):
    spark = cluster_like
    path = str(tmp_path / "store")
    rows = [
        (doc_id, generate_text(doc_id, doc_id)) for doc_id in reversed(range(60))
    ] + edge_case_rows()
    write_tokens(make_corpus(spark, rows), path, shard_tokens=500)
    stored_rows = collect_rows(read_tokens(spark, path).orderBy("start"))
    doc_ids, offsets, lengths, token_ids = zip(*stored_rows)
    assert list(doc_ids) == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert list(offsets) == [0, *accumulate(lengths)][:-1]
    expected = [(doc_id, (*reference_token_ids(text), 0)) for doc_id, text in rows]
    assert_same_rows(list(zip(doc_ids, map(tuple, token_ids))), expected)
    assert (
        collect_rows(read_tokens(spark, path, (17, 41)).orderBy("start"))
        == stored_rows[19:44]
    )


def test_duplicate_rows_are_distributed_across_write_tasks(cluster_like, tmp_path):
    write_tokens(
        make_corpus(cluster_like, [(None, "the same")] * 700), str(tmp_path / "store")
    )
    shards = pq.read_table(tmp_path / "store" / "shards")
    assert max(map(len, shards["doc_ids"])) < 350
    offsets_df = read_tokens(cluster_like, str(tmp_path / "store")).select("start")
    assert_same_rows(offsets_df, [(offset,) for offset in range(0, 2_100, 3)])


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_tokens(make_corpus(spark, []), str(tmp_path / "store"))
    assert read_tokens(spark, str(tmp_path / "store")).count() == 0


def test_query_checksums_match_reference(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pylist()
    expected_round_trips = []
    expected_stored = []
    offset = 0
    for doc in docs:
        ids = reference_token_ids(doc["text"])
        hash_inputs = (
            ",".join(map(str, ids)),
            REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False),
        )
        expected_round_trips.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
            )
        )
        expected_stored.append(
            (
                doc["doc_id"],
                offset,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 0], "<u4")),
            )
        )
        offset += len(ids) + 1
    assert_same_rows(queries.bpe_round_trip(spark, sample), expected_round_trips)
    assert_same_rows(queries.stored_tokens(spark, sample), expected_stored)
