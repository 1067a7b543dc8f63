"""Test exact, substring and near deduplication against brute-force reference implementations."""

import json
import os
import random
import time
from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, length, lit, sha2, transform

from rewardlens.llm import linking, near_dedup, queries
from rewardlens.llm.corpus import with_package_shipped, materialize
from rewardlens.llm.exact_dedup import Deduplicator, deduplicate_exact
from rewardlens.llm.exchange import FAN_OUT, Exchange
from rewardlens.llm.near_dedup import near_duplicates
from rewardlens.llm.signature_tree import SignatureTree
from rewardlens.llm.sketch import (
    DocumentBlocks,
    FrequencyEstimates,
    apply_with_estimates,
)
from rewardlens.llm.substring_dedup import remove_repeated_passages
from tests.llm.similarity import (
    HASH_COLLISION_ROWS,
    reference_components,
    make_edited_copies,
    expected_near_duplicate_groups,
    build_shingle_sets,
    make_templated_pages,
)
from tests.llm.support import (
    assert_matches_reference_sql,
    make_corpus,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows

UNREACHABLE_THRESHOLD = float("inf")


def deliver(input_dir, name: str, rows: list[tuple]) -> None:
    input_dir.mkdir(exist_ok=True)
    ids, texts = zip(*rows)
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    pq.write_table(table, input_dir / name)


@pytest.mark.parametrize(
    "digest", [lambda text: sha2(text, 256), length], ids=["sound", "colliding"]
)
def test_finds_duplicates_across_restarts_with_any_digest(spark, tmp_path, digest):
    input_dir = tmp_path / "in box"
    state_dir = tmp_path / "state"
    columns = ["doc_id", "keep_id", "group_size", "kept"]
    deliver(
        input_dir,
        "a.parquet",
        [(5, "one"), (1, "two"), (2, "one"), (3, None), (4, "One")],
    )
    first_run_df = (
        Deduplicator(spark, input_dir, state_dir, digest=digest)
        .catch_up()
        .verdicts()
        .select(columns)
    )
    assert_same_rows(
        first_run_df,
        [
            (5, 5, 2, True),
            (2, 5, 2, False),
            (1, 1, 1, True),
            (3, 3, 1, True),
            (4, 4, 1, True),
        ],
    )

    deliver(input_dir, "b 100%.parquet", [(0, "one"), (9, "two"), (8, ""), (7, "one ")])
    resumed = Deduplicator(spark, input_dir, state_dir, digest=digest)
    query = resumed.start()
    query.awaitTermination()
    kept = [
        (5, 5, 3, True),
        (9, 9, 2, True),
        (8, 8, 2, True),
        (4, 4, 1, True),
        (7, 7, 1, True),
    ]
    dropped = [(2, 5, 3, False), (0, 5, 3, False), (1, 9, 2, False), (3, 8, 2, False)]
    assert_same_rows(resumed.verdicts().select(columns), kept + dropped)
    assert_same_rows(resumed.documents().select("doc_id"), [row[:1] for row in kept])
    assert "rocksdb" in json.dumps(
        query.lastProgress["stateOperators"][0]["customMetrics"]
    )


def expected_exact_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    ]


def test_processes_late_file_with_old_modification_time(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    rows = [(1, "same"), (2, "same"), (3, "same"), (4, "same"), (5, "")]
    deliver(input_dir, "a.parquet", rows[:2])
    deduplicator = Deduplicator(spark, input_dir, tmp_path / "state").catch_up()
    deliver(input_dir, "b.parquet", rows[2:])
    os.utime(input_dir / "b.parquet", (time.time() - 30 * 86_400,) * 2)
    assert_same_rows(deduplicator.documents(), [(2, "same")])
    assert_same_rows(
        deduplicator.catch_up().verdicts().drop("digest", "locator"),
        expected_exact_duplicate_groups(rows),
    )
    assert_same_rows(deduplicator.documents(), [(4, "same"), (5, "")])


def test_deduplicates_across_table_partitions(spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id % 7, 5), ["en", "de", None][doc_id % 3])
        for doc_id in range(20)
    ]
    source_path = str(tmp_path / "documents")
    make_corpus(spark, rows, "lang string").write.partitionBy("lang").parquet(
        source_path
    )
    deduplicator = Deduplicator(spark, source_path, tmp_path / "state").catch_up()
    assert_same_rows(
        deduplicator.verdicts().drop("digest", "locator"),
        expected_exact_duplicate_groups(rows),
    )
    assert_same_rows(
        deduplicator.documents().select("doc_id", "text", "lang"), rows[13:]
    )


def test_exact_dedup_keeps_one_row_per_edge_case_text(spark):
    docs_df = make_corpus(spark, [*edge_case_rows(), (None, generate_text(905, 60))])
    deduplicated_df = deduplicate_exact(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    duplicates = [(900, None), (None, None), (905, generate_text(905, 60))]
    expected = [
        *(row for row in edge_case_rows() if row not in duplicates),
        duplicates[-1],
    ]
    assert_same_rows(deduplicated_df, make_corpus(spark, expected))
    assert deduplicate_exact(make_corpus(spark, [])).count() == 0


@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.repeated_passages])
def test_queries_match_reference_sql(spark, sample, query):
    assert_matches_reference_sql(query, spark, sample)


def test_sketch_never_underestimates_and_rarely_overestimates_unique_items(spark):
    def generate_items(block: pa.Table) -> np.ndarray:
        rngs = [
            np.random.default_rng(seed % 30) for seed in block["doc_id"].to_pylist()
        ]
        return np.concatenate([rng.integers(0, 2**64, 500, np.uint64) for rng in rngs])

    blocks = DocumentBlocks(
        spark.range(40).select(col("id").alias("doc_id"), lit("").alias("text"))
    )

    def estimate_counts(block: pa.Table, estimates: FrequencyEstimates) -> pa.Table:
        counts = estimates.of(generate_items(block)).astype(np.int64)
        return pa.table({"doc_id": np.repeat(block["doc_id"], 500), "estimate": counts})

    actual = collect_rows(
        apply_with_estimates(
            blocks, generate_items, estimate_counts, "doc_id long, estimate long"
        )
    )
    assert all(estimate >= 2 for doc_id, estimate in actual if doc_id % 30 < 10)
    assert (
        np.mean([estimate > 1 for doc_id, estimate in actual if doc_id % 30 >= 10])
        < 0.01
    )


@pytest.mark.parametrize(
    "senders, receivers, hops", [(4, 3, 1), (9, 16, 2), (50, 23, 3)]
)
def test_exchange_delivers_all_records_with_bounded_row_count(
    spark, senders, receivers, hops
):
    exchange = Exchange(senders, receivers, {"numbers": np.int32}, fan_out=4)

    def send(group: pa.Table) -> pa.Table:
        numbers = np.arange(100)
        return exchange.post(
            group["id"][0].as_py(), numbers % receivers, numbers=numbers
        )

    def receive(messages: pa.Table) -> pa.Table:
        sender_ids, records = exchange.open(messages)
        payload = list(zip(sender_ids.tolist(), records["numbers"].tolist()))
        return pa.table(
            {
                "to": messages["target"][:1],
                "rows": [len(messages)],
                "mail": [str(payload)],
            }
        )

    sent_df = (
        with_package_shipped(spark.range(senders))
        .groupBy("id")
        .applyInArrow(send, exchange.schema)
    )
    by_target = exchange.deliver(sent_df).groupBy("target")
    received = sorted(
        collect_rows(by_target.applyInArrow(receive, "to int, rows long, mail string"))
    )
    assert exchange.hops == hops and len(send(pa.table({"id": [0]}))) <= 4
    assert max(row_count for _, row_count, _ in received) <= 4
    assert [payload for *_, payload in received] == [
        str(
            [
                (sender, number)
                for sender in range(senders)
                for number in range(target, 100, receivers)
            ]
        )
        for target in range(receivers)
    ]


@pytest.mark.parametrize("key", [None, 7])
def test_duplicate_rows_do_not_skew_block_sizes(spark, key):
    rows = [(key, generate_text(0, 20))] * 1_000 + [
        (k, generate_text(k, 20)) for k in range(10, 2_010)
    ]
    blocks = DocumentBlocks(
        make_corpus(spark, rows).select("doc_id", "text"), block_bytes=20_000
    )
    counts_df = blocks.apply(lambda block: pa.table({"n": [len(block)]}), "n long")
    sizes = [size for size, in collect_rows(counts_df)]
    assert sum(sizes) == len(rows) and max(sizes) < len(rows) / 10


def remove_duplicate_passages(rows: list[tuple], width: int) -> list[tuple]:
    min_id_by_window = defaultdict(lambda: UNREACHABLE_THRESHOLD)
    result = []

    def sliding_windows(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    for doc_id, text in rows:
        for window in sliding_windows(split_words(text)):
            min_id_by_window[window] = min(
                min_id_by_window[window],
                UNREACHABLE_THRESHOLD if doc_id is None else doc_id,
            )
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, window in enumerate(sliding_windows(words))
            if min_id_by_window[window]
            < (UNREACHABLE_THRESHOLD if doc_id is None else doc_id)
        ]
        removed_indices = sorted(
            {start + offset for start in duplicate_starts for offset in range(width)}
        )
        runs = [
            [index for _, index in run]
            for _, run in groupby(enumerate(removed_indices), lambda p: p[1] - p[0])
        ]
        cleaned_text = " ".join(np.delete(np.array(words, object), removed_indices))
        result.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                cleaned_text,
                str([[run[0], run[-1] + 1] for run in runs]),
            )
        )
    return result


@pytest.mark.parametrize("width, fan_out", [(3, FAN_OUT), (13, FAN_OUT), (13, 4)])
def test_passage_removal_matches_brute_force(cluster_like, width, fan_out):
    rng = random.Random(1)
    passages = [generate_text(seed, 11 + seed) for seed in range(6)]
    rows = [
        (
            doc_id,
            rng.choice(" \n\t").join(
                rng.choices(
                    [*passages, generate_text(doc_id, 4), "a a a"], k=doc_id % 5
                )
            ),
        )
        for doc_id in range(100, 220)
    ]
    rows += [
        *edge_case_rows(),
        (None, passages[5]),
        (1, f"{generate_text(50, 20)} {generate_text(50, 20)}"),
    ]
    result_df = remove_repeated_passages(
        make_corpus(cluster_like, rows),
        width=width,
        block_bytes=20_000,
        fan_out=fan_out,
    )
    ranges = transform("removed", lambda span: array(span["start"], span["end"])).cast(
        "string"
    )
    assert_same_rows(
        result_df.withColumn("removed", ranges), remove_duplicate_passages(rows, width)
    )


def test_passage_removal_handles_heavily_duplicated_rows(cluster_like):
    first_text = f"{generate_text(1, 20)} {generate_text(2, 20)}"
    second_text = f"{generate_text(2, 20)} {generate_text(3, 20)}"
    rows = (
        [(5, first_text)] * 150
        + [(None, second_text)] * 150
        + [(1, generate_text(1, 15)), (9, generate_text(3, 14))]
    )
    result_df = remove_repeated_passages(
        make_corpus(cluster_like, rows), block_bytes=5_000
    )
    assert_same_rows(
        result_df.drop("removed"),
        [row[:-1] for row in remove_duplicate_passages(rows, 13)],
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=25),
    st.sampled_from([50, 80]),
)
def test_signature_tree_components_match_brute_force(sets, percent):
    tree = SignatureTree(
        [len(items) for items in sets],
        [np.array(list(items)) for items in sets],
        percent,
    )
    assert tree.components() == [
        min(group) for group in reference_components(sets, percent)
    ]


@pytest.mark.parametrize("shared", [0, 95])
def test_signature_tree_prunes_most_pairwise_comparisons(shared):
    sets = [
        np.r_[:shared, 1000 * (k // 2 + 1) + np.arange(100 - shared)]
        for k in range(1000)
    ]
    tree = SignatureTree([100] * 1000, sets, 80)
    assert len(set(tree.components())) == (1 if shared else 500)
    assert tree.comparisons < 20_000


@pytest.mark.parametrize("edges_per_task", [linking.EDGES_PER_TASK, 20])
def test_connected_components_merge_chains_regardless_of_partitioning(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(linking, "EDGES_PER_TASK", edges_per_task)
    edges_df = (
        spark.range(60).filter("id % 20 > 0").selectExpr("id AS src", "id - 1 AS dst")
    )
    by_component = linking.star_connected_components(edges_df).groupBy("component")
    result_df = by_component.agg(F.min("node"), F.max("node"), count("*")).drop(
        "component"
    )
    assert_same_rows(result_df, [(0, 19, 20), (20, 39, 20), (40, 59, 20)])


@pytest.mark.parametrize("tile_shingles", [500_000, 300], ids=["whole", "tiled"])
def test_near_duplicate_groups_match_brute_force(spark, tile_shingles):
    rows = (
        make_edited_copies()
        + edge_case_rows()
        + HASH_COLLISION_ROWS
        + [(None, generate_text(905, 60))]
    )
    result_df = near_duplicates(make_corpus(spark, rows), tile_shingles=tile_shingles)
    assert_same_rows(
        result_df.drop("kept", "text_hash"), expected_near_duplicate_groups(rows)
    )
    assert (
        result_df.filter("doc_id < 900 AND kept != (doc_id = component_id)").count()
        == 0
    )


def test_templated_pages_are_linked_across_tiles(spark):
    rows = make_templated_pages(300, pool=14, words=60)
    expected = expected_near_duplicate_groups(rows)
    assert 10 < sum(size > 1 for *_, size in expected) < 100
    result_df = near_duplicates(make_corpus(spark, rows), tile_shingles=3_000)
    assert_same_rows(result_df.drop("kept", "text_hash"), expected)


def test_shuffle_volume_scales_linearly_with_templated_pages(spark, monkeypatch):
    shuffled_counts = []
    original_cells = near_dedup._SimilarityJoin._cells

    def count_shuffled_sets(join, assignments):
        assignments = materialize(assignments, sets=count("*"))
        shuffled_counts[-1] += assignments.seen["sets"]
        return original_cells(join, assignments.rows)

    monkeypatch.setattr(near_dedup._SimilarityJoin, "_cells", count_shuffled_sets)
    for page_count in (1_500, 3_000):
        shuffled_counts.append(0)
        pages_df = make_corpus(
            spark, make_templated_pages(page_count, pool=300, words=40)
        )
        assert (
            near_duplicates(pages_df, tile_shingles=50_000)
            .filter("group_size > 1")
            .count()
            == 0
        )
    assert (
        shuffled_counts[1] <= 2.5 * shuffled_counts[0]
        and shuffled_counts[1] < 3 * 3_000
    )


def test_many_duplicates_with_null_ids_form_one_group(spark):
    rows = [(None, generate_text(1, 1_000))] * 600 + [
        (4, generate_text(1, 990)),
        (2, generate_text(2, 1_000)),
    ]
    result_df = near_duplicates(make_corpus(spark, rows)).drop("text_hash")
    expected = [(None, 996, 4, 601, False)] * 600 + [
        (4, 986, 4, 601, True),
        (2, 996, 2, 1, True),
    ]
    assert_same_rows(result_df, expected)


def test_link_counts_match_brute_force(spark):
    rows = make_edited_copies() + edge_case_rows()
    shingle_sets = build_shingle_sets(rows)
    expected = [
        (
            doc_id,
            (
                sum(
                    5 * len(shingles & other) >= 4 * len(shingles | other)
                    for other in shingle_sets
                )
                - 1
                if shingles
                else 0
            ),
        )
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]
    result_df = near_duplicates(
        make_corpus(spark, rows), tile_shingles=1_000, count_links=True
    )
    assert_same_rows(result_df.select("doc_id", "n_links"), expected)


def test_sample_near_duplicate_groups_match_brute_force(spark, sample):
    rows = collect_rows(
        pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
    )
    assert_same_rows(
        queries.similar_documents(spark, sample), expected_near_duplicate_groups(rows)
    )


@pytest.mark.parametrize("operator", [remove_repeated_passages, near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_corpus(spark, [])).count() == 0
