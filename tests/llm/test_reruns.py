"""Tests that query results are deterministic under shuffle loss and different input partitioning."""

import pyarrow.parquet as pq
import pytest

from rewardlens.llm import queries
from rewardlens.llm.corpus import read_table
from rewardlens.llm.spelling import extract_words, find_spelling_variants
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.session import get_persisted_rdd_ids, drop_first_map_outputs


@pytest.fixture(scope="module")
def rearranged(tmp_path_factory, sample) -> str:
    """Write the sample documents, labels and pages in reverse order, round-robin to three files each."""
    folder = tmp_path_factory.mktemp("rearranged")
    for name in ("documents.parquet", "labels.parquet", "pages.parquet"):
        table = pq.read_table(f"{sample}/{name}")
        reversed_indices = list(reversed(range(table.num_rows)))
        (folder / name).mkdir()
        for part in range(3):
            pq.write_table(
                table.take(reversed_indices[part::3]), folder / name / f"{part}.parquet"
            )
    return str(folder)


def spellings(spark, folder: str):
    return find_spelling_variants(extract_words(read_table(spark, folder, "documents")))


def periodic_runs(spark, folder: str):
    return queries.periodic_run_digests(read_table(spark, folder, "documents"))


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.stored_tokens,
        queries.exact_duplicates,
        queries.secret_findings,
        queries.quality_verdicts,
        queries.repeated_passages,
        queries.source_mix,
        queries.similar_documents,
        queries.personal_data,
        queries.url_verdicts,
        queries.minhash_groups,
        spellings,
        periodic_runs,
    ],
)
def test_results_are_unchanged_by_shuffle_loss_or_file_layout(
    cluster_like, sample, rearranged, query
):
    persisted_before = get_persisted_rdd_ids(cluster_like)
    result_df = query(cluster_like, sample)
    baseline_rows = collect_rows(result_df)
    assert baseline_rows and get_persisted_rdd_ids(cluster_like) <= persisted_before
    drop_first_map_outputs(cluster_like)
    assert_same_rows(result_df, baseline_rows)
    assert_same_rows(query(cluster_like, rearranged), baseline_rows)
