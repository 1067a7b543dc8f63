"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes a session, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from rewardlens.llm.corpus import read_table, materialize
from rewardlens.llm.exact_dedup import deduplicate_exact
from rewardlens.llm.mixing import SourceMix
from rewardlens.llm.near_dedup import near_duplicates
from rewardlens.llm.quality import evaluate_quality
from rewardlens.llm.queries import SOURCE_WEIGHTS, round_trip_digests
from rewardlens.llm.selection import exclude_rejected
from rewardlens.sources.scratch import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts.

    Long texts are evaluated without truncation, a null language is its own stratum, and duplicate
    rows get the same result. All input columns are preserved. Empty input gives empty output.
    """
    return exclude_rejected(
        docs, evaluate_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id (null ids sort lowest).

    Null and empty texts are treated as equal, long texts are compared without truncation, and
    duplicate rows collapse to one. All input columns are preserved. Empty input gives empty output.
    """
    return deduplicate_exact(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (null ids sort last).

    Null and empty texts are always kept, long texts are compared without truncation, and duplicate
    rows get the same result. All input columns are preserved. Empty input gives empty output.
    """
    return exclude_rejected(docs, near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, keeping the original document ids.

    A null source is its own group, null and empty texts have zero weight, long texts are never
    truncated, and duplicate rows are counted individually. All input columns are preserved. Empty
    input gives empty output.
    """
    return SourceMix(docs, SOURCE_WEIGHTS).documents()


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into ``ids`` with a token count and digests.

    Null and empty texts produce no tokens, and long texts are encoded without truncation. Only
    ``doc_id`` is carried over from the input, even when null. Empty input gives empty output.
    """
    return round_trip_digests(docs, "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory.

    A stage's intermediate tables are released when it finishes. Its result is released when the
    next stage finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_result = None
    for _, stage in STAGES:
        with Workspace(spark) as workspace:
            result = workspace.keep(materialize(stage(spark, docs, sf_dir)))
        if previous_result:
            previous_result.discard()
        docs, previous_result = result.rows, result
    return docs
