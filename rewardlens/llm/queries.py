"""Queries that run the corpus operators on Parquet tables and return easily comparable results.

Each query takes a Spark session and the folder containing ``documents``, ``labels`` and ``pages``.
Large outputs such as texts and token ids are returned as digests.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from rewardlens.llm import bpe, pii, spans
from rewardlens.llm.corpus import read_table
from rewardlens.llm.exact_dedup import Deduplicator
from rewardlens.llm.minhash import minhash_duplicates
from rewardlens.llm.mixing import SourceMix
from rewardlens.llm.near_dedup import near_duplicates
from rewardlens.llm.periodic_runs import collapse_periodic_runs, most_repeated_run
from rewardlens.llm.quality import evaluate_quality
from rewardlens.llm.secret_scan import find_secrets
from rewardlens.llm.starter_labels import (
    generate_labelled_sentences,
    generate_labelled_urls,
)
from rewardlens.llm.substring_dedup import remove_repeated_passages
from rewardlens.llm.token_store import read_tokens, write_tokens
from rewardlens.llm.url_filter import ALLOW, BLOCK, Rule, UrlModel, classify_urls
from rewardlens.sources import folders
from rewardlens.sources.scratch import new_scratch_path

# Assigned to the sources in order of source name.
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII pattern match counts by kind, and all detected spans."""
    docs = read_table(spark, folder, "documents")
    findings = pii.find_personal_data(
        docs, pii.train_tagger(generate_labelled_sentences(docs))
    )
    return _span_digests(findings, pii.KINDS)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by ``URL_RULES``, falling back to a tree model not trained on the pages."""
    return classify_urls(
        read_table(spark, folder, "pages"),
        URL_RULES,
        UrlModel(generate_labelled_urls(spark)),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return round_trip_digests(read_table(spark, folder, "documents"))


def round_trip_digests(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Encode and decode the documents, returning digests of both results and ``extra_cols``."""
    return bpe.encode(docs, decode_again=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        *extra_cols,
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to a new store, then read them back and summarize each document."""
    path = new_scratch_path(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path)
    stored = read_tokens(spark, path, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    source_path = folders.child(folder, "documents.parquet")
    verdicts = (
        Deduplicator(spark, source_path, new_scratch_path(spark, "dedup"))
        .catch_up()
        .verdicts()
    )
    return verdicts.drop("locator").withColumnRenamed("digest", "text_sha256")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential pattern match counts by kind, and all detected spans."""
    findings = find_secrets(read_table(spark, folder, "documents"))
    return _span_digests(findings, ("assign", "access", "hex"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and verdict, with cutoffs calibrated per language."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(docs, labels).select(
        "doc_id", *metric_cols, "base_failed", "kept", "rejected_by"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words removed as repeats of earlier documents, and hash the rest."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix of at most three epochs."""
    return SourceMix(
        read_table(spark, folder, "documents"), SOURCE_WEIGHTS
    ).allocation()


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and ``kept`` flag, using four-word shingles."""
    groups = minhash_duplicates(read_table(spark, folder, "documents"), width=4)
    return groups.select("doc_id", "n_shingles", "component_id", "kept", "group_size")


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's most repeated run, with digests of all runs and the collapsed text."""
    best_run = col("best")
    run_lines = transform(
        "runs",
        lambda r: format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]),
    )
    return (
        collapse_periodic_runs(docs)
        .withColumn("best", most_repeated_run("runs"))
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "best.*",
            call_function("div", 1000 * best_run["length"], best_run["period"]).alias(
                "exponent_milli"
            ),
            sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
            sha2("text", 256).alias("collapsed_sha256"),
        )
    )


def _span_digests(findings: DataFrame, kinds: Sequence[str]) -> DataFrame:
    return findings.select(
        "doc_id",
        *[spans.count_spans("base", kind).alias(f"n_{kind}") for kind in kinds],
        sha2(spans.spelled_out("base"), 256).alias("base_sha256"),
        spans.spelled_out("spans").alias("spans"),
    )
