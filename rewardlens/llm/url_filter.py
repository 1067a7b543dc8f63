"""Classify URLs as allowed or blocked using rules, with gradient-boosted trees as a fallback.

The model uses only lexical URL features, so it generalises to unseen hosts. Features are Spark
expressions and the model is a Spark ML model, so scoring requires no shuffle.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    translate,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from rewardlens.functions.text import column
from rewardlens.llm.corpus import materialize, text_or_empty

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_EXAMPLES = 20_000
BLOCK_THRESHOLD = 0.5

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
# Suffixes that are target-encoded: the host's top-level domain and the path's file extension.
_SUFFIX_PATTERNS = {"host": r"\.([^.]*+)\z", "path": r"\.([^./]*+)\z"}
# Pseudo-count that smooths the block rate of rare suffixes towards the overall rate.
_PRIOR_EXAMPLES = 20
# A word is a block keyword if it occurs in at least this many hosts, 90% or more of them blocked.
_MIN_HOSTS = 5
_MAX_FEATURE_WORDS = 500


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel:
    """Gradient-boosted trees trained on at most ``max_examples`` labelled URLs, sampled by hash.

    A true label means block. Null labels are ignored, and a URL with both labels counts as
    blocked. Unless both classes are present, every URL is scored with the overall block rate,
    or 0 if there are no examples.
    """

    def __init__(
        self,
        labelled_df: DataFrame,
        *,
        url_col: str = "url",
        label_col: str = "blocked",
        max_examples: int = MAX_TRAINING_EXAMPLES,
        trees: int = 12,
        max_depth: int = 4,
        seed: int = 0,
    ):
        label = column(label_col).cast("boolean").cast("double")
        by_url = labelled_df.filter(label.isNotNull()).groupBy(
            text_or_empty(url_col).alias("url")
        )
        hash_ordered_df = by_url.agg(F.max(label).alias("label")).orderBy(
            xxhash64("url")
        )
        sample = materialize(
            hash_ordered_df.limit(max_examples), share=zeroifnull(avg("label"))
        )
        train_df = _with_url_parts(sample.rows)
        self._share = sample.seen["share"]
        self._trees = None
        if 0 < self._share < 1:
            self._records = [
                materialize(self._record(train_df, part)).rows
                for part in _SUFFIX_PATTERNS
            ]
            self._telling_words = _telling_words(train_df)
            classifier = GBTClassifier(
                maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=seed
            )
            self._trees = classifier.fit(self._featured(train_df))

    def score(self, urls_df: DataFrame) -> DataFrame:
        """Add ``block_chance`` to a DataFrame with ``url``, ``host``, ``path`` and ``query``."""
        if self._trees is None:
            return urls_df.withColumn("block_chance", lit(float(self._share)))
        probability = vector_to_array("probability")[1].alias("block_chance")
        return self._trees.transform(self._featured(urls_df)).select(
            *urls_df.columns, probability
        )

    def _record(self, train_df: DataFrame, part: str) -> DataFrame:
        smoothed_blocked = F.sum("label") + _PRIOR_EXAMPLES * self._share
        smoothed_rate = smoothed_blocked / (count("*") + _PRIOR_EXAMPLES)
        return train_df.groupBy(_extract_suffix(part).alias(f"{part}_suffix")).agg(
            smoothed_rate.alias(f"{part}_record"), count("*").alias(f"{part}_examples")
        )

    def _featured(self, df: DataFrame) -> DataFrame:
        matched_keywords = F.filter(
            _host_words(), lambda word: word.isin(self._telling_words)
        )
        features = lexical_features() | {"telling_words": size(matched_keywords)}
        for part, encoding_df in zip(_SUFFIX_PATTERNS, self._records):
            # Safe to broadcast: the encoding table has at most one row per training example.
            df = df.join(
                broadcast(encoding_df),
                _extract_suffix(part) == col(f"{part}_suffix"),
                "left",
            )
            features[f"{part}_record"] = coalesce(f"{part}_record", lit(self._share))
            features[f"{part}_examples"] = zeroifnull(f"{part}_examples")
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        return assembler.transform(df.withColumns(features))


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Classify each URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, the matched ``rule``, ``verdict`` and ``block_chance``.

    The host is parsed after the first ``://``, with ASCII letters lowercased. The longest matching
    rule applies, and block rules win ties. If no rule matches, ``rule`` is null and the URL is
    blocked if its predicted probability exceeds the threshold.

    A null or empty URL, or one without ``://``, has an empty host and path and falls back to the
    model. URLs are never truncated. Each input row produces one output row, including duplicates
    and rows with a null id. Empty input produces empty output. Other columns are ignored,
    regardless of their names.
    """
    urls_df = _with_url_parts(
        pages_df.select(
            column(id_col).alias("page_id"), text_or_empty(url_col).alias("url")
        )
    )
    rule_matches = [
        when(_matches_rule(rule), array(lit(rule.host + rule.path), lit(rule.verdict)))
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
        )
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    model_verdict = when(col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce(best_match[1], model_verdict).alias("verdict")
    return model.score(urls_df).select(
        "page_id", "host", "path", best_match[0].alias("rule"), verdict, "block_chance"
    )


def evaluate_on_holdout(
    labelled_df: DataFrame,
    *,
    url_col: str = "url",
    label_col: str = "blocked",
    **model_params: int,
) -> Row:
    """Compute blocking ``precision`` and ``recall`` on a 20% holdout of ``hosts``, split by hash.

    A ``UrlModel`` with the given parameters is trained on the remaining hosts, so no host leaks
    from training into evaluation. A metric is null if its denominator is zero.
    """
    label = column(label_col).cast("boolean").alias("blocked")
    urls_df = _with_url_parts(
        labelled_df.select(text_or_empty(url_col).alias("url"), label).dropna()
    )
    is_held_out = pmod(xxhash64("host"), 5) == 0
    scored_df = UrlModel(urls_df.filter(~is_held_out), **model_params).score(
        urls_df.filter(is_held_out)
    )
    predicted_blocked = col("block_chance") > BLOCK_THRESHOLD
    true_positives = count_if(predicted_blocked & col("blocked"))
    return scored_df.agg(
        try_divide(true_positives, count_if(predicted_blocked)).alias("precision"),
        try_divide(true_positives, count_if("blocked")).alias("recall"),
        count_distinct("host").alias("hosts"),
    ).first()


def lexical_features() -> dict[str, Column]:
    """Build numeric lexical features from ``url``, ``host``, ``path`` and ``query``."""
    url, host, path, query = map(col, ("url", "host", "path", "query"))

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / greatest(length(text), lit(1))

    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "parameters": count_matches(query, "[^?&]+"),
        "host_hyphens": count_matches(host, "-"),
        "host_vowel_ratio": match_ratio(host, "[aeiou]"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "url_digit_ratio": match_ratio(url, "[0-9]"),
        "host_entropy": entropy(host),
        "url_entropy": entropy(url),
    }


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a string column, in bits."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - length(replace(text, char)) / length(text)
        return acc - probability * log2(probability)

    distinct_chars = array_remove(array_distinct(split(text, "")), "")
    return aggregate(distinct_chars, lit(0.0), add_entropy_term)


def _with_url_parts(df: DataFrame) -> DataFrame:
    host, path, query = (
        regexp_extract("url", _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    lowercase_host = translate(host, ascii_uppercase, ascii_lowercase)
    return df.withColumns({"host": lowercase_host, "path": path, "query": query})


def _host_words() -> Column:
    return array_distinct(regexp_extract_all("host", lit("[a-z]+"), 0))


def _telling_words(train_df: DataFrame) -> list[str]:
    """Return the hostname words that are strongly associated with blocking.

    Words are counted once per host, so a host with many pages cannot make its own name a feature.
    """
    hosts_df = train_df.groupBy("host").agg(avg("label").alias("label"))
    by_word = hosts_df.select("label", explode(_host_words()).alias("word")).groupBy(
        "word"
    )
    word_stats_df = by_word.agg(
        count("*").alias("hosts"), avg("label").alias("blocked")
    )
    keywords_df = word_stats_df.filter(
        (col("hosts") >= _MIN_HOSTS) & (col("blocked") >= 0.9)
    )
    return [
        row.word
        for row in keywords_df.orderBy(desc("hosts"), "word").take(_MAX_FEATURE_WORDS)
    ]


def _extract_suffix(part: str) -> Column:
    return regexp_extract(part, _SUFFIX_PATTERNS[part], 1)


def _matches_rule(rule: Rule) -> Column:
    host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
    return host_matches & col("path").startswith(rule.path)
