"""Detect credentials in text using known patterns and randomness tests.

Every long token that fits an encoding's alphabet is scored by the tests in ``randomness``. Tokens
that are significantly non-random are dismissed, and the rest are reported. Significance thresholds
are set over the whole corpus by the Benjamini-Hochberg procedure, separately for each encoding and
length bucket, because the tests' power and the share of real keys both depend on them.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count_distinct,
    create_map,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    sort_array,
    struct,
    transform,
    try_element_at,
)
from xxhash import xxh3_64_intdigest

from rewardlens.llm.arrays import split_batches
from rewardlens.llm.corpus import with_package_shipped, select_id_and_text, materialize
from rewardlens.llm.randomness import infer_encoding, randomness_p_value
from rewardlens.llm.spans import ARROW_SPANS_TYPE, SPANS_TYPE, Span

KINDS = ("assign", "access", "hex", "random")
MIN_TOKEN_LENGTH = 20

_NAMES = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = re.compile(
    rf"""({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_MIN_VALUE_LENGTH = 12
_KEY_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}
_TOKEN_PATTERN = re.compile(f"[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}")
# Texts that do not match this pattern cannot contain a finding, so they skip the Python scan.
_PREFILTER_PATTERN = "|".join(
    [f"(?i:{_NAMES})", *(p.pattern for p in [*_KEY_PATTERNS.values(), _TOKEN_PATTERN])]
)

# P-values are rounded up to powers of 2^(1/4), so that Benjamini-Hochberg needs only bin counts.
# Rounding up is conservative: it can only reduce the number of tokens dismissed.
_BINS_PER_HALVING = 4
_MAX_BIN = 160

_TOKENS_TYPE = (
    "array<struct<start: long, end: long, hash: long, stratum: string, p: double>>"
)
_ARROW_TOKENS_TYPE = pa.list_(
    pa.struct(
        {name: pa.int64() for name in ("start", "end", "hash")}
        | {"stratum": pa.string(), "p": pa.float64()}
    )
)


def find_secrets(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    miss_rate: float = 0.001,
) -> DataFrame:
    """Return each row's ``doc_id``, pattern-matched ``base`` spans, and all detected ``spans``.

    Patterns match assignments to names such as ``password``, access keys and hexadecimal strings.
    Tokens of kind ``random`` are added unless a pattern match covers them. ``miss_rate`` is the
    false discovery rate: the expected share of truly random tokens among those dismissed. Spans are
    sorted by start offset, then by the order of ``KINDS``.

    Null and empty texts have no spans, and texts are never truncated. Each input row produces one
    output row, including duplicates and rows with a null id; duplicate tokens are counted once when
    computing thresholds. Empty input produces empty output. Other columns are ignored, regardless
    of their names.
    """
    texts = with_package_shipped(select_id_and_text(docs, id_col, text_col))
    scanned = materialize(
        texts.mapInArrow(
            _scan, f"doc_id long, base {SPANS_TYPE}, tokens {_TOKENS_TYPE}"
        )
    ).rows
    thresholds = _rejection_thresholds(scanned.select(inline("tokens")), miss_rate)

    def is_reported(token: Column) -> Column:
        threshold = coalesce(
            try_element_at(thresholds, token["stratum"]), lit(_MAX_BIN + 1)
        )
        return _p_value_bin(token["p"]) < threshold

    def with_sort_key(start: Column, kind: Column, end: Column) -> Column:
        kind_rank = array_position(lit(list(KINDS)), kind)
        span = struct(kind.alias("kind"), start.alias("start"), end.alias("end"))
        return struct(
            start.alias("start"), kind_rank.alias("place"), span.alias("span")
        )

    reported_tokens = F.filter("tokens", is_reported)
    spans = concat(
        transform(
            "base", lambda span: with_sort_key(span["start"], span["kind"], span["end"])
        ),
        transform(
            reported_tokens,
            lambda token: with_sort_key(token["start"], lit("random"), token["end"]),
        ),
    )
    return scanned.select("doc_id", "base", sort_array(spans)["span"].alias("spans"))


def _p_value_bin(p: Column) -> Column:
    """Return the log-scale bin index of a p-value. Smaller p-values get higher indices."""
    neg_log2_p = -log2(greatest(p, lit(1e-300)))
    return least(floor(neg_log2_p * _BINS_PER_HALVING), lit(_MAX_BIN))


def _rejection_thresholds(tokens: DataFrame, fdr: float) -> Column:
    """Map each stratum to the bin of the largest p-value that Benjamini-Hochberg rejects.

    The histogram is small: at most 8 encodings times 27 length buckets, each with 161 bins.
    """
    bin_counts = tokens.groupBy("stratum", _p_value_bin(col("p")).alias("steps")).agg(
        count_distinct("hash").alias("n")
    )
    window = Window.partitionBy("stratum")
    cumulative_share = F.sum("n").over(window.orderBy(desc("steps"))) / F.sum("n").over(
        window
    )
    is_rejected = (
        F.pow(2.0, -col("steps") / _BINS_PER_HALVING) <= fdr * cumulative_share
    )
    tested = bin_counts.withColumn("rejected", is_rejected)
    thresholds = tested.filter("rejected").groupBy("stratum").min("steps")
    entries = [lit(value) for row in thresholds.collect() for value in row]
    return create_map(*entries).cast("map<string, long>")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        base_spans = [[]] * len(batch)
        tokens = [[]] * len(batch)
        for row in np.flatnonzero(
            pc.match_substring_regex(batch["text"], _PREFILTER_PATTERN)
        ):
            text = batch["text"][row].as_py()
            base_spans[row] = find_base_spans(text)
            tokens[row] = list(_score_candidate_tokens(text, base_spans[row]))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "base": pa.array(base_spans, ARROW_SPANS_TYPE),
                "tokens": pa.array(tokens, _ARROW_TOKENS_TYPE),
            }
        )


def find_base_spans(text: str) -> list[Span]:
    """Return the pattern matches sorted by start offset. Spans of different kinds may overlap."""
    spans = [
        ("assign", *match.span())
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= _MIN_VALUE_LENGTH
    ]
    spans += [
        (kind, *match.span())
        for kind, pattern in _KEY_PATTERNS.items()
        for match in pattern.finditer(text)
    ]
    return sorted(spans, key=lambda span: span[1])


def _score_candidate_tokens(text: str, base_spans: list[Span]) -> Iterator[tuple]:
    max_ends = np.maximum.accumulate([0, *(end for _, _, end in base_spans)])
    starts = np.array([start for _, start, _ in base_spans])
    for match in _TOKEN_PATTERN.finditer(text):
        token, (start, end) = match[0], match.span()
        if max_ends[starts.searchsorted(start, "right")] < end and (
            encoding := infer_encoding(token)
        ):
            stratum = f"{encoding}/{len(token).bit_length()}"
            yield start, end, xxh3_64_intdigest(
                token
            ) >> 1, stratum, randomness_p_value(token, encoding)
