"""Quality rules with a statistical guarantee on the share of good documents they reject.

The labelled documents are split into training and holdout sets. The training set selects a cutoff
for each rule, and relaxing those cutoffs step by step gives a sequence of increasingly lenient
filters. For each stratum and filter, an exact binomial test on the holdout set tests the null
hypothesis that more than ``risk`` of good documents are rejected. Each stratum uses the strictest
filter that passes.

The filters are nested, so they form a fixed-sequence test and need no multiple-testing correction;
Bonferroni correction is applied across strata (Angelopoulos et al., "Learn then Test", 2021).
Only built-in Spark functions are used.
"""

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    factorial,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    ln,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from rewardlens.functions.text import column
from rewardlens.llm.corpus import WORD_PATTERN, materialize, text_hash, text_or_empty
from rewardlens.operators.joins import join_evenly, lookup

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"

_POSITION_BITS = 30


class Rule(NamedTuple):
    """Rejects a document whose ``signal`` exceeds a cutoff. ``cutoffs`` run lenient to strict."""

    signal: str
    cutoffs: tuple[float, ...]


_RATIO_CUTOFFS = (
    0.9,
    0.7,
    0.5,
    0.4,
    0.3,
    0.25,
    0.2,
    0.15,
    0.1,
    0.07,
    0.05,
    0.03,
    0.02,
    0.01,
)
RULES = {
    "symbols": Rule("n_symbols / n_words", (4, 2, 1.5, *_RATIO_CUTOFFS)),
    "duplicate_lines": Rule("n_dup_lines / n_lines", _RATIO_CUTOFFS),
    "repeated_words": Rule("n_repeat_words / n_words", _RATIO_CUTOFFS),
    "long_words": Rule(
        "word_chars / n_words", (40, 20, 15, 12, 10, 9, 8, 7.5, 7, 6.5, 6)
    ),
    "short_words": Rule(
        "-word_chars / n_words", (-1.5, -2, -2.5, -3, -3.25, -3.5, -3.75, -4)
    ),
}


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    label_col: str = "quality",
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[str, Rule] = RULES,
    seed: int = 0,
) -> DataFrame:
    """Return each row's quality metrics, first failing rule (``rejected_by``) and ``kept`` flag.

    ``labels`` has the id column and a label that is 0 for bad and above 0 for good. With the given
    ``confidence``, simultaneously across strata, the rules reject at most ``risk`` of the good
    documents that pass the base rules. A stratum with too few labels to establish that bound keeps
    every document that passes the base rules.

    Null and empty texts have no words and fail the base rules. Texts are never truncated. Null is
    treated as a regular stratum. Null labels are ignored, and conflicting labels resolve to the
    highest. A value equal to a cutoff passes. Each input row produces one output row, including
    duplicates and rows with a null id, and empty input produces empty output. Other columns are
    ignored, regardless of their names.
    """
    metrics = materialize(
        compute_quality_metrics(
            docs, id_col=id_col, text_col=text_col, stratum_col=stratum_col
        )
    ).rows
    doc_labels = labels.groupBy(column(id_col).cast("long").alias("doc_id")).agg(
        (F.max(column(label_col).cast("double")) > 0).alias("good")
    )
    examples = join_evenly(
        metrics.filter("NOT base_failed"), doc_labels.dropna(), ["doc_id"]
    )
    # Deduplicate so that copies of a text count as a single observation.
    examples = materialize(examples.drop("doc_id").distinct()).rows
    is_train = pmod(xxhash64(lit(seed), "text_hash"), 3) == 0

    selected_rules = propose_cutoffs(examples.filter(is_train), rules)
    slack = greatest(lit(0), lit(0), *map(_required_slack, selected_rules.values()))
    holdout = examples.filter(~is_train & col("good")).select(
        "stratum", slack.alias("needs")
    )
    num_steps = max((len(rule.cutoffs) for rule in selected_rules.values()), default=1)
    stratum_slack = materialize(
        calibrate_slack(holdout, num_steps, risk, confidence)
    ).rows

    join_key = struct("stratum").alias("key")
    joined = lookup(
        metrics.select("*", join_key), stratum_slack.select(join_key, "slack"), ["key"]
    )
    reasons = [
        when(_required_slack(r) > col("slack"), name)
        for name, r in selected_rules.items()
    ]
    rejected_by = coalesce(when(col("base_failed"), "base"), *reasons)
    return joined.select(*metrics.columns, rejected_by.alias("rejected_by")).withColumn(
        "kept", isnull("rejected_by")
    )


def compute_quality_metrics(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
) -> DataFrame:
    """Compute the counts used by the rules, and flag documents that fail the fixed base rules.

    ``n_lines`` counts lines containing a word, ``n_dup_lines`` those that duplicate an earlier
    line, and ``n_repeat_words`` the words covered by trigrams that occur more than once in the text.
    """
    text = text_or_empty(text_col)
    word_stats = _bind_once(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: struct(
            size(words).alias("n_words"),
            length(array_join(words, "")).alias("word_chars"),
            _count_repeated_words(words).alias("n_repeat_words"),
        ),
    )
    line_stats = _bind_once(
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        lambda lines: struct(
            size(lines).alias("n_lines"),
            (size(lines) - size(array_distinct(lines))).alias("n_dup_lines"),
        ),
    )
    metrics = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        text_hash(text_col).alias("text_hash"),
        column(stratum_col).cast("string").alias("stratum"),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
        # A generator is evaluated once, however often its columns are used or filtered on.
        inline(array(struct(word_stats.alias("words"), line_stats.alias("lines")))),
    ).select("doc_id", "text_hash", "stratum", "words.*", "n_symbols", "lines.*")
    count_cols = {name: col(name).cast("long") for name in metrics.columns[3:]}
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    return metrics.withColumns(count_cols).withColumn("base_failed", base_failed)


def propose_cutoffs(examples: DataFrame, rules: Mapping[str, Rule]) -> dict[str, Rule]:
    """Return the rules with a positive gain, each with its cutoffs truncated after the best one.

    A cutoff's gain is the number of bad examples it rejects minus the number of good ones. Ties
    resolve to the middle cutoff, which leaves a margin on both sides.
    """
    score = when(col("good"), -1).otherwise(1)
    gains_by_rule = examples.agg(
        *[
            array(*[F.sum(when(expr(rule.signal) > c, score)) for c in rule.cutoffs])
            for rule in rules.values()
        ]
    ).first()
    selected_rules = {}
    for (name, rule), gains in zip(rules.items(), gains_by_rule):
        if (max_gain := max(gain or 0 for gain in gains)) > 0:
            best_indices = [i for i, gain in enumerate(gains) if gain == max_gain]
            selected_rules[name] = Rule(
                rule.signal, rule.cutoffs[: best_indices[len(best_indices) // 2] + 1]
            )
    return selected_rules


def calibrate_slack(
    holdout: DataFrame, num_steps: int, risk: float, confidence: float
) -> DataFrame:
    """Return the minimum ``slack`` below ``num_steps`` that meets the risk bound per ``stratum``.

    ``holdout`` has one row per good document, with the slack it requires to pass in ``needs``.
    Strata in which no slack meets the bound are omitted.
    """
    rejected_counts = [count_if(col("needs") > slack) for slack in range(num_steps)]
    strata = holdout.groupBy("stratum").agg(
        count("*").alias("n"), array(*rejected_counts).alias("k")
    )
    alpha = (1 - confidence) / max(strata.count(), 1)
    tests = strata.select("stratum", "n", posexplode("k").alias("slack", "rejected"))
    passed = tests.filter(binomial_tail(col("rejected"), col("n"), risk) <= alpha)
    return passed.groupBy("stratum").agg(F.min("slack").alias("slack"))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Return P(X <= k) for X ~ Binomial(n, p), or 1 where ``k`` exceeds the mean.

    Terms more than 12 sqrt(n) below ``k`` sum to less than 1e-125 and are omitted.
    """

    def pmf(successes: Column) -> Column:
        log_comb = (
            _log_factorial(n)
            - _log_factorial(successes)
            - _log_factorial(n - successes)
        )
        return exp(
            log_comb + successes * math.log(p) + (n - successes) * math.log1p(-p)
        )

    success_counts = sequence(greatest(k - ceil(12 * sqrt(n)), lit(0)), k)
    cdf = aggregate(success_counts, lit(0.0), lambda acc, x: acc + pmf(x))
    return when(k <= n * p, cdf).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    """Return ln(n!), using Stirling's series (accurate to 1e-12) where n! overflows a long."""
    x = n.cast("double")
    corrections = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    stirling = x * ln(x) - x + ln(2 * math.pi * x) / 2 + corrections
    return when(n <= 20, ln(factorial(n.cast("int")))).otherwise(stirling)


def _required_slack(rule: Rule) -> Column:
    """Return the number of steps the rule must be relaxed for the document to pass."""
    num_exceeded = sum(
        (expr(rule.signal) > cutoff).cast("int") for cutoff in rule.cutoffs
    )
    return when(col("n_words") > 0, num_exceeded).otherwise(0)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``, so Spark does not recompute it per array element."""
    return transform(array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams, finding candidates by hash and verifying by text."""

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        return _bind_once(
            sort_array(items),
            lambda sorted_items: F.filter(
                sorted_items,
                lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
                | (key(item) == key(get(sorted_items, i + 1))),
            ),
        )

    def pack_trigram(pos: Column) -> Column:
        return (
            shiftleft(
                xxhash64(words[pos], words[pos + 1], words[pos + 2]), _POSITION_BITS
            )
            + pos
        )

    def unpack_trigram(code: Column) -> Column:
        pos = code.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            array_join(F.slice(words, pos + 1, 3), " ").alias("text"), pos.alias("at")
        )

    codes = transform(sequence(lit(0), size(words) - 3), pack_trigram)
    candidates = find_duplicates(codes, lambda code: shiftright(code, _POSITION_BITS))
    duplicates = find_duplicates(
        transform(candidates, unpack_trigram), lambda trigram: trigram["text"]
    )
    covered_positions = flatten(
        transform(duplicates["at"], lambda pos: sequence(pos, pos + 2))
    )
    return when(size(words) > 3, size(array_distinct(covered_positions))).otherwise(0)
