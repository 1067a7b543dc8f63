"""Tests for quality rules, source mixing and the pipeline, using brute-force and hand-computed results."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

import corpus_pipeline
from rewardlens.llm import quality
from rewardlens.llm.corpus import read_table, materialize
from rewardlens.llm.mixing import SourceMix
from tests.llm.support import make_corpus, edge_case_rows, generate_text, split_words
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.session import (
    get_initial_plan,
    create_df,
    get_persisted_rdd_ids,
    drop_first_map_outputs,
    list_scratch_folders,
)

LABELS_SCHEMA = "doc_id long, quality int"


def expected_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    line_counts = len(lines), len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_repeated,
        n_symbols,
        *line_counts,
        base_failed,
    )


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(3)
    fragments = ["a ", "b ", "é😀 ", "c\n", "\n", "#|", "\r\n", "\t", "\u00a0"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 130)))
        for doc_id in range(260)
    ] + edge_case_rows()
    rows += [
        (500, f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"),
        (501, generate_text(1, 49)),
        (502, generate_text(1, 50)),
    ]
    metrics_df = quality.compute_quality_metrics(
        make_corpus(spark, rows), stratum_col="key"
    ).drop("text_hash", "stratum")
    assert_same_rows(
        metrics_df, [(doc_id, *expected_quality_counts(text)) for doc_id, text in rows]
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_initial_plan(metrics_df))


def generate_text_with_symbols(seed: int, count: int) -> str:
    return generate_text(seed, 100).replace(" ", "# ", count)


def test_cutoffs_are_calibrated_per_stratum_and_require_enough_labels(spark):
    # Low-quality documents have 60 symbols, good code has up to 40 and good prose has none.
    # The rare stratum has only 12 labels.
    strata = {"prose": (600, 1), None: (200, 1), "code": (200, 41), "rare": (12, 1)}
    rows, labels = [(doc_id, text, "prose") for doc_id, text in edge_case_rows()], [
        (None, 1),
        (900, None),
    ]
    for stratum, (size, symbol_limit) in strata.items():
        for i in range(size):
            doc_id, is_good = 1000 + len(rows), i % 4 > 0
            rows.append(
                (
                    doc_id,
                    generate_text_with_symbols(
                        doc_id, i % symbol_limit if is_good else 60
                    ),
                    stratum,
                )
            )
            labels += [(doc_id, int(is_good))] * 2
        rows.append(
            (
                list(strata).index(stratum),
                generate_text_with_symbols(len(rows), 60),
                stratum,
            )
        )
    docs = make_corpus(spark, rows, "lang string")
    evaluated_df = materialize(
        quality.evaluate_quality(docs, create_df(spark, labels, LABELS_SCHEMA))
    ).rows
    rejected_by = dict(collect_rows(evaluated_df.select("doc_id", "rejected_by")))
    assert evaluated_df.count() == len(rows)
    assert [rejected_by[doc_id] for doc_id in range(4)] == [
        "symbols",
        "symbols",
        "symbols",
        None,
    ]
    assert [rejected_by[doc_id] for doc_id in (900, 901, 903, 905)] == [
        "base",
        "base",
        None,
        None,
    ]
    assert not any(rejected_by[doc_id] for doc_id, label in labels[2:] if label)


def expected_certified_decisions(docs: list[tuple], labels: dict) -> list[tuple]:
    """Return the expected (doc_id, kept) for each (doc_id, text, lang, is_design) document."""
    signals, examples = {}, set()
    for doc_id, text, lang, is_design in docs:
        (
            n_words,
            n_chars,
            n_repeated,
            n_symbols,
            n_lines,
            n_duplicate_lines,
            base_failed,
        ) = expected_quality_counts(text)
        if not base_failed:
            ratios = (
                n_symbols / n_words,
                n_duplicate_lines / n_lines,
                n_repeated / n_words,
            )
            signals[doc_id] = *ratios, n_chars / n_words, -n_chars / n_words
            if labels.get(doc_id) is not None:
                examples.add(
                    (text, lang, is_design, labels[doc_id] > 0, signals[doc_id])
                )

    cutoffs_by_rule = {}
    design_set = [
        (is_good, values) for _, _, in_design, is_good, values in examples if in_design
    ]
    for rule_idx, (_, cutoffs) in enumerate(quality.RULES.values()):
        gains = [
            sum(
                1 - 2 * is_good
                for is_good, values in design_set
                if values[rule_idx] > c
            )
            for c in cutoffs
        ]
        best_indices = [i for i, gain in enumerate(gains) if gain == max(gains) > 0]
        cutoffs_by_rule[rule_idx] = (
            cutoffs[: best_indices[len(best_indices) // 2] + 1] if best_indices else ()
        )

    def required_slack(values: tuple) -> int:
        return max(
            sum(values[rule_idx] > cutoff for cutoff in cutoffs)
            for rule_idx, cutoffs in cutoffs_by_rule.items()
        )

    def binomial_cdf(k: int, n: int) -> float:
        return sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)) / 20**n

    holdout, slack = defaultdict(list), {}
    for _, lang, is_design, is_good, values in examples:
        if is_good and not is_design:
            holdout[lang].append(required_slack(values))
    for lang, required_slacks in holdout.items():
        for step in reversed(range(max(1, *map(len, cutoffs_by_rule.values())))):
            if binomial_cdf(
                sum(required > step for required in required_slacks),
                len(required_slacks),
            ) <= 0.05 / len(holdout):
                slack[lang] = step
    return [
        (
            doc_id,
            doc_id in signals
            and required_slack(signals[doc_id]) <= slack.get(lang, math.inf),
        )
        for doc_id, _, lang, _ in docs
    ]


def test_sample_quality_decisions_match_python_reference(spark, sample):
    docs, labels = (read_table(spark, sample, name) for name in ("documents", "labels"))
    split_df = docs.selectExpr(
        "doc_id", "text", "lang", "pmod(xxhash64(0, xxhash64(text)), 3) = 0"
    )
    expected = expected_certified_decisions(
        collect_rows(split_df), dict(collect_rows(labels.drop("toxic")))
    )
    evaluated_df = quality.evaluate_quality(docs, labels)
    assert_same_rows(evaluated_df.select("doc_id", "kept"), expected)
    assert evaluated_df.where("NOT kept AND NOT base_failed").count() > 0


def test_calibration_selects_strictest_filter_within_binomial_bound(spark):
    required_slacks = {
        "clean": [0] * 100,
        "few": [0] * 70,
        "noisy": [0] * 380 + [1] * 14 + [2] * 6,
    }
    holdout_df = create_df(
        spark,
        [(stratum, n) for stratum, values in required_slacks.items() for n in values],
        "stratum string, needs int",
    )
    assert_same_rows(
        quality.calibrate_slack(holdout_df, 3, 0.05, 0.95), [("clean", 0), ("noisy", 1)]
    )


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (1, 30), (7, 400), (40, 1000)]
    tails_df = create_df(spark, cases, "k long, n long").select(
        quality.binomial_tail(col("k"), col("n"), 0.05)
    )
    expected = [
        sum(math.comb(n, j) * 0.05**j * 0.95 ** (n - j) for j in range(k + 1))
        for k, n in cases
    ]
    assert [tail for tail, in collect_rows(tails_df)] == pytest.approx(
        expected, rel=1e-9
    )


def test_only_base_rules_apply_without_labels(spark):
    docs = make_corpus(
        spark,
        [(1, generate_text_with_symbols(1, 90), "en"), (2, "short", "en")],
        "lang string",
    )
    evaluated_df = quality.evaluate_quality(docs, create_df(spark, [], LABELS_SCHEMA))
    assert_same_rows(evaluated_df.select("doc_id", "kept"), [(1, True), (2, False)])


def test_excess_weight_is_redistributed_until_no_source_exceeds_its_cap(cluster_like):
    sizes = {"B": 70, "a": 4, "b": 9, "é": 0, None: 17}
    rows = [
        (doc_id, generate_text(doc_id, 10), source)
        for source, size in sizes.items()
        for doc_id in range(size)
    ]
    mix = SourceMix(
        make_corpus(cluster_like, [*rows, (None, None, "é")], "source string"),
        (1, 2, 3),
    )
    # Of 1000 words, é is capped at 0, a at 120 and b at 270. B and null split the other 610 in a 1:2 ratio.
    targets = [("B", 700, 1.0, 610 / 3), ("a", 40, 2.0, 120.0), ("b", 90, 3.0, 270.0)]
    assert_same_rows(
        mix.sources(), [*targets, ("é", 0, 1.0, 0.0), (None, 170, 2.0, 1220 / 3)]
    )
    source_stats_df = (
        mix.allocation()
        .groupBy("source")
        .agg(F.sum("taken"), F.min("copies"), F.max("copies"))
    )
    assert_same_rows(
        source_stats_df,
        [
            ("B", 200, 0, 1),
            ("a", 120, 3, 3),
            ("b", 270, 3, 3),
            ("é", 0, 0, 0),
            (None, 410, 2, 3),
        ],
    )
    assert not re.search("Python|Arrow|Pandas", get_initial_plan(mix.documents()))


def test_mixed_corpus_matches_allocation_regardless_of_partitioning(spark):
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 40), f"s{doc_id % 3}")
        for doc_id in range(300)
    ]
    docs = make_corpus(
        spark,
        rows + [(doc_id, text, None) for doc_id, text in edge_case_rows()],
        "source string",
    )
    weights = {"s0": 1, "s1": 5, None: 2}
    copies = defaultdict(int)
    for doc_id, count in collect_rows(
        SourceMix(docs, weights, share=0.3).allocation().select("doc_id", "copies")
    ):
        copies[doc_id] += count
    mixed_df = SourceMix(docs.repartition(5), weights, share=0.3).documents()
    assert mixed_df.columns == docs.columns
    assert Counter(
        doc_id for doc_id, in collect_rows(mixed_df.select("doc_id"))
    ) == +Counter(copies)
    assert not any(copies[doc_id] for doc_id in range(2, 300, 3))


def expected_mix_targets(sizes: dict, max_epochs: int = 3) -> dict:
    """Compute each source's target with exact fractions, capping one source at a time."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights, remaining_budget, targets = (
        {n: 1 + i % 3 for i, n in enumerate(names)},
        sum(sizes.values()),
        {},
    )
    while uncapped_weights:
        shares = {
            name: Fraction(
                remaining_budget * uncapped_weights[name],
                sum(uncapped_weights.values()),
            )
            for name in uncapped_weights
        }
        over_cap = [
            name for name in uncapped_weights if shares[name] > max_epochs * sizes[name]
        ]
        if not over_cap:
            return targets | shares
        targets[over_cap[0]] = max_epochs * sizes[over_cap[0]]
        remaining_budget -= targets[over_cap[0]]
        del uncapped_weights[over_cap[0]]
    return targets


def assert_mix_matches_brute_force(mix: SourceMix, rows: list[tuple]) -> None:
    doc_sizes = defaultdict(list)
    allocated_words = Counter()
    for _, text, source in rows:
        doc_sizes[source].append(len(split_words(text)))
    targets = expected_mix_targets(
        {source: sum(sizes) for source, sizes in doc_sizes.items()}
    )
    allocation = collect_rows(mix.allocation())
    assert_same_rows(
        [row[:4] for row in allocation],
        [
            (doc_id, len(split_words(text)), sum(doc_sizes[s]), float(targets[s]))
            for doc_id, text, s in rows
        ],
    )
    for _, size, _, _, n_words, copies, source in allocation:
        assert n_words == copies * size and 0 <= copies <= 3
        allocated_words[source] += n_words
    assert all(
        abs(allocated_words[source] - targets[source]) <= max(doc_sizes[source]) / 2
        for source in doc_sizes
    )


def test_sample_mix_matches_brute_force(spark, sample):
    docs = read_table(spark, sample, "documents")
    rows = collect_rows(docs.select("doc_id", "text", "source"))
    assert_mix_matches_brute_force(SourceMix(docs, (1, 2, 3)), rows)


@pytest.mark.parametrize("key", [None, 7])
def test_duplicate_rows_are_sampled_only_up_to_target(cluster_like, key):
    rows = [(key, generate_text(0, 10), "a")] * 1_000 + [
        (key, generate_text(1, 10), "b")
    ] * 1_000
    docs = make_corpus(cluster_like, rows, "source string")
    assert_mix_matches_brute_force(SourceMix(docs, (1, 2, 3)), rows)
    mixed_df = SourceMix(docs.repartition(5), (1, 2, 3)).documents()
    assert_same_rows(mixed_df.groupBy("source").count(), [("a", 667), ("b", 1_333)])


def test_empty_input_returns_empty_allocation(spark):
    mix = SourceMix(make_corpus(spark, [], "source string"), (1, 2, 3))
    assert mix.allocation().count() == mix.sources().count() == 0


def run_stages(spark, docs, data_dir) -> dict[str, list]:
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir)).rows
        assert name == "encode" or docs.columns == input_docs.columns
        ids_by_stage[name] = sorted(
            str(doc_id) for doc_id, in collect_rows(docs.select("doc_id"))
        )
    return ids_by_stage


def test_each_stage_consumes_previous_stage_output(spark, sample):
    rows = [
        (1, generate_text(1, 200)),
        (2, generate_text(1, 200)),
        (3, generate_text(1, 199)),
        (4, "too short"),
        *edge_case_rows(),
    ]
    docs = make_corpus(
        spark,
        [(*row, None, None, None) for row in rows],
        "lang string, source string, n_chars long",
    )
    ids_by_stage = run_stages(spark, docs, sample)
    assert ids_by_stage["quality"] == [
        "1",
        "2",
        "3",
        "903",
        "905",
        "905",
        "905",
        "None",
    ]
    assert ids_by_stage["exact_dedup"] == ["2", "3", "903", "905", "905", "None"]
    assert (
        ids_by_stage["near_dedup"]
        == ids_by_stage["mix"]
        == ids_by_stage["encode"]
        == ["2", "903", "905", "905", "None"]
    )


def test_all_stages_return_no_rows_for_empty_corpus(spark, sample):
    assert not any(
        run_stages(
            spark, read_table(spark, sample, "documents").limit(0), sample
        ).values()
    )


def test_pipeline_encodes_high_quality_documents_and_cleans_up_intermediates(
    spark, sample
):
    folders_before = list_scratch_folders(spark, "{scratch,dedup}-*")
    persisted_before = get_persisted_rdd_ids(spark)
    result_df = corpus_pipeline.run(spark, sample)
    assert len(list_scratch_folders(spark, "{scratch,dedup}-*") - folders_before) == 1
    drop_first_map_outputs(spark)
    assert get_persisted_rdd_ids(spark) <= persisted_before
    assert result_df.where(F.size("ids") != col("n_tokens")).count() == 0
    labelled_df = result_df.join(read_table(spark, sample, "labels"), "doc_id")
    assert labelled_df.agg(avg("quality")).first()[0] > 0.95
