"""Tests for PII detection, secret scanning and URL filtering. All addresses, numbers and keys are fake."""

import random
import re
import string
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from rewardlens.llm import crf, pii, randomness, secret_scan, spans
from rewardlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    entropy,
    classify_urls,
)
from tests.llm.support import make_corpus, edge_case_rows, generate_text
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.session import evaluate_column_function, create_df

PII_FORMATS = {
    "phone": ["(###) ###-####", "###-###-####"],
    "email": ["ann [at] mail [dot] org", "jo(at)post.com"],
    "tax_id": ["###-##-####"],
    None: ["20##-0#-1#", "#.#", "###", "$#,###"],
}


def planted(seed: int) -> tuple[str, list[tuple]]:
    rng = random.Random(seed)
    kind = rng.choice(list(PII_FORMATS))
    value = re.sub(
        "#", lambda _: rng.choice(string.digits), rng.choice(PII_FORMATS[kind])
    )
    prefix = f"Né {generate_text(seed, rng.randint(0, 6))} "
    text = (
        prefix
        + value
        + rng.choice([". ", " ", "\n"])
        + generate_text(-seed, rng.randint(0, 6))
    )
    return text, [(kind, len(prefix), len(prefix) + len(value))] if kind else []


def format_spans(span_list: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in span_list)


@pytest.fixture(scope="module")
def tagger(spark) -> crf.CrfModel:
    rows = [*map(planted, range(400)), (None, None), ("", [])]
    return pii.train_tagger(
        create_df(spark, rows, f"text string, spans {spans.SPANS_TYPE}")
    )


def test_tagger_detects_held_out_pii_missed_by_regexes(spark, tagger):
    held_out = [planted(seed) for seed in range(1000, 1300)]
    pii_df = pii.find_personal_data(
        make_corpus(spark, list(enumerate(t for t, _ in held_out))), tagger
    )
    predictions = dict(
        collect_rows(pii_df.select("doc_id", spans.spelled_out("spans")))
    )
    assert (
        np.mean(
            [
                predictions[doc_id] == format_spans(true_spans)
                for doc_id, (_, true_spans) in enumerate(held_out)
            ]
        )
        > 0.98
    )
    assert pii_df.filter(size("base") > 0).count() == 0


def test_edge_cases_have_no_pii_and_base_spans_are_preserved(spark, tagger):
    rows = [*edge_case_rows(), (1, "😀 +1 (555) 010-2030, 555-010-2030 or a.b@c.de.")]
    pii_df = pii.find_personal_data(make_corpus(spark, rows), tagger)
    expected = [(doc_id, "", "") for doc_id, _ in edge_case_rows()]
    expected.append((1, "email:37:45,phone:2:19", "email:37:45,phone:2:19,phone:21:33"))
    assert_same_rows(
        pii_df.select("doc_id", *map(spans.spelled_out, ["base", "spans"])), expected
    )
    assert pii.find_personal_data(make_corpus(spark, []), tagger).count() == 0


def test_tagger_adds_other_card_lengths_only_with_valid_check_digit(spark):
    rows = [
        (f"pay {generate_key(n, string.digits, 15)} now", [("card", 4, 19)])
        for n in range(20)
    ]
    card_tagger = pii.train_tagger(
        create_df(spark, rows, f"text string, spans {spans.SPANS_TYPE}")
    )
    docs = make_corpus(
        spark, [(1, "pay 378282246310005 now"), (2, "pay 378282246310006 now")]
    )
    pii_df = pii.find_personal_data(docs, card_tagger).select(
        "doc_id", spans.spelled_out("spans")
    )
    assert_same_rows(pii_df, [(1, "card:4:19"), (2, "")])


def test_untrained_tagger_adds_no_spans(spark):
    untrained_tagger = pii.train_tagger(
        create_df(spark, [], f"text string, spans {spans.SPANS_TYPE}")
    )
    assert (
        pii.find_personal_data(
            make_corpus(spark, [(1, "555-010-2030")]), untrained_tagger
        )
        .first()
        .spans
        == []
    )


def test_number_token_shapes_include_total_digit_count():
    texts = ["call (555) 010-2030, 12 / 3 or 4\n56 x7", "", "8 " * 30]
    sequences = crf.ShapeSequences(pa.array(texts))
    digit_counts = [
        sequences.shapes[code].partition(" ")[2] for code in sequences.context[1]
    ]
    assert digit_counts == [
        "",
        "10",
        "10",
        "3",
        "3",
        "3",
        "",
        "1",
        "2",
        "",
        *["20"] * 30,
    ]


def test_viterbi_and_marginals_match_exhaustive_enumeration():
    sequences = crf.ShapeSequences(pa.array(["A 1 b.\n22 x", "", "@ Bb 3 c"]))
    rng = np.random.default_rng(0)
    features = sorted(
        {
            name
            for shape in sequences.shapes
            for name in crf.extract_shape_features(shape)
        }
    )
    weights, transitions = (
        rng.normal(size=s).astype(np.float32) for s in [(3, len(features), 3), (3, 3)]
    )
    model = crf.CrfModel(
        ["kind"], {name: i for i, name in enumerate(features)}, weights, transitions
    )
    scores = model.scores(sequences)
    viterbi_labels = model.best_labels(sequences)
    marginals, _ = crf.compute_marginals(scores, transitions, sequences.steps())
    for line in ([0, 1, 2], [3, 4], [5, 6, 7, 8]):
        paths = np.array(list(product(range(3), repeat=len(line))))
        potentials = np.exp(
            scores[line, paths].sum(1, float)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        assert viterbi_labels[line].tolist() == paths[potentials.argmax()].tolist()
        assert marginals[line[1], 2] == pytest.approx(
            potentials[paths[:, 1] == 2].sum() / potentials.sum(), 1e-3
        )


@pytest.mark.parametrize("piece_words", [2, 3, 16])
def test_chunked_decoding_matches_full_line_viterbi_score(piece_words):
    rng = np.random.default_rng(piece_words)
    lines = [
        " ".join(rng.choice(["A", "1", "b.", "22", "@x"], n))
        for n in (1, 2, 17, 33, 400)
    ]
    sequences = crf.ShapeSequences(pa.array(["\n".join(lines), "", lines[-1]]))
    features = sorted(
        {
            name
            for shape in sequences.shapes
            for name in crf.extract_shape_features(shape)
        }
    )
    weights, transitions = (
        rng.normal(size=s).astype(np.float32) for s in [(3, len(features), 5), (5, 5)]
    )
    model = crf.CrfModel(
        ["a", "b"],
        {name: i for i, name in enumerate(features)},
        weights,
        9 * transitions,
    )
    scores = model.scores(sequences)
    non_initial_positions = np.concatenate(sequences.steps()[1:])

    def score_path(labels: np.ndarray) -> float:
        transition_scores = model.transitions[
            labels[non_initial_positions - 1], labels[non_initial_positions]
        ]
        return scores[np.arange(len(labels)), labels].sum(
            dtype=float
        ) + transition_scores.sum(dtype=float)

    full_labels, chunked_labels = (
        model.best_labels(sequences, chunk_size) for chunk_size in (1_000, piece_words)
    )
    assert score_path(chunked_labels) == pytest.approx(
        score_path(full_labels), abs=1e-2
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"a@._-+ 1(", "25", "256", "007", "1.1.", "b.c"]), max_size=40
    ).map("".join)
)
def test_linear_time_scans_match_reference_regexes(text):
    emails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ip_addresses = re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
    expected = [("email", *match.span()) for match in emails]
    expected += [
        ("ip", *m.span()) for m in ip_addresses if max(map(int, m[0].split("."))) <= 255
    ]
    assert [
        span for span in pii.find_base_spans(text) if span[0] in ("email", "ip")
    ] == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("4111 1111-1111 1111", [("card", 0, 19)]),
        ("4111111111111112", []),
        ("4111111111111111 2", []),
        ("+1234567", []),
        ("+12 (34) 56.78)", [("phone", 0, 14)]),
        ("+1234567890123456", []),
        ("9" * 5000 + ".1.1.1", []),
    ],
    ids=range(7),
)
def test_matches_failing_validation_are_dropped(text, expected):
    assert pii.find_base_spans(text) == expected


def generate_key(seed: int, alphabet: str, length: int = 32) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_patterns_find_secrets_in_order(spark):
    text = f"é API_Key': \"{'ab12' * 4}\" token=short AKIA{'Z' * 13} AKIA{'Z' * 14} {'f' * 15}"
    secrets_df = secret_scan.find_secrets(
        make_corpus(spark, [*edge_case_rows(), (1, text)])
    )
    expected = [(doc_id, "") for doc_id, _ in edge_case_rows()] + [
        (1, "assign:2:29,hex:13:29,access:61:79")
    ]
    assert_same_rows(secrets_df.select("doc_id", spans.spelled_out("spans")), expected)
    assert secret_scan.find_secrets(make_corpus(spark, [])).count() == 0


def test_flags_random_keys_but_not_structured_tokens(spark):
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        generate_key(seed, alphabets[seed % 3], 24 + seed % 40) for seed in range(300)
    ]
    structured_tokens = [
        generate_text(seed, 7).replace(" ", "-_/"[seed % 3]) for seed in range(200)
    ]
    structured_tokens += [
        "a1" * 15,
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "AbstractSingletonProxyFactoryBean",
        "x" * 30,
    ]
    docs = make_corpus(
        spark,
        [
            (doc_id, f"see {token}.")
            for doc_id, token in enumerate(keys + structured_tokens)
        ],
    )
    findings = dict(
        collect_rows(
            secret_scan.find_secrets(docs).select("doc_id", spans.spelled_out("spans"))
        )
    )
    assert (
        np.mean(
            [
                findings[doc_id] == f"random:4:{4 + len(key)}"
                for doc_id, key in enumerate(keys)
            ]
        )
        > 0.98
    )
    assert (
        np.mean([findings[doc_id] != "" for doc_id in range(len(keys), len(findings))])
        < 0.02
    )


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_p_values_are_calibrated_for_random_tokens(encoding):
    alphabet = "".join(randomness.ENCODINGS[encoding])
    p_values = np.array(
        [
            randomness.randomness_p_value(generate_key(seed, alphabet), encoding)
            for seed in range(2000)
        ]
    )
    assert np.mean(p_values < 0.01) < 0.025
    assert 0.4 < np.mean(p_values < 0.5) < 0.6


@pytest.mark.parametrize(
    "statistic, degrees", [(3.841, 1), (5.991, 2), (24.996, 15), (82.529, 63)]
)
def test_chi_squared_tail_matches_published_critical_values(statistic, degrees):
    assert randomness.chi_squared_tail(statistic, degrees) == pytest.approx(
        0.05, abs=1e-4
    )


def made_up_url(seed: int) -> tuple[str, bool]:
    name = generate_text(seed, 2)
    blocked = seed % 4 == 0
    if not blocked:
        host = f"www.{name.replace(' ', '')}.{'org' if seed % 3 else 'com'}"
        return f"https://{host}/en/{seed % 50}", False
    if seed % 8:
        return (
            f"http://{name.replace(' ', '-')}{seed}.com/a/b/c?id={seed}&x=1&y=2",
            True,
        )
    return f"https://www.{name.replace(' ', '')}.top/en/{seed % 50}", True


def test_url_model_classifies_held_out_urls(spark):
    training_rows = [*map(made_up_url, range(600)), (None, False), ("x", None)]
    model = UrlModel(
        create_df(spark, training_rows, "url string, blocked boolean"), trees=4
    )
    held_out = [(seed, *made_up_url(seed)) for seed in range(1000, 1400)]
    pages = make_corpus(spark, [row[:2] for row in held_out] + edge_case_rows())
    verdicts = dict(
        collect_rows(
            classify_urls(pages, [], model, id_col="doc_id", url_col="text").select(
                "page_id", "verdict"
            )
        )
    )
    assert (
        np.mean(
            [
                (verdicts[page_id] == BLOCK) == blocked
                for page_id, _, blocked in held_out
            ]
        )
        > 0.97
    )
    assert {verdicts[page_id] for page_id, _ in edge_case_rows()} <= {ALLOW, BLOCK}
    assert (
        classify_urls(
            pages.limit(0), [], model, id_col="doc_id", url_col="text"
        ).count()
        == 0
    )


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        Rule(BLOCK, "net"),
        Rule(ALLOW, "a.net", "/en/"),
        Rule(ALLOW, "org", "/x"),
        Rule(BLOCK, "org", "/x"),
    ]
    cases = [
        ("http://B.A.Net/en/1?q#f", "b.a.net", "/en/1", "a.net/en/", ALLOW),
        ("http://ba.net/en/", "ba.net", "/en/", "net/", BLOCK),
        ("http://a.net/EN/", "a.net", "/EN/", "net/", BLOCK),
        ("http://a.net?u=x://b/", "a.net", "", None, ALLOW),
        ("://É.org/x\ny", "É.org", "/x\ny", "org/x", BLOCK),
        ("http://subnet/", "subnet", "/", None, ALLOW),
        ("a.net/en/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages = create_df(
        spark,
        [(None, case[0], "x", "y") for case in cases],
        "page_id long, url string, host string, features string",
    )
    untrained_model = UrlModel(create_df(spark, [], "url string, blocked boolean"))
    classified_df = classify_urls(pages, rules, untrained_model).drop(
        "page_id", "block_chance"
    )
    assert_same_rows(classified_df, [case[1:] for case in cases])


def test_entropy_is_in_bits(spark):
    assert evaluate_column_function(
        spark, entropy, ["", "aaaa", "abab", "abc😀"]
    ) == pytest.approx([0, 0, 1, 2])
