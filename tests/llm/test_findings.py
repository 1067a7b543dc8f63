"""Test the scanning queries against pure Python references, and their models on held-out data.

All addresses, numbers, keys and URLs in this module are synthetic.
"""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rewardlens.llm import crf, pii, queries
from rewardlens.llm.starter_labels import (
    NUM_SENTENCES,
    generate_labelled_sentences,
    generate_labelled_urls,
)
from rewardlens.llm.url_filter import evaluate_on_holdout
from tests.llm.support import make_corpus, edge_case_rows, generate_text
from tests.support.compare import collect_rows

# Handwritten, not sampled from the formats in the tagger's training data.
HELD_OUT_FORMATS = {
    "phone": [
        "###/###-####",
        "(0###) ######",
        "+##(0)###-######",
        "#-###-###-###",
        "#### ### ###",
    ],
    "email": [
        "jo{at}post{dot}org",
        "Ann.Lee[AT]Mail.Org",
        "x_#(at)post[.]co[.]uk",
        "jo (AT) a.io",
    ],
    "ip": [
        "1#{.}#{.}##{.}#",
        "1##.1##.#[.]##",
        "fd##::#:#:a#",
        "2###:0DB#:AC##:FE0#::#",
    ],
    "card": ["4###.####.####.####", "6###############-###", "4####### ########"],
    None: [
        "#.##e-##",
        "20##/0#/1#",
        "£#,###",
        "##:## pm",
        "p. ###-###",
        "#x####",
        "-##.#°C",
        "#th",
    ],
}
EXTRA_HELD_OUT_FORMATS = {
    "phone": [
        "+## (#) ### ## ##",
        "0### ### ####",
        "[###] ###-####",
        "00##-###-#######",
        "###-####",
    ],
    "email": [
        "Bo_Li(At)Web(Dot)De",
        "kim {at} uni {dot} edu",
        "A.B+tag@X.IO",
        "j.r.r[at]a-b.ac.uk",
    ],
    "ip": [
        "1##(.)1#.#.##",
        "::ffff:1##.#.#.##",
        "1##.1#.#.#:80##",
        "FE8#::#FF:FE##:###A",
    ],
    "card": ["4###-######-#####", "5### #### #### #### ###", "4###_####_####_####"],
    None: [
        "#.###,##",
        "Q#/20##",
        "##h##",
        "(#.#)",
        "§ ###(b)",
        "#:#",
        "¥######",
        "A#-B#",
    ],
}
NATIONAL_AND_OBFUSCATED_FORMATS = {
    "phone": [
        "+## ## #### ####",
        "(0##) #### ####",
        "0##-####-####",
        "+# (###) ###-##-##",
        "0### / ## ## ##",
        "+##.#.##.##.##.##",
        "##########",
        "#-8##-###-####",
        "(+##) ### ### ###",
        "0#### ######",
        "+###-#-#######",
        "(##) #####-####",
    ],
    "email": [
        "mia.k[at]post[dot]de",
        "t_berg (at) uni-x (dot) edu",
        "lee<at>corp<dot>com",
        "Info@Shop[.]Net",
        "r.diaz @ correo . es",
        "x##[@]mail.ru",
        "sam(a)web.de",
        "JO.WU [AT] LAB.ORG",
    ],
    "ip": [
        "1##[.]1##[.]#[.]##:44#",
        "2##.#.1##.#/2#",
        "[2###:db#::#]:80##",
        "1#[dot]#[dot]#[dot]##",
        "2a0#:####:##::####",
        "1##.1#.2##(.)#",
    ],
    "card": [
        "4###-####-####-####",
        "3### ###### ####",
        "5###############",
        "4### #### #### #",
        "6##### #############",
        "5###/####/####/####",
    ],
    None: [
        "1#/0#/20##",
        "20##-0#-1#T1#:##:##Z",
        "$#,###,###.##",
        "# ### ### €",
        "##.#%",
        "v#.#.#-rc#",
        "pp. ##-##",
        "#.##### N",
        "1###×1###",
        "##-##-20##",
        "Fig. #.#",
        "#,### km",
    ],
}
EDGE_CASE_FRAGMENTS = [
    "4111 1111 1111 1111",
    "5555-5555-5555-4444",
    "+1 (555) 010",
    "2030",
    "a.b@c.de",
    "10.0.0.",
    "256",
    *" -.é\n",
    "Token",
    "api_key'",
    " = ",
    ":",
    '"',
    "AKIA",
    "ZZ99ZZ99",
    "0123abcd",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory, sample) -> str:
    """Write the sample documents plus texts of concatenated near-matches, and return the path."""
    rng = random.Random(5)
    path = tmp_path_factory.mktemp("findings")
    texts = pq.read_table(f"{sample}/documents.parquet")["text"].to_pylist()
    texts += [
        None,
        *("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=60)) for _ in range(500)),
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, path / "documents.parquet")
    return str(path)


def personal_spans(text: str) -> list[tuple]:
    def is_valid_card(digits: str) -> bool:
        weighted = (
            int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
        )
        return (
            16 <= len(digits) <= 19 and sum(x - 9 * (x > 9) for x in weighted) % 10 == 0
        )

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            "[0-9]([ -]?[0-9])+",
            lambda value: is_valid_card(re.sub("[ -]", "", value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= sum(map(str.isdigit, value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def secret_spans(text: str) -> list[tuple]:
    keyword_pattern = "(?ai:password|passwd|secret|token|api_?key)"
    patterns = {
        "assign": (keyword_pattern + """["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 12),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in patterns.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    "query, scan, kinds",
    [
        (queries.personal_data, personal_spans, ["email", "ip", "card", "phone"]),
        (queries.secret_findings, secret_spans, ["assign", "access", "hex"]),
    ],
)
def test_base_spans_match_reference_regexes(spark, folder, query, scan, kinds):
    actual_by_id = {row[0]: row[1:] for row in collect_rows(query(spark, folder))}
    seen_kinds = set()
    docs = collect_rows(pq.read_table(f"{folder}/documents.parquet"))
    for doc_id, text in docs:
        base_spans, (*counts, digest, spans) = scan(text or ""), actual_by_id.pop(
            doc_id
        )
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert counts == [sum(span[0] == kind for span in base_spans) for kind in kinds]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))
        is_clean_prose = not base_spans and doc_id < len(docs) - 500
        assert not (is_clean_prose and spans)
        seen_kinds |= {span[0] for span in base_spans}
    assert not actual_by_id and seen_kinds == set(kinds)


def held_out_precision_recall(
    tagger: crf.CrfModel, formats_by_kind: dict
) -> tuple[float, float]:
    """Return precision (spans overlapping a PII value) and recall (values covered by any span)."""
    rng, cases = random.Random(6), []
    for kind, templates in formats_by_kind.items():
        for template in templates * 25:
            value = re.sub("#", lambda _: str(rng.randrange(10)), template)
            prefix = f"{generate_text(rng.random(), 4)} "
            suffix = f" {generate_text(rng.random(), 4)}"
            cases.append(
                (prefix + value + suffix, kind, len(prefix), len(prefix) + len(value))
            )
    predicted = list(
        tagger.spans(crf.ShapeSequences(pa.array([text for text, *_ in cases])))
    )
    spans = [
        (start, end, *cases[row][2:])
        for row, _, start, end in predicted
        if cases[row][1]
    ]
    num_overlapping = sum(
        start < true_end and end > true_start
        for start, end, true_start, true_end in spans
    )
    num_covering = sum(
        start <= true_start and end >= true_end
        for start, end, true_start, true_end in spans
    )
    return num_overlapping / len(predicted), num_covering / sum(
        kind is not None for _, kind, *_ in cases
    )


def test_starter_tagger_generalizes_to_held_out_formats(spark, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    tagger = pii.train_tagger(generate_labelled_sentences(docs_df))
    for formats in (
        HELD_OUT_FORMATS,
        EXTRA_HELD_OUT_FORMATS,
        NATIONAL_AND_OBFUSCATED_FORMATS,
    ):
        precision, recall = held_out_precision_recall(tagger, formats)
        assert precision >= 0.9 and recall >= 0.9


def test_text_prefix_does_not_affect_detected_pii(spark, tmp_path):
    texts = [
        f"{generate_text(k, 9)} (555) 010-2{k:03} or jo [at] post [dot] org."
        for k in range(100)
    ]
    for name, prefix in {"plain": "", "dated": "In 2024 "}.items():
        docs_df = make_corpus(spark, list(enumerate(prefix + text for text in texts)))
        docs_df.write.parquet(str(tmp_path / name / "documents.parquet"))
        actual = collect_rows(
            queries.personal_data(spark, str(tmp_path / name)).select("spans")
        )
        assert {re.sub("[:0-9]", "", spans) for spans, in actual} == {"email,phone"}


@pytest.mark.parametrize(
    "rows", [[], [(1, "2024 @")], edge_case_rows()], ids=["empty", "digits", "odd"]
)
def test_generates_full_training_set_from_any_corpus(spark, rows):
    labelled_df = generate_labelled_sentences(make_corpus(spark, rows))
    assert (
        NUM_SENTENCES
        == labelled_df.count()
        > labelled_df.filter("size(spans) > 0").count()
        > NUM_SENTENCES / 2
    )


def test_starter_url_model_generalizes_to_held_out_hosts(spark):
    metrics = evaluate_on_holdout(generate_labelled_urls(spark))
    assert metrics.hosts > 1_000 and metrics.precision >= 0.9 and metrics.recall >= 0.9


def test_url_verdicts_match_brute_force(spark, sample):
    rules = {"net/": "block", "example.com/de/": "block"}
    rules |= {"example.net/en/": "allow", "org/fr/": "allow"}
    actual_by_id = {
        row[0]: row[1:] for row in collect_rows(queries.url_verdicts(spark, sample))
    }
    for page_id, url in collect_rows(
        pq.read_table(f"{sample}/pages.parquet", columns=["page_id", "url"])
    ):
        host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = host.encode().lower().decode(), slash + rest
        candidates = [
            host.split(".", num_splits)[-1] + path
            for num_splits in range(host.count(".") + 1)
        ]
        matching_rules = [
            rule
            for rule in rules
            if any(candidate.startswith(rule) for candidate in candidates)
        ]
        rule, (*actual, block_probability) = max(
            matching_rules, key=len, default=None
        ), actual_by_id.pop(page_id)
        assert actual == [
            host,
            path,
            rule,
            rules.get(rule, "block" if block_probability > 0.5 else "allow"),
        ]
    assert not actual_by_id
