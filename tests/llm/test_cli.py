"""Test that each CLI command writes its result and cleans up scratch tables. Data is synthetic."""

import pytest

from rewardlens.llm.cli import main
from rewardlens.llm.spans import SPANS_TYPE
from rewardlens.llm.token_store import read_tokens
from tests.llm.support import TOKENIZER_PATH, generate_text
from tests.support.compare import assert_same_rows
from tests.support.session import create_df, list_scratch_folders

TEXTS = {
    1: generate_text(1, 100),
    2: generate_text(1, 100),
    3: generate_text(1, 99),
    4: "ann@mail.example token=made-up-for-a-test",
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a command on ``TEXTS`` or ``source`` and returns its output path."""
    rows = [(doc_id, text, "en", f"source{doc_id}") for doc_id, text in TEXTS.items()]
    docs_df = create_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    docs_df.write.parquet(str(tmp_path / "docs"))

    def run_command(
        name: str, *extra_args: str, source=tmp_path / "docs", labels=None
    ) -> str:
        if labels is not None:
            labels.write.parquet(str(tmp_path / "labels"))
            extra_args += ("--labels", str(tmp_path / "labels"))
        scratch_before = list_scratch_folders(spark)
        main([name, "-i", str(source), "-o", str(tmp_path / name), *extra_args], spark)
        assert list_scratch_folders(spark) == scratch_before
        return str(tmp_path / name)

    return run_command


@pytest.mark.parametrize(
    "arguments, value, expected",
    [
        ("exact-dedup", "doc_id", [2, 3, 4]),
        ("near-dedup", "doc_id", [1, 4]),
        ("passages", "n_removed", [0, 100, 99, 0]),
        ("near-dedup --minhash", "doc_id", [1, 4]),
        ("periodic-runs", "n_words - n_removed", [100, 100, 99, 2]),
        ("spellings --shortest 8", "count(*)", [0]),
        ("secrets", "size(base)", [0, 0, 0, 1]),
        ("mix --weights source1=1 --epochs 2", "doc_id", [1, 1]),
    ],
)
def test_commands_without_labels(spark, run, arguments, value, expected):
    result_df = spark.read.parquet(run(*arguments.split())).selectExpr(value)
    assert_same_rows(result_df, [(item,) for item in expected])


def test_quality_filter_preserves_all_columns(spark, run):
    filtered_df = spark.read.parquet(
        run("quality", labels=create_df(spark, [], "doc_id long, quality int"))
    )
    assert_same_rows(
        filtered_df,
        [(doc_id, TEXTS[doc_id], "en", f"source{doc_id}") for doc_id in (1, 2, 3)],
    )


def test_personal_data_outputs_pii_spans(spark, run):
    labels_df = create_df(
        spark, [("plain words", None)], f"text string, spans {SPANS_TYPE}"
    )
    result_df = spark.read.parquet(run("personal-data", labels=labels_df))
    assert_same_rows(
        result_df.selectExpr("doc_id", "inline(spans)"), [(4, "email", 0, 16)]
    )


def test_url_rules_are_parsed_from_arguments(spark, run, tmp_path):
    rows = [
        (1, "http://a.example/en/x"),
        (2, "http://a.example/de/x"),
        (3, "http://b.test/"),
    ]
    create_df(spark, rows, "page_id long, url string").write.parquet(
        str(tmp_path / "pages")
    )
    labels_df = create_df(spark, [], "url string, blocked boolean")
    rule_args = "--block", "A.example", "--allow", "a.example/en/"
    result_df = spark.read.parquet(
        run("urls", *rule_args, source=tmp_path / "pages", labels=labels_df)
    )
    expected = [("a.example/en/", "allow"), ("a.example/", "block"), (None, "allow")]
    assert_same_rows(result_df.select("rule", "verdict"), expected)


def test_tokens_round_trip_and_are_stored_with_eos_id(spark, run):
    encoded_path = run("encode", "--tokenizer", TOKENIZER_PATH)
    assert_same_rows(
        spark.read.parquet(run("decode", source=encoded_path)), list(TEXTS.items())
    )
    stored_df = read_tokens(spark, run("store-tokens")).selectExpr(
        "doc_id", "string(ids)"
    )
    expected_df = spark.read.parquet(encoded_path).selectExpr(
        "doc_id", "string(array_append(ids, 0))"
    )
    assert_same_rows(stored_df, expected_df)


def test_exits_without_overwriting_existing_output(run, tmp_path):
    (tmp_path / "secrets").write_text("earlier")
    with pytest.raises(SystemExit):
        run("secrets")
    assert (tmp_path / "secrets").read_text() == "earlier"
