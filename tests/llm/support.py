"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.support.compare import assert_same_rows
from tests.support.session import create_df

TOKENIZER_PATH = str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
# Extra columns whose names collide with output and intermediate columns.
CONFLICTING_COLUMNS = (
    "kept",
    "size",
    "block",
    "key",
    "row",
    "spans",
    "ids",
    "digest",
    "locator",
    "slot",
    "word",
    "runs",
    "node",
    "_metadata",
    "a.b",
)


def make_corpus(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of ID, text and ``extra_schema`` columns, plus ``CONFLICTING_COLUMNS``."""
    conflicting_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    schema = ", ".join(
        filter(None, ["doc_id long, text string", extra_schema, conflicting_schema])
    )
    return create_df(spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema)


def generate_text(seed: int, length: int) -> str:
    """Generate a text of ``length`` random words that rarely repeat."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 7)))
        for _ in range(length)
    )
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and a duplicate ID."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, generate_text(903, 30_000)),
        (904, "x" * 20_000),
        (905, generate_text(905, 60)),
        (905, generate_text(905, 60)),
        (905, generate_text(906, 60)),
        (None, generate_text(907, 60)),
        (None, None),
        (908, "naïve\u00a0café 東京 😀\u2003end\n"),
    ]


def split_words(text: str | None) -> list[str]:
    """Split a text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_matches_reference_sql(query, spark: SparkSession, data_dir: str) -> None:
    """Assert that a query returns the same rows as its same-named SQL file run in DuckDB."""
    sql_path = Path(query.__code__.co_filename).parent / "sql" / f"{query.__name__}.sql"
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    assert_same_rows(
        query(spark, data_dir), connection.sql(sql_path.read_text()).fetchall()
    )
