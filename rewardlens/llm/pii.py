"""Detect PII with strict regex patterns, plus a CRF tagger for the formats they miss."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from rewardlens.functions.text import column
from rewardlens.llm import crf
from rewardlens.llm.arrays import split_batches
from rewardlens.llm.corpus import (
    with_package_shipped,
    select_id_and_text,
    text_or_empty,
)
from rewardlens.llm.spans import ARROW_SPANS_TYPE, SPANS_TYPE, Span

KINDS = ("email", "ip", "card", "phone")
MAX_EXAMPLES = 3_000

# The email and IP patterns consume the leading character run even if the rest is missing. No match
# can start inside that run, and skipping it keeps the scan linear in the length of the text.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_PATTERN = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SENTENCE_PUNCTUATION = ".,;:!?\"'"


def train_tagger(
    labelled_docs: DataFrame,
    *,
    text_col: str = "text",
    spans_col: str = "spans",
    max_examples: int = MAX_EXAMPLES,
) -> crf.CrfModel:
    """Train a CRF tagger on short texts labelled with PII spans (``kind``, ``start``, ``end``).

    The model is fitted on the driver, on at most ``max_examples`` rows sampled by hash. Any word
    that overlaps a span is labelled as part of it. Null spans are ignored, and a model trained
    without any spans predicts none.
    """
    examples = labelled_docs.select(
        text_or_empty(text_col).alias("text"), column(spans_col).alias("spans")
    )
    rows = examples.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    valid_spans = [
        [span for span in row.spans or [] if span and None not in span] for row in rows
    ]
    kinds = sorted({span["kind"] for spans in valid_spans for span in spans})

    sequences = crf.ShapeSequences(pa.array([row.text for row in rows], pa.string()))
    words = sequences.words
    labels = np.zeros(len(sequences.words.starts), np.int64)
    for row, spans, offset in zip(rows, valid_spans, words.offsets):
        for span in spans:
            start, end = (
                offset + len(row.text[: span[field]].encode())
                for field in ("start", "end")
            )
            start_word = words.ends.searchsorted(start, "right")
            end_word = words.starts.searchsorted(end)
            is_continuation = np.arange(start_word, end_word) > start_word
            labels[start_word:end_word] = (
                2 * kinds.index(span["kind"]) + 1 + is_continuation
            )
    return crf.fit(sequences, labels, kinds)


def find_personal_data(
    docs: DataFrame,
    tagger: crf.CrfModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, its regex-matched ``base`` spans, and all its PII ``spans``.

    The patterns match email addresses, IPv4 addresses, card numbers that pass the Luhn check, and
    international phone numbers. Tagger spans are added if they do not overlap those matches, unless
    they have an invalid card checksum or IP octet. Spans are sorted in ``KINDS`` order, with any
    additional tagger kinds last, and then by start.

    Null and empty texts have no spans, and texts of any length are scanned in full. The output has
    one row per input row, including duplicates and null ids, so empty input gives empty output.
    Other columns are ignored, regardless of their names.
    """
    kind_order = {
        kind: rank for rank, kind in enumerate(dict.fromkeys([*KINDS, *tagger.kinds]))
    }

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts, tagged_by_row = batch["text"], {}
            for row, *span in tagger.spans(crf.ShapeSequences(texts)):
                tagged_by_row.setdefault(row, []).append(span)
            base_spans, all_spans = [[]] * len(batch), [[]] * len(batch)
            for row in {
                *np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]")),
                *tagged_by_row,
            }:
                text = texts[row].as_py()
                base_spans[row] = find_base_spans(text)
                new_spans = _iter_new_spans(
                    text, tagged_by_row.get(row, []), base_spans[row]
                )
                all_spans[row] = sorted(
                    [*base_spans[row], *new_spans],
                    key=lambda span: (kind_order[span[0]], span[1]),
                )
            span_arrays = [
                pa.array(values, ARROW_SPANS_TYPE) for values in (base_spans, all_spans)
            ]
            yield pa.record_batch(
                [batch["doc_id"], *span_arrays], ["doc_id", "base", "spans"]
            )

    texts = with_package_shipped(select_id_and_text(docs, id_col, text_col))
    return texts.mapInArrow(
        scan_batches, f"doc_id long, base {SPANS_TYPE}, spans {SPANS_TYPE}"
    )


def find_base_spans(text: str) -> list[Span]:
    """Return the regex-matched spans. Matches that fail validation are dropped, not shortened."""
    emails = (
        [match for match in _EMAIL_PATTERN.finditer(text) if match[1]]
        if "@" in text
        else []
    )
    ip_addresses = [
        match
        for match in _IP_PATTERN.finditer(text)
        if match[1] and _is_valid_ipv4(match[0])
    ]
    cards = [
        match
        for match in _CARD_PATTERN.finditer(text)
        if _is_valid_card(_extract_digits(match[0]))
    ]
    phones = [
        match
        for match in _PHONE_PATTERN.finditer(text)
        if 8 <= len(_extract_digits(match[0])) <= 15
    ]
    matches_by_kind = zip(KINDS, (emails, ip_addresses, cards, phones))
    return [
        (kind, *match.span()) for kind, matches in matches_by_kind for match in matches
    ]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if "0" <= character <= "9"]


def _is_valid_ipv4(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _passes_luhn(digits: Sequence[int]) -> bool:
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(digits[::-2])) % 10 == 0


def _is_valid_card(digits: Sequence[int]) -> bool:
    return 16 <= len(digits) <= 19 and _passes_luhn(digits)


def _fails_digit_check(kind: str, value: str) -> bool:
    """Return whether the digits are invalid, which the tagger's word-shape features cannot detect."""
    if kind == "card":
        return not _passes_luhn(_extract_digits(value))
    return (
        kind == "ip"
        and bool(_IP_PATTERN.fullmatch(value))
        and not _is_valid_ipv4(value)
    )


def _iter_new_spans(
    text: str, tagged_spans: Sequence[Span], base_spans: Sequence[Span]
) -> Iterator[Span]:
    """Yield valid tagger spans that overlap no base span, as code points with punctuation trimmed."""
    if not tagged_spans:
        return
    is_char_start = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
    byte_to_char = np.append(0, np.cumsum(is_char_start))
    is_covered = np.zeros(len(text), bool)
    for _, start, end in base_spans:
        is_covered[start:end] = True
    for kind, *byte_offsets in tagged_spans:
        start, end = byte_to_char[byte_offsets].tolist()
        end = start + len(text[start:end].rstrip(_SENTENCE_PUNCTUATION))
        start = end - len(text[start:end].lstrip(_SENTENCE_PUNCTUATION))
        if (
            start < end
            and not is_covered[start:end].any()
            and not _fails_digit_check(kind, text[start:end])
        ):
            yield kind, start, end
