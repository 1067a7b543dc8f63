"""Text spans as arrays of ``kind``, ``start`` and ``end`` (code point offsets, end exclusive)."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, size, transform

Span = tuple[str, int, int]

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def count_spans(spans: Column | str, kind: str) -> Column:
    """Count the spans of the given kind."""
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def spelled_out(spans: Column | str) -> Column:
    """Format the spans as a comma-separated string of ``kind:start:end``."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
