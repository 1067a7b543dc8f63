"""Strict parsing of individual CSV lines.

Spark's CSV parser silently repairs malformed quoting and does not expose a line's actual field
count. Validating incoming lines requires checking both.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from rewardlens.functions.parsing import matches_fully

# A field is either quoted, with backslash escapes, or unquoted, with no commas or quotes.
# Possessive quantifiers keep the regex engine from recursing on long fields.
_FIELD_PATTERN = r'(?s:"(?:[^"\\]++|\\.)*+"|[^,"]*+)'
# A field as Spark's CSV reader parses it, which also tolerates unescaped quotes.
_LENIENT_FIELD_PATTERN = r'(?s:"(?:[^"\\]++|\\.|"(?!,|\z))*+"|(?!")[^,]*+)'
_ESCAPE_PATTERN = r'\\(["\\])'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, unescaped fields; null if its quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_FIELD_PATTERN})")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        matches_fully(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
        transform(quoted_fields, _unquote),
    )


def is_complete_record(line: Column, num_fields: int) -> Column:
    """Check that a line has exactly ``num_fields`` fields and no unterminated quoted value."""
    return matches_fully(
        line,
        f"{_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN}){{{num_fields - 1}}}",
    )


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(
        field.startswith('"'), regexp_replace(content, _ESCAPE_PATTERN, "$1")
    ).otherwise(field)
