"""Parsers for typed values in exported text. Invalid input returns null instead of raising.

Casts are guarded by a regex. This defines the accepted formats regardless of the session's ANSI
mode, and avoids an internal Spark exception for each of the many ``null`` tokens.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, rtrim, when

_DATE_PATTERN = r"\d{4}-\d\d?-\d\d?"
_MINUTE_PATTERN = _DATE_PATTERN + r"[T ]\d\d?:\d\d?"
_SECOND_PATTERN = _MINUTE_PATTERN + r":\d\d?(?:\.\d*)?"
_ZONED_PATTERN = _SECOND_PATTERN + r" ?[A-Z+-]\S*"

# Suffixes that make formats without a time zone parse as UTC rather than in the session time zone.
_UTC_SUFFIXES = {
    _SECOND_PATTERN: "Z",
    _DATE_PATTERN: "T00:00:00Z",
    _MINUTE_PATTERN: ":00Z",
}
_WHITESPACE = " \t\n\v\f\r"

# Accepted boolean literals, case-insensitive.
_BOOLEAN_PATTERN = "(?i)t|true|y|yes|1|f|false|n|no|0"

# Matches reward text that starts with a number followed by " days", such as "60 days free".
_REWARD_DAYS_PATTERN = r"^([+-]?\d+)(?:\.\d*)? +days"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(rf"^(?:{pattern})\z")


def _matches_padded(text: Column, pattern: str) -> Column:
    return matches_fully(text, rf"\s*(?:{pattern})\s*")


def parse_time(text: Column) -> Column:
    """Parse a year-first timestamp with an optional offset, defaulting to UTC."""
    zoned_text = when(_matches_padded(text, _ZONED_PATTERN), text)
    trimmed = rtrim(text, lit(_WHITESPACE))
    for pattern, suffix in _UTC_SUFFIXES.items():
        zoned_text = zoned_text.when(
            _matches_padded(text, pattern), concat(trimmed, lit(suffix))
        )
    return zoned_text.try_cast("timestamp")


def parse_date(text: Column) -> Column:
    """Parse a year-first date, ignoring any time component."""
    return when(_matches_padded(text, _DATE_PATTERN + r"(?:[T ]\d.*)?"), text).try_cast(
        "date"
    )


def parse_flag(text: Column) -> Column:
    """Parse a boolean from t, true, y, yes, 1 or f, false, n, no, 0."""
    return when(_matches_padded(text, _BOOLEAN_PATTERN), text).try_cast("boolean")


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed string of ASCII digits; null if it overflows ``data_type``."""
    return when(_matches_padded(text, r"[+-]?\d+"), text).try_cast(data_type)


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as the given Spark SQL type."""
    match data_type:
        case "timestamp":
            return parse_time(text)
        case "date":
            return parse_date(text)
        case "boolean":
            return parse_flag(text)
        case "int" | "bigint":
            return parse_integer(text, data_type)
        case _:
            return text.try_cast(data_type)


def parse_reward_days(reward: Column) -> Column:
    """Extract the number of whole days from reward text: 2 for "2.5 days", null for "1 day"."""
    return parse_integer(regexp_extract(reward, _REWARD_DAYS_PATTERN, 1))
