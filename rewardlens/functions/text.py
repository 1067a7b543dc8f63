"""Text cleaning, phone number normalization and pseudonymization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    nullif,
    regexp_replace,
    sha2,
    trim,
    when,
)

# Missing-value markers in the exports. Case-sensitive: "NULL" and "Null" are ordinary text.
BLANK = ""
NULL_TOKEN = "null"


def column(name: str) -> Column:
    """Reference a column by its exact name, quoted because file headers may contain dots."""
    return col("`" + name.replace("`", "``") + "`")


def null_if_in(value: Column, *null_values: str) -> Column:
    """Replace exact matches of any of ``null_values`` with null."""
    return when(~value.isin(*null_values), value)


def clean_text(value: Column) -> Column:
    """Trim spaces (U+0020 only) and convert missing-value markers to null."""
    return null_if_in(trim(value), BLANK, NULL_TOKEN)


def phone_digits(phone: Column) -> Column:
    """Extract the ASCII digits of a phone number, keeping leading zeros; null if it has none."""
    return nullif(regexp_replace(phone, "[^0-9]+", ""), lit(BLANK))


def comparable_name(name: Column) -> Column:
    """Normalize a name for matching by lowercasing it and collapsing repeated spaces."""
    return regexp_replace(lower(name), " {2,}", " ")


def pseudonym(value: Column, salt: str) -> Column:
    """Return the hex SHA-256 digest of the salt followed by the value; null for null input."""
    return sha2(concat(lit(salt), value), 256)
