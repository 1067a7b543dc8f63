"""Table-wide value cleaning, with each step applied as a single projection."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame

from rewardlens.functions.parsing import parse_as
from rewardlens.functions.text import clean_text, column


def map_string_columns(df: DataFrame, func: Callable[[Column], Column]) -> DataFrame:
    """Apply ``func`` to every string column."""
    return df.withColumns({name: func(column(name)) for name in _string_columns(df)})


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types, replacing unparseable values with null.

    Columns missing from the DataFrame are skipped, so one mapping can be reused across tables.
    """
    return df.withColumns(_build_casts(df, column_types))


def clean_values(
    df: DataFrame, column_types: Mapping[str, str], keep: Collection[str] = ()
) -> DataFrame:
    """Cast the given columns and clean all other string columns, except those in ``keep``."""
    casts = _build_casts(df, column_types)
    text_cols = [
        name for name in _string_columns(df) if name not in casts and name not in keep
    ]
    return df.withColumns(
        casts | {name: clean_text(column(name)) for name in text_cols}
    )


def typed_column(df: DataFrame, name: str, data_type: str) -> Column:
    """Return a column cast to ``data_type``, for filtering rows without changing raw values."""
    return _build_casts(df, {name: data_type}).get(name, column(name))


def _string_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]


def _build_casts(df: DataFrame, column_types: Mapping[str, str]) -> dict[str, Column]:
    return {
        name: _cast_value(column(name), source_type, column_types[name])
        for name, source_type in df.dtypes
        if column_types.get(name, source_type) != source_type
    }


def _cast_value(value: Column, source_type: str, target_type: str) -> Column:
    if source_type == "string":
        return parse_as(value, target_type)
    if target_type == "timestamp":
        # Cast via string so that dates and timezone-naive timestamps are interpreted as UTC.
        return parse_as(value.cast("string"), target_type)
    return value.try_cast(target_type)
