"""Union and unpivot helpers for working with multiple tables."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_repeat, count, get, lit, posexplode

from rewardlens.functions.text import column


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty ones."""
    return union_by_name(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def unpivot_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all tables into ``table_name``, ``column_name``, ``value`` (string) and ``weight``.

    Actual values have weight 1. Each column also gets a null placeholder with weight 0, so that
    the columns of an empty table still appear in aggregations.
    """
    unpivoted_dfs = []
    for table_name, df in tables.items():
        values = array(*[column(name).cast("string") for name in df.columns])
        placeholders = array_repeat(lit(None).cast("string"), len(df.columns))
        weighted_df = df.select(values.alias("_values"), lit(1).alias("weight")).union(
            df.sparkSession.range(0, 1, numPartitions=1).select(placeholders, lit(0))
        )
        unpivoted_dfs.append(
            weighted_df.select(
                "weight", posexplode("_values").alias("_position", "value")
            ).select(
                lit(table_name).alias("table_name"),
                get(lit(df.columns), "_position").alias("column_name"),
                "value",
                "weight",
            )
        )
    return union_by_name(unpivoted_dfs)
