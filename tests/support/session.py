"""SparkSession helpers for tests."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rewardlens.sources import folders
from rewardlens.sources.scratch import get_shared_folder
from tests.support.compare import collect_rows
from tests.support.tables import Rows, create_arrow_table


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def create_raw_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    """Create a DataFrame with the raw schema of the given source table."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def evaluate_column_function(
    spark: SparkSession, column_fn, texts: Sequence[str | None]
) -> list:
    """Apply a column function to each string and return the results in input order."""
    df = create_df(spark, list(enumerate(texts)), "place int, text string").repartition(
        1
    )
    result_col: Column = column_fn(col("text"))
    return [value for _, value in sorted(collect_rows(df.select("place", result_col)))]


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_initial_plan(df: DataFrame) -> str:
    """Return the physical plan without running the query."""
    return df._jdf.queryExecution().executedPlan().toString()


def drop_first_map_outputs(spark: SparkSession) -> int:
    """Unregister the first map output of each shuffle and return the number dropped."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    statuses = tracker.shuffleStatuses().values().iterator()
    num_dropped = 0
    while statuses.hasNext():
        status = statuses.next()
        if num_available := status.numAvailableMapOutputs():
            status.removeMapOutput(0, shuffle_server_id)
            num_dropped += num_available - status.numAvailableMapOutputs()
    tracker.incrementEpoch()
    return num_dropped


def get_persisted_rdd_ids(spark: SparkSession) -> set[int]:
    """Return the IDs of persisted RDDs, whose blocks would not survive executor loss."""
    return set(spark.sparkContext._jsc.getPersistentRDDs().keys())


def list_scratch_folders(spark: SparkSession, pattern: str = "scratch-*") -> set[str]:
    """List the paths in the shared folder that match ``pattern``."""
    return set(
        folders.matching(spark, folders.child(get_shared_folder(spark), pattern))
    )
