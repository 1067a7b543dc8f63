"""Measure shuffle volume and task counts from Spark stage metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@dataclass
class QueryMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    last_stage_tasks: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[QueryMetrics]:
    """Yield shuffle metrics for the jobs this thread starts in the block, populated on exit."""
    sc = spark.sparkContext
    metrics = QueryMetrics()
    job_group = uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in sorted({stage_id for job in jobs for stage_id in job.stageIds}):
        if stage_info := tracker.getStageInfo(stage_id):
            metrics.last_stage_tasks = stage_info.numTasks
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.shuffled_bytes += stage.shuffleWriteBytes()


def measure_query(df: DataFrame) -> QueryMetrics:
    """Fully evaluate the DataFrame with a noop write and return its metrics."""
    with measured(df.sparkSession) as metrics:
        df.write.format("noop").mode("overwrite").save()
    return metrics
