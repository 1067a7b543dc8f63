"""SparkSession setup and helpers. Library functions use the session passed to them."""

import os
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Applied only where the deployment does not configure its own value.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # The audit alone exceeds the default codegen cache size. Iterative and streaming jobs repeat
    # their stages, and reuse compiled code only if the class name and class loader stay the same.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Maps Hadoop S3A config keys to the environment variables that may supply their values.
CREDENTIAL_VARIABLES = {
    "fs.s3a.access.key": "AWS_ACCESS_KEY",
    "fs.s3a.secret.key": "AWS_SECRET_ACCESS_KEY",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Config precedence: ``settings``, ``spark-submit``, then defaults."""
    settings = dict(settings or {})
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        settings = _get_submit_settings() | settings
    builder = SparkSession.builder.config(
        map={"spark.app.name": app_name} | DEFAULT_SETTINGS
    )
    return builder.config(map=settings).getOrCreate()


def _get_submit_settings() -> dict[str, str]:
    """Return the ``spark-submit`` config, which is only visible once the JVM gateway is up."""
    SparkContext._ensure_initialized()
    return dict(SparkConf().getAll())


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, in the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def use_environment_credentials(
    spark: SparkSession, environment: Mapping[str, str] = os.environ
) -> bool:
    """Copy S3 credentials from the environment to the Hadoop config, returning True if applied.

    An incomplete key pair is ignored, so that instance roles and Hadoop's other credential
    providers still apply.
    """
    credentials = {
        key: environment.get(env_var) for key, env_var in CREDENTIAL_VARIABLES.items()
    }
    if not all(credentials.values()):
        return False
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    for key, value in credentials.items():
        hadoop_conf.set(key, value)
    return True
