"""Spark session configuration and task sizing."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Target minimum and maximum bytes of compressed input per task.
MIN_TASK_BYTES = 128 * 1024
MAX_TASK_BYTES = 128 * 1024**2


def get_session(app_name: str = "haulsight") -> SparkSession:
    """Get or create the CLI session; the master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(spark: SparkSession, size_in_bytes: int) -> int:
    """Estimate an input's task count: up to one per core, or more to respect ``MAX_TASK_BYTES``."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, size_in_bytes // MIN_TASK_BYTES
    )
    return max(1, parallelism, math.ceil(size_in_bytes / MAX_TASK_BYTES))


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous session values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply only the ``settings`` that are not already set on the session."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return with_settings(spark, missing_settings)
