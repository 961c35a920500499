"""Default Spark configuration for the corpus operators."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import SparkSession

# Each Arrow batch has several off-heap copies across the JVM and Python, so Spark's default of
# 64 MB uses hundreds of megabytes of memory with no benefit on long texts.
CORPUS_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def with_corpus_settings(job: Callable) -> Callable:
    """Decorate a job to first apply any ``CORPUS_SETTINGS`` not already set on its session.

    The settings are not restored afterwards, because the returned DataFrame is evaluated lazily.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        for key, value in CORPUS_SETTINGS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        return job(spark, *args, **kwargs)

    return wrapper
