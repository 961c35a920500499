"""Materialize intermediate results on shared storage so that they survive executor loss.

Only randomly named folders allocated by this module during the current run are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from haulsight.session import with_default_settings
from haulsight.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Shuffle files are not needed once a table is written, so free their disk space immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_paths: ContextVar[list[str] | None] = ContextVar("scoped_paths", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="haulsight-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    path = f"{_get_checkpoint_dir(spark)}/haulsight-{label}-{uuid.uuid4().hex}"
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders created inside the block and delete them on exit.

    DataFrames built inside the block may read those folders, so they must not be used after it.
    """
    paths: list[str] = []
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            _delete_path(spark, path)


def _delete_path(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _write_scratch_table(
    df: DataFrame, path: str, apart_by: str | None = None
) -> DataFrame:
    with with_default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, partitionBy=apart_by)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize(df: DataFrame, apart_by: str | None = None) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and return a DataFrame that reads it.

    This truncates the lineage and lets several plans share one evaluation. Unlike ``checkpoint()``,
    it also gives the optimizer an accurate size, so later joins broadcast only small tables.
    ``apart_by`` names a string column to partition by, so filters on it can prune partitions.
    """
    return _write_scratch_table(
        df, new_scratch_path(df.sparkSession, "table"), apart_by
    )


def keeps_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its other scratch tables."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_path(df.sparkSession, "table")
        with scratch_scope(df.sparkSession):
            return _write_scratch_table(step(df, *args, **kwargs), path)

    return wrapper


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with aggregate metrics collected in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


def release(*dfs: DataFrame) -> None:
    """Delete the scratch tables backing ``materialize`` results, which must not be read again."""
    for df in dfs:
        _delete_path(df.sparkSession, _materialized_paths.pop(df))
