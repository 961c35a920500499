"""Stage the outputs of a batch job and publish them together."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from haulsight.sources import files
from haulsight.sources.formats import write_files

# Output subfolder that archives data replaced by reruns.
REPLACED = "_replaced"


def _list_subfolders(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """List the relative paths ``depth`` levels below ``folder``, each with a leading slash."""
    paths = [""]
    for _ in range(depth):
        paths = [
            f"{parent}/{name}"
            for parent in paths
            for name in files.list_names(spark, folder + parent)
        ]
    return paths


def _move(spark: SparkSession, source: str, target: str) -> None:
    files.make_folder(spark, target.rpartition("/")[0])
    files.rename(spark, source, target)


@contextmanager
def staged(spark: SparkSession, output: str, depth: int = 1) -> Iterator[str]:
    """Yield a staging folder and, on success, move its subfolders at ``depth`` into ``output``.

    ``output`` is untouched until then, so a failed run leaves the previous outputs readable.
    Replaced outputs are archived under ``REPLACED`` rather than deleted.
    """
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    staging_dir = f"{output}/_staging-{run_id}"
    archive_dir = f"{output}/{REPLACED}/{run_id}"
    try:
        yield staging_dir
        for path in _list_subfolders(spark, staging_dir, depth):
            if files.exists(spark, output + path):
                _move(spark, output + path, archive_dir + path)
            _move(spark, staging_dir + path, output + path)
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, staging_dir)
        fs.delete(hadoop_path, True)


def publish(
    spark: SparkSession, output: str, **formats: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Publish named tables, grouped by file format, together and return their row counts."""
    with staged(spark, output) as staging_dir:
        return {
            name: write_files(df, f"{staging_dir}/{name}", file_format)
            for file_format, tables in formats.items()
            for name, df in tables.items()
        }


def publish_partitions(df: DataFrame, folder: str, *partition_by: str) -> None:
    """Overwrite only the partitions of a Parquet table that are present in ``df``."""
    with staged(df.sparkSession, folder, len(partition_by)) as staging_dir:
        df.write.parquet(staging_dir, partitionBy=list(partition_by))
