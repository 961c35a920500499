"""Quarantine for corrupt records from incremental and streaming jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from haulsight.sources.formats import (
    CORRUPT_RECORD_COLUMN,
    CORRUPT_RECORD_SCHEMA,
    split_corrupt_records,
)
from haulsight.sources.scratch import materialize_with_metrics
from haulsight.sources.stores import AppendOnlyTable
from haulsight.sources.tables import Table

log = logging.getLogger(__name__)


def get_quarantine_table(spark: SparkSession, output: str) -> AppendOnlyTable:
    """Return the table with the ``file``, full ``text`` and ``fault`` of each quarantined record."""
    return AppendOnlyTable(spark, f"{output}/unreadable", CORRUPT_RECORD_SCHEMA)


def quarantine_corrupt_records(
    parsed_df: DataFrame, output: str, load_id: str
) -> tuple[DataFrame, int]:
    """Quarantine corrupt records and return the materialized valid rows and the corrupt count."""
    materialized_df, metrics = materialize_with_metrics(
        parsed_df, unreadable=count(CORRUPT_RECORD_COLUMN)
    )
    valid_df, corrupt_df = split_corrupt_records(materialized_df)
    if corrupt_count := metrics["unreadable"]:
        table = get_quarantine_table(parsed_df.sparkSession, output)
        table.add(corrupt_df, load_id)
        log.warning(
            "Load %s has %d unreadable records, kept in %s",
            load_id,
            corrupt_count,
            table.path,
        )
    return valid_df, corrupt_count


def read_with_quarantine(
    spark: SparkSession,
    table: Table,
    path: str,
    output: str,
    file_format: str,
    splittable: bool,
) -> tuple[DataFrame, int]:
    """Read ``path`` and apply ``quarantine_corrupt_records``. Parquet rows are assumed valid."""
    if file_format == "parquet":
        return table.read(spark, path), 0
    return quarantine_corrupt_records(
        table.receive(spark, path, file_format, splittable), output, path
    )
