"""Parsing and validation of shipment CSV files uploaded by offices. Headers may vary by file."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, array_size, col, when

from haulsight.functions.rules import failed_rule_codes, require
from haulsight.plans.feed.kpis import REPORT_COLUMNS
from haulsight.plans.feed.quality import FEED_COLUMNS, tag_rejections
from haulsight.sources.csv_text import explode_records, parse_documents


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each upload into one row with ``header`` and ``records``, or an error in ``fault``."""
    return parse_documents(uploads, "content")


def extract_uploaded_records(parsed_df: DataFrame) -> DataFrame:
    """Explode all readable files into one row per record, preserving the raw string values."""
    return explode_records(parsed_df, ["upload_id"], FEED_COLUMNS)


def filter_unreadable_uploads(parsed_df: DataFrame) -> DataFrame:
    """Return the uploads that failed to parse, with their original columns and ``fault``."""
    return parsed_df.filter(col("fault").isNotNull()).drop("header", "records")


def tag_uploaded_records(parsed_df: DataFrame, as_of: date) -> DataFrame:
    """Trim and validate all records. Files without a delay column skip the delay rules."""
    flagged_df = parsed_df.withColumn(
        "_reports_delay", array_contains("header", "delay_days")
    )
    records_df = explode_records(
        flagged_df, ["upload_id", "_reports_delay"], FEED_COLUMNS
    )
    return tag_rejections(records_df, as_of, col("_reports_delay")).drop(
        "_reports_delay"
    )


def check_report_inputs(parsed_df: DataFrame) -> DataFrame:
    """Validate each file as report input: 'unreadable', 'missing_columns', 'no_rows' or 'ok'."""
    is_readable = col("fault").isNull()
    missing_cols = failed_rule_codes(
        *[require(array_contains("header", name), name) for name in REPORT_COLUMNS]
    )
    checked_df = parsed_df.withColumns(
        {
            "missing_columns": when(is_readable, missing_cols),
            "row_count": array_size("records").cast("bigint"),
        }
    )
    validation_status = (
        when(~is_readable, "unreadable")
        .when(col("missing_columns") != "", "missing_columns")
        .when(col("row_count") == 0, "no_rows")
        .otherwise("ok")
    )
    return checked_df.select(
        "upload_id", validation_status.alias("verdict"), "missing_columns", "row_count"
    )
