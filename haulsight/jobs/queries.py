"""Queries that run a batch job on a data directory and read its output from scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulsight.functions.rules import REASONS_COLUMN
from haulsight.jobs import cleaning, holding, incremental, registration, reporting
from haulsight.period import LAST_DAY, MONTH_ENDS
from haulsight.plans.feed.queries import clean_rows
from haulsight.plans.pages.records import FLAT_SCHEMA
from haulsight.plans.vendors.reach import estimate_shipments_polled
from haulsight.sources import formats
from haulsight.sources.replay import stage_documents, stage_files, stage_batches
from haulsight.sources.scratch import new_scratch_path, scratch_scope
from haulsight.sources.tables import (
    CARRIER_PAGES,
    CARRIERS,
    CREATE_REQUESTS,
    HUB_CITIES,
    RAW_SHIPMENTS,
    REGISTRY_CALLS,
    SHIPMENT_REGISTRY,
    SHIPMENT_UPLOADS,
    TRACKING_ATTEMPTS,
    VENDOR_ANSWERS,
    WEATHER_PAYLOADS,
)


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed through the CSV reader, preserving every field value exactly."""
    feed_path = stage_files(RAW_SHIPMENTS.load(spark, data_dir), "csv")
    return RAW_SHIPMENTS.read(spark, feed_path, "csv")


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the registry to CSV and read it back with its schema."""
    output = new_scratch_path(spark, "registry-export")
    formats.write_csv(SHIPMENT_REGISTRY.load(spark, data_dir), output)
    return formats.read_written_csv(spark, output, SHIPMENT_REGISTRY.schema)


def clean_shipments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed and return the union of the clean and rejected outputs."""
    output = new_scratch_path(spark, "cleaned-feed")
    with scratch_scope(spark):
        feed_path = stage_files(RAW_SHIPMENTS.load(spark, data_dir), "csv")
        cleaning.clean_shipments(spark, feed_path, output, LAST_DAY)
    clean = formats.read_written_csv(spark, f"{output}/clean", RAW_SHIPMENTS.schema)
    rejected = formats.read_written_csv(
        spark, f"{output}/rejected", incremental.REJECTED_SCHEMA
    )
    return clean.unionByName(rejected, allowMissingColumns=True).fillna(
        "", REASONS_COLUMN
    )


def clean_uploads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded file's readable flag and its clean and rejected record counts."""
    output = new_scratch_path(spark, "cleaned-uploads")
    cleaning.clean_uploads(spark, SHIPMENT_UPLOADS.path(data_dir), output, LAST_DAY)
    return spark.read.parquet(f"{output}/files")


def operations_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the operations report from the clean feed and return its lines."""
    output = new_scratch_path(spark, "operations-report")
    with scratch_scope(spark):
        reporting.operations_report(
            spark, stage_files(clean_rows(spark, data_dir), "csv"), output
        )
    return reporting.read_report_lines(spark, output)


def daily_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily close incrementally on the feed and return the daily carrier summaries."""
    output = new_scratch_path(spark, "daily-close")
    with scratch_scope(spark):
        loads_dir = stage_batches(RAW_SHIPMENTS.load(spark, data_dir), "line_id")
        incremental.daily_close(spark, loads_dir, output, LAST_DAY, "parquet")
    return incremental.read_daily_summaries(spark, output)


def upsert_current_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed incrementally and return the latest state of each shipment."""
    output = new_scratch_path(spark, "current-shipments")
    with scratch_scope(spark):
        loads_dir = stage_batches(RAW_SHIPMENTS.load(spark, data_dir), "line_id")
        incremental.upsert_shipments(spark, loads_dir, output, LAST_DAY, "parquet")
    return incremental.current_shipments(spark, output).read()


def merge_page_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge carrier pages incrementally and return the latest flattened record per shipment."""
    output = new_scratch_path(spark, "page-shipments")
    with scratch_scope(spark):
        loads_dir = stage_batches(CARRIER_PAGES.load(spark, data_dir), "page_id")
        incremental.merge_pages(spark, loads_dir, output, "parquet")
    return incremental.page_shipments(spark, output).read().drop("item_no")


def register_shipments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the create requests to a stored copy of the registry and return its shipments."""
    registry_path = new_scratch_path(spark, "registry")
    registration.register_shipments(
        spark,
        CREATE_REQUESTS.path(data_dir),
        registry_path,
        CARRIERS.path(data_dir),
        seed=SHIPMENT_REGISTRY.path(data_dir),
    )
    return registration.Registry(spark, registry_path).shipments()


def registry_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full registry response for each distinct logged call."""
    output = new_scratch_path(spark, "registry-extract")
    registry_path = SHIPMENT_REGISTRY.path(data_dir)
    calls_path = REGISTRY_CALLS.path(data_dir)
    registration.registry_extract(spark, registry_path, output, calls=calls_path)
    return spark.read.parquet(f"{output}/answers")


def release_held_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hold-and-release job at each month end and return every feed row's final state."""
    output = new_scratch_path(spark, "held-rows")
    run_index = sum((col("feed_date") > end).cast("int") for end in MONTH_ENDS[:-1])
    with scratch_scope(spark):
        for i, as_of in enumerate(MONTH_ENDS):
            feed_path = stage_files(
                RAW_SHIPMENTS.load(spark, data_dir).filter(run_index == i), "parquet"
            )
            holding.release_held_rows(spark, feed_path, output, as_of, "parquet")
    audit_columns = ["entered_on", "entry_reasons", "state", "cleared_on"]
    return holding.read_validated_rows(spark, output).select(
        "line_id", "shipment_id", "est_delivery", *audit_columns
    )
