"""Queries that span multiple tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.plans.feed.queries import load_clean_shipments
from haulsight.plans.overview import shipments
from haulsight.plans.pages.queries import load_flat_records
from haulsight.plans.vendors.queries import load_normalised_responses
from haulsight.sources.tables import (
    REGISTRY_CALLS,
    SHIPMENT_REGISTRY,
    TRACKING_ATTEMPTS,
    VENDOR_ANSWERS,
)


def shipment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's latest registry, feed, carrier and vendor status."""
    return shipments.build_status_overview(
        SHIPMENT_REGISTRY.load(spark, data_dir),
        load_clean_shipments(spark, data_dir),
        load_flat_records(spark, data_dir),
        load_normalised_responses(spark, data_dir),
    )


def hot_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments that account for a large share of all polls, lookups and tracking calls."""
    log_tables = (VENDOR_ANSWERS, REGISTRY_CALLS, TRACKING_ATTEMPTS)
    return shipments.find_hot_shipments(
        *[table.load(spark, data_dir) for table in log_tables]
    )
