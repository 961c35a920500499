"""Queries over the vendor responses in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulsight.plans.pages.scans import build_journeys
from haulsight.plans.vendors import agreement, drift, health, statuses
from haulsight.sources.tables import CARRIER_PAGES, VENDOR_ANSWERS


def load_normalised_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all vendor responses in the common schema, including duplicates."""
    return statuses.normalise_responses(VENDOR_ANSWERS.load(spark, data_dir))


def _normalise_vendor(
    spark: SparkSession, data_dir: str, vendor: statuses.Vendor
) -> DataFrame:
    responses = VENDOR_ANSWERS.load(spark, data_dir).filter(
        col("source_vendor") == vendor.name
    )
    columns = ["poll_id", "requested_id", "verdict", "shipment_id", "normalised_status"]
    return statuses.normalise_responses(responses, [vendor]).select(*columns).distinct()


def normalise_vendor_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each vendor A call as failed, malformed, or usable with an ID and a status."""
    return _normalise_vendor(spark, data_dir, statuses.VENDOR_A)


def normalise_vendor_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each vendor B call as failed, malformed, or usable with an ID and a status."""
    return _normalise_vendor(spark, data_dir, statuses.VENDOR_B)


def normalise_vendor_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each vendor C call as failed, malformed, or usable with an ID and a status."""
    return _normalise_vendor(spark, data_dir, statuses.VENDOR_C)


def unreachable_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls in which every vendor call failed."""
    return statuses.find_unreachable_shipments(VENDOR_ANSWERS.load(spark, data_dir))


def vendor_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls in which vendors report conflicting statuses."""
    return agreement.find_status_conflicts(load_normalised_responses(spark, data_dir))


def vendor_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status changes for each vendor and shipment."""
    return agreement.detect_status_changes(load_normalised_responses(spark, data_dir))


def vendor_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each vendor reports a delivery too early or too late."""
    return agreement.compute_delivery_lag(
        load_normalised_responses(spark, data_dir),
        build_journeys(CARRIER_PAGES.load(spark, data_dir)),
    )


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call outcomes, unknown statuses, ID mismatches and latency per vendor and day."""
    return health.build_scorecard(load_normalised_responses(spark, data_dir))


def vendor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's outage periods."""
    return health.detect_outages(VENDOR_ANSWERS.load(spark, data_dir))


def approx_vendor_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per vendor and week."""
    return health.estimate_weekly_latency(VENDOR_ANSWERS.load(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields and types each vendor sends, with first and last seen times."""
    return drift.detect_schema_drift(VENDOR_ANSWERS.load(spark, data_dir))
