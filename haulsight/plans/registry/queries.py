"""Queries on the shipment registry, its call log and its create requests in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulsight.functions.rules import REASONS_COLUMN
from haulsight.period import PERIOD_END_TIME
from haulsight.plans.registry import reads, requests
from haulsight.sources.scratch import materialize
from haulsight.sources.tables import (
    CARRIERS,
    CREATE_REQUESTS,
    REGISTRY_CALLS,
    SHIPMENT_REGISTRY,
)


def _load_calls(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return REGISTRY_CALLS.load(spark, data_dir).filter(col("kind") == kind)


def _load_intake_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        table.load(spark, data_dir)
        for table in (CREATE_REQUESTS, SHIPMENT_REGISTRY, CARRIERS)
    ]


def list_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known carriers with their transit SLA in days."""
    return reads.list_carriers(CARRIERS.load(spark, data_dir))


def filter_shipments(
    spark: SparkSession,
    data_dir: str,
    status: str | None = "Delayed",
    carrier: str | None = "zephrun",
) -> DataFrame:
    """Filter shipments by status and carrier. Defaults to the main carrier's delayed shipments."""
    return reads.filter_shipments(
        SHIPMENT_REGISTRY.load(spark, data_dir), status, carrier
    )


def lookup_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the registry record for each logged 'get' call."""
    ids = _load_calls(spark, data_dir, "get").select("call_id", "shipment_id")
    return reads.lookup_shipments(ids, SHIPMENT_REGISTRY.load(spark, data_dir))


def answer_list_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shipments matching each logged 'list' call."""
    calls = _load_calls(spark, data_dir, "list")
    return reads.count_matches(calls, SHIPMENT_REGISTRY.load(spark, data_dir))


def registry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue shipments per carrier and status at the end of the period."""
    registry = SHIPMENT_REGISTRY.load(spark, data_dir)
    carriers = CARRIERS.load(spark, data_dir)
    return reads.summarise_backlog(registry, carriers, PERIOD_END_TIME)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors for each create request."""
    create_requests = CREATE_REQUESTS.load(spark, data_dir)
    carriers = CARRIERS.load(spark, data_dir)
    return requests.validate_requests(create_requests, carriers).select(
        "request_id", "carrier", REASONS_COLUMN
    )


def admit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each create request as created, duplicate or invalid."""
    decisions = requests.admit_requests(*_load_intake_tables(spark, data_dir))
    return decisions.select("request_id", "shipment_id", "outcome", "http_status")


def register_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry with the pending create requests applied, as a dry run."""
    return requests.register_shipments(*_load_intake_tables(spark, data_dir))


def refused_request_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each shipment with an invalid request was later corrected."""
    return requests.track_invalid_request_outcomes(
        *_load_intake_tables(spark, data_dir)
    )


def double_booked_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate shipments whose ids differ only in case or surrounding whitespace."""
    return requests.find_duplicate_bookings(
        materialize(register_shipments(spark, data_dir))
    )
