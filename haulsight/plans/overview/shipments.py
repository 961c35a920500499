"""Shipment views combining registry, feed, carrier, vendor and request log data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lower

from haulsight.operators.skew import find_heavy_hitters
from haulsight.plans.feed.state import current_rows
from haulsight.plans.pages.records import current_records
from haulsight.plans.vendors.agreement import get_latest_statuses


def build_status_overview(
    registry: DataFrame,
    shipments: DataFrame,
    flat_records: DataFrame,
    normalised_responses: DataFrame,
) -> DataFrame:
    """Join each source's latest status to every registered shipment and flag whether they match.

    Each source is deduplicated by shipment first, and the joins reuse that partitioning.
    """
    vendor_df = get_latest_statuses(normalised_responses).withColumnRenamed(
        "requested_id", "shipment_id"
    )
    status_sources = {
        "feed_status": (current_rows(shipments, "status"), "status"),
        "carrier_status": (current_records(flat_records, "status_code"), "status_code"),
        "vendor_status": (vendor_df, "normalised_status"),
    }
    overview_df = registry.select(
        "shipment_id", lower("status").alias("registry_status")
    )
    for name, (source_df, status_col) in status_sources.items():
        status_df = source_df.select("shipment_id", lower(status_col).alias(name))
        overview_df = overview_df.join(status_df, "shipment_id", "left")
    status_cols = ["registry_status", *status_sources]
    return overview_df.withColumns(
        {
            "sources": sum(col(name).isNotNull().cast("int") for name in status_cols),
            "consistent": least(*status_cols) == greatest(*status_cols),
        }
    )


def find_hot_shipments(
    responses: DataFrame,
    calls: DataFrame,
    attempts: DataFrame,
    min_share: float = 0.002,
) -> DataFrame:
    """Find shipments with at least ``min_share`` of all polls, lookups and tracking calls."""
    requests_df = (
        responses.select(col("requested_id").alias("shipment_id"))
        .unionByName(calls.select("shipment_id"))
        .unionByName(attempts.select("shipment_id"))
    )
    return find_heavy_hitters(requests_df, "shipment_id", min_share)
