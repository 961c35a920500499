"""Compare normalised responses across vendors, over time and against tracking scans."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    when,
)

from haulsight.functions.aggregates import max_columns
from haulsight.functions.rules import holds
from haulsight.functions.times import HOUR, elapsed
from haulsight.operators.keyed import last_per_key
from haulsight.operators.ordered import with_previous
from haulsight.operators.skew import salted_join
from haulsight.plans.vendors.statuses import (
    DEFINITE_STATUSES,
    VENDORS,
    has_definite_status,
    has_known_status,
    precedence,
)
from haulsight.sources.scratch import materialize

# Status column name for each vendor when responses are pivoted to one row per poll.
STATUS_COLUMNS = {
    vendor.name: vendor.name.replace("vendor", "status") for vendor in VENDORS
}


def with_status_columns(normalised: DataFrame) -> DataFrame:
    """Add one status column per vendor, populated only for that vendor's valid responses."""
    return normalised.withColumns(
        {
            column: when(col("source_vendor") == vendor, col("normalised_status"))
            for vendor, column in STATUS_COLUMNS.items()
        }
    )


def find_status_conflicts(normalised: DataFrame) -> DataFrame:
    """Find polls with conflicting definite statuses and identify the minority vendor, if any."""
    vendor_statuses = {
        vendor: when(col(column).isin(*DEFINITE_STATUSES), col(column))
        for vendor, column in STATUS_COLUMNS.items()
    }
    minority_candidates = []
    for vendor in vendor_statuses:
        first, second = (
            status for other, status in vendor_statuses.items() if other != vendor
        )
        minority_candidates.append(when(first == second, vendor))
    return (
        with_status_columns(normalised)
        .groupBy("poll_id", "requested_id")
        .agg(*max_columns(*STATUS_COLUMNS.values()))
        .filter(least(*vendor_statuses.values()) != greatest(*vendor_statuses.values()))
        .withColumn("odd_vendor", coalesce(*minority_candidates))
    )


def detect_status_changes(normalised: DataFrame) -> DataFrame:
    """Detect status changes per shipment and vendor, ignoring 'unknown' statuses.

    ``reopened`` flags a change from 'delivered' to another status.
    """
    responses = normalised.filter(has_known_status()).select(
        "poll_id",
        "source_vendor",
        "requested_id",
        "polled_at",
        col("normalised_status").alias("new_status"),
    )
    partition_by = ["requested_id", "source_vendor"]
    order_by = ["polled_at", "poll_id"]
    status_history = with_previous(
        responses.distinct(), "old_status", "new_status", partition_by, order_by
    )
    old_status = col("old_status")
    return status_history.filter(~old_status.eqNullSafe(col("new_status"))).select(
        *responses.drop("new_status").columns,
        old_status,
        "new_status",
        holds(old_status == "delivered").alias("reopened"),
    )


def get_latest_statuses(normalised: DataFrame) -> DataFrame:
    """Return the latest response with a known status for each ``requested_id``."""
    responses = normalised.filter(has_known_status()).select(
        "requested_id", "polled_at", "poll_id", precedence(), "normalised_status"
    )
    return last_per_key(
        responses, ["requested_id"], ["polled_at", "poll_id", "precedence"]
    )


def compute_delivery_lag(normalised: DataFrame, journeys: DataFrame) -> DataFrame:
    """Summarise each vendor's premature and stale definite statuses against the delivery scan."""
    deliveries = journeys.select(
        col("shipment_id").alias("requested_id"), "delivered_at"
    )
    reported_delivered = (col("normalised_status") == "delivered").alias(
        "says_delivered"
    )
    responses = materialize(
        normalised.filter(has_definite_status())
        .select(
            "poll_id", "source_vendor", "requested_id", "polled_at", reported_delivered
        )
        .distinct()
    )
    was_delivered = col("polled_at") >= col("delivered_at")
    is_stale = was_delivered & ~col("says_delivered")
    lag_hours = elapsed(col("delivered_at"), col("polled_at"), HOUR)
    return (
        salted_join(responses, deliveries.dropna(), ["requested_id"], "inner")
        .groupBy("source_vendor")
        .agg(
            count("*").alias("answers"),
            count_if(col("says_delivered") & ~was_delivered).alias("premature"),
            count_if(is_stale).alias("stale"),
            avg(when(is_stale, lag_hours)).alias("avg_stale_hours"),
        )
    )
