"""Read operations on the registry, for a single call or a batch of logged calls."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    nullif,
    struct,
    upper,
    when,
)

from haulsight.functions.times import DAY, elapsed, utc_literal
from haulsight.operators.skew import salted_join
from haulsight.sources.formats import union_by_name

FILTER_COLUMNS = ("status_filter", "carrier_filter")


def list_carriers(carriers: DataFrame) -> DataFrame:
    """List the known carriers with their transit SLA in days."""
    return carriers.select("code", "name", "sla_days")


def filter_shipments(
    registry: DataFrame, status: str | None = None, carrier: str | None = None
) -> DataFrame:
    """Filter shipments by status and carrier, ignoring missing or empty arguments.

    Case is normalised on the arguments rather than the columns to allow predicate pushdown.
    """
    if status:
        registry = registry.filter(col("status") == status.lower())
    if carrier:
        registry = registry.filter(col("carrier") == carrier.upper())
    return registry


def lookup_shipments(ids: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join ``ids`` to the registry on ``shipment_id`` and add a ``found`` flag."""
    joined = salted_join(
        ids, registry.withColumn("found", lit(True)), ["shipment_id"], "left"
    )
    found = col("found").isNotNull().alias("found")
    return joined.select(*ids.drop("shipment_id").columns, found, *registry.columns)


def _explode_filter_combinations(df: DataFrame) -> DataFrame:
    """Explode each row into its matching ``status_filter, carrier_filter`` pairs; '' matches all."""
    for name in ("status", "carrier"):
        filter_values = array_distinct(array(name, lit("")))
        df = df.withColumn(f"{name}_filter", explode(filter_values))
    return df


def _normalised_filter_columns() -> list[Column]:
    return [
        coalesce(lower("status"), lit("")).alias("status_filter"),
        coalesce(upper("carrier"), lit("")).alias("carrier_filter"),
    ]


def _count_by_filter(registry: DataFrame) -> DataFrame:
    counts = _explode_filter_combinations(registry.groupBy("status", "carrier").count())
    return counts.groupBy(*FILTER_COLUMNS).agg(F.sum("count").alias("match_count"))


def count_matches(calls: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the shipments that ``filter_shipments`` returns for each call's status and carrier.

    The registry is pre-aggregated by filter combination, so each call joins to one row rather
    than to every matching shipment.
    """
    filters = calls.select("call_id", *_normalised_filter_columns())
    joined = salted_join(filters, _count_by_filter(registry), FILTER_COLUMNS, "left")
    return joined.select("call_id", "match_count").fillna(0, "match_count")


def extract_requested_shipments(calls: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the full result set for each distinct 'get' or 'list' request.

    The output has one row per request and matching shipment. A request with no matches yields one
    row with null shipment columns, whose ``http_status`` is 404 for a 'get'.
    """

    def deduplicate_calls(kind: str, *key_columns: Column) -> DataFrame:
        grouped = calls.filter(col("kind") == kind).groupBy("kind", *key_columns)
        return grouped.agg(
            F.min("call_id").alias("first_call_id"), count("*").alias("calls")
        )

    get_calls = deduplicate_calls("get", col("shipment_id").alias("asked_id"))
    list_calls = deduplicate_calls("list", *_normalised_filter_columns())
    results = [
        get_calls.join(registry, col("asked_id") == col("shipment_id"), "left"),
        salted_join(
            _explode_filter_combinations(registry), list_calls, FILTER_COLUMNS, "inner"
        ),
        list_calls.join(_count_by_filter(registry), list(FILTER_COLUMNS), "left_anti"),
    ]
    not_found = (col("kind") == "get") & col("shipment_id").isNull()
    return union_by_name(results).select(
        "first_call_id",
        "kind",
        "asked_id",
        nullif("status_filter", lit("")).alias("asked_status"),
        nullif("carrier_filter", lit("")).alias("asked_carrier"),
        "calls",
        when(not_found, 404).otherwise(200).alias("http_status"),
        *registry.columns,
    )


def summarise_backlog(
    registry: DataFrame, carriers: DataFrame, as_of: datetime
) -> DataFrame:
    """Summarise undelivered shipments per carrier and status, including how many exceed the SLA.

    ``overdue`` is null for a carrier without an SLA.
    """
    carrier_slas = carriers.select(col("code").alias("carrier"), "sla_days")
    return (
        registry.filter(
            (col("created_at") < utc_literal(as_of)) & (col("status") != "delivered")
        )
        .withColumn("age_days", elapsed(col("created_at"), utc_literal(as_of), DAY))
        .join(carrier_slas, "carrier", "left")
        .groupBy("carrier", "status")
        .agg(
            count("*").alias("open_shipments"),
            F.sum((col("age_days") > col("sla_days")).cast("int")).alias("overdue"),
            avg("age_days").alias("avg_age_days"),
            F.min(struct("created_at", "shipment_id"))["shipment_id"].alias(
                "oldest_shipment_id"
            ),
        )
    )
