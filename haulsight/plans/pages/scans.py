"""Extract and deduplicate shipment tracking scans from carrier pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, max_by, struct, when

from haulsight.functions.evaluation import evaluate_once
from haulsight.functions.json_values import STRING_ONLY_TYPE, layout
from haulsight.functions.times import HOUR, elapsed, parse_instant
from haulsight.operators.ordered import with_row_number
from haulsight.plans.pages.records import (
    FIELD_MAPPINGS,
    RECENCY_ORDER,
    parse_record_fields,
)

PICKUP = "PICKUP"
ARRIVED = "ARRIVED"
IN_TRANSIT = "IN_TRANSIT"
DELIVERED = "DELIVERED"

# Sort order of a shipment's scans. Scans with the same SCAN_KEY are duplicates.
SCAN_ORDER = ("event_time", "event_type", "location")
SCAN_KEY = ("shipment_id", *SCAN_ORDER)


def explode_events(
    pages: DataFrame, *record_columns: str, keep_unparsable: bool = False
) -> DataFrame:
    """Explode each record with an id into one row per event, or a null event if it has none."""
    fields = [
        field
        for field in FIELD_MAPPINGS
        if field.name in ("shipment_id", *record_columns)
    ]
    event_schema = layout(dict.fromkeys(("ts", "type", "location"), STRING_ONLY_TYPE))
    field_types = {field.path: field.member_type() for field in fields} | {
        "events": f"array<{event_schema}>"
    }
    return (
        parse_record_fields(
            pages, field_types, col("record.id").isNotNull(), keep_unparsable
        )
        .select("*", *[field.column() for field in fields], "record.events")
        .drop("record")
        .withColumn("event", explode_outer("events"))
        .withColumn(
            "event_time", evaluate_once(parse_instant(col("event.ts").cast("string")))
        )
        .withColumn("event_type", col("event.type").cast("string"))
        .withColumn("location", col("event.location").cast("string"))
        .drop("events", "event")
    )


def is_scan() -> Column:
    """Return whether an event has both a timestamp and a type."""
    return col("event_time").isNotNull() & col("event_type").isNotNull()


def extract_scans(pages: DataFrame) -> DataFrame:
    """Extract all scans with UTC timestamps, including duplicates."""
    return explode_events(pages).filter(is_scan()).select(*SCAN_KEY, "fetched_at")


def extract_distinct_scans(pages: DataFrame) -> DataFrame:
    """Extract deduplicated scans, with the earliest fetch time as ``first_seen_at``."""
    return (
        extract_scans(pages)
        .groupBy(*SCAN_KEY)
        .agg(F.min("fetched_at").alias("first_seen_at"))
    )


def tracking_events(pages: DataFrame) -> DataFrame:
    """Return each shipment's scan history, numbered from 1 by time, then type, then location."""
    numbered = with_row_number(
        extract_distinct_scans(pages), "step_no", ["shipment_id"], SCAN_ORDER
    )
    return numbered.select("shipment_id", "step_no", *SCAN_ORDER, "first_seen_at")


def build_journeys(pages: DataFrame, *record_columns: str) -> DataFrame:
    """Return each shipment's earliest ``picked_up_at`` and ``delivered_at``, and ``transit_hours``.

    ``transit_hours`` is null unless delivery is at or after pickup. ``record_columns`` are taken
    from the shipment's latest record in the same pass, so the pages are parsed only once.
    """

    def min_event_time(event_type: str) -> Column:
        return F.min(when(col("event_type") == event_type, col("event_time")))

    aggregations = [
        min_event_time(PICKUP).alias("picked_up_at"),
        min_event_time(DELIVERED).alias("delivered_at"),
    ]
    if record_columns:
        aggregations.append(
            max_by(struct(*record_columns), struct(*RECENCY_ORDER)).alias("_record")
        )
    start = col("picked_up_at")
    end = col("delivered_at")
    return (
        explode_events(pages, *record_columns)
        .groupBy("shipment_id")
        .agg(*aggregations)
        .select(
            "shipment_id",
            start,
            end,
            when(end >= start, elapsed(start, end, HOUR)).alias("transit_hours"),
            *[f"_record.{name}" for name in record_columns],
        )
    )
