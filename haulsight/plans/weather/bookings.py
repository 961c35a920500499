"""Enrich shipments with the weather at booking time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if

from haulsight.functions.numeric import percent
from haulsight.functions.times import DAY
from haulsight.operators.asof import asof_join
from haulsight.plans.feed.kpis import has_status
from haulsight.plans.feed.state import current_rows
from haulsight.plans.weather.readings import extract_valid_readings

READING_COLUMNS = ("fetch_id", "fetched_at", "condition", "temp_c", "wind_kph")


def with_booking_weather(
    bookings: DataFrame, responses: DataFrame, max_age: timedelta = DAY
) -> DataFrame:
    """Join each booking to the latest valid reading for its ``origin`` as of ``created_at``.

    The reading columns are null if there is no match within ``max_age``.
    """
    readings = extract_valid_readings(responses).select(
        col("query_city").alias("origin"), *READING_COLUMNS
    )
    return asof_join(
        bookings,
        readings,
        ["origin"],
        "created_at",
        "fetched_at",
        ["fetch_id"],
        within=max_age,
    )


def get_final_delays(shipments: DataFrame) -> DataFrame:
    """Return ``delay_days`` for each shipment currently marked as delivered in the clean feed."""
    current = current_rows(shipments, "status", "delay_days")
    return current.filter(has_status("delivered")).select("shipment_id", "delay_days")


def delay_by_weather(
    shipments: DataFrame, registry: DataFrame, responses: DataFrame
) -> DataFrame:
    """Aggregate delivery delays by carrier and origin weather condition at booking time."""
    deliveries = registry.join(get_final_delays(shipments), "shipment_id").select(
        "carrier", "origin", "created_at", "delay_days"
    )
    return (
        with_booking_weather(deliveries, responses)
        .filter(col("fetch_id").isNotNull())
        .groupBy("carrier", "condition")
        .agg(
            count("*").alias("deliveries"),
            percent(count_if(col("delay_days") > 0), count("*")).alias("late_pct"),
            avg("delay_days").alias("avg_delay_days"),
        )
    )
