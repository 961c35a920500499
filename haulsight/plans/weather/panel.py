"""Hub weather dashboard. Each slot uses its city's latest response, with no fallback."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from haulsight.functions.rules import REASONS_COLUMN, accepted
from haulsight.operators.keyed import last_per_key
from haulsight.plans.weather.readings import DASHBOARD_COLUMNS, validate_weather

RECENCY_ORDER = ("fetched_at", "fetch_id")
UNKNOWN_CITY = "UNKNOWN_CITY"


def dashboard_slots(cities: DataFrame) -> DataFrame:
    """Select the dashboard slots, renaming ``city`` to the join key ``query_city``."""
    return cities.select("slot", col("city").alias("query_city"))


def join_latest_responses(cities: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each slot to its city's latest response, parsing and validating only those responses."""
    slots = dashboard_slots(cities)
    latest = last_per_key(
        responses.join(slots, "query_city", "left_semi"), ["query_city"], RECENCY_ORDER
    )
    validated = validate_weather(latest).drop("payload")
    return slots.join(validated, "query_city", "left").fillna(
        UNKNOWN_CITY, REASONS_COLUMN
    )


def weather_panel(slots: DataFrame) -> DataFrame:
    """Return the slots from ``join_latest_responses`` that have a valid response."""
    return slots.filter(accepted()).select(
        "slot", "query_city", "fetch_id", *DASHBOARD_COLUMNS
    )


def weather_skipped(slots: DataFrame) -> DataFrame:
    """Return the skipped slots from ``join_latest_responses`` with their rejection reasons."""
    return slots.filter(~accepted()).select(
        "slot",
        col("query_city").alias("city"),
        "fetch_id",
        col(REASONS_COLUMN).alias("reason"),
    )


def panel_coverage(slots: DataFrame) -> DataFrame:
    """Count the slots from ``join_latest_responses`` with a valid, invalid or missing response."""
    is_unknown_city = col(REASONS_COLUMN) == UNKNOWN_CITY
    return slots.agg(
        count("*").alias("requested"),
        count_if(accepted()).alias("succeeded"),
        count_if(~accepted() & ~is_unknown_city).alias("invalid_answers"),
        count_if(is_unknown_city).alias("unknown_cities"),
    )
