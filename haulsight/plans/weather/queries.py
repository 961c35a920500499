"""Queries over the weather responses in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.functions.rules import REASONS_COLUMN
from haulsight.plans.feed.queries import load_clean_shipments
from haulsight.plans.weather import bookings, forecasts, panel, readings
from haulsight.sources.tables import HUB_CITIES, SHIPMENT_REGISTRY, WEATHER_PAYLOADS


def _load_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    cities = HUB_CITIES.load(spark, data_dir)
    responses = WEATHER_PAYLOADS.load(spark, data_dir)
    return panel.join_latest_responses(cities, responses)


def validate_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection reasons, if any, for each weather response."""
    validated = readings.validate_weather(WEATHER_PAYLOADS.load(spark, data_dir))
    return validated.select("fetch_id", "query_city", REASONS_COLUMN).distinct()


def flatten_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of valid weather responses as flat records."""
    return readings.flatten_weather(WEATHER_PAYLOADS.load(spark, data_dir))


def weather_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities omitted from the dashboard with their rejection reasons."""
    return panel.weather_skipped(_load_slots(spark, data_dir))


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the requested cities appear on the dashboard."""
    return panel.panel_coverage(_load_slots(spark, data_dir))


def weather_at_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather at each registered shipment's origin as of booking time."""
    shipments = SHIPMENT_REGISTRY.load(spark, data_dir).select(
        "shipment_id", "origin", "created_at"
    )
    responses = WEATHER_PAYLOADS.load(spark, data_dir)
    return bookings.with_booking_weather(shipments, responses).drop("created_at")


def delay_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery delays by carrier and origin weather condition at booking time."""
    return bookings.delay_by_weather(
        load_clean_shipments(spark, data_dir),
        SHIPMENT_REGISTRY.load(spark, data_dir),
        WEATHER_PAYLOADS.load(spark, data_dir),
    )


def weather_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each next-day forecast with the readings for its target date."""
    return forecasts.compute_forecast_accuracy(WEATHER_PAYLOADS.load(spark, data_dir))
