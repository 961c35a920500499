"""Streaming job for the live hub weather dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from haulsight.functions.aggregates import max_columns
from haulsight.functions.json_values import with_parser_limit
from haulsight.functions.rules import REASONS_COLUMN, accepted
from haulsight.plans.weather.panel import RECENCY_ORDER, dashboard_slots
from haulsight.plans.weather.readings import (
    DASHBOARD_COLUMNS,
    DASHBOARD_SCHEMA,
    validate_weather,
)
from haulsight.sources.scratch import materialize
from haulsight.sources.stores import AppendOnlyTable, MergeTable
from haulsight.sources.tables import HUB_CITIES, WEATHER_PAYLOADS
from haulsight.streaming.batches import StreamConfig

_FETCH_FIELDS = "fetched_at timestamp_ntz, fetch_id bigint"
PANEL_SCHEMA = (
    f"slot bigint, query_city string, last_answer struct<{_FETCH_FIELDS}>, "
    f"reading struct<{_FETCH_FIELDS}, {DASHBOARD_SCHEMA}>"
)
INVALID_SCHEMA = (
    f"{WEATHER_PAYLOADS.schema}, {REASONS_COLUMN} string, parser_limit string"
)


def _get_latest_readings(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*max_columns("last_answer", "reading"))


def _panel_table(spark: SparkSession, output: str) -> MergeTable:
    def get_latest_per_slot(df: DataFrame) -> DataFrame:
        return _get_latest_readings(df, "slot", "query_city")

    return MergeTable(
        spark, f"{output}/panel", PANEL_SCHEMA, get_latest_per_slot, fold_share=0
    )


def weather_panel(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    cities: str,
    file_format: str = "parquet",
    every: str | None = None,
    splittable: bool = False,
) -> StreamingQuery:
    """Update the dashboard, retaining each city's latest valid reading if newer responses are invalid.

    Maintains ``panel`` and quarantines responses that fail validation in ``invalid``.
    """
    panel_table = _panel_table(spark, output)
    quarantine_table = AppendOnlyTable(spark, f"{output}/invalid", INVALID_SCHEMA)
    slots_df = dashboard_slots(HUB_CITIES.read(spark, cities))

    def process_batch(payloads_df: DataFrame, load_id: str) -> None:
        validated_df = materialize(validate_weather(payloads_df))
        responses_df = validated_df.select(
            "query_city",
            struct(*RECENCY_ORDER).alias("last_answer"),
            when(accepted(), struct(*RECENCY_ORDER, *DASHBOARD_COLUMNS)).alias(
                "reading"
            ),
        )
        panel_table.add(
            _get_latest_readings(responses_df, "query_city").join(
                slots_df, "query_city"
            ),
            load_id,
        )
        quarantine_table.add(
            with_parser_limit(validated_df.filter(~accepted()), "payload"), load_id
        )

    stream = StreamConfig(spark, output, checkpoint, file_format, every, splittable)
    return stream.start({WEATHER_PAYLOADS: source}, process_batch)


def read_panel(spark: SparkSession, output: str) -> DataFrame:
    """Return the slots with a valid reading, flagged ``stale`` if a newer response was invalid."""
    reading = col("reading")
    return (
        _panel_table(spark, output)
        .read()
        .filter(reading.isNotNull())
        .select(
            "slot",
            "query_city",
            "reading.fetch_id",
            "reading.fetched_at",
            (col("last_answer.fetch_id") != reading["fetch_id"]).alias("stale"),
            *[f"reading.{name}" for name in DASHBOARD_COLUMNS],
        )
    )
