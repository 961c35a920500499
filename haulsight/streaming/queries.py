"""Each streaming job with a data folder's tables replayed through it, returning what it stored."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from haulsight.functions.rules import REASONS_COLUMN
from haulsight.jobs.registration import Registry
from haulsight.period import LAST_DAY
from haulsight.sources.replay import stage_batches, replay
from haulsight.sources.scratch import new_scratch_path, scratch_scope
from haulsight.sources.tables import (
    CARRIER_PAGES,
    CARRIERS,
    CREATE_REQUESTS,
    HUB_CITIES,
    RAW_SHIPMENTS,
    SHIPMENT_REGISTRY,
    TRACKING_ATTEMPTS,
    VENDOR_ANSWERS,
    WEATHER_PAYLOADS,
    Table,
)
from haulsight.streaming import (
    fallback,
    feed,
    intake,
    scans,
    tracking,
    vendors,
    weather,
)

# The column that gives the order in which each table's rows arrived.
ARRIVAL_ORDER = {
    RAW_SHIPMENTS: "line_id",
    CREATE_REQUESTS: "request_id",
    CARRIER_PAGES: "page_id",
    WEATHER_PAYLOADS: "fetch_id",
    VENDOR_ANSWERS: "logged_at",
    TRACKING_ATTEMPTS: "logged_at",
}


def _backfill(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    *tables: Table,
    file_format: str = "parquet",
    **options: object,
) -> str:
    """Replay ``tables`` through ``job`` into a scratch output, and return that output."""
    output = new_scratch_path(spark, job.__name__)
    with scratch_scope(spark):
        checkpoint = new_scratch_path(spark, "checkpoint")

        def start(*inboxes: str) -> StreamingQuery:
            return job(
                spark, *inboxes, output, checkpoint, file_format=file_format, **options
            )

        loads = [
            stage_batches(
                table.load(spark, data_dir), ARRIVAL_ORDER[table], file_format
            )
            for table in tables
        ]
        replay(spark, start, *loads)
    return output


def stream_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry after the create requests have streamed into a copy of it."""
    registry = _backfill(
        spark,
        data_dir,
        intake.intake,
        CREATE_REQUESTS,
        carriers=CARRIERS.path(data_dir),
        seed=SHIPMENT_REGISTRY.path(data_dir),
    )
    return Registry(spark, registry).shipments()


def stream_clean_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which output each row of the streamed CSV feed went to, and why."""
    output = _backfill(
        spark,
        data_dir,
        feed.clean_shipments,
        RAW_SHIPMENTS,
        file_format="csv",
        as_of=LAST_DAY,
    )
    clean, rejected = (table.read() for table in feed.cleaned_tables(spark, output))
    both = clean.withColumns(
        {"sink": lit("clean"), REASONS_COLUMN: lit("")}
    ).unionByName(rejected.withColumn("sink", lit("rejected")))
    return both.select("line_id", "sink", "shipment_id", "carrier", REASONS_COLUMN)


def stream_carrier_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live carrier KPIs at the end of the streamed feed."""
    output = _backfill(
        spark, data_dir, feed.carrier_kpis, RAW_SHIPMENTS, as_of=LAST_DAY
    )
    return feed.read_carrier_kpis(spark, output)


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts raised for shipments that the streamed feed showed over three days late."""
    output = _backfill(
        spark, data_dir, feed.delay_alerts, RAW_SHIPMENTS, as_of=LAST_DAY
    )
    return feed.alerts_table(spark, output).read()


def stream_tracking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scans published from the streamed carrier pages."""
    output = _backfill(spark, data_dir, scans.tracking_events, CARRIER_PAGES)
    return scans.events_table(spark, output).read()


def stream_weather_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live weather dashboard at the end of the streamed answers."""
    cities = HUB_CITIES.path(data_dir)
    output = _backfill(
        spark, data_dir, weather.weather_panel, WEATHER_PAYLOADS, cities=cities
    )
    return weather.read_panel(spark, output)


def stream_vendor_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One result per poll of the streamed vendor answers."""
    output = _backfill(spark, data_dir, vendors.vendor_polls, VENDOR_ANSWERS)
    return vendors.read_polls(spark, output)


def stream_polling_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bursts in which each shipment was polled."""
    output = _backfill(spark, data_dir, vendors.polling_sessions, VENDOR_ANSWERS)
    return vendors.sessions_table(spark, output).read()


def stream_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracking call's outcome at the end of the streamed attempts."""
    output = _backfill(spark, data_dir, tracking.retry_outcomes, TRACKING_ATTEMPTS)
    return tracking.read_outcomes(spark, output)


def stream_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each caller's errors in sliding one-hour windows."""
    output = _backfill(spark, data_dir, tracking.error_windows, TRACKING_ATTEMPTS)
    return tracking.read_error_windows(spark, output)


def stream_tracking_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor status that stands in for each server error of the tracking service."""
    output = _backfill(
        spark, data_dir, fallback.tracking_fallback, TRACKING_ATTEMPTS, VENDOR_ANSWERS
    )
    return fallback.read_fallbacks(spark, output)
