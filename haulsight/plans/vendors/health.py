"""Vendor service health metrics. Duplicate log rows are counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, trunc, when

from haulsight.functions.aggregates import approx_quantiles
from haulsight.functions.times import HOUR, period_number, period_start
from haulsight.plans.vendors.statuses import UNKNOWN, call_failed

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
LATENCY_RANK_ERROR = 0.0005


def build_scorecard(normalised: DataFrame) -> DataFrame:
    """Aggregate call outcomes, unknown statuses, ID mismatches and latency per vendor and day."""
    calls = normalised.select(
        "poll_id",
        "source_vendor",
        col("polled_at").cast("date").alias("poll_date"),
        "verdict",
        "latency_ms",
        (col("normalised_status") == UNKNOWN).alias("unknown_status"),
        (col("shipment_id") != col("requested_id")).alias("wrong_id"),
    ).distinct()
    verdict = col("verdict")
    return calls.groupBy("source_vendor", "poll_date").agg(
        count("*").alias("calls"),
        *[
            count_if(verdict == name).alias(name)
            for name in ("failed", "malformed", "usable")
        ],
        count_if("unknown_status").alias("unknown_status"),
        count_if("wrong_id").alias("wrong_id"),
        avg(when(verdict != "failed", col("latency_ms"))).alias("avg_latency_ms"),
    )


def _find_outage_hours(
    calls: DataFrame, min_calls: int, min_failure_rate: float
) -> DataFrame:
    """Return one row per vendor and outage hour, with that outage's start, end and totals."""
    row_number = F.row_number().over(
        Window.partitionBy("source_vendor").orderBy("hour")
    )
    outage_window = Window.partitionBy("source_vendor", "run")
    return (
        calls.select("poll_id", "source_vendor", "hour", call_failed().alias("failed"))
        .distinct()
        .groupBy("source_vendor", "hour")
        .agg(count("*").alias("calls"), count_if("failed").alias("failed"))
        .filter(
            (col("calls") >= min_calls)
            & (col("failed") / col("calls") >= min_failure_rate)
        )
        .withColumn("run", col("hour") - row_number)
        .select(
            "source_vendor",
            "hour",
            period_start(F.min("hour").over(outage_window), HOUR).alias("started_at"),
            period_start(F.max("hour").over(outage_window) + 1, HOUR).alias("ended_at"),
            F.sum("calls").over(outage_window).alias("calls"),
            F.sum("failed").over(outage_window).alias("failed"),
        )
    )


def detect_outages(
    responses: DataFrame, min_calls: int = 2, min_failure_rate: float = 0.8
) -> DataFrame:
    """Find consecutive clock hours in which a vendor's failure rate is at least ``min_failure_rate``.

    Each hour needs at least ``min_calls`` calls to qualify. Window functions run over hourly
    aggregates, not individual calls.
    """
    calls = responses.withColumn("hour", period_number(col("polled_at"), HOUR))
    return (
        calls.filter(call_failed())
        .select("source_vendor", "hour", "requested_id")
        .distinct()
        .join(
            _find_outage_hours(calls, min_calls, min_failure_rate),
            ["source_vendor", "hour"],
        )
        .groupBy("source_vendor", "started_at", "ended_at", "calls", "failed")
        .agg(count_distinct("requested_id").alias("shipments_affected"))
    )


def estimate_weekly_latency(responses: DataFrame) -> DataFrame:
    """Estimate median and tail latency per vendor and week, excluding failed calls."""
    week_start = trunc(col("polled_at").cast("date"), "week").alias("week_start")
    completed_calls = responses.filter(~call_failed() & col("latency_ms").isNotNull())
    quantiles = approx_quantiles("latency_ms", LATENCY_QUANTILES, LATENCY_RANK_ERROR)
    return (
        completed_calls.select("poll_id", "source_vendor", week_start, "latency_ms")
        .distinct()
        .groupBy("source_vendor", "week_start")
        .agg(count("*").alias("answers"), *quantiles)
    )
