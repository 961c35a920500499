"""Transit metrics from tracking scans: SLA compliance, hub dwell times and stalled shipments."""

from datetime import date, datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    greatest,
    inline,
    lit,
    struct,
)

from haulsight.functions.numeric import percent
from haulsight.functions.rules import holds
from haulsight.functions.times import DAY, HOUR, elapsed, utc_literal
from haulsight.operators.asof import asof_join
from haulsight.operators.quantiles import exact_quantile
from haulsight.plans.pages.scans import ARRIVED, DELIVERED, IN_TRANSIT, SCAN_KEY
from haulsight.sources.scratch import materialize


def sla_compliance(journeys: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compare every carrier's transit times with its SLA. ``journeys`` needs ``carrier_code``."""
    carrier_slas = carriers.select("code", "sla_days")
    hours = col("transit_hours")
    within_sla_count = count_if(hours <= col("sla_days") * 24.0)
    trips = journeys.join(carrier_slas, col("carrier_code") == col("code"))
    return (
        trips.unionByName(carrier_slas, allowMissingColumns=True)
        .groupBy("code", "sla_days")
        .agg(
            count(hours).alias("trips"),
            within_sla_count.alias("within_sla"),
            percent(within_sla_count, count(hours)).alias("within_sla_pct"),
            avg(hours).alias("avg_transit_hours"),
            F.max(hours).alias("max_transit_hours"),
        )
    )


def compute_hub_dwell_times(scans: DataFrame) -> DataFrame:
    """Return each arrival's ``location`` and the ``hours`` until the shipment next departed it.

    ``scans`` must be deduplicated. ``hours`` is null if the shipment has not departed yet.
    """
    join_keys = ["shipment_id", "location"]
    event_type = col("event_type")
    event_time = col("event_time")
    hub_scans = materialize(
        scans.filter(event_type.isin(ARRIVED, IN_TRANSIT)).select(*SCAN_KEY).dropna()
    )
    arrivals = hub_scans.filter(event_type == ARRIVED).select(
        *join_keys, event_time.alias("arrived_at")
    )
    departures = hub_scans.filter(event_type == IN_TRANSIT).select(
        *join_keys, event_time.alias("left_at")
    )
    stays = asof_join(
        arrivals, departures, join_keys, "arrived_at", "left_at", forward=True
    )
    hours = elapsed(col("arrived_at"), col("left_at"), HOUR)
    return stays.select("location", hours.alias("hours"))


def hub_dwell_times(scans: DataFrame) -> DataFrame:
    """Count closed and open stays per hub, with the mean and exact p90 hours of closed stays."""
    stays = materialize(compute_hub_dwell_times(scans))
    totals = stays.groupBy("location").agg(
        count("hours").alias("closed_stays"),
        count_if(col("hours").isNull()).alias("open_stays"),
        avg("hours").alias("avg_hours"),
    )
    p90 = exact_quantile(stays, ["location"], "hours", Fraction(9, 10)).drop(
        "group_rows"
    )
    return totals.join(
        p90.withColumnRenamed("quantile", "p90_hours"), "location", "left"
    )


def stalled_shipments(
    scans: DataFrame, as_of: datetime, max_inactivity: timedelta = 3 * DAY
) -> DataFrame:
    """Find undelivered shipments last scanned more than ``max_inactivity`` before ``as_of``."""
    last_scan = col("last")
    return (
        scans.filter(col("event_time") <= utc_literal(as_of))
        .groupBy("shipment_id")
        .agg(
            F.max(struct("event_time", "event_type", "location")).alias("last"),
            bool_or(col("event_type") == DELIVERED).alias("delivered"),
        )
        .filter(
            ~col("delivered")
            & (last_scan["event_time"] < utc_literal(as_of - max_inactivity))
        )
        .select(
            "shipment_id",
            last_scan["event_time"].alias("last_event_time"),
            last_scan["event_type"].alias("last_event_type"),
            last_scan["location"].alias("last_location"),
            elapsed(last_scan["event_time"], utc_literal(as_of), HOUR).alias(
                "silent_hours"
            ),
        )
    )


def in_flight_by_day(journeys: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count picked-up, delivered and in-flight shipments for each day in a date range.

    The in-flight count is a running total of daily deltas (+1 at pickup, -1 at delivery), which
    avoids joining each shipment to every day that it spans.
    """
    start = col("picked_up_at")
    end = col("delivered_at")
    opening_balance_date = lit(first_day - DAY)

    def build_delta(day: Column, picked_up: int, delivered: int) -> Column:
        return struct(
            day.cast("date").alias("report_date"),
            lit(picked_up).alias("picked_up"),
            lit(delivered).alias("delivered"),
        )

    deltas = journeys.filter(start.isNotNull() & ~holds(end < start)).select(
        inline(array(build_delta(start, 1, 0), build_delta(end, 0, 1)))
    )
    date_spine = journeys.sparkSession.range(
        (last_day - first_day).days + 1, numPartitions=1
    ).select(
        inline(
            array(build_delta(date_add(lit(first_day), col("id").cast("int")), 0, 0))
        )
    )
    running_total = F.sum(col("picked_up") - col("delivered")).over(
        Window.orderBy("report_date")
    )
    return (
        deltas.filter(col("report_date") <= last_day)
        .unionByName(date_spine)
        .groupBy(greatest("report_date", opening_balance_date).alias("report_date"))
        .agg(
            F.sum("picked_up").alias("picked_up"), F.sum("delivered").alias("delivered")
        )
        .withColumn("in_flight", running_total)
        .filter(col("report_date") > opening_balance_date)
    )
