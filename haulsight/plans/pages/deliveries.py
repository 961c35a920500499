"""Actual delivery times derived from carrier scans."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    length,
    lit,
    product,
    struct,
    when,
)

from haulsight.functions.aggregates import sums
from haulsight.functions.rules import holds
from haulsight.functions.times import DAY, elapsed, parse_date, utc_literal
from haulsight.plans.pages.scans import build_journeys
from haulsight.sources.scratch import materialize


def audit_reported_delays(pages: DataFrame) -> DataFrame:
    """Return delivered shipments whose delay is 'unreported', 'understated' or 'overstated'.

    The actual delay is measured from the estimated date to the UTC date of the first delivery scan.
    """
    estimate = col("estimated_delivery")
    reported_delay = col("reported_delay")
    scanned_delay = col("scanned_delay")
    days_late = greatest(datediff("delivered_on", "due_date"), lit(0))
    finding = (
        when(reported_delay.isNull(), "unreported")
        .when(reported_delay < scanned_delay, "understated")
        .otherwise("overstated")
    )
    return (
        build_journeys(pages, "carrier_code", "estimated_delivery", "delay_days")
        .select(
            "shipment_id",
            "carrier_code",
            when(length(estimate) == len("YYYY-MM-DD"), parse_date(estimate)).alias(
                "due_date"
            ),
            col("delivered_at").cast("date").alias("delivered_on"),
            col("delay_days").alias("reported_delay"),
        )
        .dropna(subset=["due_date", "delivered_on"])
        .withColumn("scanned_delay", days_late.cast("bigint"))
        .filter(~reported_delay.eqNullSafe(scanned_delay))
        .withColumn("finding", finding)
    )


def delivery_time_curves(pages: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier cumulative share delivered per carrier, service and transit day.

    Shipments undelivered at ``as_of`` are right-censored, so lost shipments lower the curve.
    The estimate is a product over exact durations. It is computed within each day first, which
    limits each window partition to one day's durations or one row per day.
    """
    is_delivered = holds(col("delivered_at") <= utc_literal(as_of))
    end_time = when(is_delivered, col("delivered_at")).otherwise(utc_literal(as_of))
    service = struct("carrier_code", "service_type").alias("service")
    day_keys = ["service", "transit_day"]
    durations_df = materialize(
        build_journeys(pages, "carrier_code", "service_type")
        .withColumn("days", elapsed(col("picked_up_at"), end_time, DAY))
        .filter(col("days") >= 0)
        .groupBy(service, ceil("days").alias("transit_day"), "days")
        .agg(count("*").alias("trips"), count_if(is_delivered).alias("delivered"))
    )
    daily_window = Window.partitionBy("service").orderBy("transit_day")
    remaining_trips = F.sum("trips").over(
        Window.partitionBy("service").orderBy(desc("transit_day"))
    )
    daily_df = durations_df.groupBy(*day_keys).agg(*sums("trips"))
    longer_trips_df = daily_df.select(
        *day_keys, (remaining_trips - col("trips")).alias("longer")
    )
    intraday_window = Window.partitionBy(*day_keys).orderBy(desc("days"))
    at_risk = col("longer") + F.sum("trips").over(intraday_window)
    return (
        durations_df.join(longer_trips_df, day_keys)
        .withColumn("lasting", 1 - col("delivered") / at_risk)
        .groupBy(*day_keys)
        .agg(*sums("trips", "delivered"), product("lasting").alias("lasting"))
        .select(
            "service.*",
            "transit_day",
            "delivered",
            (col("trips") - col("delivered")).alias("still_open"),
            (1 - product("lasting").over(daily_window)).alias("delivered_share"),
        )
    )
