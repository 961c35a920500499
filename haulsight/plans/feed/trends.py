"""Dashboard KPI breakdowns, carrier rankings and cost outliers from the clean feed."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, grouping_id, row_number, trunc, unix_date

from haulsight.functions.aggregates import sums
from haulsight.functions.numeric import percent, ratio
from haulsight.operators.quantiles import exact_quantile
from haulsight.operators.skew import salted_join
from haulsight.plans.feed import kpis
from haulsight.plans.feed.state import current_rows
from haulsight.sources.scratch import materialize


def kpi_cube(shipments: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of month, carrier and origin, with all subtotals.

    ``rolled_up`` is the grouping ID bitmask (month = 4, carrier = 2, origin = 1), which separates
    subtotals from null values. Pre-aggregating limits the cube's 8x expansion to the grouped rows.
    """
    month = trunc("feed_date", "month").alias("feed_month")
    base_metrics_df = shipments.groupBy(month, "carrier", "origin").agg(
        *kpis.base_metric_aggs()
    )
    return (
        base_metrics_df.cube("feed_month", "carrier", "origin")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *sums(*kpis.BASE_METRIC_COLUMNS),
        )
        .select(
            "rolled_up",
            "feed_month",
            "carrier",
            "origin",
            "shipments",
            kpis.otif_pct().alias("otif_pct"),
            kpis.mean_delay().alias("avg_delay_days"),
            kpis.revenue().alias("total_revenue"),
        )
    )


def rolling_carrier_otif(shipments: DataFrame) -> DataFrame:
    """Compute OTIF per carrier and day over the last seven calendar days and the prior seven."""
    daily_df = (
        shipments.dropna(subset=["carrier"])
        .groupBy("carrier", "feed_date")
        .agg(*kpis.base_metric_aggs())
    )
    window = Window.partitionBy("carrier").orderBy("_day")

    def rolling_sum(name: str, start: int, end: int) -> Column:
        return F.sum(name).over(window.rangeBetween(start, end))

    def rolling_otif(start: int, end: int) -> Column:
        return percent(
            rolling_sum("on_time", start, end), rolling_sum("shipments", start, end)
        )

    return daily_df.withColumn("_day", unix_date("feed_date")).select(
        "carrier",
        "feed_date",
        "shipments",
        rolling_sum("shipments", -6, 0).alias("shipments_7d"),
        rolling_otif(-6, 0).alias("otif_7d_pct"),
        rolling_otif(-13, -7).alias("prior_otif_7d_pct"),
    )


def route_carrier_ranking(shipments: DataFrame, min_deliveries: int = 5) -> DataFrame:
    """Rank each route's carriers by on-time delivery rate, using the latest row per shipment."""
    lane_keys = ["origin", "destination", "carrier"]
    latest_df = current_rows(shipments, *lane_keys, "status", "delay_days", "cost_usd")
    lane_metrics_df = (
        latest_df.filter(kpis.has_status("delivered"))
        .dropna(subset=lane_keys)
        .groupBy(*lane_keys)
        .agg(*kpis.base_metric_aggs())
        .filter(col("shipments") >= min_deliveries)
        .select(
            *lane_keys,
            col("shipments").alias("deliveries"),
            kpis.otif_pct().alias("on_time_pct"),
            ratio(kpis.revenue(), col("costs")).alias("avg_cost"),
        )
    )
    rank_window = Window.partitionBy("origin", "destination").orderBy(
        desc("on_time_pct"), desc("deliveries"), "carrier"
    )
    return lane_metrics_df.withColumn(
        "route_rank", row_number().over(rank_window).cast("bigint")
    )


def cost_outliers(
    shipments: DataFrame, factor: float = 4.0, min_rows: int = 5
) -> DataFrame:
    """Return rows whose cost exceeds ``factor`` times the median for their carrier and route.

    These are typically misplaced decimal points that the fixed cost limit does not catch.
    """
    lane_keys = ["carrier", "origin", "destination"]
    costs_df = materialize(
        shipments.select("line_id", "shipment_id", *lane_keys, "cost_usd").dropna()
    )
    medians_df = (
        exact_quantile(costs_df, lane_keys, "cost_usd", Fraction(1, 2))
        .filter(col("group_rows") >= min_rows)
        .withColumnRenamed("quantile", "median_cost")
    )
    return (
        salted_join(costs_df, medians_df, lane_keys, "inner")
        .filter(col("cost_usd") > factor * col("median_cost"))
        .select(*costs_df.columns, "median_cost", "group_rows")
    )
