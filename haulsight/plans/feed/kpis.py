"""KPIs for the operations report, computed from clean, typed rows. Each row counts as a shipment.

OTIF means "on time, in full": delivered with zero delay. Sums use decimal arithmetic, so rounded
results do not depend on partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    lower,
    min_by,
    row_number,
    struct,
    when,
)

from haulsight.functions.aggregates import max_columns, sums
from haulsight.functions.numeric import (
    FINE,
    exact_sum,
    percent,
    ratio,
    round_exact,
    round_scaled,
)
from haulsight.operators.ordered import with_rank

# Columns required to build a report.
REPORT_COLUMNS = (
    "carrier",
    "cost_usd",
    "delay_days",
    "destination",
    "origin",
    "shipment_id",
    "status",
)

# Output columns of ``base_metric_aggs``. They are additive across disjoint sets of rows.
BASE_METRIC_COLUMNS = (
    "shipments",
    "delivered",
    "in_transit",
    "on_time",
    "delays",
    "delay_sum",
    "huge_delay_sum",
    "costs",
    "revenue",
)

# The quality rules put no practical bound on delays. Values of this magnitude or more have few
# decimal places, and are summed separately in a decimal type with more integer digits.
EXTREME_DELAY_DAYS = 100_000

DELAY_THRESHOLD = 3.0
TOP_ROUTES = 5


class UnusableInput(ValueError):
    """Raised when a job's input is missing, empty or lacks required columns."""


def require_columns(
    df: DataFrame, columns: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Return ``df``, or raise ``UnusableInput`` if it lacks any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise UnusableInput(f"The input lacks required columns: {', '.join(missing)}")
    return df


def require_input(df: DataFrame, columns: Sequence[str] = REPORT_COLUMNS) -> DataFrame:
    """Return ``df``, or raise ``UnusableInput`` if it lacks any of ``columns`` or is empty."""
    if require_columns(df, columns).isEmpty():
        raise UnusableInput("The input has no rows")
    return df


def has_status(status: str) -> Column:
    """Check a row's status case-insensitively. ``status`` must be lowercase."""
    return lower("status") == status


def is_on_time() -> Column:
    """Check whether a shipment was delivered on time and in full."""
    return (col("delay_days") == 0) & has_status("delivered")


def base_metric_aggs() -> list[Column]:
    """Return aggregate expressions for the counts and exact sums that the KPIs derive from."""
    delay = col("delay_days")
    is_extreme = F.abs(delay) >= EXTREME_DELAY_DAYS
    return [
        count("*").alias("shipments"),
        count_if(has_status("delivered")).alias("delivered"),
        count_if(has_status("in_transit")).alias("in_transit"),
        count_if(is_on_time()).alias("on_time"),
        count(delay).alias("delays"),
        exact_sum(when(~is_extreme, delay), FINE).alias("delay_sum"),
        exact_sum(when(is_extreme, delay)).alias("huge_delay_sum"),
        count("cost_usd").alias("costs"),
        exact_sum("cost_usd", FINE).alias("revenue"),
    ]


def aggregate_base_metrics(shipments: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the base metrics and ``max_delay`` by ``keys``.

    The KPI functions below accept this result in place of shipment rows, so one fine-grained
    aggregate can be rolled up into several reports.
    """
    if set(BASE_METRIC_COLUMNS) < set(shipments.columns):
        return shipments.groupBy(*keys).agg(
            *sums(*BASE_METRIC_COLUMNS), *max_columns("max_delay")
        )
    return shipments.groupBy(*keys).agg(
        *base_metric_aggs(), F.max("delay_days").alias("max_delay")
    )


def otif_pct() -> Column:
    """Return the unrounded OTIF percentage from the base metrics."""
    return percent(col("on_time"), col("shipments"))


def mean_delay() -> Column:
    """Return the unrounded mean of non-null delays, in days, from the base metrics."""
    return ratio(col("delay_sum").cast("double") + col("huge_delay_sum"), col("delays"))


def revenue() -> Column:
    """Return the unrounded sum of shipment costs from the base metrics."""
    return col("revenue").cast("double")


def carrier_kpis(shipments: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute volume, OTIF, delay and revenue by non-null carrier and the ``per`` columns."""
    metrics = aggregate_base_metrics(shipments, *per, "carrier").filter(
        col("carrier").isNotNull()
    )
    return metrics.select(
        *per,
        "carrier",
        col("shipments").alias("total_shipments"),
        "delivered",
        "in_transit",
        round_scaled(otif_pct(), 1).alias("otif_pct"),
        round_exact(mean_delay(), 1).alias("avg_delay_days"),
        col("max_delay").cast("bigint").alias("max_delay_days"),
        round_exact(revenue(), 2).alias("total_revenue"),
        round_exact(ratio(revenue(), col("costs")), 2).alias("avg_cost_per_ship"),
    )


def rank_carriers_by_volume(shipments: DataFrame) -> DataFrame:
    """Return ``carrier_kpis`` with a ``volume_rank``, busiest first, breaking ties by name."""
    order = [desc("total_shipments"), "carrier"]
    return with_rank(carrier_kpis(shipments), "volume_rank", order).orderBy(
        "volume_rank"
    )


def route_stats(shipments: DataFrame) -> DataFrame:
    """Compute volume, mean delay, revenue and the most used carrier for each directed route."""
    carrier_order = struct(col("carrier").isNull(), -col("shipments"), "carrier")
    routes = (
        aggregate_base_metrics(shipments, "origin", "destination", "carrier")
        .groupBy("origin", "destination")
        .agg(
            *sums(*BASE_METRIC_COLUMNS),
            min_by("carrier", carrier_order).alias("carrier"),
        )
        .dropna(subset=["origin", "destination"])
    )
    return routes.select(
        "origin",
        "destination",
        concat("origin", lit(" -> "), "destination").alias("route"),
        col("shipments").alias("shipment_count"),
        round_exact(mean_delay(), 1).alias("avg_delay_days"),
        round_exact(revenue(), 2).alias("total_revenue"),
        coalesce("carrier", lit("Unknown")).alias("most_used_carrier"),
    )


def route_top_carrier(shipments: DataFrame) -> DataFrame:
    """Return the carrier with the most shipments on each route, breaking ties by name."""
    return route_stats(shipments).select("origin", "destination", "most_used_carrier")


def top_routes(shipments: DataFrame, top_n: int = TOP_ROUTES) -> DataFrame:
    """Return the ``top_n`` routes ranked by volume, breaking ties by origin, then destination."""
    order = [desc("shipment_count"), "origin", "destination"]
    busiest_routes = route_stats(shipments).orderBy(*order).limit(top_n)
    rank = row_number().over(Window.orderBy(*order)).cast("bigint")
    return busiest_routes.select(rank.alias("volume_rank"), "*").drop(
        "origin", "destination"
    )


def overall_kpis(shipments: DataFrame) -> DataFrame:
    """Return one row of overall volume, revenue, OTIF and mean delay; zeros for empty input."""
    return aggregate_base_metrics(shipments).select(
        col("shipments").alias("total_shipments"),
        round_exact(revenue(), 2).alias("total_revenue"),
        coalesce(round_exact(otif_pct(), 1), lit(0.0)).alias("overall_otif"),
        coalesce(round_exact(mean_delay(), 1), lit(0.0)).alias("avg_delay"),
    )


def flag_delayed(shipments: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Return rows delayed by more than ``threshold`` days, truncating the delay to whole days."""
    return shipments.filter(col("delay_days") > threshold).select(
        *(["line_id"] if "line_id" in shipments.columns else []),
        "shipment_id",
        "carrier",
        "status",
        col("delay_days").cast("bigint").alias("delay_days"),
        "cost_usd",
    )
