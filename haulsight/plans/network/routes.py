"""Cost, connectivity and centrality analysis of the route network.

Shipments are first aggregated to one row per route, so the iterative graph algorithms run on
the edge list without rescanning the registry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, struct

from haulsight.functions.aggregates import approx_quantiles
from haulsight.functions.numeric import is_finite
from haulsight.operators.graphs import connected_components, pagerank, shortest_paths
from haulsight.operators.skew import salted_join
from haulsight.sources.scratch import materialize

COST_QUANTILES = {"p50_cost": 0.5, "p90_cost": 0.9, "p99_cost": 0.99}
COST_RANK_ERROR = 0.001


def estimate_route_cost_quantiles(registry: DataFrame) -> DataFrame:
    """Estimate cost quantiles per route. Each estimate is a cost observed on that route."""
    quantile_aggs = approx_quantiles("cost_usd", COST_QUANTILES, COST_RANK_ERROR)
    costs_df = registry.filter(is_finite(col("cost_usd")))
    return costs_df.groupBy("origin", "destination").agg(
        count("*").alias("shipments"), *quantile_aggs
    )


def find_cheapest_connections(registry: DataFrame) -> DataFrame:
    """Find the lowest-cost path from the highest-volume origin to every reachable city.

    Edges are weighted by mean shipment cost. ``previous_city`` is the predecessor on the path.
    """
    cost = col("cost_usd")
    edges_df = materialize(
        registry.filter(
            is_finite(cost) & (cost > 0) & (col("origin") != col("destination"))
        )
        .groupBy(col("origin").alias("src"), col("destination").alias("dst"))
        .agg(avg(cost).alias("weight"), count("*").alias("shipments"))
    )
    origins_df = edges_df.groupBy(col("src").alias("node")).agg(
        F.sum("shipments").alias("shipments")
    )
    top_origin_df = (
        origins_df.orderBy(desc("shipments"), "node").limit(1).select("node")
    )
    return shortest_paths(edges_df, top_origin_df).toDF(
        "city", "total_cost", "previous_city"
    )


def find_carrier_components(registry: DataFrame) -> DataFrame:
    """Group each carrier's cities into the connected components of its route network.

    The component ID, ``island``, is the city name that sorts first in the component.
    """
    edges_df = registry.select(
        struct("carrier", col("origin").alias("city")).alias("src"),
        struct("carrier", col("destination").alias("city")).alias("dst"),
    )
    cities_df = connected_components(edges_df).select(
        "node.*", col("component.city").alias("island")
    )
    sizes_df = cities_df.groupBy("carrier", "island").agg(
        count("*").alias("island_size")
    )
    joined_df = salted_join(cities_df, sizes_df, ["carrier", "island"], "inner")
    return joined_df.select(*cities_df.columns, "island_size")


def compute_hub_pagerank(registry: DataFrame) -> DataFrame:
    """Compute each city's volume-weighted PageRank and its outbound and inbound volume."""
    edges_df = registry.groupBy(
        col("origin").alias("src"), col("destination").alias("dst")
    ).agg(count("*").alias("weight"))
    return pagerank(materialize(edges_df)).withColumnRenamed("node", "city")
