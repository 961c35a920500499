"""Route network queries on the shipment registry in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.plans.network import routes
from haulsight.sources.tables import SHIPMENT_REGISTRY


def approx_route_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile cost for each route."""
    return routes.estimate_route_cost_quantiles(SHIPMENT_REGISTRY.load(spark, data_dir))


def cheapest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-cost path from the highest-volume origin to every reachable city."""
    return routes.find_cheapest_connections(SHIPMENT_REGISTRY.load(spark, data_dir))


def carrier_network_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each carrier's route network."""
    return routes.find_carrier_components(SHIPMENT_REGISTRY.load(spark, data_dir))


def hub_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's PageRank, weighted by shipment volume."""
    return routes.compute_hub_pagerank(SHIPMENT_REGISTRY.load(spark, data_dir))
