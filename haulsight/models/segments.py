"""Route clustering for network reviews."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, log, struct

from haulsight.functions.numeric import exact_sum, ratio
from haulsight.models.supervised import warn_if_not_converged
from haulsight.plans.feed.state import current_rows
from haulsight.sources.scratch import materialize_with_metrics

MIN_SHIPMENTS = 3

# K-means converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005


def build_route_profiles(shipments: DataFrame) -> DataFrame:
    """Compute volume, mean delay and mean cost per route, dropping sparse or incomplete routes."""
    return (
        current_rows(shipments, "origin", "destination", "delay_days", "cost_usd")
        .groupBy("origin", "destination")
        .agg(
            count("*").alias("shipments"),
            ratio(exact_sum("delay_days"), count("delay_days")).alias("avg_delay_days"),
            ratio(exact_sum("cost_usd"), count("cost_usd")).alias("avg_cost"),
        )
        .filter(col("shipments") >= MIN_SHIPMENTS)
        .dropna()
    )


def segment_routes(
    shipments: DataFrame,
    num_segments: int = 5,
    seed: int = 0,
    max_iterations: int = 300,
) -> DataFrame:
    """Assign route profiles a k-means ``segment`` using standardised log volume, delay and cost.

    Segments are numbered from 0 in descending order of volume.
    """
    profile = struct("shipments", "avg_delay_days", "avg_cost")
    has_variation = F.min(profile) < F.max(profile)
    # K-means initialisation samples rows, so sort them to make the result reproducible.
    sorted_profiles = build_route_profiles(shipments).sortWithinPartitions(
        "origin", "destination"
    )
    routes, metrics = materialize_with_metrics(sorted_profiles, varied=has_variation)
    if not metrics["varied"]:
        return routes.withColumn("segment", lit(0))
    route_features = routes.withColumn("log_shipments", log("shipments"))
    model = Pipeline(
        stages=[
            VectorAssembler(
                inputCols=["log_shipments", "avg_delay_days", "avg_cost"],
                outputCol="raw",
            ),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            KMeans(k=num_segments, seed=seed, tol=TOLERANCE, maxIter=max_iterations),
        ]
    ).fit(route_features)
    iterations = model.stages[-1].summary.numIter
    warn_if_not_converged("route segments", iterations < max_iterations, iterations)
    volumes = [centroid[0] for centroid in model.stages[-1].clusterCenters()]
    clusters_by_volume = sorted(
        range(len(volumes)), key=lambda cluster: -volumes[cluster]
    )
    segment = (array_position(lit(clusters_by_volume), col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(route_features).select(
        *routes.columns, segment.alias("segment")
    )
