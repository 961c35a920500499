"""Predict shipment transit time from features available at pickup."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    lit,
    log1p,
    sqrt,
    weekday,
)

from haulsight.functions.numeric import clamp
from haulsight.functions.times import utc_literal
from haulsight.models.supervised import (
    TrainingLimits,
    approx_median,
    report_metrics,
    write_predictions,
    train_and_score,
)
from haulsight.plans.pages.scans import build_journeys
from haulsight.sources.outputs import staged
from haulsight.sources.scratch import materialize
from haulsight.sources.tables import CARRIER_PAGES

CATEGORIES = ("carrier_code", "service_type", "origin_state", "destination_state")
FEATURES = (*CATEGORIES, "weekday", "has_distance", "root_distance")
SHRINKAGE = 10.0

DEFAULT_TRANSIT_HOURS = 72.0


def _filter_training_trips(trips: DataFrame, holdout_start: date) -> DataFrame:
    is_training_trip = col("transit_hours").isNotNull() & (
        col("delivered_at") < utc_literal(holdout_start)
    )
    return trips.filter(is_training_trip)


def predict_hours(
    trips: DataFrame,
    holdout_start: date,
    model_path: str,
    limits: TrainingLimits = TrainingLimits(),
    max_distance_km: float = 20_000,
    hours_range: tuple[float, float] = (0.25, 24 * 365),
) -> DataFrame:
    """Train on trips delivered before ``holdout_start`` and score those picked up on or after it.

    Transit time is log-transformed, so the model predicts the typical trip and is not skewed by
    outliers delayed for weeks. Distances are capped at ``max_distance_km``, and predictions are
    clamped to ``hours_range``.
    """
    distance = col("distance_km")
    examples = trips.withColumns(
        {
            "weekday": weekday(col("picked_up_at").cast("date")).cast("string"),
            "has_distance": distance.isNotNull(),
            "root_distance": sqrt(clamp(distance, 0, max_distance_km)),
        }
    )
    scored = train_and_score(
        _filter_training_trips(examples, holdout_start).withColumn(
            "label", log1p("transit_hours")
        ),
        examples.filter(col("picked_up_at") >= utc_literal(holdout_start)),
        FEATURES,
        LinearRegression,
        SHRINKAGE,
        model_path,
        limits,
    )
    hours = coalesce(expm1("estimate"), lit(DEFAULT_TRANSIT_HOURS))
    return scored.select(
        "shipment_id",
        col("transit_hours").alias("actual_hours"),
        clamp(hours, *hours_range).alias("predicted_hours"),
    )


def predict_transit_hours(
    spark: SparkSession,
    data_dir: str,
    output: str,
    holdout_start: date,
    max_iterations: int = TrainingLimits.max_iterations,
    max_hash_bits: int = TrainingLimits.max_hash_bits,
) -> dict:
    """Predict each shipment's transit time at pickup.

    Writes ``model``, ``predictions`` for pickups from ``holdout_start`` onwards, and ``quality``
    metrics that compare their error against a median-transit-time baseline.
    """
    limits = TrainingLimits(max_iterations, max_hash_bits=max_hash_bits)
    with staged(spark, output) as staging:
        trips = materialize(
            build_journeys(
                CARRIER_PAGES.load(spark, data_dir), *CATEGORIES, "distance_km"
            )
        )
        estimates = predict_hours(trips, holdout_start, f"{staging}/model", limits)
        predictions = write_predictions(estimates, staging)
        train_df = _filter_training_trips(trips, holdout_start)
        median = train_df.agg(approx_median(col("transit_hours"))).first()[0]
        actual = col("actual_hours")
        metrics = predictions.agg(
            count(actual).alias("held_out"),
            avg(F.abs(actual - col("predicted_hours"))).alias("mean_absolute_error"),
            avg(F.abs(actual - lit(median))).alias("baseline_error"),
        )
        return report_metrics(spark, staging, **metrics.first().asDict())
