"""Predict the probability of late delivery from features available at booking time."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    weekday,
    when,
)

from haulsight.functions.numeric import clamp
from haulsight.functions.times import utc_literal
from haulsight.models.supervised import (
    TrainingLimits,
    report_metrics,
    write_predictions,
    train_and_score,
)
from haulsight.plans.feed.quality import clean_shipments
from haulsight.plans.weather.bookings import get_final_delays, with_booking_weather
from haulsight.sources.outputs import staged
from haulsight.sources.scratch import materialize
from haulsight.sources.tables import RAW_SHIPMENTS, SHIPMENT_REGISTRY, WEATHER_PAYLOADS

FEATURES = (
    "carrier",
    "origin",
    "destination",
    "condition",
    "weekday",
    "cost_band",
    "wind_band",
)
SHRINKAGE = 10.0


def build_booking_features(
    registry: DataFrame,
    shipments: DataFrame,
    weather_payloads: DataFrame,
    cost_range: tuple[float, float] = (16, 4096),
    max_wind_kph: float = 60,
) -> DataFrame:
    """Build each booking's features and ``late`` label, null until the feed reports delivery.

    Cost and wind speed are bucketed so that a single outlier cannot distort the model. They are
    first clamped to ``cost_range`` and ``max_wind_kph`` respectively.
    """
    bookings = with_booking_weather(registry.drop("status"), weather_payloads)
    wind = col("wind_kph")
    buckets = {
        "weekday": weekday(col("created_at").cast("date")),
        "cost_band": floor(log2(clamp(col("cost_usd"), *cost_range))),
        "wind_band": when(wind.isNotNull(), floor(clamp(wind, 0, max_wind_kph) / 10)),
    }
    return (
        bookings.join(get_final_delays(shipments), "shipment_id", "left")
        .withColumns({name: bucket.cast("string") for name, bucket in buckets.items()})
        .select(
            "shipment_id",
            "created_at",
            *FEATURES,
            (col("delay_days") > 0).alias("late"),
        )
    )


def predict_lateness(
    examples: DataFrame,
    holdout_start: date,
    model_path: str,
    limits: TrainingLimits = TrainingLimits(),
) -> DataFrame:
    """Train on deliveries booked before ``holdout_start`` and score all later bookings."""
    before_holdout = col("created_at") < utc_literal(holdout_start)
    train_df = examples.filter(before_holdout & col("late").isNotNull())
    scored = train_and_score(
        train_df.withColumn("label", col("late").cast("double")),
        examples.filter(~before_holdout),
        FEATURES,
        LogisticRegression,
        SHRINKAGE,
        model_path,
        limits,
    )
    probability = coalesce("estimate", lit(0.5))
    return scored.select("shipment_id", "late", probability.alias("late_probability"))


def predict_late_delivery(
    spark: SparkSession,
    data_dir: str,
    output: str,
    holdout_start: date,
    as_of: date,
    max_iterations: int = TrainingLimits.max_iterations,
    max_hash_bits: int = TrainingLimits.max_hash_bits,
) -> dict:
    """Predict each shipment's probability of late delivery at booking time.

    Writes ``model``, ``predictions`` for bookings from ``holdout_start`` onwards, and ``quality``
    metrics for those that have since been delivered.
    """
    limits = TrainingLimits(max_iterations, max_hash_bits=max_hash_bits)
    with staged(spark, output) as staging:
        examples = build_booking_features(
            SHIPMENT_REGISTRY.load(spark, data_dir),
            clean_shipments(RAW_SHIPMENTS.load(spark, data_dir), as_of),
            WEATHER_PAYLOADS.load(spark, data_dir),
        )
        predictions = predict_lateness(
            materialize(examples), holdout_start, f"{staging}/model", limits
        )
        labelled = write_predictions(predictions, staging).dropna()
        labelled = labelled.withColumn("label", col("late").cast("double"))
        metrics = labelled.agg(
            count("*").alias("held_out"),
            avg("label").alias("late_share"),
            avg("late_probability").alias("mean_probability"),
        ).first()
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="late_probability")
        auc = evaluator.evaluate(labelled) if metrics.held_out else None
        return report_metrics(spark, staging, **metrics.asDict(), area_under_roc=auc)
