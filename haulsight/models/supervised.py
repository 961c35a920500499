"""Shared utilities for supervised models: training, persistence, scoring and metrics reporting."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    lit,
    percentile_approx,
)

from haulsight.functions.numeric import exact_sum, ratio
from haulsight.sources.formats import write_files
from haulsight.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingLimits:
    """Stopping criteria and maximum feature hash size, in bits, for training a linear model."""

    max_iterations: int = 200
    tolerance: float = 1e-4
    max_hash_bits: int = 22


def warn_if_not_converged(model_name: str, converged: bool, iterations: int) -> None:
    """Log a warning if training reached its iteration limit without converging."""
    if not converged:
        log.warning(
            "The fit of %s stopped unconverged after %d iterations",
            model_name,
            iterations,
        )


def _to_weighted_examples(train_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate duplicate examples into weighted rows, which yield the same linear model."""
    mean_label = (
        []
        if "label" in keys
        else [ratio(exact_sum("label"), count("*")).alias("label")]
    )
    weighted = train_df.groupBy(*keys).agg(count("*").alias("weight"), *mean_label)
    return weighted.sortWithinPartitions(*keys)


def _num_hash_features(num_categories: int, max_bits: int) -> int:
    """Return a hash space size that keeps collisions rare, capped at ``2 ** max_bits``."""
    bits = (4 * num_categories + 1000).bit_length()
    if bits > max_bits:
        log.warning(
            "%d categories must share %d hashed features", num_categories, 2**max_bits
        )
    return 2 ** min(bits, max_bits)


def train_and_score(
    train_df: DataFrame,
    scoring_df: DataFrame,
    features: Sequence[str],
    estimator_cls: type[LinearRegression | LogisticRegression],
    shrinkage: float,
    model_path: str,
    limits: TrainingLimits = TrainingLimits(),
) -> DataFrame:
    """Fit and save a linear model of ``label``; reload it to add ``estimate`` to ``scoring_df``.

    String features are hashed, so no vocabulary is collected and null or unseen categories have
    no effect. ``shrinkage`` is roughly the row count at which a category's coefficient is shrunk
    by half. ``estimate`` is a probability for classifiers, and null if ``train_df`` is empty.
    """
    is_classifier = estimator_cls is LogisticRegression
    examples, metrics = materialize_with_metrics(
        _to_weighted_examples(
            train_df, [*features, "label"] if is_classifier else features
        ),
        rows=F.sum("weight"),
        categories=sum(approx_count_distinct(name) for name in features),
    )
    if not metrics["rows"]:
        log.warning(
            "There is nothing to learn from, so no model is saved at %s", model_path
        )
        return scoring_df.withColumn("estimate", lit(None).cast("double"))
    num_features = _num_hash_features(metrics["categories"], limits.max_hash_bits)
    reg_param = shrinkage / metrics["rows"]
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=num_features
    )
    estimator = estimator_cls(
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        maxIter=limits.max_iterations,
        tol=limits.tolerance,
    )
    model = Pipeline(stages=[hasher, estimator]).fit(examples)
    iterations = model.stages[-1].summary.totalIterations
    warn_if_not_converged(model_path, iterations < limits.max_iterations, iterations)
    model.save(model_path)

    scored = PipelineModel.load(model_path).transform(scoring_df)
    estimate = (
        vector_to_array(col("probability"))[1] if is_classifier else col("prediction")
    )
    return scored.select(*scoring_df.columns, estimate.alias("estimate"))


def approx_median(values: Column) -> Column:
    """Return an approximate median aggregate with a relative rank error of at most 1/10,000."""
    return percentile_approx(values, 0.5)


def write_predictions(predictions: DataFrame, output: str) -> DataFrame:
    """Write the ``predictions`` table and read it back."""
    write_files(predictions, f"{output}/predictions")
    return read_predictions(predictions.sparkSession, output)


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions written by a model job."""
    return spark.read.parquet(f"{output}/predictions")


def report_metrics(spark: SparkSession, output: str, **metrics: float | None) -> dict:
    """Log holdout metrics, write them as JSON to the ``quality`` directory and return them."""
    log.info("Held-out quality of the model in %s: %s", output, metrics)
    columns = [lit(value).cast("double").alias(name) for name, value in metrics.items()]
    write_files(
        spark.range(1, numPartitions=1).select(*columns), f"{output}/quality", "json"
    )
    return metrics
