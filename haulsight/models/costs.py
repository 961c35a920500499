"""Shipping cost models: carrier tariff estimation and imputation of costs missing from the feed."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    expm1,
    greatest,
    lit,
    log1p,
    lower,
    regr_intercept,
    regr_slope,
    sort_array,
    sqrt,
    upper,
    var_pop,
    when,
)

from haulsight.functions.numeric import clamp
from haulsight.models.supervised import (
    TrainingLimits,
    approx_median,
    report_metrics,
    write_predictions,
    train_and_score,
)
from haulsight.plans.feed.quality import MAX_COST, MIN_COST, clean_shipments
from haulsight.plans.feed.state import current_rows
from haulsight.plans.pages.records import current_records
from haulsight.sources.outputs import staged
from haulsight.sources.scratch import materialize
from haulsight.sources.tables import RAW_SHIPMENTS

FEATURES = ("carrier", "origin", "destination", "city_pair", "local")
SHRINKAGE = 3.0


def fit_tariffs(flat_records: DataFrame, min_bills: int = 5) -> DataFrame:
    """Fit each carrier service's flat fee and rate per kilometre to its bills by least squares.

    Simple linear regression needs only a few moments, so one aggregation fits every service.
    """
    charge = col("base_charge")
    distance = col("distance_km")
    service_keys = ["carrier_code", "service_type"]
    bills = current_records(
        flat_records, *service_keys, "distance_km", "base_charge"
    ).dropna()
    slope = regr_slope(charge, distance)
    residual_variance = var_pop(charge) - slope * covar_pop(charge, distance)
    return (
        bills.groupBy(*service_keys)
        .agg(
            count("*").alias("shipments"),
            regr_intercept(charge, distance).alias("flat_fee"),
            slope.alias("rate_per_km"),
            sqrt(greatest(residual_variance, lit(0.0))).alias("rmse"),
            (F.min(distance) < F.max(distance)).alias("_varied"),
        )
        .filter((col("shipments") >= min_bills) & col("_varied"))
        .drop("_varied")
    )


def _is_training_row(holdout_start: date) -> Column:
    return col("cost_usd").isNotNull() & (col("feed_date") < holdout_start)


def estimate_costs(
    current_shipments: DataFrame,
    holdout_start: date,
    model_path: str,
    limits: TrainingLimits = TrainingLimits(),
) -> DataFrame:
    """Train on costs known before ``holdout_start`` and predict costs for all other rows.

    Both directions of a route share a coefficient, since they cover the same distance. The cost
    is log-transformed to limit the influence of outliers from misplaced decimal points.
    """
    origin = lower("origin")
    destination = lower("destination")
    examples = current_shipments.withColumns(
        {
            "carrier": upper("carrier"),
            "origin": origin,
            "destination": destination,
            "city_pair": sort_array(array(origin, destination)).cast("string"),
            "local": origin == destination,
        }
    )
    scored = train_and_score(
        examples.filter(_is_training_row(holdout_start)).withColumn(
            "label", log1p("cost_usd")
        ),
        examples.filter(~_is_training_row(holdout_start)),
        FEATURES,
        LinearRegression,
        SHRINKAGE,
        model_path,
        limits,
    )
    estimate = clamp(expm1("estimate"), MIN_COST, MAX_COST)
    return scored.select("shipment_id", "cost_usd", estimate.alias("estimated_cost"))


def estimate_missing_costs(
    spark: SparkSession,
    data_dir: str,
    output: str,
    holdout_start: date,
    as_of: date,
    max_iterations: int = TrainingLimits.max_iterations,
    max_hash_bits: int = TrainingLimits.max_hash_bits,
) -> dict:
    """Impute missing costs in clean rows, since missing costs silently understate revenue.

    Writes ``model`` and ``predictions``. Rows from ``holdout_start`` onwards are also scored,
    and ``quality`` compares their error against a median-cost baseline.
    """
    limits = TrainingLimits(max_iterations, max_hash_bits=max_hash_bits)
    with staged(spark, output) as staging:
        shipments = clean_shipments(RAW_SHIPMENTS.load(spark, data_dir), as_of)
        current_shipments = materialize(
            current_rows(shipments, "carrier", "origin", "destination", "cost_usd")
        )
        estimates = estimate_costs(
            current_shipments, holdout_start, f"{staging}/model", limits
        )
        predictions = write_predictions(estimates, staging)
        cost = col("cost_usd")
        median = (
            current_shipments.filter(_is_training_row(holdout_start))
            .agg(approx_median(cost))
            .first()[0]
        )
        metrics = predictions.agg(
            count(cost).alias("held_out"),
            approx_median(F.abs(cost - col("estimated_cost"))).alias(
                "median_absolute_error"
            ),
            approx_median(F.abs(cost - lit(median))).alias("baseline_error"),
            F.sum(when(cost.isNull(), col("estimated_cost"))).alias(
                "revenue_recovered"
            ),
        )
        return report_metrics(spark, staging, **metrics.first().asDict())
