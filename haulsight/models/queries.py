"""Query entry points that fit each model to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.models import (
    anomalies,
    consensus,
    costs,
    lateness,
    segments,
    transit_time,
    volume,
)
from haulsight.models.supervised import read_predictions
from haulsight.period import PERIOD_END_TIME, FORECAST_START, HOLDOUT_START, LAST_DAY
from haulsight.plans.feed.queries import load_clean_shipments
from haulsight.plans.pages.queries import load_flat_records
from haulsight.plans.vendors.queries import load_normalised_responses
from haulsight.sources.scratch import materialize, new_scratch_path
from haulsight.sources.tables import CARRIER_PAGES, SHIPMENT_REGISTRY


def fit_carrier_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier service's flat fee and rate per kilometre from its bills."""
    return costs.fit_tariffs(load_flat_records(spark, data_dir))


def predict_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of late delivery for shipments booked in the last month."""
    output = new_scratch_path(spark, "late-delivery")
    lateness.predict_late_delivery(spark, data_dir, output, HOLDOUT_START, LAST_DAY)
    return read_predictions(spark, output)


def predict_transit_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual transit times for shipments picked up in the last month."""
    output = new_scratch_path(spark, "transit-hours")
    transit_time.predict_transit_hours(spark, data_dir, output, HOLDOUT_START)
    return read_predictions(spark, output)


def estimate_missing_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing shipment costs, and score the last month's shipments for validation."""
    output = new_scratch_path(spark, "missing-costs")
    costs.estimate_missing_costs(spark, data_dir, output, HOLDOUT_START, LAST_DAY)
    return read_predictions(spark, output)


def forecast_carrier_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual bookings per carrier for the last two weeks of the period."""
    return volume.forecast_volume(
        SHIPMENT_REGISTRY.load(spark, data_dir), FORECAST_START
    )


def segment_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes into five segments by volume, delay and cost."""
    return segments.segment_routes(load_clean_shipments(spark, data_dir))


def infer_true_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each poll's most likely true status, weighting vendors by estimated reliability."""
    polls = materialize(
        consensus.aggregate_poll_votes(load_normalised_responses(spark, data_dir))
    )
    return consensus.infer_true_statuses(polls, consensus.Consensus.fit(polls))


def vendor_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's status confusion matrix from inter-vendor agreement."""
    polls = consensus.aggregate_poll_votes(load_normalised_responses(spark, data_dir))
    return consensus.build_reliability_table(spark, consensus.Consensus.fit(polls))


def detect_odd_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score anomalies in each shipment's scan sequence and timing, relative to its route."""
    return anomalies.score_journey_anomalies(
        CARRIER_PAGES.load(spark, data_dir), PERIOD_END_TIME
    )
