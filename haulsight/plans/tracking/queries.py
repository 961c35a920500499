"""Queries on the tracking call log in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulsight.functions.rules import REASONS_COLUMN
from haulsight.plans.tracking import responses, retries
from haulsight.sources.tables import TRACKING_ATTEMPTS


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's class, retriable flag, requested retry delay and error message."""
    classified = responses.classify_responses(TRACKING_ATTEMPTS.load(spark, data_dir))
    classification_columns = ["response_class", "retriable", "retry_after", "message"]
    return classified.select(
        "request_id", "attempt", "status_code", *classification_columns
    ).distinct()


def check_response_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each successful response against the shipment record schema."""
    successes = TRACKING_ATTEMPTS.load(spark, data_dir).filter(
        col("status_code") == 200
    )
    validated = responses.check_response_schema(successes)
    return validated.select("request_id", "attempt", REASONS_COLUMN).distinct()


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's outcome, attempt count and wait time under the retry policy."""
    return retries.retry_outcomes(TRACKING_ATTEMPTS.load(spark, data_dir))


def retry_policy_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retries sent beyond the attempt limit, after a terminal response or too early."""
    return retries.find_policy_violations(TRACKING_ATTEMPTS.load(spark, data_dir))


def retry_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the simulated outcomes and wait times of 18 retry policies."""
    policies = [
        retries.RetryPolicy(limit, base)
        for limit in range(1, 7)
        for base in (1.5, 2, 3)
    ]
    return retries.compare_policies(TRACKING_ATTEMPTS.load(spark, data_dir), policies)
