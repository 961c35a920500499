"""Queries on the shipment feed and office uploads in a data directory."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from haulsight.period import LAST_DAY
from haulsight.plans.feed import diagnostics, kpis, quality, state, trends, uploads
from haulsight.sources.scratch import materialize
from haulsight.sources.tables import (
    HUB_CITIES,
    RAW_SHIPMENTS,
    SHIPMENT_REGISTRY,
    SHIPMENT_UPLOADS,
)

log = logging.getLogger(__name__)


def load_clean_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return its clean rows with typed columns."""
    return quality.clean_shipments(RAW_SHIPMENTS.load(spark, data_dir), LAST_DAY)


def _load_parsed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.parse_uploads(SHIPMENT_UPLOADS.load(spark, data_dir)).drop("content")


def _apply_rule(
    trimmed_df: DataFrame, column: str, rule: Callable[[Column], Column]
) -> DataFrame:
    return trimmed_df.select("line_id", column, rule(col(column)).alias("reason"))


def strip_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the feed's string columns and replace missing-value tokens with null."""
    return quality.strip_strings(RAW_SHIPMENTS.load(spark, data_dir))


def check_shipment_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed row against the shipment ID rule only."""
    return _apply_rule(
        strip_strings(spark, data_dir), "shipment_id", quality.check_shipment_id
    )


def check_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed row against the email rule only."""
    return _apply_rule(
        strip_strings(spark, data_dir), "carrier_email", quality.check_email
    )


def check_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed row against the cost rule only."""
    return _apply_rule(strip_strings(spark, data_dir), "cost_usd", quality.check_cost)


def check_delivery_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed row against the delivery date rule only."""
    rule = partial(quality.check_delivery_date, as_of=LAST_DAY)
    return _apply_rule(strip_strings(spark, data_dir), "est_delivery", rule)


def check_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed row against the delay rule only."""
    return _apply_rule(
        strip_strings(spark, data_dir), "delay_days", quality.check_delay
    )


def tag_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all feed rows, trimmed and tagged with their rejection reasons."""
    return quality.tag_rejections(RAW_SHIPMENTS.load(spark, data_dir), LAST_DAY)


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that pass validation."""
    return quality.split_clean_and_rejected(tag_rejections(spark, data_dir))[0]


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that fail validation, with their rejection reasons."""
    return quality.split_clean_and_rejected(tag_rejections(spark, data_dir))[1]


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, clean and rejected rows per feed date and overall."""
    return quality.quality_summary(tag_rejections(spark, data_dir))


def rejections_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation failures by carrier and rule."""
    return diagnostics.rejections_by_carrier(tag_rejections(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw feed column: missing values, padding, cardinality and mode."""
    return diagnostics.profile_columns(RAW_SHIPMENTS.load(spark, data_dir))


def match_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match misspelled city names in the feed to hub cities."""
    return diagnostics.match_city_spellings(
        RAW_SHIPMENTS.load(spark, data_dir), HUB_CITIES.load(spark, data_dir)
    )


def read_uploaded_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uploaded records into one DataFrame, logging counts of unreadable files."""
    parsed_df = materialize(_load_parsed_uploads(spark, data_dir))
    by_error = uploads.filter_unreadable_uploads(parsed_df).groupBy("fault")
    for error, count, example_id in by_error.agg(
        F.count("*"), F.min("upload_id")
    ).collect():
        log.warning(
            "Skipped %d unreadable files with %s, such as upload %d",
            count,
            error,
            example_id,
        )
    return uploads.extract_uploaded_records(parsed_df)


def unreadable_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unreadable uploads with their parse errors so offices can resubmit them."""
    return uploads.filter_unreadable_uploads(_load_parsed_uploads(spark, data_dir))


def check_report_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload as input for the operations report and list what is missing."""
    return uploads.check_report_inputs(_load_parsed_uploads(spark, data_dir))


def require_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report columns from the clean rows; raise if there are no rows."""
    shipments = kpis.require_input(load_clean_shipments(spark, data_dir))
    return shipments.select("line_id", *kpis.REPORT_COLUMNS)


def carrier_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, on-time-in-full rate, delay and revenue per carrier, highest volume first."""
    return kpis.rank_carriers_by_volume(load_clean_shipments(spark, data_dir))


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, mean delay, revenue and top carrier per route."""
    return kpis.route_stats(load_clean_shipments(spark, data_dir))


def route_top_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most used carrier for each route."""
    return kpis.route_top_carrier(load_clean_shipments(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five routes by volume."""
    return kpis.top_routes(load_clean_shipments(spark, data_dir))


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, revenue, on-time-in-full rate and mean delay across the clean feed."""
    return kpis.overall_kpis(load_clean_shipments(spark, data_dir))


def flag_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rows delayed by more than three days."""
    return kpis.flag_delayed(load_clean_shipments(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by month, carrier and origin, with all subtotals."""
    return trends.kpi_cube(load_clean_shipments(spark, data_dir))


def rolling_carrier_otif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's rolling OTIF rate for the current and prior seven-day windows."""
    return trends.rolling_carrier_otif(load_clean_shipments(spark, data_dir))


def route_carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the carriers on each route by on-time rate, highest first."""
    return trends.route_carrier_ranking(load_clean_shipments(spark, data_dir))


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find costs far above the median for the same carrier and route."""
    return trends.cost_outliers(load_clean_shipments(spark, data_dir))


def double_counted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's volume and revenue from duplicate or superseded rows."""
    return state.double_counted_revenue(clean_rows(spark, data_dir))


def reconcile_feed_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the registry, reporting missing shipments and mismatched fields."""
    return state.reconcile_with_registry(
        load_clean_shipments(spark, data_dir), SHIPMENT_REGISTRY.load(spark, data_dir)
    )
