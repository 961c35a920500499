"""Queries on the carrier pages in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from haulsight.period import PERIOD_END_TIME, FIRST_DAY, LAST_DAY
from haulsight.plans.pages import billing, deliveries, exports, records, scans, transit
from haulsight.sources.tables import CARRIER_PAGES, CARRIERS


def load_flat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flattened records from all carrier pages, including duplicates."""
    return records.flatten_shipments(CARRIER_PAGES.load(spark, data_dir))


def explode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each page into one row per shipment record, serialized as JSON."""
    items_df = records.explode_pages(CARRIER_PAGES.load(spark, data_dir))
    return items_df.select(
        "page_id", "item_no", to_json("record").alias("record")
    ).distinct()


def flatten_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each page's shipment records into 18 columns, with the fetch timestamp."""
    return load_flat_records(spark, data_dir).distinct()


def preview_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, carrier, status, origin and total charge of each record."""
    deduped_df = load_flat_records(spark, data_dir).dropDuplicates(
        ["page_id", "item_no"]
    )
    return records.preview_shipments(deduped_df)


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each paginated export for missing pages and records."""
    return exports.page_completeness(CARRIER_PAGES.load(spark, data_dir))


def charge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills whose total is not the sum of base charge, fuel surcharge and tax."""
    return billing.charge_audit(load_flat_records(spark, data_dir))


def order_otif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each order was delivered on time and in full."""
    return billing.order_otif(load_flat_records(spark, data_dir))


def reshipment_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each replacement shipment back to the original."""
    return billing.reshipment_chains(load_flat_records(spark, data_dir))


def tracking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's deduplicated scans in order."""
    return scans.tracking_events(CARRIER_PAGES.load(spark, data_dir))


def sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's actual transit times with its SLA."""
    journeys_df = scans.build_journeys(
        CARRIER_PAGES.load(spark, data_dir), "carrier_code"
    )
    return transit.sla_compliance(journeys_df, CARRIERS.load(spark, data_dir))


def hub_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipment dwell times at each hub."""
    return transit.hub_dwell_times(
        scans.extract_distinct_scans(CARRIER_PAGES.load(spark, data_dir))
    )


def stalled_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undelivered shipments with no scan in the last three days of the period."""
    scans_df = scans.extract_scans(CARRIER_PAGES.load(spark, data_dir))
    return transit.stalled_shipments(scans_df, PERIOD_END_TIME)


def in_flight_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments picked up, delivered and in transit on each day of the period."""
    journeys_df = scans.build_journeys(CARRIER_PAGES.load(spark, data_dir))
    return transit.in_flight_by_day(journeys_df, FIRST_DAY, LAST_DAY)


def audit_reported_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries whose reported delay does not match the carrier's scans."""
    return deliveries.audit_reported_delays(CARRIER_PAGES.load(spark, data_dir))


def delivery_time_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative share delivered by each transit day, per carrier and service."""
    return deliveries.delivery_time_curves(
        CARRIER_PAGES.load(spark, data_dir), PERIOD_END_TIME
    )
