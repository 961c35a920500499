"""Shipment state derived from a clean feed with duplicates, updates and late-arriving rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    lower,
    row_number,
    struct,
    upper,
    when,
)

from haulsight.functions.numeric import EXACT_DECIMAL_TYPE, exact_difference
from haulsight.functions.rules import failed_rule_codes, require
from haulsight.operators.keyed import last_per_key
from haulsight.plans.feed.quality import FEED_COLUMNS

# Order by business date first so a late-arriving row for an earlier date can't replace a newer one.
RECENCY_ORDER = ("feed_date", "line_id")

COST_TOLERANCE = 0.005


def current_rows(shipments: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per shipment. Pass ``columns`` to prune the rest before the shuffle."""
    if columns:
        shipments = shipments.select("shipment_id", *RECENCY_ORDER, *columns)
    return last_per_key(shipments, ["shipment_id"], RECENCY_ORDER)


def status_history(shipments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each shipment's carrier and lowercased status.

    Only the last row per shipment and day is kept, so the windows see at most one row per day.
    ``valid_to`` is exclusive, and null for the current version.
    """
    states_df = shipments.select(
        "shipment_id", *RECENCY_ORDER, "carrier", lower("status").alias("status")
    )
    daily_df = last_per_key(states_df, ["shipment_id", "feed_date"], ["line_id"])
    window = Window.partitionBy("shipment_id").orderBy("feed_date")
    state = struct("carrier", "status")
    has_changed = ~state.eqNullSafe(lag(state).over(window))
    changes_df = daily_df.withColumn("changed", has_changed).filter("changed")
    return changes_df.select(
        "shipment_id",
        row_number().over(window).cast("bigint").alias("version_no"),
        "carrier",
        "status",
        col("feed_date").alias("valid_from"),
        lead("feed_date").over(window).alias("valid_to"),
    )


def double_counted_revenue(shipments: DataFrame) -> DataFrame:
    """Compute current and double-counted rows and revenue per carrier.

    A row counts as resent if it has a later duplicate on the same feed date, and as superseded if
    it is neither resent nor current. Rows are pre-aggregated by shipment and carrier before the
    window identifies the current one.
    """
    cost = coalesce(col("cost_usd").cast(EXACT_DECIMAL_TYPE), lit(0))
    versions_df = shipments.groupBy("feed_date", *FEED_COLUMNS).agg(
        count("*").alias("rows"),
        F.sum(cost).alias("revenue"),
        F.max("line_id").alias("line_id"),
    )
    shipment_carrier_df = versions_df.groupBy("shipment_id", "carrier").agg(
        count("*").alias("versions"),
        F.sum("rows").alias("rows"),
        F.sum("revenue").alias("revenue"),
        F.max(struct(*RECENCY_ORDER, cost.alias("cost"))).alias("newest"),
    )
    is_current = col("newest") == F.max("newest").over(
        Window.partitionBy("shipment_id")
    )
    current_revenue = F.sum(when(col("current"), col("newest.cost")).otherwise(0))
    return (
        shipment_carrier_df.withColumn("current", is_current)
        .filter(col("carrier").isNotNull())
        .groupBy("carrier")
        .agg(
            count_if("current").alias("current_rows"),
            (F.sum("rows") - F.sum("versions")).alias("resent_rows"),
            (F.sum("versions") - count_if("current")).alias("superseded_rows"),
            current_revenue.cast("double").alias("current_revenue"),
            (F.sum("revenue") - current_revenue).cast("double").alias("excess_revenue"),
        )
    )


def reconcile_with_registry(shipments: DataFrame, registry: DataFrame) -> DataFrame:
    """Classify shipments in either source: 'feed_only', 'registry_only', 'differs' or 'agrees'."""
    fields = ["carrier", "status", "origin", "destination", "cost_usd"]

    def nest_fields(df: DataFrame, alias: str) -> DataFrame:
        return df.select("shipment_id", struct(*fields).alias(alias))

    def check_match(field: str, feed_value: Column) -> Column:
        return require(feed_value == col(f"registry.{field}"), field)

    feed_col = col("feed")
    registry_col = col("registry")
    cost_diff = F.abs(exact_difference(feed_col["cost_usd"], registry_col["cost_usd"]))
    differing_fields = failed_rule_codes(
        check_match("carrier", upper(feed_col["carrier"])),
        check_match("status", lower(feed_col["status"])),
        check_match("origin", feed_col["origin"]),
        check_match("destination", feed_col["destination"]),
        require(cost_diff <= COST_TOLERANCE, "cost_usd"),
    )
    in_both_sources = feed_col.isNotNull() & registry_col.isNotNull()
    match_status = (
        when(registry_col.isNull(), "feed_only")
        .when(feed_col.isNull(), "registry_only")
        .when(col("differing_fields") == "", "agrees")
        .otherwise("differs")
    )
    return (
        nest_fields(current_rows(shipments, *fields), "feed")
        .join(nest_fields(registry, "registry"), "shipment_id", "full")
        .withColumn("differing_fields", when(in_both_sources, differing_fields))
        .select(
            "shipment_id",
            match_status.alias("verdict"),
            "differing_fields",
            feed_col["cost_usd"].alias("feed_cost"),
            registry_col["cost_usd"].alias("registry_cost"),
        )
    )
