"""Billing, order and reshipment reports based on each shipment's latest flattened record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    upper,
    when,
)

from haulsight.functions.numeric import exact_difference, is_finite
from haulsight.functions.rules import holds
from haulsight.operators.graphs import find_roots
from haulsight.plans.pages.records import current_records
from haulsight.plans.pages.scans import build_journeys

ONE_CENT = 0.01
CHARGE_COLUMNS = ("base_charge", "fuel_surcharge", "gst_charge")


def charge_audit(flat_records: DataFrame) -> DataFrame:
    """Return bills that are 'incomplete', or 'overbilled' or 'underbilled' by more than a cent."""
    bills_df = current_records(
        flat_records, "carrier_code", "total_charge", *CHARGE_COLUMNS
    ).withColumn(
        "difference", exact_difference(col("total_charge"), *map(col, CHARGE_COLUMNS))
    )
    difference = col("difference")
    discrepancy_type = (
        when(difference.isNull(), "incomplete")
        .when(difference > ONE_CENT, "overbilled")
        .when(difference < -ONE_CENT, "underbilled")
    )
    audited_df = bills_df.select(
        "shipment_id",
        "carrier_code",
        discrepancy_type.alias("problem"),
        "total_charge",
        "difference",
    )
    return audited_df.filter(col("problem").isNotNull())


def settle_bills(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """Reconcile each shipment's latest bill with its booking and delivery scan.

    ``verdict`` is 'payable' only if the carrier matches the booking, the charge is within half
    a cent of the booked cost, and the shipment was scanned as delivered.
    """
    bookings_df = registry.select(
        "shipment_id", "carrier", col("cost_usd").alias("booked_cost")
    )
    carrier_code = col("carrier_code")
    billed = col("total_charge")
    booked = col("booked_cost")
    price_matches = is_finite(booked) & (
        F.abs(exact_difference(billed, booked)) <= ONE_CENT / 2
    )
    settlement_status = (
        when(col("carrier").isNull(), "unbooked")
        .when(carrier_code.isNull() | billed.isNull(), "incomplete")
        .when(carrier_code != col("carrier"), "wrong_carrier")
        .when(~price_matches, "price_differs")
        .when(col("delivered_at").isNull(), "undelivered")
        .otherwise("payable")
    )
    bills_df = build_journeys(pages, "carrier_code", "total_charge").join(
        bookings_df, "shipment_id", "left"
    )
    return bills_df.select(
        "shipment_id",
        carrier_code,
        billed,
        booked,
        "delivered_at",
        settlement_status.alias("verdict"),
    )


def is_payable() -> Column:
    """Return a predicate matching payable settled bills. All other bills are withheld."""
    return col("verdict") == "payable"


def build_carrier_statements(settled_df: DataFrame) -> DataFrame:
    """Compute the count and total amount of payable and withheld bills per carrier."""
    aggs = []
    for name, condition in (("payable", is_payable()), ("withheld", ~is_payable())):
        amount = coalesce(F.sum(when(condition, col("total_charge"))), lit(0.0))
        aggs += [
            count_if(condition).alias(f"{name}_bills"),
            amount.alias(f"{name}_amount"),
        ]
    return settled_df.groupBy("carrier_code").agg(*aggs)


def order_otif(flat_records: DataFrame) -> DataFrame:
    """Aggregate by order number; ``otif`` requires all shipments to be delivered with no delay."""
    is_delivered = upper("status_code") == "DELIVERED"
    return (
        current_records(
            flat_records, "reference", "status_code", "delay_days", "total_charge"
        )
        .filter(col("reference") != "")
        .groupBy("reference")
        .agg(
            count("*").alias("shipments"),
            count_if(is_delivered).alias("delivered"),
            bool_and(holds(is_delivered & (col("delay_days") == 0))).alias("otif"),
            F.max("delay_days").alias("max_delay_days"),
            coalesce(F.sum("total_charge"), lit(0.0)).alias("total_charge"),
        )
    )


def reshipment_chains(flat_records: DataFrame) -> DataFrame:
    """Trace each replacement to its original shipment, with the chain's depth and total charge.

    A replacement's ``reference`` is the ID of the shipment it replaces. If the references form a
    cycle, there is no original and ``looped`` is true.
    """
    nodes_df = current_records(flat_records, "reference", "total_charge").select(
        col("shipment_id").alias("node"),
        col("reference").alias("parent"),
        coalesce("total_charge", lit(0.0)).alias("weight"),
    )
    return find_roots(nodes_df).select(
        col("node").alias("shipment_id"),
        col("root").alias("original_id"),
        "depth",
        col("total").alias("chain_charge"),
        col("root").isNull().alias("looped"),
    )
