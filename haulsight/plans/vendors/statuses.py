"""Normalise vendor-specific responses to a common schema."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    coalesce,
    col,
    count_distinct,
    lit,
    struct,
    upper,
    when,
)

from haulsight.functions.evaluation import evaluate_once
from haulsight.functions.json_values import JsonValue, parse_json
from haulsight.functions.text import map_lookup

UNKNOWN = "unknown"

# The statuses that all vendors can report.
DEFINITE_STATUSES = ("in_transit", "delayed", "delivered")


@dataclass(frozen=True)
class Vendor:
    """JSON paths of the shipment ID and status in a vendor's payload.

    If ``sends_codes`` is true, status codes are matched case-insensitively against
    ``DEFINITE_STATUSES`` and unmatched codes map to 'unknown'. Otherwise the status is unchanged.
    """

    name: str
    id_path: str
    status_path: str
    id_required: bool = False
    sends_codes: bool = True

    def parents(self) -> list[str]:
        """Return the paths of all ancestor objects of the ID and status fields."""
        paths = [path.split(".") for path in (self.id_path, self.status_path)]
        return sorted(
            {".".join(path[:depth]) for path in paths for depth in range(1, len(path))}
        )


VENDOR_A = Vendor(
    "vendor_a", "id", "current_status", id_required=True, sends_codes=False
)
VENDOR_B = Vendor("vendor_b", "shipmentRef", "trackingState")
VENDOR_C = Vendor("vendor_c", "shipment.identifier", "shipment.state.code")
VENDORS = (VENDOR_A, VENDOR_B, VENDOR_C)


def _read(vendor: Vendor, payload: JsonValue) -> Column:
    """Extract the ID and status as a struct; a malformed payload yields a null struct or field."""
    id_field = payload[vendor.id_path]
    status_field = payload[vendor.status_path]
    shipment_id = id_field.text()
    if not vendor.id_required:
        shipment_id = id_field.or_if_absent(shipment_id, UNKNOWN)
    fields = struct(
        shipment_id.alias("id"),
        status_field.or_if_absent(status_field.text(), UNKNOWN).alias("status"),
        lit(vendor.sends_codes).alias("coded"),
    )
    parent_checks = [
        payload[path].is_object() | payload[path].is_absent()
        for path in vendor.parents()
    ]
    matches_vendor = col("source_vendor") == vendor.name
    return when(
        reduce(operator.and_, [matches_vendor, payload.is_object(), *parent_checks]),
        fields,
    )


def _normalise_status_code(code: Column) -> Column:
    mapped_status = map_lookup(
        upper(code), {status.upper(): status for status in DEFINITE_STATUSES}
    )
    return coalesce(mapped_status, lit(UNKNOWN))


def normalise_responses(
    responses: DataFrame, vendors: Sequence[Vendor] = VENDORS
) -> DataFrame:
    """Add ``verdict``, ``shipment_id`` and ``normalised_status`` to every logged response.

    ``verdict`` is 'failed' for a call without a payload, 'malformed' for a payload that does not
    match its vendor's schema, and otherwise 'usable'. The other two columns are null unless the
    response is usable. All vendors are processed in a single pass with no shuffle.
    """
    parsed, payload = parse_json(responses, "payload")
    fields = col("_read")
    is_complete = fields["id"].isNotNull() & fields["status"].isNotNull()
    verdict = (
        when(is_complete, "usable").when(call_failed(), "failed").otherwise("malformed")
    )
    status = when(fields["coded"], _normalise_status_code(fields["status"])).otherwise(
        fields["status"]
    )
    vendor_fields = coalesce(*[_read(vendor, payload) for vendor in vendors])
    return parsed.withColumn("_read", evaluate_once(vendor_fields)).select(
        *responses.columns,
        verdict.alias("verdict"),
        when(is_complete, fields["id"]).alias("shipment_id"),
        when(is_complete, status).alias("normalised_status"),
    )


def call_failed() -> Column:
    """Check whether a logged call returned no payload."""
    return col("payload").isNull()


def is_usable() -> Column:
    """Check whether a normalised response was parsed successfully."""
    return col("verdict") == "usable"


def has_known_status() -> Column:
    """Check whether a normalised response has a status other than 'unknown'."""
    return col("normalised_status") != UNKNOWN


def has_definite_status() -> Column:
    """Check whether a normalised response has one of the statuses shared by all vendors."""
    return col("normalised_status").isin(*DEFINITE_STATUSES)


def precedence() -> Column:
    """Return the vendor priority for choosing among a poll's usable responses; highest wins."""
    vendor_names = lit([vendor.name for vendor in VENDORS])
    return (-array_position(vendor_names, col("source_vendor"))).alias("precedence")


def unify_vendor_status(normalised: DataFrame) -> DataFrame:
    """Return usable responses with their ``raw`` payloads, without resolving vendor conflicts."""
    columns = [
        "poll_id",
        "source_vendor",
        "requested_id",
        "shipment_id",
        "normalised_status",
    ]
    return normalised.filter(is_usable()).select(*columns, col("payload").alias("raw"))


def find_unreachable_shipments(
    responses: DataFrame, is_failed: Column | None = None
) -> DataFrame:
    """Return the polls in which no vendor returned a payload, even a malformed one.

    Pass a precomputed ``is_failed`` flag to avoid reading the payload column.
    """
    calls = responses.withColumn(
        "failed", call_failed() if is_failed is None else is_failed
    )
    return (
        calls.groupBy("poll_id", "requested_id")
        .agg(
            F.min("polled_at").alias("polled_at"),
            count_distinct(when(col("failed"), col("source_vendor"))).alias(
                "failed_calls"
            ),
            bool_and("failed").alias("_unreachable"),
        )
        .filter("_unreachable")
        .drop("_unreachable")
    )
