"""Flatten the nested shipment records in carrier pages."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode_outer, struct, when

from haulsight.functions.json_values import (
    STRING_ONLY_TYPE,
    JsonValue,
    layout,
    parse_json,
    with_parser_limit,
)
from haulsight.operators.keyed import last_per_key


class FieldMapping(NamedTuple):
    """An output column's name, data type, JSON path and default for a missing field."""

    name: str
    data_type: str
    path: str
    if_absent: float | None = None

    def member_type(self) -> str:
        """Return the type of this field in the parsed record schema."""
        return STRING_ONLY_TYPE if self.data_type == "string" else "variant"

    def column(self) -> Column:
        """Extract this field from the ``record`` struct. A JSON type mismatch yields null."""
        raw_value = col(f"record.{self.path}")
        if self.data_type == "string":
            return raw_value.cast("string").alias(self.name)
        json_value = JsonValue(raw_value)
        value = (
            json_value.number()
            if self.data_type == "double"
            else json_value.whole_number()
        )
        if self.if_absent is not None:
            value = json_value.or_if_absent(value, self.if_absent)
        return value.alias(self.name)


FIELD_MAPPINGS = (
    FieldMapping("shipment_id", "string", "id"),
    FieldMapping("reference", "string", "reference"),
    FieldMapping("status_code", "string", "status.code"),
    FieldMapping("status_updated_at", "string", "status.updated_at"),
    FieldMapping("carrier_name", "string", "carrier.name"),
    FieldMapping("carrier_code", "string", "carrier.code"),
    FieldMapping("service_type", "string", "carrier.service_type"),
    FieldMapping("origin_city", "string", "route.origin.city"),
    FieldMapping("origin_state", "string", "route.origin.state"),
    FieldMapping("destination_city", "string", "route.destination.city"),
    FieldMapping("destination_state", "string", "route.destination.state"),
    FieldMapping("distance_km", "bigint", "route.distance_km"),
    FieldMapping("estimated_delivery", "string", "route.estimated_delivery"),
    FieldMapping("base_charge", "double", "charges.base"),
    FieldMapping("fuel_surcharge", "double", "charges.fuel_surcharge", if_absent=0.0),
    FieldMapping("gst_charge", "double", "charges.gst"),
    FieldMapping("total_charge", "double", "charges.total"),
    FieldMapping("delay_days", "bigint", "delay_days", if_absent=0),
)
FLAT_SCHEMA = ", ".join(f"{field.name} {field.data_type}" for field in FIELD_MAPPINGS)
PREVIEW_COLUMNS = (
    "shipment_id",
    "carrier_code",
    "status_code",
    "origin_city",
    "total_charge",
)

RECENCY_ORDER = ("fetched_at", "page_id", "item_no")
UNPARSABLE_SCHEMA = (
    "page_id bigint, fetched_at timestamp_ntz, payload string, parser_limit string"
)

RECORD_LAYOUT = {field.path: field.member_type() for field in FIELD_MAPPINGS}


def _explode_items(pages: DataFrame, record_type: str) -> DataFrame:
    """Explode pages into one row per item, keeping one row for an empty or ``unparsable`` page."""
    parsed, payload = parse_json(pages, "payload")
    unparsable = when(
        ~payload.is_object() & payload.is_absent(), struct(*pages.columns)
    )
    exploded_items = posexplode_outer("_listed").alias("item_no", "record")
    return (
        parsed.withColumn("unparsable", unparsable)
        .withColumn("_listed", payload["shipments"].cast(f"array<{record_type}>"))
        .select("page_id", "fetched_at", "unparsable", exploded_items)
        .withColumn("item_no", col("item_no").cast("bigint"))
    )


def explode_pages(pages: DataFrame) -> DataFrame:
    """Explode ``shipments`` into one row per object, with ``item_no`` and a Variant ``record``."""
    return (
        _explode_items(pages, "variant")
        .filter(JsonValue(col("record")).is_object())
        .drop("unparsable")
    )


def parse_record_fields(
    pages: DataFrame,
    field_types: Mapping[str, str],
    predicate: Column,
    keep_unparsable: bool = False,
) -> DataFrame:
    """Parse page items into a ``record`` struct of ``field_types`` and filter by ``predicate``.

    With ``keep_unparsable``, a page with invalid JSON yields one row, with the original page in
    the ``unparsable`` column. This lets a single parse feed both the output and the quarantine.
    """
    items = _explode_items(pages, layout(field_types))
    if keep_unparsable:
        return items.filter(predicate | col("unparsable").isNotNull())
    return items.filter(predicate).drop("unparsable")


def filter_unparsable_pages(items: DataFrame) -> DataFrame:
    """Return the pages retained by ``keep_unparsable``, whose payload is null or invalid JSON."""
    return with_parser_limit(
        items.dropna(subset="unparsable").select("unparsable.*"), "payload"
    )


def flatten_shipments(pages: DataFrame, keep_unparsable: bool = False) -> DataFrame:
    """Flatten each shipment record into a row. Duplicate pages produce duplicate rows."""
    items = parse_record_fields(
        pages, RECORD_LAYOUT, col("record").isNotNull(), keep_unparsable
    )
    extra_columns = items.drop(*RECENCY_ORDER, "record").columns
    return items.select(
        *RECENCY_ORDER, *[field.column() for field in FIELD_MAPPINGS], *extra_columns
    )


def preview_shipments(flat: DataFrame) -> DataFrame:
    """Select the five preview columns from the flattened records."""
    return flat.select(*PREVIEW_COLUMNS)


def current_records(flat: DataFrame, *columns: str) -> DataFrame:
    """Return the most recently fetched record per shipment. Pass ``columns`` to read only those."""
    if columns:
        flat = flat.select("shipment_id", *RECENCY_ORDER, *columns)
    return last_per_key(
        flat.filter(col("shipment_id").isNotNull()), ["shipment_id"], RECENCY_ORDER
    )
