"""Profile the JSON fields in vendor payloads to detect unannounced schema drift."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, explode, first, lit

from haulsight.functions.json_values import JsonValue, parse_json
from haulsight.sources.scratch import materialize, materialize_with_metrics

_SHAPE_COLUMNS = ["source_vendor", "shape_id", "answers", "first_seen", "last_seen"]


def _group_by_shape(responses: DataFrame) -> DataFrame:
    """Return one row per vendor and payload schema, with a sample payload in ``value``."""
    parsed, payload = parse_json(
        responses.dropDuplicates(["poll_id", "source_vendor"]), "payload"
    )
    return (
        parsed.filter(payload.is_object())
        .groupBy("source_vendor", payload.shape().alias("shape"))
        .agg(
            F.min("poll_id").alias("shape_id"),
            count("*").alias("answers"),
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
            first(payload.cast("variant")).alias("value"),
        )
        .drop("shape")
    )


def _explode_members(objects: DataFrame) -> DataFrame:
    """Explode each JSON object in ``value`` by one level, returning one row per field."""
    value = JsonValue(col("value"))
    fields = objects.select(
        *_SHAPE_COLUMNS,
        "path",
        explode(value.cast("map<string,variant>")).alias("name", "value")
    )
    path = concat_ws(".", "path", "name").alias("path")
    return fields.select(
        *_SHAPE_COLUMNS, path, value.type_name().alias("json_type"), "value"
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Report the frequency and first/last seen times of each field path and JSON type per vendor.

    Nested objects are traversed to any depth; arrays are not traversed. Payloads are grouped by
    schema first, so only one sample per schema is flattened.
    """
    schemas = materialize(_group_by_shape(responses))
    objects = schemas.withColumn("path", lit(None).cast("string"))
    levels = []
    is_object = col("json_type") == "object"
    while True:
        level, metrics = materialize_with_metrics(
            _explode_members(objects), objects=count_if(is_object)
        )
        levels.append(level.drop("value"))
        if not metrics["objects"]:
            break
        objects = level.filter(is_object)

    totals = schemas.groupBy("source_vendor").agg(F.sum("answers").alias("total"))
    # Deduplicate because a field name containing a dot can produce the same path twice in a payload.
    fields = reduce(DataFrame.unionByName, levels).distinct()
    return (
        fields.join(totals, "source_vendor")
        .groupBy("source_vendor", "path", "json_type")
        .agg(
            F.sum("answers").alias("answers"),
            (F.sum("answers") / F.max("total")).alias("share"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
