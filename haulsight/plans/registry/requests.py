"""Validate and process shipment create requests.

The first valid request for an unregistered id creates the shipment. Ids are matched exactly,
requests are ordered by ``request_id``, and an invalid request does not reserve its shipment id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnan,
    length,
    lit,
    struct,
    upper,
    when,
)

from haulsight.functions.rules import (
    REASONS_COLUMN,
    accepted,
    failed_rule_codes,
    require,
)
from haulsight.functions.text import map_lookup, strip
from haulsight.operators.skew import salted_join

MIN_ID_LENGTH, MAX_ID_LENGTH = 3, 20
MIN_PLACE_LENGTH = 2

# HTTP status code for each outcome.
HTTP_STATUS = {"created": 201, "duplicate": 409, "invalid": 422}


def _apply_validation_rules(requests: DataFrame, carriers: DataFrame) -> DataFrame:
    id_length = length("shipment_id")
    cost = col("cost_usd")
    rejection_reasons = failed_rule_codes(
        require(id_length.between(MIN_ID_LENGTH, MAX_ID_LENGTH), "INVALID_SHIPMENT_ID"),
        require(col("code").isNotNull(), "INVALID_CARRIER"),
        require(length("origin") >= MIN_PLACE_LENGTH, "INVALID_ORIGIN"),
        require(length("destination") >= MIN_PLACE_LENGTH, "INVALID_DESTINATION"),
        require((cost > 0) & ~isnan(cost), "INVALID_COST"),
    )
    return (
        requests.withColumn("carrier", upper(strip(col("carrier"))))
        .join(carriers.select("code"), col("carrier") == col("code"), "left")
        .select(*requests.columns, rejection_reasons.alias(REASONS_COLUMN))
    )


def validate_requests(requests: DataFrame, carriers: DataFrame) -> DataFrame:
    """Deduplicate requests, trim and upper-case the carrier, and add all rejection reasons."""
    return _apply_validation_rules(requests.dropDuplicates(["request_id"]), carriers)


def admit_requests(
    requests: DataFrame, registry: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Validate requests and add ``outcome`` (created, duplicate, invalid) and ``http_status``.

    The first valid request per shipment is found by aggregation and joined back on ``request_id``,
    so a hot ``shipment_id`` never sends all its requests to one task.
    """
    first_valid_requests = (
        _apply_validation_rules(requests, carriers)
        .filter(accepted())
        .groupBy("shipment_id")
        .agg(F.min("request_id").alias("request_id"))
        .join(registry.select("shipment_id"), "shipment_id", "left_anti")
        .select("request_id", lit(True).alias("_wins"))
    )
    outcome = (
        when(~accepted(), "invalid")
        .when(col("_wins"), "created")
        .otherwise("duplicate")
    )
    return (
        validate_requests(requests, carriers)
        .join(first_valid_requests, "request_id", "left")
        .withColumn("outcome", outcome)
        .withColumn("http_status", map_lookup(col("outcome"), HTTP_STATUS))
        .drop("_wins")
    )


def build_new_shipments(decisions: DataFrame) -> DataFrame:
    """Build registry rows, with ``request_id``, for the 'created' outcomes of ``admit_requests``."""
    return decisions.filter(col("outcome") == "created").select(
        "shipment_id",
        "carrier",
        lit("pending").alias("status"),
        "origin",
        "destination",
        "cost_usd",
        col("received_at").alias("created_at"),
        "request_id",
    )


def register_shipments(
    requests: DataFrame, registry: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Return the registry with ``requests`` applied, without writing it."""
    new_shipments = build_new_shipments(admit_requests(requests, registry, carriers))
    return registry.unionByName(new_shipments.select(*registry.columns))


def track_invalid_request_outcomes(
    requests: DataFrame, registry: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Return the resolution state of each shipment id with an invalid request.

    ``state`` is 'already_registered' if the id existed before its first invalid request,
    'corrected' if a later request created it, and otherwise 'unresolved'.
    """
    request_id = col("request_id")
    rejection_summary = (
        validate_requests(requests.dropna(subset=["shipment_id"]), carriers)
        .groupBy("shipment_id")
        .agg(
            count_if(~accepted()).alias("invalid_requests"),
            F.min(when(~accepted(), request_id)).alias("first_invalid_id"),
            F.min(when(accepted(), request_id)).alias("_first_valid_id"),
        )
        .filter(col("invalid_requests") > 0)
    )
    first_valid_id = col("_first_valid_id")
    registered = registry.select("shipment_id", lit(True).alias("_registered"))
    already_registered = col("_registered") | (first_valid_id < col("first_invalid_id"))
    state = (
        when(already_registered, "already_registered")
        .when(first_valid_id.isNotNull(), "corrected")
        .otherwise("unresolved")
    )
    return (
        rejection_summary.join(registered, "shipment_id", "left")
        .withColumn("state", state)
        .withColumn("corrected_by", when(col("state") == "corrected", first_valid_id))
        .drop("_first_valid_id", "_registered")
    )


def find_duplicate_bookings(registry: DataFrame) -> DataFrame:
    """Find shipments whose id differs from an older one only in case or surrounding whitespace.

    ``same_details`` is true if the normalised carrier, origin and destination also match.
    """

    def normalise(name: str) -> Column:
        return upper(strip(col(name)))

    details = array(*map(normalise, ("carrier", "origin", "destination")))
    normalised = registry.withColumns(
        {"lookalike": normalise("shipment_id"), "details": details}
    )
    oldest = F.min(struct("created_at", "shipment_id", "details"))
    originals = normalised.groupBy("lookalike").agg(
        oldest.alias("original"), count("*").alias("ids")
    )
    return (
        salted_join(
            normalised, originals.filter(col("ids") > 1), ["lookalike"], "inner"
        )
        .filter(col("shipment_id") != col("original.shipment_id"))
        .select(
            "shipment_id",
            col("original.shipment_id").alias("original_id"),
            "created_at",
            "cost_usd",
            (col("details") == col("original.details")).alias("same_details"),
        )
    )
