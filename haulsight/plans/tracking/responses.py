"""Classify and validate logged responses from the tracking service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    length,
    lit,
    rint,
    struct,
    when,
)

from haulsight.functions.evaluation import evaluate_once
from haulsight.functions.json_values import parse_json
from haulsight.functions.rules import (
    MALFORMED_PAYLOAD,
    REASONS_COLUMN,
    accepted,
    failed_rule_codes,
    require,
)

OK = "ok"
RATE_LIMITED = "rate_limited"
AUTH_ERROR = "auth_error"
SERVER_ERROR = "server_error"
UNEXPECTED = "unexpected"
BAD_BODY = "bad_body"

DEFAULT_RETRY_AFTER_S = 60
MIN_ID_LENGTH = 3


def status_class() -> Column:
    """Classify a response by its ``status_code`` alone. Only 200 is a success."""
    code = col("status_code")
    return (
        when(code == 200, OK)
        .when(code == 429, RATE_LIMITED)
        .when(code.isin(401, 403), AUTH_ERROR)
        .when(code >= 500, SERVER_ERROR)
        .otherwise(UNEXPECTED)
    )


def classify_responses(attempts: DataFrame) -> DataFrame:
    """Add ``response_class``, ``retriable``, ``retry_after`` and ``message`` to logged attempts.

    A response whose body is required but cannot be parsed is 'bad_body' and is not retried.
    """
    parsed, body = parse_json(attempts, "body")
    response_class = col("response_class")
    code = col("status_code")
    is_body_valid = (
        (response_class == UNEXPECTED)
        | body.is_object()
        | ((response_class == OK) & ~body.is_absent())
    )
    requested_delay = body["retry_after"].whole_number()
    retry_after = when(requested_delay >= 0, requested_delay).otherwise(
        DEFAULT_RETRY_AFTER_S
    )
    error = body["error"].text()
    rate_limit_message = format_string("Rate limited, retry after %ds", "retry_after")
    detail = (
        when(response_class == RATE_LIMITED, rate_limit_message)
        .when(response_class == AUTH_ERROR, coalesce(error, lit("Auth failed")))
        .when(response_class == SERVER_ERROR, coalesce(error, lit("Server error")))
        .when(
            response_class == UNEXPECTED, format_string("Unexpected status: %d", code)
        )
    )
    return (
        parsed.withColumn("response_class", status_class())
        .withColumn(
            "response_class",
            evaluate_once(when(is_body_valid, response_class).otherwise(BAD_BODY)),
        )
        .withColumn("retry_after", when(response_class == RATE_LIMITED, retry_after))
        .select(
            *attempts.columns,
            response_class,
            response_class.isin(RATE_LIMITED, SERVER_ERROR).alias("retriable"),
            "retry_after",
            concat(lit("HTTP "), code, lit(": "), detail).alias("message"),
        )
    )


def check_response_schema(responses: DataFrame) -> DataFrame:
    """Validate each ``body`` as a shipment record.

    Adds ``rejection_reasons`` and, for a valid body, its fields as the struct ``record``.
    """
    parsed, body = parse_json(responses, "body")
    fields = struct(
        *[
            body[name].text().alias(name)
            for name in ("shipment_id", "carrier", "status")
        ],
        body["delay_days"].whole_number(quoted=True).alias("delay_days"),
    )
    record, delay = col("record"), col("_delay")
    rejection_reasons = failed_rule_codes(
        require(length(record["shipment_id"]) >= MIN_ID_LENGTH, "INVALID_SHIPMENT_ID"),
        require(record["carrier"].isNotNull(), "INVALID_CARRIER"),
        require(record["status"].isNotNull(), "INVALID_STATUS"),
        require((delay >= 0) & (delay == rint(delay)), "INVALID_DELAY"),
    )
    return (
        parsed.withColumns(
            {"record": fields, "_delay": body["delay_days"].number(quoted=True)}
        )
        .withColumn(
            REASONS_COLUMN,
            evaluate_once(
                when(body.is_object(), rejection_reasons).otherwise(MALFORMED_PAYLOAD)
            ),
        )
        .select(
            *responses.columns, REASONS_COLUMN, when(accepted(), record).alias("record")
        )
    )
