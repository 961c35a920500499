"""Flatten the weather service's nested responses into validated dashboard records."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from haulsight.functions.evaluation import evaluate_once
from haulsight.functions.json_values import JsonValue, parse_json
from haulsight.functions.rules import (
    MALFORMED_PAYLOAD,
    REASONS_COLUMN,
    accepted,
    failed_rule_codes,
    require,
)

DASHBOARD_SCHEMA = (
    "city string, region string, temp_c double, condition string, humidity_pct bigint, "
    "wind_kph double, pm2_5 double, tomorrow_max_c double, tomorrow_min_c double, "
    "tomorrow_outlook string"
)
DASHBOARD_COLUMNS = tuple(field.split()[0] for field in DASHBOARD_SCHEMA.split(","))

# Valid ranges for readings (inclusive).
TEMP_RANGE_C = (-90, 60)
HUMIDITY_RANGE_PCT = (0, 100)


def _first_forecast_day(payload: JsonValue) -> JsonValue:
    """Return the first forecast day, regardless of its date."""
    return payload["forecast.forecastday"][0]


def _is_well_formed(payload: JsonValue) -> Column:
    """Check that each parent of a dashboard field is missing or has the expected container type."""
    air_quality = payload["current.air_quality"]
    forecast_days = payload["forecast.forecastday"]
    tomorrow = _first_forecast_day(payload)
    objects = [
        payload[path]
        for path in ("location", "current", "current.condition", "forecast")
    ]
    objects += [tomorrow, tomorrow["day"], tomorrow["day.condition"]]
    return reduce(
        operator.and_,
        [
            payload.is_object(),
            *[node.is_object() | node.is_absent() for node in objects],
            air_quality.is_object() | air_quality.is_absent() | air_quality.is_null(),
            forecast_days.is_array()
            | forecast_days.is_absent()
            | forecast_days.is_null(),
        ],
    )


def _required_fields(payload: JsonValue) -> dict[str, Column]:
    """Extract required fields, using defaults for missing fields and null for type mismatches."""
    city = payload["location.name"]
    condition = payload["current.condition.text"]
    temp, humidity, wind = (
        payload["current"][name] for name in ("temp_c", "humidity", "wind_kph")
    )
    return {
        "city": city.or_if_absent(city.text(), "Unknown"),
        "temp_c": temp.or_if_absent(temp.number(quoted=True), 0.0),
        "condition": condition.or_if_absent(condition.text(), "Unknown"),
        "humidity_pct": humidity.or_if_absent(humidity.whole_number(quoted=True), 0),
        "wind_kph": wind.or_if_absent(wind.number(quoted=True), 0.0),
    }


def validate_weather(responses: DataFrame, with_observed: bool = False) -> DataFrame:
    """Add the ten dashboard columns and ``rejection_reasons`` to rows with a JSON ``payload``.

    A structurally invalid response is flagged only as MALFORMED_PAYLOAD. Missing fields always
    pass validation, so ``{}`` is valid and yields the defaults. Numeric strings count as numbers.
    ``with_observed`` adds ``observed_temp_c`` and ``observed_condition``, which have no defaults.
    """
    parsed, payload = parse_json(responses, "payload")
    forecast = _first_forecast_day(payload)["day"]
    text_fields = {
        "region": payload["location.region"],
        "tomorrow_outlook": forecast["condition.text"],
    }
    numeric_fields = {
        "pm2_5": payload["current.air_quality.pm2_5"],
        "tomorrow_max_c": forecast["maxtemp_c"],
        "tomorrow_min_c": forecast["mintemp_c"],
    }
    flattened = parsed.withColumns(
        _required_fields(payload)
        | {name: field.text() for name, field in text_fields.items()}
        | {name: field.number(quoted=True) for name, field in numeric_fields.items()}
    )
    optional_field_checks = [
        col(name).isNotNull() | field.is_absent() | field.is_null()
        for name, field in (text_fields | numeric_fields).items()
    ]
    error_codes = failed_rule_codes(
        require(col("city").isNotNull(), "INVALID_CITY"),
        require(col("temp_c").between(*TEMP_RANGE_C), "INVALID_TEMP"),
        require(col("condition").isNotNull(), "INVALID_CONDITION"),
        require(col("humidity_pct").between(*HUMIDITY_RANGE_PCT), "INVALID_HUMIDITY"),
        require(col("wind_kph") >= 0, "INVALID_WIND"),
        require(reduce(operator.and_, optional_field_checks), "INVALID_OPTIONAL"),
    )
    reasons = evaluate_once(
        when(_is_well_formed(payload), error_codes).otherwise(MALFORMED_PAYLOAD)
    )
    observed = [
        when(~payload["current"][path].is_absent(), col(name)).alias(f"observed_{name}")
        for name, path in (("temp_c", "temp_c"), ("condition", "condition.text"))
        if with_observed
    ]
    return flattened.select(
        *responses.columns, *DASHBOARD_COLUMNS, *observed, reasons.alias(REASONS_COLUMN)
    )


def extract_valid_readings(responses: DataFrame) -> DataFrame:
    """Return valid responses as flat records, including duplicates."""
    return (
        validate_weather(responses).filter(accepted()).drop("payload", REASONS_COLUMN)
    )


def flatten_weather(responses: DataFrame) -> DataFrame:
    """Return valid responses as flat, deduplicated records."""
    return extract_valid_readings(responses).distinct()
