"""Table-driven business rule tests with explicit expected results. All rows are synthetic."""

import json
import math

import pytest

from haulsight.functions.rules import REASONS_COLUMN
from haulsight.plans.feed.quality import tag_rejections
from haulsight.plans.pages.records import flatten_shipments
from haulsight.plans.registry.reads import filter_shipments
from haulsight.plans.registry.requests import validate_requests
from haulsight.plans.tracking.responses import classify_responses
from haulsight.plans.tracking.retries import retry_outcomes
from haulsight.plans.vendors.statuses import normalise_responses
from haulsight.plans.weather.readings import validate_weather
from haulsight.sources import tables
from tests.support import (
    AS_OF,
    timestamp_at,
    make_feed_row,
    create_df,
    collect_sorted_rows,
)


def collect_by_case(df, case_column, *columns):
    """Collect the given columns ordered by case number, as scalars if there is only one column."""
    rows = [row[1:] for row in collect_sorted_rows(df, case_column, *columns)]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def test_feed_rules(spark):
    cases = [
        ({"shipment_id": " \t"}, "MISSING_SHIPMENT_ID"),
        ({"shipment_id": "N/A"}, "MISSING_SHIPMENT_ID"),
        ({"carrier_email": "\xa0a.b+c@d-e.example "}, ""),
        ({"carrier_email": "a@b.c"}, "INVALID_EMAIL"),
        ({"cost_usd": None}, ""),
        ({"cost_usd": "1e4"}, ""),
        ({"cost_usd": "10000.01"}, "INVALID_COST"),
        ({"est_delivery": "2025-3-31"}, ""),
        ({"est_delivery": "2025-04-01"}, "FUTURE_DELIVERY_DATE"),
        ({"delay_days": "-0.5"}, ""),
        ({"delay_days": "-1"}, "NEGATIVE_DELAY"),
        ({"delay_days": "1e19"}, "INVALID_DELAY"),
        (
            {"est_delivery": None, "delay_days": "3d"},
            "INVALID_DELIVERY_DATE;INVALID_DELAY",
        ),
    ]
    rows = [
        make_feed_row(case_id, **overrides)
        for case_id, (overrides, _) in enumerate(cases)
    ]
    tagged_df = tag_rejections(
        create_df(spark, tables.RAW_SHIPMENTS.schema, rows), AS_OF
    )
    assert collect_by_case(tagged_df, "line_id", REASONS_COLUMN) == [
        expected for _, expected in cases
    ]


def test_page_defaults_apply_only_to_missing_fields(spark):
    cases = [
        ({}, (0.0, 0, None)),
        ({"charges": None, "route": "far"}, (0.0, 0, None)),
        ({"charges": {"fuel_surcharge": None}, "delay_days": None}, (None, None, None)),
        ({"charges": {"fuel_surcharge": "2"}, "delay_days": 2.5}, (None, None, None)),
        ({"delay_days": 3.0, "route": {"origin": {"city": ""}}}, (0.0, 3, "")),
        ({"route": {"origin": {"city": 7}}}, (0.0, 0, None)),
    ]
    page = json.dumps({"shipments": [record for record, _ in cases]})
    flattened_df = flatten_shipments(
        create_df(spark, tables.CARRIER_PAGES.schema, [(1, timestamp_at(), page)])
    )
    actual = collect_by_case(
        flattened_df, "item_no", "fuel_surcharge", "delay_days", "origin_city"
    )
    assert actual == [expected for _, expected in cases]


def test_weather_rules(spark):
    cases = [
        ({}, ""),
        ({"current": {"air_quality": None}, "forecast": {"forecastday": []}}, ""),
        (
            {
                "current": {"temp_c": "-90", "humidity": 100.0},
                "location": {"region": None},
            },
            "",
        ),
        ({"current": None}, "MALFORMED_PAYLOAD"),
        ({"forecast": {"forecastday": [None]}}, "MALFORMED_PAYLOAD"),
        (
            {"location": {"name": 7}, "current": {"temp_c": None}},
            "INVALID_CITY;INVALID_TEMP",
        ),
        (
            {"current": {"humidity": 70.5, "wind_kph": True}},
            "INVALID_HUMIDITY;INVALID_WIND",
        ),
        (
            {"forecast": {"forecastday": [{"day": {"maxtemp_c": "warm"}}]}},
            "INVALID_OPTIONAL",
        ),
    ]
    rows = [
        (case_id, json.dumps(payload)) for case_id, (payload, _) in enumerate(cases)
    ]
    validated_df = validate_weather(
        create_df(spark, "fetch_id bigint, payload string", rows)
    )
    assert collect_by_case(validated_df, "fetch_id", REASONS_COLUMN) == [
        expected for _, expected in cases
    ]


def test_request_rules(spark):
    cases = [
        (("😀😀😀", " acme\t", "  ", "Bree", 1e9), ""),
        (("x" * 21, "ACME", "Avon", "Bree", 1.0), "INVALID_SHIPMENT_ID"),
        (
            ("SH1", "NOBODY", "A", None, 1.0),
            "INVALID_CARRIER;INVALID_ORIGIN;INVALID_DESTINATION",
        ),
        (("SH1", "ACME", "Avon", "Bree", 0.0), "INVALID_COST"),
        (("SH1", "ACME", "Avon", "Bree", math.nan), "INVALID_COST"),
    ]
    rows = [
        (case_id, timestamp_at(), *fields) for case_id, (fields, _) in enumerate(cases)
    ]
    carriers_df = create_df(spark, tables.CARRIERS.schema, [("ACME", "Acme", 2)])
    validated_df = validate_requests(
        create_df(spark, tables.CREATE_REQUESTS.schema, rows), carriers_df
    )
    assert collect_by_case(validated_df, "request_id", REASONS_COLUMN) == [
        expected for _, expected in cases
    ]


@pytest.mark.parametrize(
    ("status", "carrier", "expected"),
    [
        (None, "", "ABC"),
        ("DELAYED", None, "A"),
        (None, "acme", "AB"),
        ("delayed", "acme ", ""),
    ],
)
def test_case_is_normalised_only_for_filter_values(spark, status, carrier, expected):
    rows = [
        ("A", "ACME", "delayed"),
        ("B", "ACME", "pending"),
        ("C", "acme", "Delayed"),
    ]
    registry_df = create_df(
        spark, "shipment_id string, carrier string, status string", rows
    )
    assert collect_sorted_rows(
        filter_shipments(registry_df, status, carrier), "shipment_id"
    ) == list(zip(expected))


def test_vendor_rules(spark):
    malformed = ("malformed", None, None)
    cases = [
        (
            "vendor_a",
            '{"id": "X", "current_status": "On the van"}',
            ("usable", "X", "On the van"),
        ),
        ("vendor_a", "{}", malformed),
        ("vendor_a", None, ("failed", None, None)),
        (
            "vendor_b",
            '{"trackingState": "In_Transit"}',
            ("usable", "unknown", "in_transit"),
        ),
        ("vendor_b", '{"trackingState": "DELAYED "}', ("usable", "unknown", "unknown")),
        ("vendor_b", '{"trackingState": null}', malformed),
        ("vendor_c", '{"shipment": {"identifier": "X"}}', ("usable", "X", "unknown")),
        ("vendor_c", '{"shipment": {"state": "DELIVERED"}}', malformed),
        ("vendor_d", '{"id": "X"}', malformed),
    ]
    rows = [(case_id, *case[:2]) for case_id, case in enumerate(cases)]
    normalised_df = normalise_responses(
        create_df(spark, "n int, source_vendor string, payload string", rows)
    )
    actual = collect_by_case(
        normalised_df, "n", "verdict", "shipment_id", "normalised_status"
    )
    assert actual == [case[2] for case in cases]


def test_response_classification(spark):
    cases = [
        (200, "[]", ("ok", None)),
        (200, "200 OK", ("bad_body", None)),
        (
            429,
            '{"retry_after": 3}',
            ("rate_limited", "HTTP 429: Rate limited, retry after 3s"),
        ),
        (
            429,
            '{"retry_after": "3"}',
            ("rate_limited", "HTTP 429: Rate limited, retry after 60s"),
        ),
        (401, '{"error": 7}', ("auth_error", "HTTP 401: Auth failed")),
        (503, '{"error": "Busy"}', ("server_error", "HTTP 503: Busy")),
        (500, "[]", ("bad_body", None)),
        (302, None, ("unexpected", "HTTP 302: Unexpected status: 302")),
    ]
    rows = [(case_id, *case[:2]) for case_id, case in enumerate(cases)]
    classified_df = classify_responses(
        create_df(spark, "n int, status_code int, body string", rows)
    )
    assert collect_by_case(classified_df, "n", "response_class", "message") == [
        case[2] for case in cases
    ]


def test_retry_policy(spark):
    cases = [
        ([200], ("success", 1, 0.0)),
        ([500, 200], ("success", 2, 2.0)),
        ([429, 200], ("success", 2, 3.0)),
        ([401, 200], ("failed", 1, 0.0)),
        ([502, 302], ("failed", 2, 2.0)),
        ([500, 502, 503, 504, 200], ("exhausted", 4, 30.0)),
        ([429] * 4, ("exhausted", 4, 12.0)),
        ([500, None, 200], ("pending", 1, 2.0)),
        ([None, 200], ("pending", 0, 0.0)),
    ]
    rows = [
        (case_id, attempt, status_code, '{"retry_after": 3}')
        for case_id, (status_codes, _) in enumerate(cases)
        for attempt, status_code in enumerate(status_codes, 1)
        if status_code
    ]
    attempts_df = create_df(
        spark, "request_id bigint, attempt int, status_code int, body string", rows
    )
    actual = collect_by_case(
        retry_outcomes(attempts_df), "request_id", "outcome", "attempts", "wait_s"
    )
    assert actual == [expected for _, expected in cases]
