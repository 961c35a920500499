"""Boundary tests for queries, using small synthetic inputs and hand-computed expected results."""

import json
from datetime import date, datetime, timedelta

import pytest

from haulsight.catalog import all_queries
from haulsight.sources import tables
from tests.support import assert_rows, timestamp_at, make_feed_row, write_table

QUERIES = all_queries()
PERIOD_END = datetime(2025, 4, 1)
ACME = [("ACME", "Acme", 2)]


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that writes the input tables, runs a query and selects columns."""

    def run_query(query_name, columns="*", **rows_by_table):
        for table_name, rows in rows_by_table.items():
            table = getattr(tables, table_name.upper())
            write_table(table.path(str(tmp_path)), table, rows)
        return QUERIES[query_name](spark, str(tmp_path)).select(*columns.split())

    return run_query


def march_date(day):
    return date(2025, 3, day)


def feed(*rows):
    return [
        make_feed_row(line_id, **overrides) for line_id, overrides in enumerate(rows, 1)
    ]


def test_double_counted_revenue(ask):
    rows = feed(
        {"day": 1},
        {"day": 1},
        {"day": 2, "cost_usd": "7"},
        {"day": 1, "cost_usd": "NA"},
    )
    assert_rows(
        ask("double_counted_revenue", raw_shipments=rows),
        [("ACME", 1, 1, 2, 7.0, 200.0)],
    )


def test_rolling_carrier_otif(ask):
    rows = feed({"day": 1}, *[{"day": day, "delay_days": "1"} for day in (7, 8, 15)])
    assert_rows(
        ask("rolling_carrier_otif", raw_shipments=rows).drop("carrier", "shipments"),
        [(march_date(1), 1, 100.0, None), (march_date(7), 2, 50.0, None)]
        + [(march_date(8), 2, 0.0, 100.0), (march_date(15), 1, 0.0, 0.0)],
    )


def test_kpi_cube_distinguishes_null_carrier_from_subtotal(ask):
    rows = feed({}, {"carrier": None, "delay_days": "0.5", "cost_usd": None})
    cube_df = ask("kpi_cube", raw_shipments=rows).drop("feed_month", "origin")
    assert_rows(
        cube_df.filter("rolled_up IN (5, 7)"),
        [
            (5, "ACME", 1, 100.0, 0.0, 100.0),
            (5, None, 1, 0.0, 0.5, 0.0),
            (7, None, 2, 50.0, 0.25, 100.0),
        ],
    )


def test_carrier_kpis_averages_at_full_precision_and_accepts_max_delay(ask):
    delays = {"A": "0.2500000000001", "B": "0.25", "C": str(2**63 - 1), "D": str(2**63)}
    rows = feed(
        *[
            {"carrier": carrier, "delay_days": delay}
            for carrier, delay in delays.items()
        ]
    )
    assert_rows(
        ask(
            "carrier_kpis", "carrier avg_delay_days max_delay_days", raw_shipments=rows
        ),
        [("A", 0.3, 0), ("B", 0.2, 0), ("C", 2.0**63, 2**63 - 1)],
    )


def test_route_carrier_ranking(ask):
    delays = {
        "FEW": "0000",
        "B": "00000",
        "A": "00000",
        "MORE": "000000",
        "LATE": "00001",
    }
    rows = [
        {"shipment_id": f"{carrier}{n}", "carrier": carrier, "delay_days": delay}
        for carrier, carrier_delays in delays.items()
        for n, delay in enumerate(carrier_delays)
    ]
    assert_rows(
        ask(
            "route_carrier_ranking",
            "route_rank carrier on_time_pct",
            raw_shipments=feed(*rows),
        ),
        [(1, "MORE", 100.0), (2, "A", 100.0), (3, "B", 100.0), (4, "LATE", 80.0)],
    )


def test_cost_outliers(ask):
    rows = [{"cost_usd": cost} for cost in ("1", "2", "10", "11", "40", "40.01")]
    rows += [{"origin": "Cray", "cost_usd": cost} for cost in ("1", "1", "1", "99")]
    outliers_df = ask(
        "cost_outliers", "line_id median_cost group_rows", raw_shipments=feed(*rows)
    )
    assert_rows(outliers_df, [(6, 10.0, 6)])


def test_rejections_by_carrier(ask):
    rows = feed(
        {},
        {},
        {"cost_usd": "x", "day": 2},
        {"cost_usd": "x", "delay_days": "-1", "day": 5},
    )
    assert_rows(
        ask("rejections_by_carrier", raw_shipments=rows).drop("carrier"),
        [
            ("INVALID_COST", 2, 4, 50.0, march_date(2), march_date(5)),
            ("NEGATIVE_DELAY", 1, 4, 25.0, march_date(5), march_date(5)),
        ],
    )


def test_feed_column_profile(ask):
    rows = feed(
        *[{"origin": value} for value in (None, "", " ", "a😀 ", "b", "b", "B", "B")]
    )
    profile_df = ask("feed_column_profile", raw_shipments=rows).filter(
        "column_name = 'origin'"
    )
    assert_rows(profile_df, [("origin", 1, 2, 1, 5, 3, "B")])


def booking(
    shipment_id,
    created_at=timestamp_at(),
    status="delivered",
    cost=100.0,
    carrier="ACME",
):
    return shipment_id, carrier, status, "Avon", "Bree", cost, created_at


def request(request_id, shipment_id, cost=5.0):
    return request_id, timestamp_at(1), shipment_id, "acme", "Avon", "Bree", cost


def test_reconcile_feed_registry(ask):
    rows = feed(
        {"shipment_id": "A", "carrier": "acme", "cost_usd": "100.004"},
        {"shipment_id": "B", "origin": "avon", "cost_usd": "100.006"},
        {"shipment_id": "C"},
    )
    inputs = {"raw_shipments": rows, "shipment_registry": map(booking, "ABD")}
    assert_rows(
        ask(
            "reconcile_feed_registry", "shipment_id verdict differing_fields", **inputs
        ),
        [("A", "agrees", ""), ("B", "differs", "origin;cost_usd")]
        + [("C", "feed_only", None), ("D", "registry_only", None)],
    )


def test_registry_backlog(ask):
    ages = {"A": 2, "C": 2.5, "B": 2.5, "NOT YET": 0}
    rows = [
        booking(shipment_id, PERIOD_END - timedelta(days), "pending")
        for shipment_id, days in ages.items()
    ]
    rows += [
        booking("DONE"),
        booking("X", PERIOD_END - timedelta(9), "pending", carrier="BOLT"),
    ]
    assert_rows(
        ask("registry_backlog", shipment_registry=rows, carriers=ACME),
        [("ACME", "pending", 3, 2, 7 / 3, "B"), ("BOLT", "pending", 1, None, 9.0, "X")],
    )


CALLS = {
    "registry_calls": [
        (1, timestamp_at(), "list", "ignored", "", None),
        (2, timestamp_at(), "list", None, "PENDING", "acme"),
        (3, timestamp_at(), "list", None, "pending", "ACME"),
        (4, timestamp_at(), "list", None, " pending", None),
        (5, timestamp_at(), "get", "B", "ignored", None),
        (6, timestamp_at(), "get", None, None, None),
        (7, timestamp_at(), "LIST", None, None, None),
    ],
    "shipment_registry": [
        booking("A", status="pending"),
        booking("B", status="Pending"),
    ],
}


def test_answer_list_calls(ask):
    assert_rows(ask("answer_list_calls", **CALLS), [(1, 2), (2, 1), (3, 1), (4, 0)])


def test_registry_extract(ask):
    assert_rows(
        ask(
            "registry_extract_job",
            "first_call_id asked_status calls http_status shipment_id",
            **CALLS,
        ),
        [(1, None, 1, 200, "A"), (1, None, 1, 200, "B"), (2, "pending", 2, 200, "A")]
        + [
            (4, " pending", 1, 200, None),
            (5, None, 1, 200, "B"),
            (6, None, 1, 404, None),
        ],
    )


def test_refused_request_recovery(ask):
    costs = [
        ("FIX", 0),
        ("FIX", 0),
        ("FIX", 1),
        ("HAD", 1),
        ("HAD", 0),
        ("OLD", 0),
        ("BAD", 0),
    ]
    requests = [
        request(n, shipment_id, float(cost))
        for n, (shipment_id, cost) in enumerate(costs, 1)
    ]
    inputs = {
        "create_requests": requests * 2,
        "shipment_registry": [booking("OLD")],
        "carriers": ACME,
    }
    assert_rows(
        ask("refused_request_recovery", **inputs),
        [("FIX", 2, 1, "corrected", 3), ("BAD", 1, 7, "unresolved", None)]
        + [
            ("HAD", 1, 5, "already_registered", None),
            ("OLD", 1, 6, "already_registered", None),
        ],
    )


def test_double_booked_shipments(ask):
    existing_bookings = [
        booking("sh1", carrier="BOLT"),
        booking("SH1"),
        booking("S H1"),
    ]
    requests = [request(1, " sh1"), request(2, "Sh1", cost=0.0)]
    inputs = {
        "create_requests": requests,
        "shipment_registry": existing_bookings,
        "carriers": ACME,
    }
    assert_rows(
        ask(
            "double_booked_shipments", "shipment_id original_id same_details", **inputs
        ),
        [("sh1", "SH1", False), (" sh1", "SH1", True)],
    )


def page(*records, page_id=1, **meta):
    return page_id, timestamp_at(), json.dumps({"meta": meta, "shipments": records})


def make_tracking_record(shipment_id, *scans, **fields):
    """Build a tracking record from (event type, timestamp, optional location) scans."""
    events = [
        {
            "type": event_type,
            "ts": f"{ts.isoformat()}Z",
            "location": location[0] if location else None,
        }
        for event_type, ts, *location in scans
    ]
    return {"id": shipment_id, "carrier": {"code": "ACME"}, "events": events} | fields


def make_delivered_record(shipment_id, hours, **fields):
    return make_tracking_record(
        shipment_id,
        ("PICKUP", timestamp_at()),
        ("DELIVERED", timestamp_at(hours)),
        **fields,
    )


def test_page_completeness(ask):
    pages = [
        page({}, {}, {}, page_id=1, request_id="whole", total_records=2, page=1),
        page({}, None, page_id=2, request_id="whole", total_records=2, page=1),
        page({}, page_id=3, request_id="gap", total_records=1, page=3),
        page({}, page_id=4, request_id="gap", total_records=9, page=0),
    ]
    expected = [("whole", 1, 0, 2, 2, True), ("gap", 1, 2, 1, 1, False)]
    assert_rows(ask("page_completeness", carrier_pages=pages), expected)


def test_charge_audit(ask):
    totals = {"CENT": 0.31, "OVER": 0.32, "UNDER": 0.28, "NONE": None}
    records = [
        make_tracking_record(
            shipment_id, charges={"base": 0.1, "gst": 0.2, "total": total}
        )
        for shipment_id, total in totals.items()
    ]
    assert_rows(
        ask(
            "charge_audit",
            "shipment_id problem difference",
            carrier_pages=[page(*records)],
        ),
        [
            ("OVER", "overbilled", 0.02),
            ("UNDER", "underbilled", -0.02),
            ("NONE", "incomplete", None),
        ],
    )


def test_order_otif(ask):
    delivered = {"status": {"code": "Delivered"}}
    records = [
        make_tracking_record("A", reference="1", **delivered),
        make_tracking_record("B", reference="2", **delivered),
        make_tracking_record("D", reference=""),
    ]
    pages = [
        page(
            *records,
            make_tracking_record("C", reference="2", delay_days=None, **delivered),
        )
    ]
    assert_rows(
        ask("order_otif", carrier_pages=pages),
        [("1", 1, 1, True, 0, 0.0), ("2", 2, 2, False, 0, 0.0)],
    )


def test_reshipment_chains(ask):
    parents = {"A": "order", "B": "A", "C": "B", "SELF": "SELF", "D": "SELF"}
    records = [
        make_tracking_record(shipment_id, reference=parent, charges={"total": 2})
        for shipment_id, parent in parents.items()
    ]
    assert_rows(
        ask("reshipment_chains", carrier_pages=[page(*records)]),
        [("B", "A", 1, 4.0, False), ("C", "A", 2, 6.0, False)]
        + [(shipment_id, None, None, None, True) for shipment_id in ("SELF", "D")],
    )


def test_sla_compliance(ask):
    pages = [
        page(
            make_delivered_record("A", 48),
            make_delivered_record("B", 49),
            make_delivered_record("C", -1),
        )
    ]
    assert_rows(
        ask(
            "sla_compliance", carrier_pages=pages, carriers=[*ACME, ("IDLE", "Idle", 1)]
        ),
        [("ACME", 2, 2, 1, 50.0, 48.5, 49.0), ("IDLE", 1, 0, 0, None, None, None)],
    )


def test_hub_dwell_times(ask):
    scans = [
        ("IN_TRANSIT", timestamp_at(), "Hub"),
        ("ARRIVED", timestamp_at(), "Hub"),
        ("ARRIVED", timestamp_at(1), "Hub"),
    ]
    scans += [
        ("IN_TRANSIT", timestamp_at(2), "hub"),
        ("IN_TRANSIT", timestamp_at(5), "Hub"),
        ("ARRIVED", timestamp_at(6), "Hub"),
    ]
    assert_rows(
        ask("hub_dwell_times", carrier_pages=[page(make_tracking_record("A", *scans))]),
        [("Hub", 2, 1, 2.0, 4.0)],
    )


def test_stalled_shipments(ask):
    def hours_before_end(hours):
        return PERIOD_END - timedelta(hours=hours)

    records = [
        make_tracking_record("A", ("HELD", hours_before_end(72))),
        make_tracking_record(
            "B", ("HELD", hours_before_end(73)), ("DELIVERED", hours_before_end(-1))
        ),
    ]
    stalled_df = ask(
        "stalled_shipments",
        carrier_pages=[page(*records, make_delivered_record("C", 1))],
    )
    assert_rows(stalled_df, [("B", hours_before_end(73), "HELD", None, 73.0)])


def test_in_flight_by_day(ask):
    records = [
        make_delivered_record("A", 23),
        make_delivered_record("B", 48),
        make_delivered_record("C", -1),
        make_tracking_record("D", ("PICKUP", timestamp_at(days=-99))),
    ]
    daily_df = ask("in_flight_by_day", carrier_pages=[page(*records)])
    assert_rows(
        daily_df.filter("report_date BETWEEN '2025-03-08' AND '2025-03-11'"),
        [
            (march_date(8), 0, 0, 1),
            (march_date(9), 2, 1, 2),
            (march_date(10), 0, 0, 2),
            (march_date(11), 0, 1, 1),
        ],
    )


def test_audit_reported_delays(ask):
    def with_eta(eta="2025-03-09", **fields):
        return {"route": {"estimated_delivery": eta}} | fields

    records = [
        make_delivered_record("FINE", 23.5, **with_eta()),
        make_delivered_record("LOW", 24, **with_eta()),
        make_delivered_record("ODD", 99, **with_eta("2025-3-9")),
    ]
    records += [
        make_delivered_record("HIGH", -48, **with_eta(delay_days=1)),
        make_delivered_record("NULL", 0, **with_eta(delay_days=None)),
    ]
    assert_rows(
        ask(
            "audit_reported_delays",
            "shipment_id scanned_delay finding",
            carrier_pages=[page(*records)],
        ),
        [
            ("LOW", 1, "understated"),
            ("HIGH", 0, "overstated"),
            ("NULL", 0, "unreported"),
        ],
    )


def test_delivery_time_curves(ask):
    # After day 1, 3 of 4 shipments are in transit. D is censored before 1 of the last 2 arrives.
    censored_record = make_tracking_record(
        "D",
        ("PICKUP", PERIOD_END - timedelta(hours=30)),
        ("DELIVERED", PERIOD_END + timedelta(1)),
    )
    pages = [
        page(
            make_delivered_record("A", 24),
            make_delivered_record("B", 36),
            make_delivered_record("C", 49),
            censored_record,
            make_delivered_record("E", -1),
        )
    ]
    assert_rows(
        ask("delivery_time_curves", carrier_pages=pages).drop(
            "carrier_code", "service_type"
        ),
        [(1, 1, 0, 0.25), (2, 1, 1, 0.625), (3, 1, 0, 1.0)],
    )


def answer(poll_id, vendor, status, hours=0, shipment_id="SH1", latency=5):
    """Build a vendor response whose payload ID is always SH1. A None status means a failed call."""
    payloads_by_vendor = {
        "a": {"id": "SH1", "current_status": status},
        "b": {"shipmentRef": "SH1", "trackingState": status},
        "c": {"shipment": {"identifier": "SH1", "state": {"code": status}}},
    }
    payload = status and json.dumps(payloads_by_vendor[vendor])
    return (
        poll_id,
        f"vendor_{vendor}",
        shipment_id,
        timestamp_at(hours),
        timestamp_at(hours),
        latency,
        payload,
    )


def test_vendor_outages(ask):
    outcomes_by_hour = {1: "xxxx.", 2: "xx", 3: "x", 4: "xx", 5: "xxx."}
    calls = [
        (hour, outcome)
        for hour, outcomes in outcomes_by_hour.items()
        for outcome in outcomes
    ]
    responses = [
        answer(n, "a", None if outcome == "x" else "ok", hour, f"S{n % 3}")
        for n, (hour, outcome) in enumerate(calls)
    ]
    assert_rows(
        ask("vendor_outages", vendor_answers=responses * 2),
        [
            ("vendor_a", timestamp_at(1), timestamp_at(3), 7, 6, 3),
            ("vendor_a", timestamp_at(4), timestamp_at(5), 2, 2, 2),
        ],
    )


def test_vendor_conflicts(ask):
    polls = [
        ("delayed", "DELAYED", "delivered"),
        ("Delayed", "DELIVERED", "?"),
        (None, "delayed", "delivered"),
    ]
    responses = [
        answer(n, *vendor_status)
        for n, poll in enumerate(polls)
        for vendor_status in zip("abc", poll)
    ]
    assert_rows(
        ask("vendor_conflicts", "poll_id odd_vendor", vendor_answers=responses),
        [(0, "vendor_c"), (2, None)],
    )


def test_vendor_status_changes(ask):
    statuses = ["delivered", "unknown", "delivered", "delayed"]
    responses = [answer(n, "a", status) for n, status in enumerate(statuses)]
    assert_rows(
        ask(
            "vendor_status_changes",
            "poll_id old_status new_status reopened",
            vendor_answers=responses * 2,
        ),
        [(0, None, "delivered", False), (3, "delivered", "delayed", True)],
    )


def test_vendor_delivery_lag(ask):
    polls = [
        ("delivered", 9),
        ("delivered", 10),
        ("delayed", 10),
        ("delayed", 13),
        ("pending", 20),
    ]
    responses = [answer(n, "a", *poll) for n, poll in enumerate(polls)]
    lag_df = ask(
        "vendor_delivery_lag",
        vendor_answers=responses * 2,
        carrier_pages=[page(make_delivered_record("SH1", 10))],
    )
    assert_rows(lag_df, [("vendor_a", 4, 1, 2, 1.5)])


MIXED_ANSWERS = [
    answer(1, "b", None, latency=900),
    answer(2, "b", 7, hours=1, latency=10),
    answer(3, "b", "LOST", hours=2, latency=None),
    answer(4, "b", "delayed", hours=3, shipment_id="SH2", latency=20),
] * 2


def test_vendor_scorecard(ask):
    expected = [("vendor_b", march_date(9), 4, 1, 1, 2, 1, 1, 15.0)]
    assert_rows(ask("vendor_scorecard", vendor_answers=MIXED_ANSWERS), expected)


def test_payload_schema_drift(ask):
    assert_rows(
        ask("payload_schema_drift", vendor_answers=MIXED_ANSWERS).drop("source_vendor"),
        [
            ("shipmentRef", "string", 3, 1.0, timestamp_at(1), timestamp_at(3)),
            ("trackingState", "number", 1, 1 / 3, timestamp_at(1), timestamp_at(1)),
            ("trackingState", "string", 2, 2 / 3, timestamp_at(2), timestamp_at(3)),
        ],
    )


def test_shipment_overview(ask):
    overview_df = ask(
        "shipment_overview",
        shipment_registry=[booking("SH1"), booking("SH2", status="Pending")],
        raw_shipments=feed({"status": "DELIVERED"}),
        carrier_pages=[page(make_tracking_record("SH2", status={"code": "PENDING"}))],
        vendor_answers=[
            answer(1, "b", "delivered"),
            answer(1, "a", "Lost"),
            answer(2, "c", "?", 1),
        ],
    )
    assert_rows(
        overview_df,
        [
            ("SH1", "delivered", "delivered", None, "lost", 3, False),
            ("SH2", "pending", None, "pending", None, 2, True),
        ],
    )


def attempts(request_id, *responses):
    """Build a request's attempt rows from (status code, send time in seconds, body) tuples."""
    return [
        (
            request_id,
            attempt,
            "worker",
            "SH1",
            timestamp_at(seconds=offset_s),
            timestamp_at(1),
            code,
            json.dumps(body),
        )
        for attempt, (code, offset_s, body) in enumerate(responses, 1)
    ]


def test_retry_policy_breaches(ask):
    attempt_rows = attempts(
        1,
        (500, 0, {}),
        (429, 2, {"retry_after": 10}),
        (404, 11.5, {}),
        (500, 99, {}),
        (200, 99, {}),
    )
    assert_rows(
        ask(
            "retry_policy_breaches",
            "attempt breach early_s",
            tracking_attempts=attempt_rows * 2,
        ),
        [(3, "too_soon", 0.5), (4, "after_final", None), (5, "too_many", None)],
    )


def test_retry_policy_comparison(ask):
    attempt_rows = attempts(1, (429, 0, {}), (500, 0, {}), (200, 0, {})) + attempts(
        2, (500, 0, {})
    )
    comparison_df = ask("retry_policy_comparison", tracking_attempts=attempt_rows * 2)
    assert_rows(
        comparison_df.filter("backoff_base = 3 AND max_attempts <= 3").drop(
            "backoff_base", "calls", "failed"
        ),
        [
            (1, 0, 2, 0, 2, 63.0, 60.0, None),
            (2, 0, 1, 1, 3, 72.0, 69.0, None),
            (3, 1, 0, 1, 4, 72.0, 69.0, 69.0),
        ],
    )


def reading(fetch_id, hours, city="Avon", tomorrow=None, **current):
    forecast = {"forecastday": [{"day": tomorrow}] if tomorrow else []}
    return (
        fetch_id,
        city,
        timestamp_at(hours),
        json.dumps({"current": current, "forecast": forecast}),
    )


WEATHER = {
    "weather_payloads": [
        reading(1, 0),
        reading(2, 0, condition={"text": "Rain"}),
        reading(3, 1, temp_c=61),
        reading(4, 0, "Bree"),
    ],
    "shipment_registry": [
        booking(str(hours), timestamp_at(hours)) for hours in (-1, 0, 24, 25)
    ],
    "hub_cities": [(1, "Avon"), (2, "Bree"), (3, "Bree"), (4, "bree")],
}


def test_weather_at_booking(ask):
    expected = [("-1", None), ("0", 2), ("24", 2), ("25", None)]
    assert_rows(ask("weather_at_booking", "shipment_id fetch_id", **WEATHER), expected)


def test_delay_by_weather(ask):
    delays = {"0": "0.5", "24": "0", "25": "9"}
    rows = feed(
        *[
            {"shipment_id": shipment_id, "delay_days": delay}
            for shipment_id, delay in delays.items()
        ]
    )
    assert_rows(
        ask("delay_by_weather", raw_shipments=rows, **WEATHER),
        [("ACME", "Rain", 2, 50.0, 0.25)],
    )


def test_skips_city_when_latest_response_is_invalid(ask):
    expected_skipped = [
        (1, "Avon", 3, "INVALID_TEMP"),
        (4, "bree", None, "UNKNOWN_CITY"),
    ]
    assert_rows(ask("weather_skipped", **WEATHER), expected_skipped)
    assert_rows(ask("panel_coverage", **WEATHER), [(4, 2, 1, 1)])


def test_weather_forecast_accuracy(ask):
    tomorrow = {"maxtemp_c": 10, "condition": {"text": "Rain"}}
    responses = [
        reading(1, 23.5, tomorrow=tomorrow),
        reading(2, 24),
        reading(3, 25),
        reading(6, 48, tomorrow=tomorrow),
    ]
    responses += [
        reading(n, 30, temp_c=n, condition={"text": condition})
        for n, condition in ((4, "Sun"), (5, "Rain"))
    ]
    columns = "fetch_id readings observed_min_c max_error_c min_error_c outlook_hit"
    assert_rows(
        ask("weather_forecast_accuracy", columns, weather_payloads=responses * 2),
        [(1, 4, 4.0, 5.0, None, True), (6, 0, None, None, None, None)],
    )
