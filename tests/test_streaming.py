"""Tests for streaming jobs across micro-batches, failures and replays. All data is synthetic."""

import json
from datetime import datetime, timedelta

import pytest

from haulsight.jobs.registration import Registry
from haulsight.sources import tables
from haulsight.streaming import (
    fallback,
    feed,
    intake,
    scans,
    tracking,
    vendors,
    weather,
)
from haulsight.streaming.batches import ForeignCheckpoint
from tests.support import (
    AS_OF,
    assert_rows,
    timestamp_at,
    make_feed_row,
    collect_sorted_rows,
    stopped_at,
    stored,
    write_table,
)


class StreamHarness:
    """Run a streaming job with its own input, output and checkpoint directories."""

    def __init__(self, spark, base_dir, job, *sources, **options):
        self.spark = spark
        self.job = job
        self.options = options
        self.output = str(base_dir / "output")
        self.checkpoint = str(base_dir / "checkpoint")
        self.inboxes = {table: base_dir / table.name for table in sources}
        for input_dir in self.inboxes.values():
            input_dir.mkdir()

    def land(self, *batches):
        for (table, input_dir), rows in zip(self.inboxes.items(), batches):
            write_table(
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet", table, rows
            )

    def start(self, **extra_options):
        paths = [*map(str, self.inboxes.values()), self.output, self.checkpoint]
        return self.job(
            self.spark, *paths, file_format="parquet", **self.options, **extra_options
        )

    def deliver(self, *batches, stop_at=None):
        """Write and process the batches. If ``stop_at`` is set, fail there once and restart."""
        self.land(*batches)
        if stop_at:
            with stopped_at(stop_at):
                self.start().awaitTermination()
        self.start().awaitTermination()

    def stored(self, table_name, *columns):
        return stored(self.spark, f"{self.output}/{table_name}", *columns)


@pytest.fixture
def rig(spark, tmp_path):
    return lambda job, *sources, **options: StreamHarness(
        spark, tmp_path, job, *sources, **options
    )


def answer(poll_id, vendor, hours, status=None, logged=None):
    payload = status and json.dumps(
        {"id": "SH1", "current_status": status, "trackingState": status}
    )
    return (
        poll_id,
        f"vendor_{vendor}",
        "SH1",
        timestamp_at(hours),
        timestamp_at(logged or hours),
        5,
        payload,
    )


def attempt(attempt_number, status_code, hours=0, logged=None):
    return (
        1,
        attempt_number,
        "worker",
        "SH1",
        timestamp_at(hours),
        timestamp_at(logged or hours),
        status_code,
        "{}",
    )


def test_clean_shipments_writes_exactly_once_after_restart(rig):
    harness = rig(feed.clean_shipments, tables.RAW_SHIPMENTS, as_of=AS_OF)
    harness.deliver([make_feed_row(1), make_feed_row(2, None)], stop_at="rejected")
    assert harness.stored("clean", "line_id") == [(1,)]
    assert harness.stored("rejected", "line_id") == [(2,)]


def test_delay_alerts_are_emitted_immediately_and_only_once(rig):
    harness = rig(feed.delay_alerts, tables.RAW_SHIPMENTS, as_of=AS_OF)
    harness.land(
        [make_feed_row(2, "A", delay_days="9"), make_feed_row(1, "A", delay_days="3.5")]
    )
    query = harness.start(every="1 second")
    try:
        query.processAllAvailable()
        assert harness.stored("alerts", "shipment_id", "line_id") == [("A", 1)]
    finally:
        query.stop()
    harness.deliver(
        [make_feed_row(3, "A", delay_days="20"), make_feed_row(4, "B", delay_days="3")]
    )
    assert harness.stored("alerts", "shipment_id", "line_id") == [("A", 1)]


@pytest.mark.parametrize("stop_at", ["carriers", "shipments"])
def test_kpis_are_reattributed_when_shipment_changes_carrier(spark, rig, stop_at):
    harness = rig(feed.carrier_kpis, tables.RAW_SHIPMENTS, as_of=AS_OF)

    def collect_kpis():
        return collect_sorted_rows(
            feed.read_carrier_kpis(spark, harness.output),
            "carrier",
            "shipments",
            "total_revenue",
        )

    harness.deliver(
        [make_feed_row(1, "A", day=2), make_feed_row(2, "B", day=2, carrier="BOLT")]
    )
    assert collect_kpis() == [("ACME", 1, 100.0), ("BOLT", 1, 100.0)]
    reassigned_row = make_feed_row(3, "A", day=3, carrier="BOLT", cost_usd="0.1")
    stale_row = make_feed_row(4, "B", day=1)
    harness.deliver([reassigned_row, stale_row], stop_at=stop_at)
    assert collect_kpis() == [("BOLT", 2, 100.1)]


def test_intake_rejects_duplicate_shipment_id_but_not_replayed_request(
    spark, rig, tmp_path
):
    carriers_path = write_table(
        tmp_path / "carriers", tables.CARRIERS, [("ACME", "Acme", 2)]
    )
    harness = rig(intake.intake, tables.CREATE_REQUESTS, carriers=carriers_path)
    first_request = (1, timestamp_at(), "NEW", "acme", "Avon", "Bree", 5.0)
    harness.deliver([first_request], stop_at="shipments")
    harness.deliver(
        [first_request, (2, timestamp_at(days=900), "NEW", "acme", "Avon", "Bree", 6.0)]
    )
    registry = Registry(spark, harness.output)
    assert collect_sorted_rows(registry.shipments(), "shipment_id", "cost_usd") == [
        ("NEW", 5.0)
    ]
    assert collect_sorted_rows(registry.refused(), "request_id", "outcome") == [
        (2, "duplicate")
    ]


def test_tracking_events_are_deduplicated_across_time_zones(rig):
    def make_page(*timestamps):
        events = [{"ts": timestamp, "type": "HELD"} for timestamp in timestamps]
        return json.dumps({"shipments": [{"id": "A", "events": events}]})

    harness = rig(scans.tracking_events, tables.CARRIER_PAGES)
    harness.deliver(
        [
            (1, timestamp_at(), make_page("2025-03-09T02:00:00Z")),
            (2, timestamp_at(), "{"),
        ],
        stop_at="unparsable",
    )
    harness.deliver(
        [
            (
                3,
                timestamp_at(days=900),
                make_page("2025-03-09T03:00:00+01:00", "2025-03-09T01:00:00Z"),
            )
        ]
    )
    assert harness.stored("events", "event_time") == [
        (timestamp_at(1),),
        (timestamp_at(2),),
    ]
    assert harness.stored("unparsable", "page_id", "payload") == [(2, "{")]


def test_weather_panel_keeps_latest_valid_reading(spark, rig, tmp_path):
    cities_path = write_table(tmp_path / "cities", tables.HUB_CITIES, [(1, "Avon")])
    harness = rig(weather.weather_panel, tables.WEATHER_PAYLOADS, cities=cities_path)
    harness.deliver([(1, "Avon", timestamp_at(5), "{}")])
    assert collect_sorted_rows(
        weather.read_panel(spark, harness.output), "fetch_id", "stale"
    ) == [(1, False)]
    harness.deliver(
        [(2, "Avon", timestamp_at(6), None), (3, "Avon", timestamp_at(4), "{}")],
        stop_at="invalid",
    )
    assert collect_sorted_rows(
        weather.read_panel(spark, harness.output), "fetch_id", "stale"
    ) == [(1, True)]
    assert harness.stored("invalid", "fetch_id") == [(2,)]


def test_polls_aggregate_across_batches_excluding_duplicate_and_late_rows(spark, rig):
    harness = rig(vendors.vendor_polls, tables.VENDOR_ANSWERS)
    first_answer = answer(1, "b", 0, "DELAYED")
    harness.deliver([first_answer], stop_at="late_answers")
    harness.deliver(
        [
            first_answer,
            answer(1, "a", 0, "lost", logged=1),
            answer(1, "c", 0, logged=1.01),
        ]
    )
    assert_rows(
        vendors.read_polls(spark, harness.output),
        [(1, "SH1", 2, 2, "vendor_a=lost;vendor_b=delayed", False)],
    )
    assert harness.stored("late_answers", "source_vendor") == [("vendor_c",)]


@pytest.mark.parametrize(
    "start, table",
    [(vendors.vendor_polls, "polls"), (vendors.polling_sessions, "sessions")],
)
def test_answers_in_late_arriving_file_are_counted_once(rig, start, table):
    harness = rig(start, tables.VENDOR_ANSWERS)
    for batch_hours in [144], [145], [1, 1, 144]:
        harness.deliver([answer(hours, "a", hours, "delayed") for hours in batch_hours])
    assert harness.stored(table, "calls") == [(1,)] * 3


def test_attempts_in_late_arriving_file_are_counted_once(spark, rig):
    harness = rig(tracking.error_windows, tables.TRACKING_ATTEMPTS)
    harness.deliver([attempt(144, 200, 144)], stop_at="seen")
    for batch_hours in [145], [1, 1, 144]:
        harness.deliver([attempt(hours, 200, hours) for hours in batch_hours])
    assert (
        collect_sorted_rows(
            tracking.read_error_windows(spark, harness.output), "attempts"
        )
        == [(1,)] * 3 * 4
    )


def test_mismatched_checkpoint_and_output_are_rejected(rig):
    harness = rig(feed.clean_shipments, tables.RAW_SHIPMENTS, as_of=AS_OF)
    harness.deliver([make_feed_row(1)])
    for path_attr in ("checkpoint", "output"):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(ForeignCheckpoint):
            patch.setattr(harness, path_attr, f"{getattr(harness, path_attr)}-new")
            harness.deliver([make_feed_row(len(path_attr))])
    harness.deliver()
    assert harness.stored("clean", "line_id") == [(1,), (6,), (10,)]


def test_out_of_order_row_merges_two_sessions(spark, rig):
    harness = rig(vendors.polling_sessions, tables.VENDOR_ANSWERS)
    sessions = vendors.sessions_table(spark, harness.output)
    harness.deliver([answer(1, "a", 2, "delayed"), answer(3, "a", 3, "delayed")])
    assert sessions.read().count() == 2
    harness.deliver([answer(2, "a", 2.5, logged=3.25)], stop_at="sessions")
    assert_rows(sessions.read(), [("SH1", timestamp_at(2), timestamp_at(3), 3, 1)])


def test_pending_call_resolves_when_missing_attempt_arrives(spark, rig):
    harness = rig(tracking.retry_outcomes, tables.TRACKING_ATTEMPTS)
    harness.deliver([attempt(1, 500), attempt(3, 200)])
    assert_rows(
        tracking.read_outcomes(spark, harness.output), [(1, "pending", 1, 500, 2.0)]
    )
    harness.deliver([attempt(2, 429, logged=9000)], stop_at="outcomes")
    assert_rows(
        tracking.read_outcomes(spark, harness.output), [(1, "success", 3, 200, 62.0)]
    )


def test_clock_skew_does_not_mark_other_attempts_late(spark, rig):
    harness = rig(tracking.error_windows, tables.TRACKING_ATTEMPTS)
    harness.deliver([attempt(1, 200, hours=9000, logged=2)], stop_at="late_attempts")
    harness.deliver([attempt(2, 500, hours=2.25)])
    harness.deliver([attempt(3, 200, hours=2.25, logged=3)])
    windows = collect_sorted_rows(
        tracking.read_error_windows(spark, harness.output),
        "window_start",
        "attempts",
        "error_pct",
    )
    assert windows[:4] == [
        (timestamp_at(start_hour), 2, 50.0) for start_hour in (1.5, 1.75, 2, 2.25)
    ]
    assert [count for _, count, _ in windows[4:]] == [1] * 4


def test_fallback_status_updates_when_vendor_answers_arrive_later(spark, rig):
    harness = rig(
        fallback.tracking_fallback, tables.TRACKING_ATTEMPTS, tables.VENDOR_ANSWERS
    )

    def collect_statuses():
        return collect_sorted_rows(
            fallback.read_fallbacks(spark, harness.output), "attempt", "fallback_status"
        )

    harness.deliver(
        [attempt(1, 500, hours=24), attempt(2, 503, hours=25)],
        [answer(1, "a", 0, "pending")],
    )
    assert collect_statuses() == [(1, "pending"), (2, None)]
    harness.deliver(
        [],
        [answer(2, "b", 24.5, "DELAYED"), answer(2, "a", 24.5, "held")],
        stop_at="fallbacks",
    )
    assert collect_statuses() == [(1, "pending"), (2, "held")]


def test_fallback_handles_timestamps_on_max_date(spark, rig):
    harness = rig(
        fallback.tracking_fallback, tables.TRACKING_ATTEMPTS, tables.VENDOR_ANSWERS
    )
    hours_to_max_date = (datetime(9999, 12, 31, 23) - timestamp_at()) / timedelta(
        hours=1
    )
    harness.deliver(
        [attempt(1, 500, hours_to_max_date, logged=1), attempt(2, 500, 1)],
        [
            answer(1, "a", 0, "pending"),
            answer(2, "a", hours_to_max_date, "lost", logged=1),
        ],
    )
    statuses = collect_sorted_rows(
        fallback.read_fallbacks(spark, harness.output), "attempt", "fallback_status"
    )
    assert statuses == [(1, "lost"), (2, "pending")]
