"""Model tests: holdout accuracy, data leakage and recovery of known ground truth.

The hand-built rows are synthetic.
"""

import json
import math
import random
from datetime import date, datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from haulsight.models import (
    anomalies,
    consensus,
    costs,
    lateness,
    queries,
    segments,
    transit_time,
    volume,
)
from haulsight.models.supervised import read_predictions
from haulsight.period import HOLDOUT_START, LAST_DAY
from haulsight.plans.feed.quality import clean_shipments
from haulsight.sources.tables import CARRIER_PAGES, RAW_SHIPMENTS
from tests.support import (
    assert_rows,
    timestamp_at,
    make_feed_row,
    create_df,
    collect_sorted_rows,
    run_sql,
    run_spec,
)

CUTOFF = datetime(2025, 3, 1)
VOTES_SCHEMA = (
    "poll_id bigint, requested_id string, shipment_id string, source_vendor string, "
    "normalised_status string"
)


def test_lateness_model_meets_auc_and_calibration_thresholds(
    spark, sample_dir, tmp_path
):
    metrics = lateness.predict_late_delivery(
        spark, sample_dir, str(tmp_path), HOLDOUT_START, LAST_DAY
    )
    predictions = collect_sorted_rows(read_predictions(spark, str(tmp_path)))

    label_expr = "if(lower(status) = 'delivered', delay_days > 0, NULL)"
    labels = dict(
        run_spec(sample_dir, "current_feed_rows", f"shipment_id, {label_expr}")
    )
    bookings = run_sql(
        sample_dir, "SELECT shipment_id, created_at FROM shipment_registry"
    )
    expected = [
        (key, labels.get(key)) for key, created_at in bookings if created_at >= CUTOFF
    ]
    assert_rows([row[:2] for row in predictions], expected)

    late_scores, on_time_scores = (
        np.array([p for _, label, p in predictions if label is is_late])
        for is_late in (True, False)
    )
    auc = (late_scores[:, None] > on_time_scores).mean()
    assert auc >= 0.62
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert metrics["mean_probability"] == pytest.approx(metrics["late_share"], abs=0.1)
    assert all(0 <= probability <= 1 for _, _, probability in predictions)
    assert (tmp_path / "model").is_dir()


@pytest.mark.parametrize("history", [[True, False, False], [True]])
def test_lateness_model_does_not_leak_holdout_labels(spark, tmp_path, history):
    schema = "shipment_id string, created_at timestamp_ntz, late boolean, " + ", ".join(
        f"{name} string" for name in lateness.FEATURES
    )

    def predict_probabilities(holdout_label):
        rows = [
            (f"old{n}", timestamp_at(days=-30), late, "ACME")
            for n, late in enumerate(history)
        ]
        rows += [
            ("seen", timestamp_at(), holdout_label, "ACME"),
            ("unseen", timestamp_at(), holdout_label, "BOLT"),
            ("blank", timestamp_at()),
        ]
        scored_df = lateness.predict_lateness(
            create_df(spark, schema, rows), HOLDOUT_START, f"{tmp_path}/{holdout_label}"
        )
        return collect_sorted_rows(scored_df, "shipment_id", "late_probability")

    scores_if_late = predict_probabilities(True)
    assert_rows(predict_probabilities(False), scores_if_late)
    assert all(0 <= probability <= 1 for _, probability in scores_if_late)


def test_transit_model_beats_median_baseline(spark, sample_dir):
    journeys = run_spec(
        sample_dir,
        "journey_ends",
        "* REPLACE (if(transit_hours >= 0, transit_hours, NULL) AS transit_hours)",
    )
    median = np.median(
        [hours for _, _, end, hours in journeys if hours is not None and end < CUTOFF]
    )
    predictions = collect_sorted_rows(queries.predict_transit_hours(spark, sample_dir))
    expected = [
        (key, hours) for key, start, _, hours in journeys if start and start >= CUTOFF
    ]
    assert_rows([row[:2] for row in predictions], expected)

    assert all(0 < predicted < math.inf for _, _, predicted in predictions)
    actual, predicted = np.array(
        [row[1:] for row in predictions if row[1] is not None]
    ).T
    assert np.abs(actual - predicted).mean() <= 0.85 * np.abs(actual - median).mean()


def test_transit_training_excludes_journeys_ending_after_cutoff(spark, tmp_path):
    schema = (
        "shipment_id string, picked_up_at timestamp_ntz, delivered_at timestamp_ntz, "
        "transit_hours double, distance_km bigint, carrier_code string, service_type string, "
        "origin_state string, destination_state string"
    )
    rows = [
        ("known", timestamp_at(days=-30), timestamp_at(days=-29), 24.0, 100),
        ("straddling", timestamp_at(days=-30), timestamp_at(), 720.0, 100),
        ("absurd", timestamp_at(), timestamp_at(900), 900.0, 2**62),
        ("blank", timestamp_at()),
    ]
    scored_df = transit_time.predict_hours(
        create_df(spark, schema, rows), HOLDOUT_START, f"{tmp_path}/m"
    )
    assert_rows(scored_df, [("absurd", 900.0, 24.0), ("blank", None, 24.0)])


def test_cost_model_beats_median_baseline(spark, sample_dir):
    current_rows = run_spec(
        sample_dir, "current_feed_rows", "shipment_id, cost_usd, feed_date"
    )
    train_costs = {
        key: cost
        for key, cost, day in current_rows
        if cost is not None and day < HOLDOUT_START
    }
    estimates = collect_sorted_rows(queries.estimate_missing_costs(spark, sample_dir))
    assert_rows(
        [row[:2] for row in estimates],
        [row[:2] for row in current_rows if row[0] not in train_costs],
    )

    assert all(0 <= estimate <= 10_000 for _, _, estimate in estimates)
    actual, estimated = np.array([row[1:] for row in estimates if row[1] is not None]).T
    baseline_error = np.median(np.abs(actual - np.median(list(train_costs.values()))))
    assert np.median(np.abs(actual - estimated)) <= 0.85 * baseline_error


def test_cost_model_does_not_leak_holdout_costs(spark, tmp_path):
    rows = [
        make_feed_row(1, "known", cost_usd="40") | {"feed_date": date(2025, 2, 1)},
        make_feed_row(2, "checked", cost_usd="9000"),
        make_feed_row(
            3, "blank", cost_usd=None, carrier=None, origin=None, destination=None
        ),
    ]
    clean_df = clean_shipments(create_df(spark, RAW_SHIPMENTS.schema, rows), LAST_DAY)
    estimates_df = costs.estimate_costs(clean_df, HOLDOUT_START, f"{tmp_path}/m")
    assert_rows(estimates_df, [("checked", 9000.0, 40.0), ("blank", None, 40.0)])


def test_volume_forecast_error_is_within_tolerance(spark, sample_dir):
    rows = collect_sorted_rows(
        queries.forecast_carrier_volume(spark, sample_dir), "actual", "forecast"
    )
    actual, forecast = np.array(rows).T
    assert np.abs(actual - forecast).sum() <= 0.42 * actual.sum()


def test_volume_forecast_extrapolates_trend_and_weekly_seasonality(spark):
    def get_booking_count(day):
        return (100 + day) * (2, 2, 2, 2, 3, 1, 0)[day % 7]

    rows = [
        ("ACME", timestamp_at(days=day))
        for day in range(-56, 0)
        for _ in range(get_booking_count(day))
    ]
    rows += [("ACME", timestamp_at(days=1))] * 9000 + [("NEW", timestamp_at(days=1))]
    forecast_df = volume.forecast_volume(
        create_df(spark, "carrier string, created_at timestamp_ntz", rows),
        timestamp_at().date(),
    )
    forecasts = collect_sorted_rows(forecast_df)
    assert [row[:3] for row in forecasts] == [
        ("ACME", timestamp_at(days=d).date(), 9000 * (d == 1)) for d in range(14)
    ]
    assert [row[3] for row in forecasts] == pytest.approx(
        [get_booking_count(day) for day in range(14)], rel=0.01
    )


def test_route_segments_form_compact_clusters(spark, sample_dir):
    routes_df = queries.segment_routes(spark, sample_dir)
    data = np.array(
        collect_sorted_rows(
            routes_df, "shipments", "avg_delay_days", "avg_cost", "segment"
        )
    )
    features, labels = np.column_stack([np.log(data[:, 0]), data[:, 1:3]]), data[
        :, 3
    ].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.6 * (features**2).sum()


def test_single_route_is_assigned_a_segment(spark):
    raw_df = create_df(
        spark, RAW_SHIPMENTS.schema, [make_feed_row(n, f"SH{n}") for n in range(3)]
    )
    assert_rows(
        segments.segment_routes(clean_shipments(raw_df, LAST_DAY)),
        [("Avon", "Bree", 3, 0.0, 100.0, 0)],
    )


def test_consensus_recovers_vendor_accuracy_and_beats_majority_vote(spark):
    rng = random.Random(1)
    true_accuracy = {"vendor_a": 0.55, "vendor_b": 0.95, "vendor_c": 0.6}
    true_statuses = rng.choices(consensus.STATUSES, k=4000)
    rows, majority_correct = [], 0
    for poll_id, true_status in enumerate(true_statuses):
        wrong_statuses = [
            status for status in consensus.STATUSES if status != true_status
        ]
        votes = [
            true_status if rng.random() < accuracy else rng.choice(wrong_statuses)
            for accuracy in true_accuracy.values()
        ]
        rows += [
            (poll_id, "SH1", "SH1", vendor, vote)
            for vendor, vote in zip(true_accuracy, votes)
        ]
        majority_correct += max(votes, key=votes.count) == true_status
    rows += [
        (9000, "SH1", None, "vendor_a", None),
        (9001, "SH1", "SH2", "vendor_b", "delayed"),
    ]

    polls_df = consensus.aggregate_poll_votes(create_df(spark, VOTES_SCHEMA, rows))
    model = consensus.Consensus.fit(polls_df)
    assert model.accuracy() == pytest.approx(true_accuracy, abs=0.04)
    inferred = collect_sorted_rows(
        consensus.infer_true_statuses(polls_df, model),
        "poll_id",
        "true_status",
        "votes",
        "confidence",
    )
    model_correct = sum(
        row[1] == true_status for row, true_status in zip(inferred, true_statuses)
    )
    assert model_correct > max(0.93 * len(true_statuses), majority_correct)
    assert [(votes, confidence < 0.3) for _, _, votes, confidence in inferred[-2:]] == [
        (0, True)
    ] * 2


def test_consensus_recovers_vendor_reliability_from_exact_vote_proportions(spark):
    correct_weights = {"vendor_a": 7, "vendor_b": 17, "vendor_c": 2}
    polls = [
        votes
        for true_status in consensus.STATUSES
        for votes in product(
            *[
                [*consensus.STATUSES, *[true_status] * (n - 1)]
                for n in correct_weights.values()
            ]
        )
    ]
    rows = [
        (poll_id, "SH1", "SH1", vendor, vote)
        for poll_id, votes in enumerate(polls * 10)
        for vendor, vote in zip(correct_weights, votes)
    ]
    model = consensus.Consensus.fit(
        consensus.aggregate_poll_votes(create_df(spark, VOTES_SCHEMA, rows))
    )
    reliability_rows = collect_sorted_rows(
        consensus.build_reliability_table(spark, model)
    )
    assert len(reliability_rows) == 3 * 4 * 5
    for vendor, true_status, reported_status, probability, _ in reliability_rows:
        weight = {true_status: correct_weights[vendor], "other": 0}.get(
            reported_status, 1
        )
        assert probability == pytest.approx(
            weight / (correct_weights[vendor] + 3), abs=0.002
        )


def test_flags_injected_anomalies_but_not_slow_route(spark):
    rng = random.Random(2)

    def make_shipment(
        shipment_id,
        stops=("Hub",),
        step_hours=5.0,
        destination="Bree",
        last_event="DELIVERED",
        first_event="PICKUP",
    ):
        visits = [
            (event_type, stop)
            for stop in stops
            for event_type in ("ARRIVED", "IN_TRANSIT")
        ]
        steps = [
            (first_event, "Avon"),
            *visits,
            *([(last_event, destination)] if last_event else []),
        ]
        step_hours *= rng.uniform(0.8, 1.25)
        events = [
            {
                "ts": timestamp_at(i * step_hours).isoformat(timespec="seconds") + "Z",
                "type": event_type,
                "location": location,
            }
            for i, (event_type, location) in enumerate(steps)
        ]
        return {
            "id": shipment_id,
            "route": {"destination": {"city": destination}},
            "events": events,
        }

    records = [make_shipment(f"usual{i}") for i in range(300)]
    records += [
        make_shipment(f"far{i}", step_hours=15, destination="Dale") for i in range(30)
    ]
    records += [
        make_shipment("lost", last_event=None),
        make_shipment("circling", stops=("Hub", "Avon", "Hub"), step_hours=2.5),
        make_shipment("misrouted", stops=("Elsewhere",)),
        make_shipment("never picked up", first_event="HELD"),
    ]
    pages_df = create_df(
        spark,
        CARRIER_PAGES.schema,
        [(1, timestamp_at(days=20), json.dumps({"shipments": records}))],
    )
    anomalies_df = anomalies.score_journey_anomalies(
        pages_df, as_of=timestamp_at(days=20)
    ).filter(col("is_odd"))
    assert collect_sorted_rows(anomalies_df, "shipment_id", "main_reason") == [
        ("circling", "detour"),
        ("lost", "silence"),
        ("misrouted", "place"),
        ("never picked up", "sequence"),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_every_poll_and_every_scanned_shipment_is_scored(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    polls = collect_sorted_rows(
        queries.infer_true_status(spark, data_dir),
        "poll_id",
        "requested_id",
        "confidence",
    )
    assert_rows(
        [row[:2] for row in polls],
        run_spec(data_dir, "vendor_verdicts", "DISTINCT poll_id, requested_id"),
    )
    assert all(0.25 <= row[2] <= 1 for row in polls)

    journeys = collect_sorted_rows(
        queries.detect_odd_journeys(spark, data_dir), "shipment_id", "oddness"
    )
    assert_rows(
        [row[:1] for row in journeys], run_spec(data_dir, "journey_ends", "shipment_id")
    )
    assert all(0 <= anomaly_score < math.inf for _, anomaly_score in journeys)


def test_fit_warns_when_iteration_and_hash_limits_are_reached(
    spark, sample_dir, tmp_path, caplog
):
    def fit_and_capture_logs(**limits):
        caplog.clear()
        costs.estimate_missing_costs(
            spark, sample_dir, str(tmp_path), HOLDOUT_START, LAST_DAY, **limits
        )
        return caplog.text

    assert "unconverged" not in fit_and_capture_logs()
    warnings = fit_and_capture_logs(max_iterations=2, max_hash_bits=10)
    assert (
        "unconverged after 2 iterations" in warnings
        and "share 1024 hashed features" in warnings
    )
