"""Tests for the physical plan properties that let queries scale."""

import pytest

from haulsight.catalog import all_queries
from haulsight.session import with_settings
from tests.events import ExecutionTracker

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(name, mode="simple"):
        QUERIES[name](spark, awkward_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "flatten_weather",
        "flatten_shipments",
        "sla_compliance",
        "page_completeness",
        "vendor_scorecard",
        "vendor_conflicts",
        "retry_outcomes",
        "retry_policy_breaches",
    ],
)
def test_each_payload_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


@pytest.mark.parametrize("name", ["tracking_events"])
def test_job_parses_once_for_all_outputs_without_caching(spark, awkward_dir, name):
    tracker = ExecutionTracker(spark)
    QUERIES[name](spark, awkward_dir).collect()
    plans = "\n".join(tracker.plan_nodes())
    assert plans.count("parseJson") == 1
    assert "InMemoryTableScan" not in plans


def test_feed_is_validated_once_and_partially_aggregated_before_shuffle(plan_of):
    plan = plan_of("overall_kpis")
    assert plan.count("INVALID_EMAIL") == 1
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("filter_shipments", "formatted")
    assert "EqualTo(status,delayed)" in plan
    assert "EqualTo(carrier,ZEPHRUN)" in plan
    assert "origin" not in plan_of("overall_kpis", "formatted")


@pytest.mark.parametrize(
    "name",
    ["lookup_shipments", "admit_requests", "shipment_overview", "weather_skipped"],
)
def test_queries_do_not_force_broadcast_joins(spark, plan_of, name):
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in plan_of(name)
