"""Tests for queries with no exact SQL spec, using brute-force results and error bounds."""

import json
from collections import Counter

import pytest

from haulsight.catalog import all_queries
from haulsight.functions.text import WHITE_SPACE
from tests.support import (
    assert_rows,
    edit_distance,
    collect_sorted_rows,
    run_sql,
    run_spec,
)

QUERIES = all_queries()


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(result_df, groups, quantiles, error):
    values_by_key = {row[:2]: row[2] for row in groups}
    rows = collect_sorted_rows(result_df)
    assert sorted(row[:2] for row in rows) == sorted(values_by_key)
    for first_key, second_key, group_size, *estimates in rows:
        values = values_by_key[first_key, second_key]
        assert group_size == len(values)
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            assert estimate in values
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - error) * group_size
            )
            assert (
                sum(value < estimate for value in values)
                <= (quantile + error) * group_size
            )


def test_route_cost_quantiles_are_within_rank_error(spark, data_dir):
    groups = run_sql(
        data_dir,
        "SELECT origin, destination, list(cost_usd) FROM shipment_registry"
        " WHERE isfinite(cost_usd) GROUP BY ALL",
    )
    result_df = QUERIES["approx_route_costs"](spark, data_dir)
    assert_quantiles(result_df, groups, (0.5, 0.9, 0.99), error=0.01)


def test_vendor_latency_quantiles_are_within_rank_error(spark, data_dir):
    groups = run_sql(
        data_dir,
        "SELECT source_vendor, date_trunc('week', polled_at)::DATE, list(latency_ms)"
        " FROM (SELECT DISTINCT * FROM vendor_answers)"
        " WHERE payload IS NOT NULL AND latency_ms IS NOT NULL GROUP BY ALL",
    )
    result_df = QUERIES["approx_vendor_latency"](spark, data_dir)
    assert_quantiles(result_df, groups, (0.5, 0.95, 0.99), error=0.002)


def test_fuzzy_city_matching_agrees_with_brute_force(spark, data_dir):
    cities = {city for (city,) in run_sql(data_dir, "SELECT city FROM hub_cities")}
    places = run_sql(
        data_dir, "SELECT unnest([origin, destination]) FROM raw_shipments"
    )
    spelling_counts = Counter(place.strip(WHITE_SPACE) for (place,) in places if place)

    def find_closest_match(spelling):
        candidates = [city for city in cities if abs(len(city) - len(spelling)) <= 2]
        distances = [
            (edit_distance(spelling.lower(), city.lower()), city) for city in candidates
        ]
        distance, city = min(distances, default=(3, None))
        return (city, distance) if distance <= 2 else (None, None)

    expected = [
        (spelling, count, *find_closest_match(spelling))
        for spelling, count in spelling_counts.items()
        if spelling and spelling not in cities
    ]
    assert_rows(QUERIES["match_city_spellings"](spark, data_dir), expected)


def test_exploded_records_match_source_json_objects(spark, data_dir):
    def parse_records(rows):
        return [
            (page_id, item_no, json.loads(record))
            for page_id, item_no, record in sorted(rows)
        ]

    expected = run_spec(data_dir, "page_records", "page_id, item_no, record")
    assert parse_records(
        collect_sorted_rows(QUERIES["explode_pages"](spark, data_dir))
    ) == parse_records(expected)
