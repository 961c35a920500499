"""Test column expressions against equivalent Python behaviour. All inputs are synthetic."""

import json
import math
import sys
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from haulsight.functions import numeric, times
from haulsight.functions.json_values import parse_json
from haulsight.functions.text import SEPARATOR_CONTROLS, WHITE_SPACE, strip
from tests.support import timestamp_at, create_df


def evaluate(spark, data_type, values, column_fn):
    df = create_df(spark, f"place int, x {data_type}", enumerate(values))
    return [row[1] for row in sorted(df.select("place", column_fn(col("x"))).collect())]


def test_strip_matches_python(spark):
    whitespace = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode)
        if chr(codepoint).isspace()
    ]
    edge_chars = [*whitespace, "", "~", "!", "é", "😀", "\N{ZERO WIDTH SPACE}", "\x00"]
    texts = [
        left + body + right
        for left in edge_chars
        for right in edge_chars
        for body in ("", "a b")
    ]
    stripped = evaluate(
        spark, "string", texts, lambda x: strip(x, WHITE_SPACE + SEPARATOR_CONTROLS)
    )
    assert stripped == [text.strip() for text in texts]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "1": 1.0,
        "-0.5": -0.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "1e308": 1e308,
    }
    invalid = [
        "",
        " 1",
        "1\n",
        "3d",
        "1f",
        "0x10",
        "1,5",
        "inf",
        "NaN",
        "1e999",
        ".",
        "٣",
        None,
    ]
    parsed = evaluate(spark, "string", [*valid, *invalid], numeric.parse_number)
    assert parsed == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize("places", [1, 2])
def test_round_exact_matches_python_on_ties(spark, places):
    values = [base + step / 200 for step in range(-400, 400) for base in (0, 1e7)] + [
        9.2e18
    ]
    rounded = evaluate(
        spark, "double", values, lambda x: numeric.round_exact(x, places)
    )
    assert rounded == [round(value, places) for value in values]


def test_exact_difference_uses_decimal_arithmetic_and_handles_large_values(spark):
    def subtract_components(x):
        return numeric.exact_difference(x, lit(0.1), lit(0.2))

    assert evaluate(spark, "double", [0.31, 1e300, None], subtract_components) == [
        0.01,
        1e300,
        None,
    ]


def test_parse_date_accepts_only_valid_year_month_day(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "2024-1-5": date(2024, 1, 5),
        "0001-1-1": date.min,
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024",
        "24-01-05",
        "2024-001-5",
        "2024-01-05 10:00",
    ]
    parsed = evaluate(spark, "string", [*valid, *invalid], times.parse_date)
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_instants_are_converted_to_utc(spark):
    valid = [
        "2025-03-09T02:30:00Z",
        "2025-03-09T08:00:00+05:30",
        "2025-03-09T02:00:00-00:30",
    ]
    invalid = [
        "2025-03-09T24:00:00Z",
        "2025-03-09T02:30:60Z",
        "2025-03-09T02:30:00",
        "2025-03-09",
    ]
    parsed = evaluate(spark, "string", valid + invalid, times.parse_instant)
    assert parsed == [timestamp_at(2.5)] * len(valid) + [None] * len(invalid)


def test_periods_align_to_utc_boundaries(spark):
    def truncate_to_hour(x):
        return times.period_start(times.period_number(x, times.HOUR), times.HOUR)

    timestamps = [
        timestamp_at(3) - timedelta(microseconds=1),
        timestamp_at(3),
        datetime(1969, 12, 31, 23, 59),
    ]
    expected = [timestamp_at(2), timestamp_at(3), datetime(1969, 12, 31, 23)]
    assert evaluate(spark, "timestamp_ntz", timestamps, truncate_to_hour) == expected


def test_parse_json_rejects_trailing_content(spark):
    texts = [
        "{}",
        " [1] ",
        "null",
        "7",
        '{"a":1} x',
        "404 Gone",
        "{}{}",
        "1,2",
        "1]",
        "",
        "{",
    ]

    def is_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    parsed_df, document = parse_json(
        create_df(spark, "text string", zip(texts)), "text"
    )
    validity_by_text = dict(parsed_df.select("text", ~document.is_absent()).collect())
    assert validity_by_text == {text: is_json(text) for text in texts}


def test_json_field_accessors_distinguish_types(spark):
    expected = {
        '{"a": "7"}': ("string", "7", None, 7),
        '{"a": 7}': ("number", None, 7.0, 7),
        '{"a": 7.0}': ("number", None, 7.0, 7),
        '{"a": 7.5}': ("number", None, 7.5, None),
        '{"a": 9007199254740993}': ("number", None, math.pow(2, 53), 2**53 + 1),
        '{"a": 1e30}': ("number", None, 1e30, None),
        '{"a": 1e999}': ("number", None, None, None),
        '{"a": true}': ("boolean", None, None, None),
        '{"a": null}': ("null", None, None, None),
        '{"a": [7]}': ("array", None, None, None),
        '{"a": {}}': ("object", None, None, None),
        '{"A": 7}': (None, None, None, None),
    }
    parsed_df, document = parse_json(
        create_df(spark, "text string", zip(expected)), "text"
    )
    field = document["a"]
    result_df = parsed_df.select(
        "text",
        field.type_name(),
        field.text(),
        field.number(),
        field.whole_number(quoted=True),
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == expected
