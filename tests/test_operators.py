"""Compare generic operators with brute force on synthetic rows with a hot key and many ties."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from haulsight.operators.asof import asof_join
from haulsight.operators.fuzzy import edit_distance_join
from haulsight.operators.graphs import SaltedEdges, pagerank, shortest_paths
from haulsight.operators.intervals import merge_intervals
from haulsight.operators.ordered import with_previous, with_rank, with_row_number
from haulsight.operators.quantiles import exact_quantile
from haulsight.operators.skew import find_heavy_hitters, salted_join
from haulsight.session import with_settings
from tests.support import assert_rows, timestamp_at, edit_distance, create_df

TIMELINE_SCHEMA = "key string, time timestamp_ntz, id int"

# Disable auto-broadcast and partition coalescing so small tables behave like large ones.
NO_OPTIMIZATIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with with_settings(spark, NO_OPTIMIZATIONS_CONF):
        yield


def generate_timeline(seed, keys=("hot", "hot", "hot", "a", "b", "c"), size=300):
    rng = random.Random(seed)
    return [
        (rng.choice(keys), timestamp_at(rng.randrange(400) / 4), row_id)
        for row_id in range(size)
    ]


def group_rows(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return [sorted(group) for group in groups.values()]


def test_row_numbers_are_consecutive_across_partitions(spark):
    rows = generate_timeline(1)
    numbered_df = with_row_number(
        create_df(spark, TIMELINE_SCHEMA, rows), "n", ["key"], ["time", "id"]
    )
    assert_rows(
        numbered_df,
        [(*row, n) for group in group_rows(rows) for n, row in enumerate(group, 1)],
    )


def test_previous_values_propagate_across_partitions_including_nulls(spark):
    rows = [
        (*row, None if row[2] % 3 == 0 else f"v{row[2]}")
        for row in generate_timeline(2)
    ]
    df = create_df(spark, f"{TIMELINE_SCHEMA}, value string", rows)
    expected = [
        (*row, group[i - 1][3] if i else None)
        for group in group_rows(rows)
        for i, row in enumerate(group)
    ]
    assert_rows(with_previous(df, "before", "value", ["key"], ["time", "id"]), expected)


def test_ranks_are_consecutive_across_partitions(spark):
    rows = generate_timeline(3)
    ranked_df = with_rank(
        create_df(spark, TIMELINE_SCHEMA, rows), "rank", ["key", "time", "id"]
    )
    assert_rows(ranked_df, [(*row, rank) for rank, row in enumerate(sorted(rows), 1)])


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("within", [None, timedelta(hours=2)])
def test_asof_join_finds_nearest_row(spark, forward, within):
    left_rows = generate_timeline(4, ("hot", "hot", "a", "lonely", None))
    right_rows = generate_timeline(5, ("hot", "hot", "hot", "a", "b", None), size=200)
    sign = -1 if forward else 1

    def find_nearest(key, time):
        candidates = [
            (sign * (time - right_time), -right_id, right_time)
            for right_key, right_time, right_id in right_rows
            if key is not None and key == right_key
            if timedelta(0) <= sign * (time - right_time) <= (within or timedelta.max)
        ]
        return (min(candidates)[2], -min(candidates)[1]) if candidates else (None, None)

    right_df = create_df(
        spark,
        "key string, offered timestamp_ntz, offer int",
        right_rows + right_rows[:9],
    )
    joined_df = asof_join(
        create_df(spark, TIMELINE_SCHEMA, left_rows),
        right_df,
        ["key"],
        "time",
        "offered",
        ["offer"],
        within,
        forward,
    )
    assert_rows(joined_df, [(*row, *find_nearest(*row[:2])) for row in left_rows])


def test_asof_join_splits_hot_key_with_identical_timestamps(spark):
    left_df = create_df(
        spark,
        TIMELINE_SCHEMA,
        [("hot", timestamp_at(1), row_id) for row_id in range(8000)],
    )
    right_df = create_df(
        spark, "key string, offered timestamp_ntz", [("hot", timestamp_at(1))] * 8000
    )
    joined_df = asof_join(left_df, right_df, ["key"], "time", "offered")
    rows = joined_df.select("offered", spark_partition_id()).collect()
    assert [matched_time for matched_time, _ in rows] == [timestamp_at(1)] * 8000
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 8000 / 3


def test_merge_intervals_respects_max_gap(spark):
    max_gap = timedelta(minutes=30)
    rows = [
        (key, time, time + timedelta(hours=3 * (n % 17 == 0)), 1)
        for key, time, n in generate_timeline(6)
    ]
    expected = []
    for group in group_rows(rows):
        expected.append(group[0])
        for key, start, end, count in group[1:]:
            _, merged_start, merged_end, total = expected[-1]
            if start - merged_end <= max_gap:
                expected[-1] = (key, merged_start, max(merged_end, end), total + count)
            else:
                expected.append((key, start, end, count))
    intervals_df = create_df(
        spark, "key string, first timestamp_ntz, last timestamp_ntz, n bigint", rows
    )
    assert_rows(
        merge_intervals(intervals_df, ["key"], "first", "last", max_gap), expected
    )


@pytest.mark.parametrize("quantile", [Fraction(1, 2), Fraction(9, 10), Fraction(1)])
def test_exact_quantile_returns_nearest_rank_value(spark, quantile):
    rng = random.Random(7)
    rows = [("crowded", 100 + rng.random() / 1e3) for _ in range(200)]
    rows += [("wide", rng.choice([-1e12, -1.5, 0.0, 2.0, 1e300])) for _ in range(50)]
    rows += [
        (f"size{size}", float(value)) for size in range(1, 12) for value in range(size)
    ]
    expected = [
        (group[0][0], len(group), group[math.ceil(quantile * len(group)) - 1][1])
        for group in group_rows(rows)
    ]
    df = create_df(
        spark, "key string, value double", [*rows, ("wide", None), ("void", None)]
    )
    assert_rows(exact_quantile(df, ["key"], "value", quantile), expected)


@pytest.mark.parametrize("limit", [1, 2])
def test_edit_distance_join_finds_all_pairs_within_limit(spark, limit):
    rng = random.Random(8)
    texts, words = (
        {"".join(rng.choices("abé😀", k=rng.randrange(9))) for _ in range(150)}
        for _ in range(2)
    )
    pairs = [
        (text, word, edit_distance(text, word)) for text in texts for word in words
    ]
    left_df = create_df(spark, "text string", zip(texts))
    right_df = create_df(spark, "word string", zip(words))
    joined_df = edit_distance_join(left_df, "text", right_df, "word", limit)
    assert_rows(joined_df, [pair for pair in pairs if pair[2] <= limit])


def test_salted_join_is_correct_and_distributes_hot_key(spark):
    keys = ["hot"] * 6000 + [None] * 2000 + [f"k{i}" for i in range(4000)]
    lookup = {"hot": 1, "k7": 2, "unused": 3}
    facts_df = create_df(spark, "id int, key string", enumerate(keys))
    joined_df = salted_join(
        facts_df, create_df(spark, "key string, v int", lookup.items()), ["key"], "left"
    )
    rows = joined_df.select("id", "key", "v", spark_partition_id()).collect()
    assert_rows(
        [row[:3] for row in rows],
        [(n, key, lookup.get(key)) for n, key in enumerate(keys)],
    )
    assert max(Counter(row[3] for row in rows).values()) < len(keys) / 8


@pytest.mark.parametrize("clustered", [False, True])
def test_heavy_hitters_are_exact_on_long_tailed_data(spark, clustered):
    keys = [f"k{i}" for i in range(6451)] + ["hot"] * 3350 + ["in"] * 100 + ["out"] * 99
    if not clustered:
        random.Random(9).shuffle(keys)
    heavy_hitters_df = find_heavy_hitters(
        create_df(spark, "key string", zip([*keys, None])), "key", 0.01
    )
    assert_rows(heavy_hitters_df, [("hot", 3350, 10_000), ("in", 100, 10_000)])


def test_graph_operators_distribute_hub_edges_and_remove_intermediate_checkpoints(
    spark,
):
    edges_df = spark.range(1, 4001).selectExpr(
        "0L AS src", "id AS dst", "1.0D AS weight"
    )
    hub_df = spark.range(1).toDF("node")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with with_settings(spark, settings):
        partition_counts = (
            SaltedEdges(edges_df)
            .leaving(hub_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert sum(count for _, count in partition_counts) == 4000
    assert max(count for _, count in partition_counts) < 1600

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    assert shortest_paths(edges_df, hub_df).count() == 4001
    assert pagerank(edges_df, tolerance=0.3, steps_per_pass=2).count() == 4001
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 2
