"""Tests for embedding deduplication against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from haulsight.llm.embedding_dedup import CollisionSearch, embedding_duplicates
from tests.events import ExecutionTracker
from tests.llm.corpora import add_conflicting_columns
from tests.support import assert_rows, create_df

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def generate_clustered_rows(count):
    """Generate rows of clustered vectors with many cosine similarities near the threshold."""
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(40, 24))
    cluster_ids = np.where(rng.random(count) < 1 / 3, 0, rng.integers(40, size=count))
    vectors = (centroids[cluster_ids] + 0.3 * rng.normal(size=(count, 24))).astype(
        np.float32
    )
    vectors[::9] = vectors[1]
    return [(n, vector.tolist(), int(n % 5 == 0)) for n, vector in enumerate(vectors)]


def deduplicate_brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = ids
    while (
        (neighbour_min := np.where(adjacency, component_ids, len(ids)).min(axis=1))
        < component_ids
    ).any():
        component_ids = np.minimum(component_ids, neighbour_min)
    return zip(
        *(
            column.tolist()
            for column in (
                ids,
                adjacency.sum(axis=1),
                component_ids,
                component_ids == ids,
            )
        )
    )


@pytest.mark.parametrize(
    "search, divided",
    [
        (CollisionSearch(), False),
        (CollisionSearch(block_size=100), False),
        (CollisionSearch(block_size=12, miss_rate=1e-4), True),
    ],
)
def test_edge_counts_and_components_match_brute_force(spark, search, divided):
    rows = generate_clustered_rows(500)
    assert (search.layout(350)[1] > 0) == divided
    result = embedding_duplicates(create_df(spark, SCHEMA, rows).repartition(3), search)
    assert_rows(result, deduplicate_brute_force(rows))


def test_shuffle_size_is_linear_for_large_near_duplicate_cluster(spark):
    rows, rng = generate_clustered_rows(90), np.random.default_rng(4)
    noise_scales = np.where(np.arange(3000) < 60, 0.25, 0.05)[:, None]
    cluster = (rows[1][1] + noise_scales * rng.normal(size=(3000, 24))).astype(
        np.float32
    )
    rows += [(n, vector, 0) for n, vector in enumerate(cluster.tolist(), len(rows))]
    tracker = ExecutionTracker(spark)
    result = embedding_duplicates(
        create_df(spark, SCHEMA, rows), CollisionSearch(block_size=300)
    )
    assert_rows(result, deduplicate_brute_force(rows))
    assert tracker.most_rows_shuffled() < 2 * len(rows)


def test_collision_filter_keeps_pairs_at_threshold_with_few_false_positives():
    rng = np.random.default_rng(5)
    planes = np.linalg.qr(rng.normal(size=(1000, 64, 2)))[0]
    queries = planes[:, :, 0]
    neighbours = planes @ [0.93, math.sqrt(1 - 0.93**2)]
    is_candidate = np.vstack(
        [mask for _, mask in CollisionSearch().colliding(queries, neighbours)]
    )
    assert is_candidate.diagonal().all()
    assert is_candidate.mean() < 0.005


def test_replication_factor_grows_sublinearly_with_rows_per_label():
    num_tables, num_planes = CollisionSearch().layout(10**9)
    assert num_tables < 150 and 10**9 / 2**num_planes <= 2048


def test_edge_case_rows(spark):
    base_vector = [1.0, 0.0]
    similar_vector = [1.0, 0.1]
    rows = [
        (1, base_vector, 0),
        (1, base_vector, 0),
        (None, similar_vector, 0),
        (2, [3e38, 0.0], 0),
        (3, base_vector, 1),
        (4, [1.0, 0.0, 0.0], 0),
        (None, [0.0, 1.0], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 0.0],
    ]
    singletons = [(base_vector, None)] * 2 + [
        (vector, 0) for vector in invalid_vectors * 2
    ]
    rows += [(n, vector, label) for n, (vector, label) in enumerate(singletons, 10)]
    assert_rows(
        embedding_duplicates(add_conflicting_columns(create_df(spark, SCHEMA, rows))),
        [(1, 3, 1, True), (1, 3, 1, True), (None, 3, 1, False), (2, 3, 1, False)]
        + [(n, 0, n, True) for n in [3, 4, None, *range(10, 10 + len(singletons))]],
    )


def test_empty_input(spark):
    assert embedding_duplicates(create_df(spark, SCHEMA, [])).collect() == []
