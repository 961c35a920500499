"""Compare graph queries with in-memory reference algorithms on synthetic and realistic networks."""

import heapq
import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from haulsight.operators.graphs import find_roots
from haulsight.plans.network import routes
from haulsight.sources.tables import SHIPMENT_REGISTRY
from tests.support import assert_rows, timestamp_at, create_df, collect_sorted_rows


@pytest.fixture(params=["made up", "sample"])
def registry(spark, request):
    if request.param == "sample":
        return SHIPMENT_REGISTRY.load(spark, request.getfixturevalue("sample_dir"))
    chain = random.Random(1).sample([f"C{i:02}" for i in range(40)], 40)
    edges = [("LONG", *edge, 1.0) for edge in pairwise(chain)]
    edges += [("STAR", "Hub", f"S{i}", 10.0 * i) for i in range(1, 8)]
    edges += [("STAR", f"S{i}", f"S{i + 1}", 2.0) for i in range(1, 6)]
    edges += [
        ("STAR", "Hub", "S1", 20.0),
        ("STAR", "S3", "Hub", 1.0),
        ("STAR", "Loop", "Loop", 1.0),
    ]
    edges += [
        ("ODD", "Hub", "Free", 0.0),
        ("ODD", "Hub", "", math.nan),
        ("ODD", "😀", "～", 1.0),
    ]
    rows = [
        (f"SH{i}", carrier, "pending", origin, destination, cost, timestamp_at())
        for i, (carrier, origin, destination, cost) in enumerate(edges)
    ]
    return create_df(spark, SHIPMENT_REGISTRY.schema, rows)


def test_cheapest_connections_match_dijkstra(registry):
    costs_by_edge = defaultdict(list)
    for origin, destination, cost in collect_sorted_rows(
        registry, "origin", "destination", "cost_usd"
    ):
        if origin != destination and 0 < cost < math.inf:
            costs_by_edge[origin, destination].append(cost)
    weights, volumes = defaultdict(dict), Counter()
    for (origin, destination), costs in costs_by_edge.items():
        weights[origin][destination] = sum(costs) / len(costs)
        volumes[origin] += len(costs)
    source = min(volumes, key=lambda city: (-volumes[city], city))
    distances, heap = {}, [(0.0, source)]
    while heap:
        distance, city = heapq.heappop(heap)
        if city not in distances:
            distances[city] = distance
            for neighbour, weight in weights[city].items():
                heapq.heappush(heap, (distance + weight, neighbour))

    actual = collect_sorted_rows(routes.find_cheapest_connections(registry))
    assert_rows([row[:2] for row in actual], distances.items())
    for city, distance, predecessor in actual:
        if city == source:
            assert predecessor is None
        else:
            assert distances[predecessor] + weights[predecessor][city] == pytest.approx(
                distance
            )


def test_connected_components_match_set_union_reference(registry):
    components = {}
    for carrier, *cities in collect_sorted_rows(
        registry, "carrier", "origin", "destination"
    ):
        merged = set().union(
            *[components.get((carrier, city), {city}) for city in cities]
        )
        components.update({(carrier, city): merged for city in merged})
    expected = [
        (*node, min(component), len(component))
        for node, component in components.items()
    ]
    assert_rows(routes.find_carrier_components(registry), expected)


def test_hub_pagerank_matches_linear_system_solution(registry):
    actual = collect_sorted_rows(routes.compute_hub_pagerank(registry))
    node_index = {row[0]: i for i, row in enumerate(actual)}
    num_nodes = len(node_index)
    adjacency = np.zeros((num_nodes, num_nodes))
    for origin, destination in collect_sorted_rows(registry, "origin", "destination"):
        adjacency[node_index[origin], node_index[destination]] += 1
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / num_nodes
    )
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )

    assert [row[1] for row in actual] == pytest.approx(scores, rel=1e-7)
    assert [row[2:] for row in actual] == list(
        zip(adjacency.sum(axis=1), adjacency.sum(axis=0))
    )


def test_find_roots_resolves_long_chains_and_detects_cycles(spark):
    chain = [(f"N{depth}", f"N{depth - 1}", 1.0) for depth in range(38)]
    leaves = [(f"F{i}", "N0", 0.5) for i in range(20)]
    cycles = [
        ("self", "self", 1.0),
        ("a", "b", 1.0),
        ("b", "c", 1.0),
        ("c", "a", 1.0),
        ("tail", "a", 1.0),
    ]
    nodes_df = create_df(
        spark,
        "node string, parent string, weight double",
        [*chain, *leaves, *cycles, ("x", None, 1.0)],
    )
    expected = [(f"N{depth}", "N0", depth, depth + 1.0) for depth in range(1, 38)]
    expected += [(node, "N0", 1, 1.5) for node, _, _ in leaves]
    expected += [(node, None, None, None) for node, _, _ in cycles]
    assert_rows(find_roots(nodes_df), expected)
