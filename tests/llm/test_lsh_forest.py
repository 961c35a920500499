"""Tests for LSH forest candidate generation on dense clusters of random integer sets."""

import numpy as np
import pytest

from haulsight.llm.lsh_forest import LSHForest, find_candidate_edges
from tests.llm.corpora import find_connected_components
from tests.support import create_df


@pytest.mark.parametrize("threshold, own", [(0.8, 124), (0.85, 87)])
def test_connects_dense_clusters_just_above_similarity_threshold(spark, threshold, own):
    forest = LSHForest(threshold)
    rng = np.random.default_rng(1)
    cluster_size = forest.neighbours + 8
    signatures = []

    def sample_integers(count):
        return rng.integers(2**63, size=count)

    for _ in range(120):
        common = sample_integers(1000)
        bases = [np.append(common, sample_integers(own)) for _ in range(2)]
        sets = np.array(
            [
                np.append(base, sample_integers(1))
                for base in bases
                for _ in range(cluster_size)
            ]
        )
        assert len(common) / len(np.union1d(sets[0], sets[-1])) >= threshold
        signatures += forest.signatures(
            sets.ravel(), np.full(len(sets), sets.shape[1])
        ).to_pylist()

    nodes = create_df(spark, "node bigint, signature binary", enumerate(signatures))
    ids = list(range(len(signatures)))
    component_ids = find_connected_components(
        ids, find_candidate_edges(nodes, forest).distinct().collect()
    )
    assert sorted(set(component_ids.values())) == ids[:: 2 * cluster_size]
