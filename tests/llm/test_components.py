"""Tests for connected components and the similarity search helpers."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulsight.llm.arrays import merge_intervals, window_minima
from haulsight.llm.candidates import binomial_lower_bound, trials_needed
from haulsight.llm.components import connected_components
from haulsight.llm.texts import NOT_SPACE, Texts
from tests.llm.corpora import find_connected_components
from tests.support import create_df

rng = random.Random(1)

GRAPHS = {
    "none": [],
    "loop": [(7, 7)],
    "chain": [(n, n + 1) for n in range(300)],
    "star": [(500, n) for n in range(1000)],
    "sparse": [(rng.randrange(-400, 400), rng.randrange(-400, 400)) for _ in range(420)]
    * 2,
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_match_label_propagation(spark, name):
    edges = GRAPHS[name]
    result = connected_components(
        create_df(spark, "src bigint, dst bigint", edges).repartition(3)
    )
    expected = find_connected_components(
        [node for edge in edges for node in edge], edges
    )
    assert sorted(map(tuple, result.collect())) == sorted(expected.items())


def test_calibration_matches_binomial_distribution():
    # Of the 1,024 outcomes of ten coin tosses, 11 have fewer than two heads and 56 fewer than three.
    assert binomial_lower_bound(10, 0.5, 55 / 1024) == 2
    assert binomial_lower_bound(10, 0.5, 57 / 1024) == 3
    assert trials_needed(0.5, 0.001) == 10


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text(" \n\x00abé", max_size=30), min_size=2, max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes, counts = Texts(pa.array(texts, pa.string())[1:]).words(NOT_SPACE)
    words_by_text = [(text or "").encode().split() for text in texts[1:]]
    assert counts.tolist() == list(map(len, words_by_text))
    all_words = [word for words in words_by_text for word in words]
    assert (
        len(set(zip(all_words, hashes.tolist())))
        == len(set(all_words))
        == len(set(hashes.tolist()))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_window_minima_match_brute_force(values, width):
    expected = [min(values[n : n + width]) for n in range(len(values) - width + 1)]
    assert window_minima(np.array(values), width).tolist() == expected


def test_merges_adjacent_and_nested_intervals():
    starts, ends = merge_intervals(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 7]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [7, 10])
