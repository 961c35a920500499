"""Tests for MinHash document deduplication against a brute-force pairwise comparison."""

from itertools import combinations

import pytest

from haulsight.llm.lsh_forest import LSHForest
from haulsight.llm.minhash_dedup import (
    ShingleSearch,
    drop_near_duplicates,
    near_duplicates,
)
from haulsight.session import with_settings
from tests.llm.corpora import (
    documents,
    replace_words,
    find_connected_components,
    generate_text,
    words,
)
from tests.support import assert_rows

FOREST = LSHForest(threshold=0.85)


def shingles(text):
    tokens = text.encode().lower().split()
    return {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))}


def deduplicate_brute_force(texts):
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if 100 * len(x & y) >= 85 * len(x | y)]
    component_ids = find_connected_components(list(range(len(shingle_sets))), edges)
    return [
        (n, len(shingle_set), component_ids[n], component_ids[n] == n)
        for n, shingle_set in enumerate(shingle_sets)
    ]


def generate_near_duplicate_texts():
    """Generate a near-threshold cluster, an overlapping chain, texts sharing a passage, and singletons."""
    texts = [
        replace_words(generate_text(200, "crowd"), 1 + n % 5, n) for n in range(150)
    ]
    texts += [replace_words(text, 1, text) for text in texts[4::10]] + texts[:1] * 40
    chain = words(400, "chain")
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{generate_text(90, 'passage')} {generate_text(5 + n % 9, n)}"
        for n in range(60)
    ]
    return texts + [generate_text(3 + n, ("lone", n)) for n in range(40)]


@pytest.mark.parametrize("block_sets", [1000, 20])
def test_components_match_brute_force(spark, block_sets):
    texts = generate_near_duplicate_texts()
    search = ShingleSearch(FOREST, block_sets=block_sets)
    assert_rows(
        near_duplicates(documents(spark, enumerate(texts)), search),
        deduplicate_brute_force(texts),
    )


def test_threshold_is_exact_with_paths_in_separate_partitions(spark):
    first, second = words(104, 1), words(104, 2)
    texts = map(" ".join, [first, first[:89], second, second[:88]])
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.enabled": "false",
    }
    with with_settings(spark, shuffle_conf):
        result = near_duplicates(
            documents(spark, enumerate(texts)), ShingleSearch(FOREST)
        )
    assert_rows(
        result,
        [(0, 100, 0, True), (1, 85, 0, False), (2, 100, 2, True), (3, 84, 3, True)],
    )


@pytest.mark.parametrize("threshold, own", [(0.85, 17), (0.8, 24)])
def test_finds_duplicates_among_dissimilar_documents_sharing_a_passage(
    spark, threshold, own
):
    passages = [generate_text(200, ("passage", n)) for n in range(12)]
    docs_per_passage = 400
    texts = [
        f"{passage} {generate_text(own if n < 2 else 200, (passage_id, n))}"
        for passage_id, passage in enumerate(passages)
        for n in range(docs_per_passage)
    ]
    # Use a small forest so a few hundred documents saturate it; the default would need far more.
    search = ShingleSearch(LSHForest(threshold, max_depth=4, neighbours=2))
    result = near_duplicates(documents(spark, enumerate(texts)), search)
    duplicates = result.filter("NOT kept").select("doc_id", "component_id")
    assert_rows(
        duplicates, [(n + 1, n) for n in range(0, len(texts), docs_per_passage)]
    )


LONG = generate_text(150_000, "long")
EDGE_CASE_ROWS = [
    (1, None, 0, 1),
    (2, "", 0, 2),
    (3, " \t\r\n\x0b\x0c", 0, 3),
    (4, "Two words", 1, 4),
    (4, "Two words", 1, 4),
    (5, " tWO\nWORDS ", 1, 4),
    (None, "two words", 1, 4),
    (5, "words two", 1, 5),
    (6, "two\u00a0words", 1, 6),
    (7, "É", 1, 7),
    (8, "é", 1, 8),
    (None, "la " * 50, 1, None),
    (9, LONG, 149_996, 9),
    (10, LONG + " more", 149_997, 9),
]


def test_edge_case_rows(spark):
    result = near_duplicates(documents(spark, [row[:2] for row in EDGE_CASE_ROWS]))
    assert_rows(
        result,
        [
            (n, size, component_id, n == component_id)
            for n, _, size, component_id in EDGE_CASE_ROWS
        ],
    )


def test_keeps_one_row_per_component_with_all_columns(spark):
    docs = documents(spark, [row[:2] for row in EDGE_CASE_ROWS])
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows(
        result.select("doc_id", "text"),
        {row[:2] for row in EDGE_CASE_ROWS if row[0] == row[3]},
    )


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
