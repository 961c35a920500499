"""Tests for benchmark decontamination, using synthetic benchmark items and paraphrases."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulsight.llm.decontamination import (
    LeakSearch,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from haulsight.llm.latent import randomised_svd
from tests.events import ExecutionTracker
from tests.llm.corpora import (
    add_conflicting_columns,
    documents,
    replace_words,
    generate_text,
    words,
)
from tests.support import assert_rows, create_df

BENCHMARK_ITEMS = [generate_text(12 + n * 7 % 90, ("item", n)) for n in range(120)]


def benchmark(spark, rows):
    return add_conflicting_columns(
        create_df(spark, "item_id bigint, text string, solution string", rows)
    )


def surround_with_text(text, seed):
    return f"{generate_text(seed % 97, seed)} {text} {generate_text(seed % 53, -seed)}"


def collect_leak_pairs(leaks):
    return {(row.doc_id, leak.item_id) for row in leaks.collect() for leak in row.leaks}


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=80), st.text("abcd", max_size=80))
def test_lcs_length_matches_dynamic_programming_reference(pattern, text):
    row = [0] * (len(pattern) + 1)
    for char in text:
        prev_row, row = row, [0]
        for i, pattern_char in enumerate(pattern):
            row.append(
                prev_row[i] + 1
                if char == pattern_char
                else max(row[-1], prev_row[i + 1])
            )
    assert lcs_length(pattern, text) == row[-1]


def test_distributed_svd_matches_numpy(spark):
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(300, 60)) * 0.8 ** np.arange(60) @ rng.normal(size=(60, 80))
    )
    rows = [(list(range(80)), row) for row in matrix.tolist()]
    sparse_df = create_df(
        spark, "terms array<int>, weights array<double>", rows
    ).repartition(3)
    values, vectors = randomised_svd(sparse_df, width=80, rank=5)
    _, expected_values, expected_vectors = np.linalg.svd(matrix)
    assert values == pytest.approx(expected_values[:5], rel=1e-4)
    assert np.abs(expected_vectors[:5] @ vectors) == pytest.approx(np.eye(5), abs=1e-3)


def test_wide_matrix_svd_is_aggregated_in_bands(spark, monkeypatch):
    monkeypatch.setattr("haulsight.llm.latent.BAND_CELLS", 10_000)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(40, 200)) * (rng.random((40, 200)) < 0.2)
    nonzero_indices = [rng.permutation(np.flatnonzero(row)) for row in matrix]
    rows = [
        (terms.tolist(), row[terms].tolist())
        for terms, row in zip(nonzero_indices, matrix)
    ]
    sparse_df = create_df(
        spark, "terms array<int>, weights array<double>", [*rows, ([], [])]
    )
    values, vectors = randomised_svd(sparse_df.repartition(3), width=200, rank=40)
    assert vectors * values**2 @ vectors.T == pytest.approx(matrix.T @ matrix, abs=1e-9)


@pytest.mark.parametrize("block_pieces", [1, 2])
def test_latent_space_is_fitted_on_all_passages(spark, block_pieces):
    vocab = [f"w{n}" for n in range(12)]
    rng = np.random.default_rng(1)
    items = [vocab[:6], vocab[6:]]
    texts = [items[0] + ["w0", "w7", "w8"], []]
    texts += [
        rng.choice(vocab + ["other"] * 40, n).tolist()
        for n in (40_000, *range(1, 99, 7))
    ]

    def count_terms(length):
        windows = [
            text[n : n + length] for text in texts for n in range(0, len(text), 16)
        ]
        return np.array(
            [list(map(window.count, vocab[: 6 * block_pieces])) for window in windows]
        )

    def l2_normalise(rows):
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    passages = count_terms(32)
    idf = np.log((len(passages) + 2) / ((count_terms(16) > 0).sum(axis=0) + 1))
    item_vectors = l2_normalise(np.eye(block_pieces).repeat(6, axis=1) * idf)
    matrix = np.vstack(
        [
            l2_normalise(passages * idf),
            item_vectors * (len(passages) / block_pieces) ** 0.5,
        ]
    )
    basis = np.linalg.svd(matrix, full_matrices=False).Vh[:3]
    latent_passage = basis @ (passages[0] * idf)
    latent_item = basis @ item_vectors[0]
    expected = (
        latent_passage
        @ latent_item
        / (latent_item @ latent_item)
        / (passages[0] @ idf**2) ** 0.5
    )

    leaks = find_leaks(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, enumerate(map(" ".join, items))),
        LeakSearch(rank=3, block_pieces=block_pieces),
    )
    (leak,) = leaks.filter("doc_id = 0").first().leaks
    assert (leak.item_id, leak.cosine) == (0, pytest.approx(expected, rel=1e-5))


@pytest.mark.parametrize("search", [LeakSearch(), LeakSearch(rank=24, block_pieces=90)])
def test_detects_copies_and_paraphrases_without_false_positives(spark, search):
    def make_variant(doc_id):
        item = BENCHMARK_ITEMS[doc_id % len(BENCHMARK_ITEMS)]
        reformatted = "!! ".join(item.upper().split())
        return [item, reformatted, replace_words(item, item.count(" ") // 5, doc_id)][
            doc_id // len(BENCHMARK_ITEMS)
        ]

    texts = [surround_with_text(make_variant(n), n) for n in range(360)] + [
        generate_text(300, n) for n in range(360, 900)
    ]
    leaks = find_leaks(
        documents(spark, enumerate(texts)),
        benchmark(spark, enumerate(BENCHMARK_ITEMS)),
        search,
    )
    assert collect_leak_pairs(leaks) == {
        (n, n % len(BENCHMARK_ITEMS)) for n in range(360)
    }


def test_detects_leaks_with_unicode_punctuation_and_in_chinese_text(spark):
    rng = np.random.default_rng(1)

    def generate_chinese(count):
        return "".join(map(chr, rng.integers(0x4E00, 0x5A00, count)))

    question = f"{generate_chinese(12)}，{generate_chinese(14)}？"
    typeset = "\N{NO-BREAK SPACE}".join(
        f"“{word}”" for word in BENCHMARK_ITEMS[0].split()
    )
    texts = [
        generate_chinese(70) + question + generate_chinese(50),
        surround_with_text(typeset, 5),
        generate_chinese(2000),
    ]
    items = benchmark(spark, enumerate([question, BENCHMARK_ITEMS[0]]))
    assert collect_leak_pairs(
        find_leaks(documents(spark, enumerate(texts)), items)
    ) == {(0, 0), (1, 1)}


def test_recall_against_exhaustive_search(spark):
    texts = [
        surround_with_text(replace_words(item, item.count(" ") * 2 // 5, n), n)
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    tables = documents(spark, enumerate(texts)), benchmark(
        spark, enumerate(BENCHMARK_ITEMS)
    )
    detected = collect_leak_pairs(find_leaks(*tables))
    ground_truth = collect_leak_pairs(find_leaks(*tables, LeakSearch(-np.inf)))
    assert detected <= ground_truth and len(detected) >= 0.95 * len(ground_truth) > 50


def test_each_benchmark_block_adds_one_corpus_scan(spark, tmp_path):
    documents(spark, enumerate(BENCHMARK_ITEMS[:3])).write.parquet(
        str(tmp_path / "corpus")
    )
    docs = spark.read.parquet(str(tmp_path / "corpus"))
    tracker = ExecutionTracker(spark)
    drop_contaminated(
        docs,
        benchmark(spark, enumerate(BENCHMARK_ITEMS[:3])),
        LeakSearch(block_pieces=1),
    )
    scans = [node for node in tracker.plan_nodes() if node.startswith("FileScan")]
    assert sum("text#" in scan and "item_id#" not in scan for scan in scans) == 2 + 3


def test_reordered_item_requires_answer_match_when_answer_column_is_set(spark):
    clauses = [" ".join(words(8, n)) for n in range(3)]
    reordered = " ".join(reversed(clauses))
    docs = documents(
        spark, [(1, f"{reordered} Forty-two."), (2, reordered), (3, "forty two")]
    )
    items = benchmark(spark, [(7, " ".join(clauses), "forty two")])
    assert collect_leak_pairs(find_leaks(docs, items, answer="solution")) == {(1, 7)}
    assert collect_leak_pairs(find_leaks(docs, items)) == {(1, 7), (2, 7)}


def test_detects_partial_quotes_at_any_item_offset(spark):
    # Replace the Chinese character, which would count as a separate word and lengthen the quotes.
    items = [
        generate_text(n, ("quoted", n)).replace("日", "ri").split()
        for n in (59, 65, 128, 300)
    ]
    quotes = [
        (item_id, " ".join(item[start : start + length]))
        for item_id, item in enumerate(items)
        for length in (24, 30, 70)
        for start in range(0, len(item) - length + 1, 5)
    ]
    quotes.append((2, replace_words(" ".join(items[2][29:99]), 12, "across the cut")))
    negatives = [" ".join(items[2][50:73]), " ".join(reversed(items[2][49:79]))]
    texts = [
        surround_with_text(text, n)
        for n, text in enumerate([text for _, text in quotes] + negatives)
    ]
    rows = enumerate([*map(" ".join, items), *BENCHMARK_ITEMS])
    leaks = find_leaks(documents(spark, enumerate(texts)), benchmark(spark, rows))
    assert collect_leak_pairs(leaks) == {
        (n, item_id) for n, (item_id, _) in enumerate(quotes)
    }


def test_edge_case_rows(spark):
    clean_rows = [(1, None), (2, ""), (3, "too short"), (4, "..."), (None, "harmless")]
    long_text = (
        f"{generate_text(200_000, 'long')} {BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[1]}"
    )
    docs = documents(
        spark,
        [
            *clean_rows,
            (4, BENCHMARK_ITEMS[1]),
            (4, BENCHMARK_ITEMS[1]),
            (None, long_text),
        ],
    )
    edge_case_items = [
        (1, BENCHMARK_ITEMS[1]),
        (1, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[2]),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    assert_rows(
        find_leaks(docs, benchmark(spark, edge_case_items)).selectExpr(
            "doc_id", "string(leaks.item_id)"
        ),
        [(n, "[]") for n, _ in clean_rows]
        + [(4, "[1]"), (4, "[1]"), (None, "[null, 1]")],
    )
    result = drop_contaminated(docs, benchmark(spark, edge_case_items))
    assert result.columns == docs.columns
    assert_rows(result.select("doc_id", "text"), clean_rows)


def test_empty_input(spark):
    assert (
        find_leaks(
            documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEMS[1])])
        ).collect()
        == []
    )
    assert_rows(
        find_leaks(documents(spark, [(1, BENCHMARK_ITEMS[1])]), benchmark(spark, [])),
        [(1, [])],
    )
