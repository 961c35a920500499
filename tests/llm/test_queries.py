"""Tests for the built-in corpus queries on realistic data against SQL, brute force and labels."""

import hashlib
import html
import os
import re
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from haulsight.llm import queries
from haulsight.llm.__main__ import main
from haulsight.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tests.events import ExecutionTracker
from tests.llm.test_embedding_dedup import generate_clustered_rows
from tests.llm.test_suffix_dedup import deduplicate_brute_force
from tests.support import (
    assert_matches_spec,
    assert_rows,
    collect_sorted_rows,
    write_table,
)


@pytest.fixture(autouse=True)
def no_plan_pairs_all_rows(spark):
    tracker = ExecutionTracker(spark)
    yield
    assert not [
        node
        for node in tracker.plan_nodes()
        if re.match(r"\w*(Cartesian|NestedLoop)", node)
    ]


@pytest.fixture
def texts(spark, sample_dir):
    return dict(
        collect_sorted_rows(DOCUMENTS.load(spark, sample_dir), "doc_id", "text")
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_embedding_duplicates_match_sql_spec(spark, tmp_path):
    data_dir = str(tmp_path)
    edge_cases = [(-1, None, 0), (-2, [0.0] * 24, 0), (-3, [1.0] * 24, None)]
    write_table(
        EMBEDDINGS.path(data_dir), EMBEDDINGS, generate_clustered_rows(200) + edge_cases
    )
    assert_matches_spec(
        queries.embedding_duplicates(spark, data_dir), data_dir, "embedding_duplicates"
    )


def test_minhash_duplicates_match_sql_spec(spark, sample_dir):
    result = queries.minhash_duplicates(spark, sample_dir)
    assert_matches_spec(result, sample_dir, "minhash_duplicates")


def test_benchmark_leaks_flags_documents_containing_benchmark_items(
    spark, sample_dir, texts
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text)
        for (text,) in collect_sorted_rows(BENCHMARK.load(spark, sample_dir), "text")
    ]
    match_counts = {
        doc_id: sum(map(normalize(text).__contains__, items))
        for doc_id, text in texts.items()
    }
    assert any(match_counts.values())
    result = queries.benchmark_leaks(spark, sample_dir).drop("leaks")
    assert_rows(
        result, [(doc_id, count > 0, count) for doc_id, count in match_counts.items()]
    )


def test_secret_findings_include_spans_and_digest(spark, tmp_path):
    # These credentials are fake.
    key = "9f86d081884c7d659a2feaa0c55ad015"
    rows = [(1, f"é AKIA{'A' * 12} Token={key}"), (2, None)]
    write_table(DOCUMENTS.path(str(tmp_path)), DOCUMENTS, rows)
    main(["secret_findings", f"--data-dir={tmp_path}", f"--output={tmp_path}"])
    pattern_findings = "access:2:18,assign:19:57,hex:25:57"
    assert_rows(
        spark.read.parquet(f"{tmp_path}/secret_findings"),
        [
            (
                1,
                1,
                1,
                1,
                sha256(pattern_findings.encode()),
                f"{pattern_findings},entropy:25:57",
            ),
            (2, 0, 0, 0, sha256(b""), ""),
        ],
    )


def test_repeated_strings_match_brute_force(spark, sample_dir):
    smallest_sample_dir = os.path.join(os.path.dirname(sample_dir), "sf0.001")
    doc_ids, contents = zip(
        *collect_sorted_rows(
            DOCUMENTS.load(spark, smallest_sample_dir), "doc_id", "text"
        )
    )
    expected = [
        (doc_ids[n], size, removed, len(spans), sha256(retained))
        for n, size, removed, spans, retained in deduplicate_brute_force(contents, 400)
    ]
    assert_rows(queries.repeated_strings(spark, smallest_sample_dir), expected)


def test_repeated_chunks_removes_long_duplicates_and_preserves_unique_text(
    spark, sample_dir, texts
):
    def find_docs_with_repeated_ngrams(length):
        seen = set()
        for doc_id, text in sorted(texts.items()):
            words, previous_count = text.split(), len(seen)
            ngram_hashes = [
                hash(tuple(words[n : n + length]))
                for n in range(len(words) - length + 1)
            ]
            seen.update(ngram_hashes)
            if len(seen) - previous_count < len(ngram_hashes):
                yield doc_id

    modified_df = queries.repeated_chunks(spark, sample_dir).filter("n_removed > 0")
    assert (
        set(find_docs_with_repeated_ngrams(50))
        <= {n for (n,) in collect_sorted_rows(modified_df, "doc_id")}
        <= set(find_docs_with_repeated_ngrams(25))
    )


@pytest.mark.parametrize(
    "query, label, folds, fold, threshold",
    [
        (queries.quality_scores, "quality", 5, 0, 0.3),
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, sample_dir, tmp_path, query, label, folds, fold, threshold
):
    scored = collect_sorted_rows(query(spark, sample_dir))
    held_out = {n for n, *_ in scored if zlib.crc32(str(n).encode()) % folds == fold}
    assert scored == [
        (n, n in held_out, score, score >= threshold) for n, _, score, _ in scored
    ]
    true_labels = dict(
        collect_sorted_rows(LABELS.load(spark, sample_dir), "doc_id", label)
    )
    for class_label, min_recall in ((0, 0.95), (1, 0.75)):
        predictions = [
            row[3]
            for row in scored
            if row[0] in held_out and true_labels.get(row[0]) == class_label
        ]
        assert predictions.count(class_label) >= min_recall * len(predictions) > 0

    docs = collect_sorted_rows(DOCUMENTS.load(spark, sample_dir))
    modified_docs = [(n, text, "xx", "elsewhere", size) for n, text, _, _, size in docs]
    flipped_labels = [
        {"doc_id": n, label: value ^ (n in held_out)}
        for n, value in true_labels.items()
    ]
    write_table(DOCUMENTS.path(str(tmp_path)), DOCUMENTS, modified_docs)
    write_table(LABELS.path(str(tmp_path)), LABELS, flipped_labels)
    assert_rows(query(spark, str(tmp_path)), scored)


def test_page_texts_extracts_article_content(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_sorted_rows(PAGES.load(spark, sample_dir)):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, sample_dir), expected)


def test_packed_pieces_preserves_all_tokens_with_near_optimal_sequence_count(
    spark, sample_dir, texts
):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(ids), 0, -1024)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    pieces_df = queries.packed_pieces(spark, sample_dir)
    assert_rows(pieces_df.drop("sequence_id", "offset"), expected)

    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*spans) for spans in sequences.values()):
        assert [*offsets, min(sum(lengths), 1024)] == list(
            accumulate(lengths, initial=0)
        )
    assert len(sequences) <= 1.02 * sum(piece[3] for piece in expected) / 1024
