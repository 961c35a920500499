"""Tests for content-defined chunking and chunk-level deduplication."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulsight.llm.arrays import splitmix64
from haulsight.llm.chunk_dedup import (
    Chunker,
    gear_hashes,
    remove_repeated_chunks,
    word_ends,
)
from haulsight.llm.texts import Texts
from tests.llm.corpora import documents, replace_words, generate_text
from tests.support import assert_rows


def get_chunk_boundaries(*texts):
    column = Texts(pa.array(texts))
    return Chunker().cuts(column, word_ends(column)).tolist()


def get_chunk_runs(text):
    boundaries = get_chunk_boundaries(text)
    ends = word_ends(Texts(pa.array([text]))).tolist()
    runs = []
    for start in boundaries:
        if valid_ends := [end for end in ends if end > start][
            Chunker().min_words - 1 :
        ]:
            runs.append(
                (
                    start,
                    next(offset for offset in boundaries if offset >= valid_ends[0]),
                )
            )
    return sorted({*runs, *((start, boundaries[-1]) for start, _ in runs[-1:])})


def deduplicate_sequentially(texts):
    seen = set()
    for doc_id, text in enumerate(texts):
        data, removed = text.encode(), set()
        for start, end in get_chunk_runs(text):
            if data[start:end] in seen:
                removed.update(range(start, end))
            seen.add(data[start:end])
        deduplicated = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed
        )
        yield doc_id, len(data), len(removed), deduplicated.decode()


def spaced_words_strategy(min_words, max_words):
    word = st.text("abé", min_size=1, max_size=2) | st.text(
        "xy日", min_size=20, max_size=50
    )
    spaced_word = st.tuples(word, st.sampled_from([" ", "\n", "  "])).map("".join)
    return st.lists(spaced_word, min_size=min_words, max_size=max_words).map("".join)


def test_gear_hashes_match_bytewise_rolling_hash():
    data = np.frombuffer(generate_text(50, 1).encode(), np.uint8)
    expected = [0]
    for gear in splitmix64(data).tolist():
        expected.append((2 * expected[-1] + gear) % 2**16)
    assert gear_hashes(data).tolist() == expected[1:]


def test_chunk_boundaries_depend_only_on_local_content():
    text = generate_text(500, 1)
    prefix_size = len(" ".join(text.split()[:10]).encode())
    boundaries = [
        offset for offset in get_chunk_boundaries(text) if offset > prefix_size
    ]
    assert [
        offset - 9
        for offset in get_chunk_boundaries("inserted " + text)
        if offset > prefix_size + 9
    ] == boundaries
    assert [
        offset - 100
        for offset in get_chunk_boundaries("a b " * 25, text)
        if offset >= 100
    ] == get_chunk_boundaries(text)
    assert (
        max(len(text.encode()[a:b].split()) for a, b in zip(boundaries, boundaries[1:]))
        <= 8
    )


@settings(deadline=None, database=None, max_examples=200)
@given(spaced_words_strategy(50, 50), st.tuples(*[spaced_words_strategy(0, 12)] * 4))
def test_texts_with_common_fifty_word_passage_share_a_chunk_run(passage, padding):
    texts = Texts(
        pa.array([padding[0] + passage + padding[1], padding[2] + passage + padding[3]])
    )
    runs_by_text = [set(), set()]
    for start, end in zip(*Chunker().runs(texts)):
        runs_by_text[texts.owners(start)].add(texts.data[start:end].tobytes())
    assert runs_by_text[0] & runs_by_text[1]


def test_deduplication_matches_sequential_reference(spark):
    passage = generate_text(70, "passage")
    chinese = "".join(map(chr, range(0x4E00, 0x4F00)))
    texts = [
        f"{generate_text(n, n)} {passage} {generate_text(20, -n)}" for n in range(1, 60)
    ]
    texts += [replace_words(generate_text(300, "copy"), n, n) for n in range(6)]
    texts += [
        generate_text(80, "twice") * 2,
        chinese,
        "x" + chinese[7:200],
        "a" * 5000,
        "no " * 900,
    ]
    result = remove_repeated_chunks(documents(spark, enumerate(texts)))
    assert_rows(result.drop("spans"), deduplicate_sequentially(texts))


@pytest.mark.parametrize("letters", [1, 5, 14])
def test_removes_long_duplicate_passages_and_keeps_short_ones(spark, letters):
    rng = random.Random(letters)

    def generate_passage(count):
        return " ".join(
            "".join(rng.choices("abcdefghé", k=letters)) for _ in range(count)
        )

    long = [generate_passage(50) for _ in range(200)]
    short = [generate_passage(31) for _ in range(200)]
    passages = enumerate(long + short + short + long)
    texts = [
        f"{generate_text(n % 20, n)} <{n}> {passage} <{n}> {generate_text(n % 13, -n)}"
        for n, passage in passages
    ]
    result = remove_repeated_chunks(documents(spark, enumerate(texts)))
    assert_rows(
        result.filter("n_removed > 0").select("doc_id"), [(n,) for n in range(600, 800)]
    )


def test_removes_duplicate_chinese_passages_and_keeps_separator_lines(spark):
    rng = random.Random(1)

    def generate_chinese(count):
        return "".join(map(chr, rng.choices(range(0x4E00, 0x5A00), k=count)))

    passages = [generate_chinese(160) for _ in range(100)]
    texts = [
        generate_chinese(n % 30) + passage + generate_chinese(9)
        for n, passage in enumerate(passages * 2)
    ]
    texts += [
        f"{generate_text(40, n)} {'=' * 80} {generate_text(40, -n)}"
        for n in range(1, 20)
    ]
    result = remove_repeated_chunks(documents(spark, enumerate(texts)))
    assert_rows(
        result.filter("n_removed > 0").select("doc_id"), [(n,) for n in range(100, 200)]
    )


def test_exact_duplicates_become_empty(spark):
    texts = [
        generate_text(count, count) + "\n" * (count % 3) for count in range(32, 132)
    ]
    result = remove_repeated_chunks(documents(spark, enumerate(texts * 2)))
    assert_rows(result.select("doc_id", "text"), enumerate(texts + [""] * 100))


def test_edge_case_rows(spark):
    long_text = generate_text(150_000, "long")
    size = len(long_text.encode())
    rows = [
        (1, None),
        (2, ""),
        (2, "tiny"),
        (3, long_text),
        (3, long_text),
        (4, long_text),
        (4, long_text),
    ]
    result = remove_repeated_chunks(documents(spark, [*rows, (None, long_text)]))
    assert_rows(
        result,
        [(1, 0, 0, [], ""), (2, 0, 0, [], ""), (2, 4, 0, [], "tiny")]
        + [(3, size, 0, [], long_text)] * 2
        + [(n, size, size, [(0, size)], "") for n in (4, 4, None)],
    )


def test_empty_input(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []
