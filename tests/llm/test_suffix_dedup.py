"""Tests for induced sorting against ``sorted`` and substring deduplication against brute force."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulsight.llm.induced_sorting import sorted_suffixes
from haulsight.llm.spill_queue import SpillConfig, SpillQueue
from haulsight.llm.suffix_dedup import RepeatSearch, remove_repeated_strings
from tests.llm.corpora import documents, replace_words, generate_text
from tests.support import assert_rows


def test_queue_spills_preserves_order_and_cleans_up(tmp_path):
    pairs = np.arange(200).reshape(-1, 2)
    with SpillQueue(SpillConfig(tmp_path.as_uri(), memory_bytes=100)) as queue:
        for index, block in enumerate(np.split(pairs, 20)):
            queue.push(index % 2, block, front=index == 18)
        assert list(tmp_path.iterdir())
        assert queue.pop(0, 3)[:, 0].tolist() == [180, 182, 184]
        assert queue.pop(0, 4)[:, 0].tolist() == [186, 188, 0, 2]
        assert queue.pop(0, 4)[:, 0].tolist() == [4, 6, 8, 20]
        assert (
            queue.pop(1, 1000).tolist()
            == pairs.reshape(10, 2, 5, 2)[:, 1].reshape(-1, 2).tolist()
        )
        assert queue.holds(0) and not queue.holds(1)
    assert not list(tmp_path.iterdir())


def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path):
    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.tuples(st.lists(st.integers(1, 4), max_size=12), st.integers(1, 6)),
            max_size=5,
        ),
        st.sampled_from([1, 3, 10, 500]),
        st.sampled_from([64, 10**6]),
        st.sampled_from([1, 3, 20, 1000]),
    )
    def check(segments, max_lcp, memory_bytes, block_size):
        text = [
            symbol for segment, repeats in segments for symbol in segment * repeats
        ] + [0]
        spill_config = SpillConfig(str(tmp_path), memory_bytes)
        blocks = sorted_suffixes(
            np.array(text, np.uint16), max_lcp, spill_config, block_size
        )
        order = sorted(
            range(len(text) - 1), key=lambda start: text[start:], reverse=True
        )
        assert [row for block in blocks for row in zip(*block[:3])] == [
            (a, b, min(max_lcp, len(os.path.commonprefix([text[a:], text[b:]]))))
            for a, b in zip(order, [len(text) - 1, *order])
        ]

    check()
    assert not list(tmp_path.iterdir())


def test_sorts_shard_100x_larger_than_memory_budget(tmp_path):
    data = generate_text(15_000, 1).encode()
    text = np.append(np.frombuffer(data, np.uint8), np.uint8(0))
    blocks = sorted_suffixes(
        text, 40, SpillConfig(str(tmp_path), 8 * len(text) // 100), block=512
    )
    actual = np.concatenate([block.suffixes for block in blocks]).tolist()
    assert actual == sorted(
        range(len(data)), key=lambda n: data[n : n + 80], reverse=True
    )


def deduplicate_brute_force(texts, length):
    encoded = [text.encode() for text in texts]
    substrings = [
        [data[n : n + length] for n in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(
        substring for doc_substrings in substrings for substring in doc_substrings
    )
    for index, (data, doc_substrings) in enumerate(zip(encoded, substrings)):
        duplicate_mask = np.zeros(len(data), bool)
        for start, substring in enumerate(doc_substrings):
            duplicate_mask[start : start + length] |= counts[substring] > 1
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        retained = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        yield index, len(data), int(duplicate_mask.sum()), list(
            map(tuple, spans.tolist())
        ), retained


def generate_repetitive_texts(length):
    passage = generate_text(length // 4, "passage")
    exact, short = (
        generate_text(400, n).encode("ascii", "ignore")[: length - n].decode()
        for n in (0, 1)
    )
    texts = [
        f"{generate_text(n, n)} {passage} {generate_text(n % 7 * 9, -n)}"
        for n in range(1, 60)
    ]
    texts += [replace_words(generate_text(length, "copy"), n % 6, n) for n in range(30)]
    texts += [f"<{exact}>", f"[{exact}]", f"<{short}>", f"[{short}]", short, short]
    texts += [
        "a" * length,
        "b" * (length + 1),
        "x" + "cd" * length,
        generate_text(length, "twice") * 2,
    ]
    full_text = generate_text(length // 5, "halves")
    texts += [
        full_text[: len(full_text) // 2],
        full_text[len(full_text) // 2 :],
        full_text,
    ]
    return texts + [f"{n}{'z' * (length + n)}{n}" for n in range(20)]


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearch(),
        RepeatSearch(
            40, rare_segments=3, anchor_bytes=300, shard_bytes=2000, queue_bytes=2000
        ),
    ],
    ids=["roomy", "cramped"],
)
def test_deduplication_matches_brute_force(spark, search):
    texts = generate_repetitive_texts(search.length)
    result = remove_repeated_strings(documents(spark, enumerate(texts)), search)
    assert_rows(result, deduplicate_brute_force(texts, search.length))


def test_edge_case_rows(spark):
    long_text = generate_text(60_000, "long")
    duplicate = "t" * 400
    size = len(long_text.encode())
    rows = [
        (1, None),
        (2, ""),
        (2, "é"),
        (3, duplicate),
        (3, duplicate),
        (4, f"<{long_text}>"),
        (None, long_text),
    ]
    assert_rows(
        remove_repeated_strings(documents(spark, [*rows, (5, "ab" * 100_000)])),
        [(1, 0, 0, [], b""), (2, 0, 0, [], b""), (2, 2, 0, [], "é".encode())]
        + [(3, 400, 400, [(0, 400)], b"")] * 2
        + [
            (4, size + 2, size, [(1, size + 1)], b"<>"),
            (None, size, size, [(0, size)], b""),
        ]
        + [(5, 200_000, 200_000, [(0, 200_000)], b"")],
    )


def test_empty_input(spark):
    assert remove_repeated_strings(documents(spark, [])).collect() == []
