"""Tests for tokenization and packing against a reference tokenizer and a sequential packer."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haulsight.llm.packing import (
    best_two_fit,
    tokenize_and_split,
    pack_documents,
    assign_pieces_to_sequences,
)
from haulsight.llm.tokenization import Encoder
from tests.llm.corpora import documents, generate_text
from tests.support import assert_rows, collect_sorted_rows

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003\u3000'.,!s7é日—😀\x00",
    " ",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    path = tokenizer_path(name)
    encoder = Encoder(Path(path).read_text(encoding="utf-8"))
    reference_encoder = load_reference_encoder(path)

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
        )
    )
    def check(texts):
        actual = encoder.encode(pa.chunked_array([texts[:2], texts[2:]], pa.string()))
        assert [ids.tolist() for ids in actual] == list(map(reference_encoder, texts))

    check()


def test_best_two_fit_replaces_smallest_piece_with_pair():
    # Greedy packing without the swap gives 5+4, 4+3+2 and 2.
    assert best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10) == [
        ([5, 3, 2], 1),
        ([4, 4, 2], 1),
    ]
    assert best_two_fit({7: 10**12, 3: 10**12}, 10) == [([7, 3], 10**12)]
    with pytest.raises(ValueError):
        best_two_fit({11: 1}, 10)


def pack_sequentially(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        available = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= available
        ]
        if pairs and len(sequence) > 1:
            pair = max(pairs, key=lambda candidate: (sum(candidate), candidate[1]))
            remaining = sorted(
                (Counter([*remaining, sequence[-1]]) - Counter(pair)).elements()
            )[::-1]
            sequence[-1:] = pair
        yield sequence


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_patterns_match_sequential_packing(lengths):
    patterns = best_two_fit(Counter(lengths), 30)
    actual = [pattern for pattern, repeats in patterns for _ in range(repeats)]
    assert actual == list(pack_sequentially(lengths, 30))


def test_sequences_are_densely_packed_and_round_trip(spark):
    rng = random.Random(1)
    texts = [generate_text(rng.randrange(60), n) for n in range(400)] + [
        None,
        generate_text(30_000, "long"),
    ]
    sequences = pack_documents(
        documents(spark, enumerate(texts)), tokenizer_path(), 128, 2
    ).collect()
    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            pieces_by_doc[piece.doc_id][piece.piece] = ids[piece.offset : offset]
        assert offset == len(ids) <= 128
    expected = [
        [*ids, 2] for ids in map(load_reference_encoder(tokenizer_path()), texts)
    ]
    assert [
        [i for _, ids in sorted(pieces_by_doc[n].items()) for i in ids]
        for n in sorted(pieces_by_doc)
    ] == expected
    assert len(sequences) <= 1.01 * sum(map(len, expected)) / 128


def test_edge_case_rows(spark):
    rows = [
        (1, " a" * 3),
        (2, " a" * 4),
        (3, " a" * 7),
        (4, None),
        (4, None),
        (None, ""),
    ]
    assigned_df = assign_pieces_to_sequences(
        tokenize_and_split(documents(spark, rows), tokenizer_path(), 4, 2), 4
    )
    assert_rows(
        assigned_df.select("doc_id", "piece", "start", "length"),
        [(1, 0, 0, 4), (2, 0, 0, 1), (2, 1, 1, 4), (3, 0, 0, 4), (3, 1, 4, 4)]
        + [(4, 0, 0, 1), (4, 0, 0, 1), (None, 0, 0, 1)],
    )
    assert collect_sorted_rows(assigned_df, "sequence_id", "offset")[4:] == [
        (4, 0),
        (4, 1),
        (4, 2),
        (4, 3),
    ]
    assert collect_sorted_rows(
        assign_pieces_to_sequences(assigned_df.repartition(5), 4)
    ) == collect_sorted_rows(assigned_df)


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), tokenizer_path(), 4, 2).collect() == []
