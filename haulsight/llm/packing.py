"""Pack documents into fixed-length training sequences using best-two-fit bin packing.

The algorithm is from Friesen and Langston ("Analysis of a compound bin packing algorithm", 1991).
It depends only on the histogram of piece lengths, so it runs once on that histogram and returns
length patterns with repeat counts. A distributed sort then ranks the pieces, and each piece's rank
determines its sequence. The packing is global and independent of how the corpus is partitioned,
and frequent lengths do not cause task skew.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
)

from haulsight.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    release_memory,
)
from haulsight.llm.texts import valid_text
from haulsight.llm.tokenization import Encoder
from haulsight.operators.ordered import with_rank
from haulsight.sources.scratch import materialize

# Bytes to tokenize at once. Larger buffers have more repeated words, which add no encoding cost.
TOKENIZED_BYTES = 32 * 1024**2

DOCUMENTS_PER_BATCH = 512

PackingPattern = tuple[list[int], int]


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        if sum(buffered.nbytes for buffered in buffer) >= TOKENIZED_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into pieces of up to ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian 32-bit integers). Only a document's first
    piece can be shorter than ``capacity``. A null or empty text produces one piece containing only
    ``eos_id``. Every row is treated as a document, even if its id is null or duplicated. Other
    columns are not read.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    eos = np.array([eos_id], np.uint32)

    def build_pieces(doc_ids: pa.Array, encoded: list[np.ndarray]) -> pa.RecordBatch:
        ids = np.concatenate(
            [part for tokens in encoded for part in (tokens, eos)]
        ).astype("<u4")
        doc_lengths = np.array([len(tokens) + 1 for tokens in encoded])
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = lengths_to_parent_indices(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        stop = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        start = np.maximum(stop - capacity, 0)
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": start,
                "length": stop - start,
                "ids": binary_array(
                    ids, ids.itemsize * lengths_to_offsets(stop - start)
                ),
            }
        )

    def tokenize_block(block: pa.Table) -> Iterator[pa.RecordBatch]:
        encoded = Encoder(tokenizer_json).encode(block["text"])
        for batch in block.to_batches(DOCUMENTS_PER_BATCH):
            yield build_pieces(batch["doc_id"], list(islice(encoded, len(batch))))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pieces in map(tokenize_block, _buffer_batches(batches)):
            release_memory()
            yield from pieces
        release_memory()

    texts = docs.select(col("doc_id").cast("bigint"), valid_text())
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _fill_sequence(length_counts: np.ndarray, capacity: int) -> list[int]:
    """Select the piece lengths for one sequence, given the unpacked piece count per length."""
    remaining = length_counts.copy()
    lengths = []
    gap = capacity
    while len(fitting := np.flatnonzero(remaining[: gap + 1])):
        longest = int(fitting[-1])
        n_pieces = min(int(remaining[longest]), gap // longest)
        lengths += [longest] * n_pieces
        remaining[longest] -= n_pieces
        gap -= longest * n_pieces
    if not gap or len(lengths) == 1:
        return lengths

    # Try replacing the smallest piece with two others. Pair each candidate for the shorter piece
    # with the longest piece that still fits.
    smallest = lengths[-1]
    pair_capacity = gap + smallest
    available = np.flatnonzero(remaining[: pair_capacity + 1])
    shorter = available[2 * available <= pair_capacity]
    longer = available[np.searchsorted(available, pair_capacity - shorter, "right") - 1]
    pair_lengths = np.where(
        (longer > shorter) | (remaining[shorter] > 1), shorter + longer, 0
    )
    if pair_lengths.max(initial=0) <= smallest:
        return lengths
    # Break ties with the most balanced pair, which saves short pieces for small gaps.
    best = np.flatnonzero(pair_lengths == pair_lengths.max())[-1]
    return [*lengths[:-1], int(longer[best]), int(shorter[best])]


def best_two_fit(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Compute ``(lengths, repeats)`` packing patterns from a histogram of piece lengths.

    Each sequence is filled greedily with the longest pieces that fit. If it has several pieces,
    the smallest is replaced by two unpacked ones when that wastes less space. Each pattern repeats
    until one of its lengths runs out, so the cost depends on ``capacity`` and not on the counts.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    patterns = []
    while remaining.any():
        lengths = _fill_sequence(remaining, capacity)
        repeats = min(
            int(remaining[length]) // count
            for length, count in Counter(lengths).items()
        )
        np.subtract.at(remaining, lengths, repeats)
        patterns.append((lengths, repeats))
    return patterns


def _build_slot_index(
    patterns: list[PackingPattern],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pattern slot's first rank, first sequence id and offset, sorted by length."""
    slots, sequence_id = [], 0
    for lengths, repeats in patterns:
        offsets = lengths_to_offsets(np.array(lengths))
        slots += [
            (length, sequence_id, offset, repeats)
            for length, offset in zip(lengths, offsets)
        ]
        sequence_id += repeats
    _, sequence_ids, offsets, counts = (
        np.array(sorted(slots), np.int64).reshape(-1, 4).T
    )
    return lengths_to_offsets(counts)[:-1] + 1, sequence_ids, offsets


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, contiguous from 0.

    ``pieces`` is the output of ``tokenize_and_split``, optionally with extra columns or without
    ``ids``. Pieces of equal length are assigned in ``doc_id``, ``piece`` order. Empty input
    produces no sequences. Only one count per length is collected to the driver.
    """
    input_columns = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    materialized = materialize(
        pieces.select("length", struct(*input_columns).alias("row"))
    )
    histogram = dict(materialized.groupBy("length").count().collect())
    first_ranks, sequence_ids, offsets = _build_slot_index(
        best_two_fit(histogram, capacity)
    )

    @arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def lookup_position(ranks: pa.Array) -> pa.Array:
        rank = ranks.to_numpy()
        slot = np.searchsorted(first_ranks, rank, "right") - 1
        columns = [sequence_ids[slot] + rank - first_ranks[slot], offsets[slot]]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    ranked = with_rank(materialized, "rank", ["length", "row.doc_id", "row.piece"])
    return ranked.select("row", lookup_position("rank").alias("place")).select(
        "row.*", "place.*"
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Pack ``docs`` into training sequences with columns ``sequence_id``, ``ids`` and ``pieces``.

    ``ids`` holds at most ``capacity`` little-endian 32-bit integers. ``pieces`` lists ``offset,
    length, doc_id, piece`` for attention masking. Nulls, empty texts and duplicate ids are handled
    as in ``tokenize_and_split``.
    """
    assigned = assign_pieces_to_sequences(
        tokenize_and_split(docs, tokenizer_path, capacity, eos_id), capacity
    )
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    ids = aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    pieces = transform(sorted_pieces, lambda piece: piece.dropFields("ids"))
    return assigned.groupBy("sequence_id").agg(ids.alias("ids"), pieces.alias("pieces"))
