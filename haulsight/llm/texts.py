"""Vectorized text processing on flat arrays, avoiding Python loops over bytes or words."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from haulsight.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)

# Process text in blocks that fit in the CPU cache. A text longer than this is never split.
BLOCK_BYTES = 256 * 1024

# Per-row overhead, which bounds the row count of a block even when its texts are empty.
ROW_BYTES = 32

# Lookup table of word bytes: everything except ASCII whitespace.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])

# Lookup table of word bytes without ASCII punctuation: alphanumeric and non-ASCII bytes only.
LETTER_OR_DIGIT = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def valid_text(col_name: str = "text") -> Column:
    """Replace invalid UTF-8 in a text column with U+FFFD so that Python can decode it."""
    return make_valid_utf8(col_name).alias(col_name)


def row_key() -> Column:
    """Build a ``key`` of ID and text hash to distinguish documents with null or duplicate IDs."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("key")


def _block_bounds(texts: pa.Array, block_bytes: int) -> Iterator[tuple[int, int]]:
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return pairwise(
        run_bounds(lengths_to_offsets(lengths + ROW_BYTES)[1:] // block_bytes).tolist()
    )


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` that each hold about ``block_bytes`` of ``text``."""
    for batch in batches:
        for start, stop in _block_bounds(batch["text"], block_bytes):
            yield batch[start:stop]


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` block by block. The text column must come first."""

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        bounds = _block_bounds(columns[0], BLOCK_BYTES)
        return pa.concat_arrays(
            [
                func(*(column[start:stop] for column in columns))
                for start, stop in bounds
            ]
        )

    return arrow_udf(apply_in_blocks, return_type)


class Texts:
    """A text column as a flat UTF-8 ``data`` buffer with row ``offsets``. Nulls become empty."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        self.lengths = np.diff(offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def overhanging(self, width: int) -> np.ndarray:
        """Return the start positions of ``width``-byte windows that overrun their text."""
        counts = np.minimum(self.lengths, width - 1)
        return concat_ranges(self.offsets[1:] - counts, counts)

    def word_spans(self, is_word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the maximal runs of word bytes in each text."""
        in_word = is_word_byte.take(self.data)
        mid_word = np.zeros(len(in_word) + 1, bool)
        mid_word[1:-1] = in_word[1:] & in_word[:-1]
        mid_word[self.offsets] = False
        return (
            np.flatnonzero(in_word & ~mid_word[:-1]),
            np.flatnonzero(in_word & ~mid_word[1:]) + 1,
        )

    def words(self, is_word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every word, in order, and the word count of each text."""
        starts, ends = self.word_spans(is_word_byte)
        return self.hashes(starts, ends), np.diff(np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span of ``data``, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            value = uint64_view[positions] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            return splitmix64(
                value + remaining.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            )

        lengths = ends - starts
        hashes = hash_chunks(starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_hashes = hash_chunks(
            starts[long_spans].repeat(tail_counts) + offsets,
            lengths[long_spans].repeat(tail_counts) - offsets,
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes
