"""Deduplicate passages using content-defined chunking.

A rolling gear hash (Xia et al., "FastCDC", USENIX ATC 2016) is computed over each text, and a
chunk ends at each word whose hash is the minimum of some sliding window of words. A boundary thus
depends only on the surrounding words, so an insertion affects only nearby boundaries. Chunks are
deduplicated by digest, which requires shuffling only digests and positions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, rank, struct, when, xxhash64
from xxhash import xxh3_128_digest

from haulsight.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    run_start_mask,
    lengths_to_parent_indices,
    concat_ranges,
    rebatch,
    run_bounds,
    sliding_reduce,
    window_minima,
)
from haulsight.llm.spans import merge_spans, remove_spans, collect_spans_by_key
from haulsight.llm.texts import NOT_SPACE, Texts, text_blocks, text_or_empty
from haulsight.sources.scratch import materialize

# The hash has 16 bits and shifts once per byte, so it depends on this many bytes.
GEAR_BYTES = 16

# Longer spans without whitespace, such as Chinese prose, are split into multiple words, with a
# word boundary in every window of UNSPACED_WINDOW bytes.
MAX_WORD_BYTES = 32
UNSPACED_WINDOW = 12

# Batch size for map-side deduplication before the shuffle.
CHUNKS_PER_BATCH = 250_000

_GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint16)
_NO_CUT = np.iinfo(np.uint32).max

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_POSITION_COLUMNS = ["doc_id", "text_hash", "start"]


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``hash = (hash << 1) + GEAR[byte]`` at every byte, vectorized."""
    gears = np.concatenate(
        [np.zeros(GEAR_BYTES - 1, np.uint16), _GEAR_TABLE.take(data)]
    )
    return sliding_reduce(
        gears, GEAR_BYTES, lambda left, right, shift: (left << shift) + right
    )


def _window_minimum_mask(
    ranks: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Mark each positive rank that is the minimum of some window not crossing ``offsets``."""
    padding = width - 1
    minima = window_minima(np.pad(ranks, (0, padding)), width)
    crossing_counts = np.minimum(np.diff(offsets), padding)
    minima[concat_ranges(offsets[1:] - crossing_counts, crossing_counts)] = 0
    # A rank is a window minimum if it equals the largest minimum of the windows containing it.
    return ranks == ~window_minima(~np.pad(minima, (padding, 0)), width)


def _unspaced_word_boundaries(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the offsets that split concatenated whitespace-free spans into words."""
    ranks = gear_hashes(data).astype(np.uint32) + 1
    is_continuation_byte = data >> 6 == 2
    is_partial_hash = concat_ranges(0, lengths) < GEAR_BYTES - 1
    ranks[is_continuation_byte | is_partial_hash] = _NO_CUT
    is_minimum = _window_minimum_mask(
        ranks, lengths_to_offsets(lengths), UNSPACED_WINDOW
    )
    candidates = np.flatnonzero(is_minimum & (ranks != _NO_CUT))
    # A short repeating byte pattern ties for the minimum in every period, so downsample those ties.
    tie_bounds = run_bounds(
        ranks[candidates], lengths_to_parent_indices(lengths)[candidates]
    )
    tie_starts = tie_bounds[:-1]
    tie_counts = np.diff(tie_bounds)
    periods = np.maximum(
        candidates.take(tie_starts + 1, mode="clip") - candidates[tie_starts], 1
    )
    strides = np.maximum(UNSPACED_WINDOW // 2 // periods, 1)
    return candidates[concat_ranges(0, tie_counts) % strides.repeat(tie_counts) == 0]


def word_ends(texts: Texts) -> np.ndarray:
    """Return the exclusive end offset of each word in ``texts``, in ascending order."""
    starts, ends = texts.word_spans(NOT_SPACE)
    is_long = ends - starts > MAX_WORD_BYTES
    lengths = ends[is_long] - starts[is_long]
    unspaced_indices = concat_ranges(starts[is_long], lengths)
    boundaries = unspaced_indices[
        _unspaced_word_boundaries(texts.data[unspaced_indices], lengths)
    ]
    return np.insert(ends, np.searchsorted(ends, boundaries), boundaries)


@dataclass(frozen=True)
class Chunker:
    """Splits texts into content-defined chunks and computes their digests.

    Every ``window`` words contain a boundary, and chunks are about half that long. Since short
    chunks repeat by chance, a chunk's digest also covers the following chunks up to ``min_words``.
    A duplicate passage of ``min_words + 2 * window + 2`` words (50 by default) is thus detected
    regardless of position or word length, and one shorter than ``min_words`` never is.
    """

    window: int = 8
    min_words: int = 32

    def cuts(self, texts: Texts, ends: np.ndarray) -> np.ndarray:
        """Return sorted chunk boundaries: selected word ``ends`` plus each text's start and end."""
        word_offsets = np.searchsorted(ends, texts.offsets, "right")
        text_indices = lengths_to_parent_indices(np.diff(word_offsets))
        # Subtract the prefix's contribution so the hash depends only on the last two words.
        context_starts = np.maximum(
            np.pad(ends, (2, 0))[:-2], texts.offsets[text_indices]
        )
        hashes = np.pad(gear_hashes(texts.data), (1, 0))
        prefix_hashes = hashes[context_starts].astype(np.int64) << np.minimum(
            ends - context_starts, GEAR_BYTES
        )
        ranks = (hashes[ends] - prefix_hashes.astype(np.uint16)).astype(np.uint32) + 1
        is_last = np.roll(run_start_mask(text_indices), -1)
        selected_ends = ends[
            _window_minimum_mask(ranks, word_offsets, self.window) & ~is_last
        ]
        boundaries = np.sort(np.concatenate([selected_ends, texts.offsets]))
        return boundaries[run_start_mask(boundaries)]

    def runs(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the shortest chunk runs with at least ``min_words`` words.

        Each text's last run is also emitted extended to the end of the text, so that removing a
        duplicate leaves no trailing fragment.
        """
        ends = word_ends(texts)
        boundaries = self.cuts(texts, ends)
        words_before = np.searchsorted(ends, boundaries, "right")
        text_ends = texts.offsets[texts.owners(boundaries[:-1]) + 1]
        target_word_counts = words_before[:-1] + self.min_words
        has_min_words = target_word_counts <= np.searchsorted(ends, text_ends, "right")
        starts = boundaries[:-1][has_min_words]
        text_ends = text_ends[has_min_words]
        run_ends = boundaries[
            np.searchsorted(words_before, target_word_counts[has_min_words])
        ]
        needs_extension = np.roll(run_start_mask(text_ends), -1) & (
            run_ends < text_ends
        )
        return np.append(starts, starts[needs_extension]), np.append(
            run_ends, text_ends[needs_extension]
        )

    def chunks(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the 128-bit digest and position of each chunk in a batch of texts."""
        texts = Texts(batch["text"])
        starts, ends = self.runs(texts)
        text_indices = texts.owners(starts)
        data = texts.data.tobytes()
        spans = zip(starts.tolist(), ends.tolist())
        digests = np.frombuffer(
            b"".join([xxh3_128_digest(data[start:end]) for start, end in spans]),
            np.int64,
        )
        return pa.record_batch(
            {
                "digest_high": digests[0::2],
                "digest_low": digests[1::2],
                "doc_id": batch["doc_id"].take(text_indices),
                "text_hash": batch["text_hash"].take(text_indices),
                "start": (starts - texts.offsets[text_indices]).astype(np.int32),
                "end": (ends - texts.offsets[text_indices]).astype(np.int32),
            }
        )


def _sort_chunks(chunks: pa.RecordBatch, columns: list[str]) -> pa.RecordBatch:
    return chunks.sort_by(
        [(name, "ascending") for name in columns], null_placement="at_end"
    )


def _group_start_mask(chunks: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """Mark each row that differs from the previous row in any of ``columns``."""
    values = [pc.fill_null(chunks[name], 0).to_numpy() for name in columns]
    null_masks = [
        chunks[name].is_null().to_numpy(zero_copy_only=False) for name in columns
    ]
    return run_start_mask(*values, *null_masks)


def _merge_chunk_spans(chunks: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each text's chunks into one row per contiguous span."""
    chunks = _sort_chunks(chunks, _POSITION_COLUMNS)
    is_new_text = _group_start_mask(chunks, ["doc_id", "text_hash"])
    text_indices, starts, ends = merge_spans(
        np.cumsum(is_new_text) - 1, chunks["start"].to_numpy(), chunks["end"].to_numpy()
    )
    rows = chunks.filter(is_new_text).take(text_indices).drop_columns(["start", "end"])
    return rows.append_column("start", pa.array(starts)).append_column(
        "end", pa.array(ends)
    )


def _mark_batch_duplicates(chunks: pa.RecordBatch) -> pa.RecordBatch:
    """Merge chunks that duplicate an earlier chunk in the batch, and flag them as ``repeated``.

    Only the remaining chunks need to be shuffled by digest, so a hot key is sent once per batch.
    """
    digest_high = chunks["digest_high"].to_numpy()
    _, inverse, counts = np.unique(digest_high, return_inverse=True, return_counts=True)
    is_unique = counts[inverse] == 1
    candidates = _sort_chunks(
        chunks.filter(~is_unique), _DIGEST_COLUMNS + _POSITION_COLUMNS
    )
    is_first = _group_start_mask(candidates, _DIGEST_COLUMNS)
    duplicates = _merge_chunk_spans(
        candidates.filter(
            _group_start_mask(candidates, _DIGEST_COLUMNS + _POSITION_COLUMNS)
            & ~is_first
        )
    )
    combined = pa.concat_batches(
        [duplicates, candidates.filter(is_first), chunks.filter(is_unique)]
    )
    return combined.append_column(
        "repeated", pa.array(np.arange(len(combined)) < len(duplicates))
    )


def remove_repeated_chunks(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Remove duplicate chunk runs, keeping the first occurrence by ``doc_id`` and then position.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans``
    (UTF-8 byte offsets, end-exclusive) and the remaining ``text``. Boundaries fall between words
    where possible, and never inside a character.

    Null text is treated as empty. Null ids sort last, and texts that share an id are ordered by
    hash. Rows with the same id and text are treated as one document and get the same result.
    Other columns are not read.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    texts = texts.withColumn("text_hash", xxhash64("text"))

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = map(chunker.chunks, text_blocks(batches))
        return map(_mark_batch_duplicates, rebatch(chunks, CHUNKS_PER_BATCH))

    chunks = texts.mapInArrow(
        chunk_partition,
        "digest_high bigint, digest_low bigint, doc_id bigint, text_hash bigint, "
        "start int, end int, repeated boolean",
    )
    # Known duplicates no longer need their digest, so partition them by position to avoid skew.
    partition_key = when(col("repeated"), xxhash64(*_POSITION_COLUMNS)).otherwise(
        col("digest_high")
    )
    digest_window = Window.partitionBy(*_DIGEST_COLUMNS).orderBy(
        *map(asc_nulls_last, _POSITION_COLUMNS)
    )
    doc_key = struct("doc_id", "text_hash").alias("key")
    duplicates = (
        chunks.withColumn("digest_high", partition_key)
        .withColumn("turn", rank().over(digest_window))
        .filter(col("repeated") | (col("turn") > 1))
        .select(doc_key, "start", "end")
    )
    result = remove_spans(
        texts.select("doc_id", doc_key, "text"),
        materialize(collect_spans_by_key(duplicates)),
    )
    return result.withColumn("text", col("kept").cast("string")).drop("kept")
