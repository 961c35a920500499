"""Exact substring deduplication using sharded suffix arrays.

A suffix array finds all duplicates within its shard, so equal substrings must share a shard.
Each substring is partitioned by its *anchor* (minimizer): its byte n-gram with the lowest hash.
Consecutive substrings with the same anchor form a *segment*. A segment with a unique anchor
cannot contain a duplicate, so it is filtered out before sorting.

Frequent anchors cause skew. Their identical segments are counted and sorted only once, and if
the distinct segments are still too large for one shard, they are repartitioned by longer anchors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    inline,
    left,
    lit,
    octet_length,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from haulsight.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    run_start_mask,
    run_bounds,
    window_hashes,
    window_minima,
)
from haulsight.llm.induced_sorting import sorted_suffixes
from haulsight.llm.spans import merge_spans, remove_spans, collect_spans_by_key
from haulsight.llm.spill_queue import SpillConfig
from haulsight.llm.texts import Texts, text_blocks, text_or_empty
from haulsight.operators.skew import salted_join
from haulsight.sources.files import to_arrow_uri
from haulsight.sources.scratch import keeps_only_result, materialize, new_scratch_path

# Partition long texts in chunks of 2**STRETCH_BITS bytes so that no single text fills a shard.
STRETCH_BITS = 16

# Each repartitioning pass reduces the number of substrings per segment by this factor.
REFINEMENT = 15

_BYTE_HASHES = splitmix64(np.arange(256))
_SPAN_COLUMNS = ["key", "start", "end"]
_SPAN_SCHEMA = "key binary, start int, end int"


@dataclass(frozen=True)
class RepeatSearch:
    """Settings and batch operations for finding duplicate substrings of ``length`` bytes.

    An anchor is common if it has more than ``rare_segments`` segments, and is split if its distinct
    segments exceed ``anchor_bytes``. Shards are sorted in batches of about ``shard_bytes``, using
    spill queues with a memory limit of ``queue_bytes`` each.
    """

    length: int = 400
    rare_segments: int = 16
    anchor_bytes: int = 2 * 1024**2
    shard_bytes: int = 4 * 1024**2
    queue_bytes: int = 8 * 1024**2

    def segments(self, block: pa.RecordBatch, slack: int) -> pa.RecordBatch:
        """Split a block of texts into segments, using anchors of ``length - slack`` bytes."""
        texts = Texts(block["text"])
        hashes = window_hashes(_BYTE_HASHES.take(texts.data), self.length - slack)
        indexed_hashes = hashes.copy()
        indexed_hashes.view("<u4")[::2] = np.arange(
            len(indexed_hashes), dtype=np.uint32
        )
        anchor_positions = window_minima(indexed_hashes, slack + 1).astype(np.uint32)

        # Group substrings into runs by anchor position, then merge adjacent runs by anchor hash.
        counts = np.maximum(texts.lengths - self.length + 1, 0)
        is_start = np.zeros(len(texts.data), bool)
        is_start[: len(anchor_positions)] = run_start_mask(anchor_positions)
        is_start[texts.offsets[:-1][counts > 0]] = True
        is_start[texts.overhanging(self.length)] = False
        run_starts = np.flatnonzero(is_start)
        rows = texts.owners(run_starts)
        anchors = hashes[anchor_positions[run_starts]]
        offsets = texts.offsets[rows]
        run_stops = np.minimum(
            np.append(run_starts[1:], len(is_start)), offsets + counts[rows]
        )
        segment_bounds = run_bounds(
            anchors, rows, (run_starts - offsets) >> STRETCH_BITS
        )
        first_run = segment_bounds[:-1]
        last_run = segment_bounds[1:] - 1
        starts = run_starts[first_run]
        ends = run_stops[last_run] + self.length - 1

        # With zero slack, all substrings in a segment are identical, so hash only the first.
        data = texts.data.data
        spans = zip(starts.tolist(), (ends if slack else starts + self.length).tolist())
        digests = np.array([xxh3_64_intdigest(data[a:b]) for a, b in spans], np.uint64)
        return pa.record_batch(
            {
                "key": block["key"].take(rows[first_run]),
                "start": (starts - offsets[first_run]).astype(np.int32),
                "end": (ends - offsets[first_run]).astype(np.int32),
                "anchor": anchors[first_run].view(np.int64),
                "digest": digests.view(np.int64),
                "periodic": last_run > first_run,
            }
        )

    def regions(self, block: pa.RecordBatch) -> pa.RecordBatch:
        """Extract each text's ``wanted`` segments, merging adjacent ones in the same shard."""
        texts = Texts(block["text"])
        candidates = block["wanted"].flatten()
        shards = candidates.field("shard").dictionary_encode(null_encoding="encode")
        rows = pc.list_parent_indices(block["wanted"]).to_numpy()
        groups, group_ids = np.unique(
            rows << 32 | shards.indices.to_numpy(), return_inverse=True
        )
        tail = self.length - 1
        starts = candidates.field("start").to_numpy()
        stops = candidates.field("end").to_numpy() - tail
        group_ids, starts, stops = merge_spans(group_ids, starts, stops)
        rows = groups[group_ids] >> 32
        spans = zip(texts.offsets[rows] + starts, texts.offsets[rows] + stops + tail)
        return pa.record_batch(
            {
                "key": block["key"].take(rows),
                "origin": starts,
                "shard": shards.dictionary.take(groups[group_ids] & 0xFFFFFFFF),
                "text": pa.array(
                    [texts.data[a:b].tobytes() for a, b in spans], pa.binary()
                ),
            }
        )

    def whole_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Rebatch shard-sorted regions to about ``shard_bytes`` without splitting any shard."""
        buffer, buffer_bytes = [], 0
        for block in text_blocks(batches, self.shard_bytes // 16):
            if buffer_bytes >= self.shard_bytes:
                shard_end = pc.sum(
                    pc.equal(block["shard"], buffer[-1]["shard"][-1])
                ).as_py()
                if shard_end < len(block):
                    yield pa.concat_batches([*buffer, block[:shard_end]])
                    buffer = []
                    buffer_bytes = 0
                    block = block[shard_end:]
            buffer.append(block)
            buffer_bytes += block.nbytes
        if buffer:
            yield pa.concat_batches(buffer)

    def repeats(self, regions: pa.RecordBatch, spill_dir: str) -> pa.RecordBatch:
        """Return the spans where adjacent sorted suffixes share a prefix of ``length`` bytes."""
        texts = Texts(regions["text"])
        # Reserve two sentinels: 1 terminates each region and 0 terminates the shard.
        ends = np.append(texts.offsets[1:], len(texts.data))
        symbols = np.insert(texts.data + np.uint16(2), ends, 1)
        symbols[-1] = 0
        is_repeated = np.zeros(len(symbols), bool)
        for block in sorted_suffixes(
            symbols, self.length, SpillConfig(spill_dir, self.queue_bytes)
        ):
            is_match = block.common == self.length
            is_repeated[block.suffixes[is_match]] = is_repeated[
                block.before[is_match]
            ] = True

        offsets = lengths_to_offsets(texts.lengths + 1)
        for end in offsets[1:].tolist():
            is_repeated[end - self.length : end] = False
        starts, stops = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        shift = regions["origin"].to_numpy()[rows] - offsets[rows]
        return pa.record_batch(
            {
                "key": regions["key"].take(rows),
                "start": (starts + shift).astype(np.int32),
                "end": (stops + shift + self.length - 1).astype(np.int32),
            }
        )


def _content_key() -> Column:
    return unhex(left(sha2("text", 256), lit(32))).alias("key")


@keeps_only_result
def _find_shared_segments(segments: DataFrame) -> DataFrame:
    """Return segments with a non-unique anchor, adding ``holders`` (segment count) and ``home``.

    ``home`` is a shard key derived from a chunk of one text containing the anchor. Similar texts
    therefore send long regions to one shard instead of overlapping segments to many.
    """
    location = xxhash64("key").bitwiseXOR(col("start"))
    anchor_stats = segments.groupBy("anchor").agg(
        count("*").alias("holders"),
        shiftright(F.min(location), STRETCH_BITS).alias("home"),
        ((F.min(location) != F.max(location)) | F.max("periodic")).alias("shared"),
    )
    shared_anchors = materialize(anchor_stats.filter("shared").drop("shared"))
    return salted_join(segments.drop("periodic"), shared_anchors, ["anchor"], "inner")


def _shard_common_segments(
    segments: DataFrame, max_bytes: float
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate segments, and the distinct segments that need sorting.

    ``shard`` is null when an anchor's distinct segments exceed ``max_bytes``.
    """
    dedup_keys = ["anchor", "digest"]
    deduped = materialize(
        segments.groupBy(*dedup_keys)
        .agg(count("*").alias("copies"), F.min(struct(*_SPAN_COLUMNS)).alias("first"))
        .select(*dedup_keys, "copies", "first.*")
    )
    duplicates = deduped.filter(col("copies") > 1).select(*dedup_keys)
    anchors_to_sort = (
        deduped.groupBy("anchor")
        .agg(
            F.sum(col("end") - col("start")).alias("load"),
            F.min("copies").alias("fewest"),
        )
        .filter(col("fewest") == 1)
    )
    shard = when(col("load") <= max_bytes, col("anchor")).alias("shard")
    return (
        salted_join(segments, duplicates, dedup_keys, "inner").select(*_SPAN_COLUMNS),
        salted_join(deduped, anchors_to_sort, ["anchor"], "inner").select(
            *_SPAN_COLUMNS, shard
        ),
    )


@keeps_only_result
def _find_repeated_spans(
    texts: DataFrame, search: RepeatSearch, slack: int
) -> DataFrame:
    """Return the ``spans`` to remove from each distinct text, given ``key, text`` rows."""
    segments = materialize(
        texts.mapInArrow(
            lambda batches: (
                search.segments(block, slack) for block in text_blocks(batches)
            ),
            f"{_SPAN_SCHEMA}, anchor bigint, digest bigint, periodic boolean",
        )
    )
    shared = _find_shared_segments(segments)
    is_rare = col("holders") <= search.rare_segments
    duplicate_spans, sharded = _shard_common_segments(
        shared.filter(~is_rare), search.anchor_bytes if slack else np.inf
    )
    candidates = (
        sharded.union(shared.filter(is_rare).select(*_SPAN_COLUMNS, "home"))
        .groupBy("key")
        .agg(collect_set(struct("shard", "start", "end")).alias("wanted"))
    )
    regions = materialize(
        texts.dropDuplicates(["key"])
        .join(candidates, "key")
        .mapInArrow(
            lambda batches: map(search.regions, text_blocks(batches)),
            "key binary, origin int, shard bigint, text binary",
        )
    )

    spill_dir = to_arrow_uri(
        texts.sparkSession, new_scratch_path(texts.sparkSession, "queues")
    )
    suffix_matches = (
        regions.dropna(subset=["shard"])
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            lambda batches: (
                search.repeats(batch, spill_dir)
                for batch in search.whole_shards(batches)
            ),
            _SPAN_SCHEMA,
        )
    )
    duplicate_texts = (
        texts.groupBy("key", lit(0).alias("start"), octet_length("text").alias("end"))
        .count()
        .filter((col("count") > 1) & (col("end") >= search.length))
    )
    spans = suffix_matches.union(duplicate_spans).union(
        duplicate_texts.select(*_SPAN_COLUMNS)
    )
    skewed_regions = regions.filter(col("shard").isNull())
    if not skewed_regions.isEmpty():
        spans = spans.union(
            _find_spans_in_regions(skewed_regions, search, slack // REFINEMENT)
        )
    return collect_spans_by_key(spans)


def _find_spans_in_regions(
    regions: DataFrame, search: RepeatSearch, slack: int
) -> DataFrame:
    """Search regions as standalone texts and map the spans back to source text offsets."""
    region_texts = regions.select(
        col("key").alias("source"), "origin", _content_key(), "text"
    )
    region_spans = _find_repeated_spans(
        region_texts.select("key", "text"), search, slack
    )
    joined = salted_join(region_texts.drop("text"), region_spans, ["key"], "inner")
    start, end = (col("origin") + col(bound) for bound in ("start", "end"))
    return joined.select("source", "origin", inline("spans")).select(
        "source", start, end
    )


def remove_repeated_strings(
    docs: DataFrame, search: RepeatSearch = RepeatSearch()
) -> DataFrame:
    """Remove every byte covered by a duplicate substring of ``search.length`` bytes.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` and the ``kept`` bytes, which may contain partial UTF-8 characters. All occurrences
    are removed, including overlapping ones within a text. Matches never cross document boundaries.

    Null text is treated as empty. Each row is a separate document, so repeated rows count as
    duplicates. IDs are passed through and may be null or non-unique. Other columns are ignored.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "key", _content_key()
    )
    return remove_spans(
        texts, _find_repeated_spans(texts.drop("doc_id"), search, search.length // 2)
    )
