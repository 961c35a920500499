"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, WWW 2005).

Each tree is a distributed sort of the sets by a path of MinHash values. Sets that share a long
prefix become adjacent, and each selects those with the longest common prefix as candidates. The
search depth adapts to the set's bucket (the rows that share a minimum-depth prefix), so a dense
bucket costs no more per set than a sparse one, and the sort spreads it over many tasks. In a dense
bucket, a similar pair may sort too far apart to be compared, so its sets are also flagged for an
exact search.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, explode, lit, substring

from haulsight.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    run_start_mask,
    rebatch,
)
from haulsight.llm.candidates import binomial_lower_bound, trials_needed
from haulsight.llm.components import union_roots
from haulsight.llm.texts import Texts
from haulsight.sources.scratch import materialize

# Number of MinHash values in a sketch, at two bits each. The sketch is shuffled with every path.
SKETCH_VALUES = 128
SKETCH_BYTES = SKETCH_VALUES // 4

# Size of the tree index that prefixes each path.
TREE_BYTES = 2

ROWS_PER_BATCH = 200_000

_EDGE_SCHEMA = "src bigint, dst bigint"


def _to_byte_matrix(column: pa.Array) -> np.ndarray:
    return Texts(column).data.reshape(len(column), -1)


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest for finding sets with a Jaccard similarity of at least ``threshold``.

    Each set uses the longest prefix it shares with at least ``neighbours`` other sets, between
    ``min_depth`` and ``max_depth``. The number of trees is chosen so that a pair at the threshold
    diverges before ``min_depth`` in every tree with probability at most ``miss_rate``.
    """

    threshold: float = 0.8
    min_depth: int = 4
    max_depth: int = 12
    neighbours: int = 12
    miss_rate: float = 1e-5
    seed: int = 1

    @property
    def trees(self) -> int:
        """The number of trees (sort orders) needed to meet ``miss_rate``."""
        return trials_needed(self.threshold**self.min_depth, self.miss_rate)

    def signatures(self, hashes: np.ndarray, set_sizes: np.ndarray) -> pa.Array:
        """Compute signatures of concatenated hash sets: a sketch, then a byte per tree level."""
        num_hashes = max(self.trees * self.max_depth, SKETCH_VALUES)
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=num_hashes, dtype=np.uint32
            )
            | 1
        )
        elements = hashes.astype(np.uint32)
        non_empty = set_sizes > 0
        starts = lengths_to_offsets(set_sizes)[:-1][non_empty]
        minhashes = np.zeros((len(set_sizes), num_hashes), np.uint32)
        minhashes[non_empty] = np.transpose(
            [np.minimum.reduceat(elements * m, starts) for m in multipliers]
        )
        hash_bytes = (minhashes * np.uint32(0x9E3779B1) >> 24).astype(np.uint8)
        sketch = [
            np.packbits(hash_bytes[:, :SKETCH_VALUES] & bit, axis=1) for bit in (1, 2)
        ]
        rows = np.hstack([*sketch, hash_bytes])
        return binary_array(rows, rows.shape[1] * np.arange(len(set_sizes) + 1))

    def _shared_depths(self, rows: pa.RecordBatch) -> np.ndarray:
        """Return each sorted row's common prefix depth with the next; negative across trees."""
        paths = _to_byte_matrix(rows["path"])
        differs = np.pad(
            paths[1:] != paths[:-1], ((0, 0), (0, 1)), constant_values=True
        )
        return differs.argmax(axis=1).astype(np.int16) - TREE_BYTES

    def _regions(self, rows: pa.RecordBatch) -> np.ndarray:
        """Assign bucket IDs to sorted rows, grouping those that share ``min_depth`` levels."""
        return lengths_to_offsets(self._shared_depths(rows) < self.min_depth)

    def _candidates(
        self, rows: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of sorted rows where one is a longest-prefix neighbour of the other."""
        adjacent_depths = self._shared_depths(rows)
        neighbour_depths = np.zeros((2, self.neighbours, len(rows)), np.int16)
        depths = adjacent_depths
        for gap in range(1, min(self.neighbours + 1, len(rows))):
            neighbour_depths[0, gap - 1, :-gap] = neighbour_depths[1, gap - 1, gap:] = (
                depths
            )
            depths = np.minimum(depths[:-1], adjacent_depths[gap:])
        kth_depths = np.sort(neighbour_depths.reshape(-1, len(rows)), axis=0)[
            -self.neighbours
        ]
        cutoffs = np.maximum(kth_depths, self.min_depth)
        for gap, depths in enumerate(neighbour_depths[0], 1):
            left = np.flatnonzero(
                depths[:-gap] >= np.minimum(cutoffs[:-gap], cutoffs[gap:])
            )
            yield left, left + gap

    def _overflowing(self, buckets: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Flag rows whose bucket has at least ``neighbours`` rows and may hold unconnected ones."""
        unresolved = np.bincount(buckets, run_start_mask(buckets, roots)) > 1
        # The first and last buckets may extend beyond this batch.
        unresolved[[0, -1]] = True
        return (unresolved & (np.bincount(buckets) >= self.neighbours))[buckets]

    def links(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Return star-graph edges connecting candidates that pass the sketch similarity filter.

        Members of a dense cluster are each other's nearest neighbours, which hides candidates
        outside it. Each run of connected rows is therefore reduced to its two endpoints, which
        are searched again at a shallower depth. A row that may still have missed a match in its
        bucket also gets a self-loop.
        """
        match_probability = self.threshold + (1 - self.threshold) / 4
        max_mismatches = SKETCH_VALUES - binomial_lower_bound(
            SKETCH_VALUES, match_probability, self.miss_rate
        )
        sketches = (
            _to_byte_matrix(rows["sketch"])
            .copy()
            .view(np.uint64)
            .reshape(len(rows), 2, -1)
        )
        buckets = self._regions(rows)
        roots = row_idx = np.arange(len(rows))
        active = row_idx[np.bincount(buckets)[buckets] > 1]
        while len(active):
            for pair in self._candidates(rows.take(active)):
                left, right = map(active.take, pair)
                mismatch_bits = np.bitwise_or.reduce(
                    sketches[left] ^ sketches[right], axis=1
                )
                is_similar = (
                    np.bitwise_count(mismatch_bits).sum(axis=1) <= max_mismatches
                )
                roots = union_roots(roots, left[is_similar], right[is_similar])
            is_run_start = run_start_mask(roots[active])
            if (is_endpoint := is_run_start | np.roll(is_run_start, -1)).all():
                break
            active = active[is_endpoint]
        nodes = rows["src"].to_numpy()
        star_edges = pa.record_batch({"src": nodes, "dst": nodes[roots]}).filter(
            roots != row_idx
        )
        overflow_nodes = nodes[self._overflowing(buckets, roots)]
        return pa.concat_batches(
            [
                star_edges,
                pa.record_batch({"src": overflow_nodes, "dst": overflow_nodes}),
            ]
        )

    def walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each sorted batch's edges, plus boundary rows whose bucket may extend beyond it."""
        for rows in rebatch(batches, ROWS_PER_BATCH):
            edges = self.links(rows)
            nulls = pa.nulls(len(edges), pa.binary())
            yield edges.append_column("path", nulls).append_column("sketch", nulls)
            buckets = self._regions(rows)
            near_start = np.arange(len(rows)) < self.neighbours
            near_end = near_start[::-1]
            boundary_rows = rows.filter(
                near_start & (buckets == 0) | near_end & (buckets == buckets[-1])
            )
            yield boundary_rows.add_column(
                1, "dst", pa.nulls(len(boundary_rows), pa.int64())
            )


def find_candidate_edges(signatures_df: DataFrame, forest: LSHForest) -> DataFrame:
    """Return materialised ``src, dst`` edges connecting likely pairs of ``node, signature`` rows.

    A self-loop flags a set whose bucket is too dense to compare all pairs. There is at most one
    other edge per set and tree, except for boundary rows. These are the few rows at either end
    of each sorted batch, which are regrouped and compared in a second pass.
    """
    paths = [
        concat(
            lit(tree.to_bytes(TREE_BYTES)),
            substring(
                "signature",
                SKETCH_BYTES + tree * forest.max_depth + 1,
                forest.max_depth,
            ),
        )
        for tree in range(forest.trees)
    ]
    paths_df = signatures_df.select(
        col("node").alias("src"),
        explode(array(*paths)).alias("path"),
        substring("signature", 1, SKETCH_BYTES).alias("sketch"),
    )
    first_pass_df = materialize(
        paths_df.repartitionByRange("path", "src")
        .sortWithinPartitions("path", "src")
        .mapInArrow(forest.walk, f"{_EDGE_SCHEMA}, path binary, sketch binary")
    )

    def find_boundary_edges(boundary_rows: pa.Table) -> pa.Table:
        sorted_rows = boundary_rows.sort_by(
            [("path", "ascending"), ("src", "ascending")]
        )
        return pa.table(forest.links(pa.concat_batches(sorted_rows.to_batches())))

    bucket_key = substring("path", 1, TREE_BYTES + forest.min_depth)
    boundary_edges_df = (
        first_pass_df.filter(col("dst").isNull())
        .groupBy(bucket_key)
        .applyInArrow(find_boundary_edges, _EDGE_SCHEMA)
    )
    return (
        first_pass_df.select("src", "dst")
        .dropna()
        .union(materialize(boundary_edges_df))
    )
