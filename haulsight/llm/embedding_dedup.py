"""Detect near-duplicate embeddings by counting collisions on sorted random projections.

Unit vectors are projected onto many random directions, and each projection is sorted. A vector
collides with a query on a projection if it falls in a window centred on the query. Pairs with
enough collisions are verified by exact cosine similarity (Huang et al., "Query-aware
locality-sensitive hashing", VLDB 2015). The collision threshold is derived from the accepted
false-negative rate.

A window contains a fixed fraction of all vectors, so counting is quadratic. It therefore runs in
blocks of bounded size, and a label with many blocks is first partitioned into cells by random
hyperplanes. This division is repeated until similar vectors share a cell with the same
false-negative rate.

Hyperplanes cannot split a large cluster of near-duplicates. However, vectors within half the
threshold angle of a common centre (a *ball*) are all pairwise linked, so these links need no search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    xxhash64,
)

from haulsight.llm.arrays import list_array, flatten_lists
from haulsight.llm.candidates import (
    group_block_pairs,
    assign_blocks_with_core,
    binomial_lower_bound,
    trials_needed,
)
from haulsight.llm.components import (
    connected_components,
    union_roots,
    assign_component_ids,
)
from haulsight.operators.skew import salted_join
from haulsight.sources.scratch import keeps_only_result, materialize

QUERIES_PER_STEP = 64

# Exceeds the floating-point error of any cosine or projection.
ROUNDING_TOLERANCE = 1e-9

_CELL_KEYS = ["space", "division", "cell"]


def _unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values, lengths = flatten_lists(embeddings)
    vectors = values.astype(np.float64).reshape(len(lengths), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class CollisionSearch:
    """An LSH search for pairs with a cosine similarity of at least ``threshold``.

    A window extends ``half_width`` times the distance of such a pair in each direction. Collision
    counting and cell partitioning each miss a pair exactly at the threshold with probability at
    most ``miss_rate``, and closer pairs far less often. A task holds two blocks of ``block_size``
    vectors. Clusters larger than a block are detected from a sample of ``sample_size`` vectors,
    which is only an optimisation.
    """

    threshold: float = 0.93
    projections: int = 48
    half_width: float = 1.5
    miss_rate: float = 1e-5
    block_size: int = 2048
    sample_size: int = 2048
    seed: int = 1

    @property
    def min_collisions(self) -> int:
        """The minimum number of projections on which a pair must collide to be verified."""
        collision_prob = math.erf(self.half_width / math.sqrt(2))
        return binomial_lower_bound(self.projections, collision_prob, self.miss_rate)

    def layout(self, n_vectors: int) -> tuple[int, int]:
        """Return the division count and hyperplanes per division that minimise replication."""
        same_side_prob = 1 - math.acos(self.threshold) / math.pi
        choices = [
            (trials_needed(same_side_prob**n_planes, self.miss_rate), n_planes)
            for n_planes in range(n_vectors.bit_length())
        ]
        return min(
            choices,
            key=lambda c: c[0] * math.ceil(n_vectors / 2 ** c[1] / self.block_size),
        )

    def centres(self, sample: pa.Array, n_vectors: int) -> dict[int, np.ndarray]:
        """Return the centres of clusters estimated to exceed one block, keyed by dimension."""
        dims = sample.value_lengths().to_numpy()
        centres_by_dim = {}
        for dim in np.unique(dims).tolist():
            unit_vectors = _unit_vectors(sample.filter(dims == dim))
            centres = []
            adjacency = unit_vectors @ unit_vectors.T >= self.threshold
            while (sizes := adjacency.sum(axis=1)).max() > max(
                self.block_size * len(sample) / n_vectors, 2
            ):
                members = adjacency[sizes.argmax()].copy()
                centres.append(unit_vectors[members].sum(axis=0))
                adjacency[members] = adjacency[:, members] = False
            if centres:
                centres_by_dim[dim] = centres / np.linalg.norm(
                    centres, axis=1, keepdims=True
                )
        return centres_by_dim

    def place(
        self, batch: pa.RecordBatch, centres: dict[int, np.ndarray]
    ) -> pa.RecordBatch:
        """Add each vector's ``cells``, one per division of its space, and its ``ball`` if any."""
        shapes = np.column_stack([batch["vectors"], batch["embedding"].value_lengths()])
        results = []
        shapes[shapes[:, 0] <= self.block_size, 0] = 1
        for n_vectors, dim in np.unique(shapes, axis=0).tolist():
            rows = batch.filter((shapes == (n_vectors, dim)).all(axis=1))
            unit_vectors, (n_divisions, n_planes) = _unit_vectors(
                rows["embedding"]
            ), self.layout(n_vectors)
            rng = np.random.default_rng([self.seed, 0])
            sign_bits = (
                unit_vectors @ rng.normal(size=(dim, n_divisions * n_planes)) > 0
            )
            cells = sign_bits.reshape(len(rows), n_divisions, n_planes) @ (
                1 << np.arange(n_planes)
            )
            offsets = n_divisions * np.arange(len(rows) + 1)
            cosines = unit_vectors @ centres.get(dim, np.zeros((1, dim))).T
            outside_ball = (
                cosines.max(axis=1)
                < math.cos(math.acos(self.threshold) / 2) + ROUNDING_TOLERANCE
            )
            rows = rows.append_column("cells", list_array(cells.ravel(), offsets))
            results.append(
                rows.append_column(
                    "ball", pa.array(cosines.argmax(axis=1), mask=outside_ball)
                )
            )
        return pa.concat_batches(results)

    def colliding(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query chunk's start index and a mask of the targets with enough collisions."""
        dim = queries.shape[1]
        directions = np.random.default_rng([self.seed, 1]).normal(
            size=(self.projections, dim)
        )
        radius = (
            self.half_width * math.sqrt(2 - 2 * self.threshold) + ROUNDING_TOLERANCE
        )
        rank_type = np.min_scalar_type(len(targets))
        windows = []
        for query_proj, target_proj in zip(
            directions @ queries.T, directions @ targets.T
        ):
            order = np.argsort(target_proj)
            ranks = np.empty(len(targets), rank_type)
            ranks[order] = np.arange(len(targets))
            low, high = np.searchsorted(
                target_proj[order], [query_proj - radius, query_proj + radius]
            )
            windows.append(
                (ranks, low.astype(rank_type), (high - low).astype(rank_type))
            )
        min_collisions = self.min_collisions
        for start in range(0, len(queries), QUERIES_PER_STEP):
            chunk = slice(start, start + QUERIES_PER_STEP)
            shape = len(queries[chunk]), len(targets)
            counts = np.zeros(shape, np.min_scalar_type(self.projections))
            for ranks, low, width in windows:
                # Ranks are unsigned, so those below the window wrap around and exceed its width.
                counts += (ranks - low[chunk, None] < width[chunk, None]).view(np.uint8)
            yield start, counts >= min_collisions

    def link(self, key: tuple, members: pa.Table) -> pa.Table:
        """Return each linked node of a block pair with its link count and local component root."""
        low_block, high_block = (scalar.as_py() for scalar in key[-2:])
        block, copies, nodes = (
            members[name].to_numpy() for name in ("block", "copies", "node")
        )
        queries = np.flatnonzero(block == low_block)
        targets = np.flatnonzero(block == high_block)
        unit_vectors = _unit_vectors(members["embedding"])
        balls = members["ball"].fill_null(-1).to_numpy()
        earlier_cells = flatten_lists(members["earlier_cells"])[0].reshape(
            len(members), -1
        )
        roots = np.arange(len(members))
        link_counts = np.zeros(len(members), np.int64)
        for start, candidates in self.colliding(
            unit_vectors[queries], unit_vectors[targets]
        ):
            left = queries[start : start + len(candidates)]
            if low_block == high_block:
                candidates &= left[:, None] < targets
            target_mask = candidates.any(axis=0)
            right = targets[target_mask]
            linked = candidates[:, target_mask] & (
                unit_vectors[left] @ unit_vectors[right].T >= self.threshold
            )
            # Count each pair once: in its ball, or in the first division where it shares a cell.
            linked &= (balls[left, None] != balls[right]) | (balls[right] < 0)
            for cells in earlier_cells.T:
                linked &= cells[left, None] != cells[right]
            link_counts[left] += linked @ copies[right]
            link_counts[right] += copies[left] @ linked
            rows, columns = np.nonzero(linked)
            roots = union_roots(roots, left[rows], right[columns])
        return pa.table(
            {"src": nodes, "dst": nodes[roots], "links": link_counts}
        ).filter(link_counts > 0)


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return coalesce(col("label").isNotNull() & is_finite & is_nonzero, lit(False))


def _assign_cells(nodes: DataFrame, search: CollisionSearch) -> DataFrame:
    """Assign each node its ``space`` of comparable vectors, its ``cells`` and its ``ball``."""
    space = struct("label", size("embedding").alias("size")).alias("space")
    vectors = nodes.select(space, "node", "copies", "embedding")
    space_counts = vectors.groupBy("space").agg(count("*").alias("vectors"))
    with_counts = salted_join(vectors, space_counts, ["space"], "inner")
    hash_ordered = nodes.select(
        "embedding", xxhash64("embedding").alias("draw")
    ).orderBy("draw")
    sample = (
        hash_ordered.limit(search.sample_size).toArrow()["embedding"].combine_chunks()
    )
    centres = search.centres(sample, nodes.count())
    return with_counts.mapInArrow(
        lambda batches: (search.place(batch, centres) for batch in batches),
        f"{with_counts.schema.toDDL()}, cells array<bigint>, ball bigint",
    )


def _find_similarity_edges(
    assigned_nodes: DataFrame, search: CollisionSearch
) -> DataFrame:
    """Return rows of a ``src`` node, a connected ``dst`` node, and a partial ``links`` count."""
    earlier_cells = F.slice("cells", 1, "division").alias("earlier_cells")
    exploded = assigned_nodes.select("*", posexplode("cells").alias("division", "cell"))
    members = exploded.select(
        *_CELL_KEYS, "node", "copies", "ball", "embedding", earlier_cells
    )
    with_blocks = assign_blocks_with_core(
        members, _CELL_KEYS, "ball", lit(1 / search.block_size)
    )
    search_edges = group_block_pairs(with_blocks, *_CELL_KEYS).applyInArrow(
        lambda key, pair: search.link(key, pair), "src bigint, dst bigint, links bigint"
    )
    ball_members = assigned_nodes.select("space", "ball", "node", "copies").dropna()
    balls = ball_members.groupBy("space", "ball").agg(
        F.min("node").alias("dst"), F.sum("copies").alias("all")
    )
    ball_edges = salted_join(ball_members, balls, ["space", "ball"], "inner")
    return search_edges.union(
        ball_edges.select("node", "dst", col("all") - col("copies"))
    )


@keeps_only_result
def embedding_duplicates(
    embeddings: DataFrame, search: CollisionSearch = CollisionSearch()
) -> DataFrame:
    """Cluster near-duplicate rows of ``vec_id, embedding, label`` by cosine similarity.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows linked directly),
    ``component_id`` (lowest ID in the connected component) and ``kept`` (whether the row has that
    ID). Pairs below the threshold are never linked. Identical vectors are searched once and
    weighted by their number of copies.

    Only vectors with the same label and dimension are compared. A row is never linked if its label
    is null, or if its vector is null, empty, zero, or contains a null or non-finite value.
    Duplicate rows link to each other. A row with a null ID is linked like any other, but is kept
    only if every ID in its component is null. Other columns are not read.
    """
    vec_id = col("vec_id")
    vector_keys = ["label", "embedding"]
    rows = embeddings.select("vec_id", *vector_keys)
    nodes = materialize(
        rows.filter(_is_valid_embedding())
        .groupBy(*vector_keys)
        .agg(count("*").alias("copies"), F.min(vec_id).alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    edges = materialize(
        _find_similarity_edges(materialize(_assign_cells(nodes, search)), search)
    )
    degrees = edges.groupBy(col("src").alias("node")).agg(F.sum("links").alias("links"))
    linked_nodes = assign_component_ids(connected_components(edges), nodes).join(
        degrees, "node"
    )
    node_results = nodes.join(linked_nodes, "node", "left").select(
        *vector_keys,
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        coalesce("component_id", "first_id").alias("component_id"),
    )
    valid_rows = salted_join(
        rows.filter(_is_valid_embedding()), node_results, vector_keys, "inner"
    ).drop(*vector_keys)
    invalid_rows = rows.filter(~_is_valid_embedding()).select(vec_id, lit(0), vec_id)
    return valid_rows.union(invalid_rows).withColumn(
        "kept", vec_id.eqNullSafe(col("component_id"))
    )
