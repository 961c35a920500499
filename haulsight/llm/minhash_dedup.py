"""Near-duplicate document detection using word shingles.

Identical shingle sets are deduplicated into one node. An LSH forest groups candidate pairs of
nodes into neighbourhoods, and nodes in overflowing regions are also linked by their rarest
shingles. Within each neighbourhood, the full sets are compared by exact Jaccard similarity. Each
task emits one edge per member rather than one per pair.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from haulsight.llm.arrays import (
    list_array,
    flatten_lists,
    splitmix64,
    lengths_to_offsets,
    run_start_mask,
    lengths_to_parent_indices,
    concat_ranges,
    window_hashes,
)
from haulsight.llm.candidates import (
    assign_block,
    group_block_pairs,
    assign_blocks_with_core,
)
from haulsight.llm.components import (
    connected_components,
    union_roots,
    assign_component_ids,
)
from haulsight.llm.lsh_forest import LSHForest, find_candidate_edges
from haulsight.llm.texts import NOT_SPACE, Texts, row_key, text_udf
from haulsight.operators.skew import salted_join
from haulsight.sources.scratch import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)

# Number of cells of the member-by-shingle matrix to multiply at a time.
MATRIX_CELLS = 4_000_000


@dataclass(frozen=True)
class ShingleSearch:
    """Similarity search over sets of ``words``-word shingles, using the ``forest`` threshold.

    A task compares two blocks, each of about ``block_sets`` sets or ``block_shingles`` shingles.
    """

    forest: LSHForest = LSHForest()
    words: int = 5
    block_sets: int = 1000
    block_shingles: int = 1_000_000

    @property
    def ratio(self) -> tuple[int, int]:
        """The similarity threshold as a numerator and a denominator."""
        return Fraction(self.forest.threshold).limit_denominator().as_integer_ratio()

    def _sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes (flattened) and set size."""
        words, word_counts = Texts(pc.ascii_lower(column)).words(NOT_SPACE)
        # Pad texts with too few words so that they produce exactly one shingle.
        padded_counts = np.where(
            word_counts > 0, np.maximum(word_counts, self.words), 0
        )
        starts = lengths_to_offsets(padded_counts)[:-1]
        sizes = np.maximum(padded_counts - self.words + 1, 0)
        padded = np.zeros(padded_counts.sum(), np.uint64)
        padded[concat_ranges(starts, word_counts)] = words
        hashes = splitmix64(
            window_hashes(padded, self.words)[concat_ranges(starts, sizes)]
        )
        for text_hashes in np.split(hashes, lengths_to_offsets(sizes)[1:-1]):
            text_hashes.sort()
        text_indices = lengths_to_parent_indices(sizes)
        distinct_mask = run_start_mask(hashes, text_indices)
        return hashes[distinct_mask], np.bincount(
            text_indices[distinct_mask], minlength=len(column)
        )

    def shingles(self, text: str) -> Column:
        """Return a text's shingle set as an array of hashes."""

        def shingle_batch(column: pa.Array) -> pa.Array:
            hashes, sizes = self._sets(column)
            return list_array(hashes.view(np.int64), lengths_to_offsets(sizes))

        return text_udf(shingle_batch, "array<bigint>")(text)

    def summary(self, text: str) -> Column:
        """Return the size, 128-bit ``digest`` and ``signature`` of a text's shingle set."""

        def summarize_batch(column: pa.Array) -> pa.Array:
            hashes, sizes = self._sets(column)
            digests = [
                xxh3_128_digest(text_hashes)
                for text_hashes in np.split(hashes, lengths_to_offsets(sizes)[1:-1])
            ]
            columns = [
                pa.array(sizes),
                pa.array(digests),
                self.forest.signatures(hashes, sizes),
            ]
            return pa.StructArray.from_arrays(
                columns, ["n_shingles", "digest", "signature"]
            )

        return_type = "struct<n_shingles: bigint, digest: binary, signature: binary>"
        return text_udf(summarize_batch, return_type)(text)

    def load(self) -> Column:
        """Return the fraction of a block's capacity that a shingle set uses."""
        return greatest(
            lit(1 / self.block_sets), col("n_shingles") / self.block_shingles
        )

    def link(self, members: pa.Table) -> pa.Table:
        """Compare full shingle sets and link each matched member to its component's root."""
        hashes, sizes = flatten_lists(members["shingles"])
        order = np.argsort(hashes)
        is_run_start = run_start_mask(hashes[order])
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        rows = lengths_to_parent_indices(sizes)[order[is_shared]]
        columns = np.cumsum(is_run_start[is_shared])
        overlap = np.zeros((len(sizes), len(sizes)), np.int64)
        width = min(MATRIX_CELLS // len(sizes), columns.max(initial=0)) + 1
        split_points = np.flatnonzero(run_start_mask(columns // width))[1:]
        for row, column in zip(
            np.split(rows, split_points), np.split(columns, split_points)
        ):
            incidence = np.zeros((len(sizes), width), np.float32)
            incidence[row, column % width] = 1
            np.add(overlap, incidence @ incidence.T, out=overlap, casting="unsafe")

        # Jaccard test in integer arithmetic: overlap / (size_a + size_b - overlap) >= num / denom.
        num, denom = self.ratio
        overlap *= num + denom
        overlap -= num * sizes.astype(np.int64)
        left, right = np.nonzero(
            np.triu(overlap >= num * sizes.astype(np.int64)[:, None], 1)
        )
        roots = union_roots(np.arange(len(sizes)), left, right)
        nodes = members["node"].to_numpy()
        return pa.table({"src": nodes, "dst": nodes[roots]}).filter(
            np.bincount(roots)[roots] > 1
        )

    def compare(self, blocked: DataFrame) -> DataFrame:
        """Return the edges found within each block pair from ``group_block_pairs``."""
        columns = "neighbourhood", "node", "shingles", "block", "blocks", "probes"
        pairs = group_block_pairs(blocked.select(*columns), "neighbourhood")
        return pairs.applyInArrow(
            lambda members: self.link(members), "src bigint, dst bigint"
        )


def _with_shingles(
    docs: DataFrame, nodes: DataFrame, search: ShingleSearch
) -> DataFrame:
    """Return ``nodes`` with the ``key`` column replaced by ``shingles``."""
    return (
        docs.select(row_key(), "text")
        .join(nodes, "key")
        .dropDuplicates(["node"])
        .withColumn("shingles", search.shingles("text"))
        .drop("key", "text")
    )


@keeps_only_result
def _prefix_filter_edges(
    docs: DataFrame, nodes: DataFrame, search: ShingleSearch
) -> DataFrame:
    """Return ``src, dst`` edges connecting every pair of ``nodes`` that meets the threshold.

    With shingles sorted by ascending frequency, the first one shared by such a pair is followed
    in both sets by the rest of the required overlap, so only the prefixes need to be joined
    (Bayardo, Ma and Srikant, WWW 2007). A common passage therefore does not link sets that have
    substantial other content.
    """
    shingle_sets = materialize(_with_shingles(docs, nodes, search))
    node_shingles = shingle_sets.select(
        "node", "n_shingles", explode("shingles").alias("shingle")
    )
    shared_counts = materialize(
        node_shingles.groupBy("shingle").count().filter(col("count") > 1)
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    num, denom = search.ratio
    min_overlap = ceil(col("n_shingles") * num / denom).cast("int")
    prefix_length = greatest(F.size("shared") - min_overlap + 1, lit(0))
    prefixes = materialize(
        salted_join(node_shingles, shared_counts, ["shingle"], "inner")
        .groupBy("node", "n_shingles")
        .agg(rarest_first.alias("shared"))
        .select("node", explode(F.slice("shared", 1, prefix_length)).alias("shingle"))
    )
    min_nodes = prefixes.groupBy("shingle").agg(F.min("node").alias("dst"))
    edges = salted_join(prefixes, min_nodes, ["shingle"], "inner").filter("node != dst")
    return edges.select(col("node").alias("src"), "dst").distinct()


def _build_neighbourhoods(
    docs: DataFrame, nodes: DataFrame, search: ShingleSearch
) -> DataFrame:
    """Return candidate nodes with their shingles, ``neighbourhood`` and its ``blocks`` count."""
    candidate_edges = find_candidate_edges(nodes, search.forest)
    node_sizes = nodes.select("node", "key", "n_shingles")
    overflow_ids = (
        candidate_edges.filter("src = dst").select(col("src").alias("node")).distinct()
    )
    overflow_nodes, metrics = materialize_with_metrics(
        node_sizes.join(overflow_ids, "node"), nodes=count("*")
    )
    edges = candidate_edges.filter("src != dst")
    if metrics["nodes"]:
        edges = edges.union(_prefix_filter_edges(docs, overflow_nodes, search))
    neighbourhoods = connected_components(edges).toDF("node", "neighbourhood")
    members = materialize(neighbourhoods.join(node_sizes, "node"))
    sizes = members.groupBy("neighbourhood").agg(
        ceil(F.sum(search.load())).alias("blocks"),
        F.min("n_shingles").alias("smallest"),
    )
    return _with_shingles(
        docs, salted_join(members, sizes, ["neighbourhood"], "inner"), search
    )


def _filter_by_shingle_overlap(members: DataFrame, threshold: float) -> DataFrame:
    """Drop members that share too few shingles with the rest of their neighbourhood combined."""
    unique_counts = (
        members.select("node", "neighbourhood", explode("shingles").alias("shingle"))
        .groupBy("neighbourhood", "shingle")
        .agg(count("*").alias("holders"), F.min("node").alias("node"))
        .filter(col("holders") == 1)
        .groupBy("node")
        .count()
    )
    size = col("n_shingles")
    n_unique = coalesce("count", lit(0))
    min_union_size = greatest(size, n_unique + col("smallest"))
    has_min_overlap = size - n_unique >= floor(threshold * min_union_size)
    return members.join(unique_counts, "node", "left").filter(has_min_overlap)


def _large_neighbourhood_components(
    members: DataFrame, search: ShingleSearch
) -> DataFrame:
    """Compute exact connected components for neighbourhoods that span multiple blocks.

    Each block is first compared with a single pivot block, which merges most of a large cluster
    of near-duplicates into a core at linear cost. Non-core members that could still match are
    then compared with every block. Core blocks never need to be compared with each other.
    """
    with_pivots = members.withColumns(
        {"block": assign_block("blocks"), "probes": lit(1)}
    )
    pivot_components = connected_components(materialize(search.compare(with_pivots)))
    candidates = materialize(
        _filter_by_shingle_overlap(members, search.forest.threshold).join(
            pivot_components, "node", "left"
        )
    )
    blocked = assign_blocks_with_core(
        candidates, ["neighbourhood"], "component", search.load()
    )
    return connected_components(
        materialize(search.compare(blocked)).union(pivot_components)
    )


@keeps_only_result
def _assign_representatives(docs: DataFrame, search: ShingleSearch) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``leader`` (its representative's key)."""
    summary = search.summary("text").alias("summary")
    summaries = materialize(docs.select(row_key(), summary).select("key", "summary.*"))
    non_empty = summaries.filter(col("n_shingles") > 0)
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    nodes = materialize(
        non_empty.groupBy("digest", "n_shingles", "signature")
        .agg(F.min(sort_key).alias("first_id"))
        .withColumns(
            {"key": col("first_id.key"), "node": monotonically_increasing_id()}
        )
    )

    is_multi_block = col("blocks") > 1
    members, metrics = materialize_with_metrics(
        _build_neighbourhoods(docs, nodes, search), crowded=count_if(is_multi_block)
    )
    single_block = members.filter(~is_multi_block).withColumns(
        {"block": lit(0), "probes": lit(1)}
    )
    components = search.compare(single_block).toDF("node", "component")
    if metrics["crowded"]:
        components = components.union(
            _large_neighbourhood_components(members.filter(is_multi_block), search)
        )

    representatives = nodes.join(
        assign_component_ids(components, nodes), "node", "left"
    ).select("digest", coalesce("component_id", "first_id")["key"].alias("leader"))
    assigned = salted_join(
        non_empty.drop("signature"), representatives, ["digest"], "inner"
    ).drop("digest")
    return assigned.union(
        summaries.filter(col("n_shingles") == 0).select("key", "n_shingles", "key")
    )


def near_duplicates(
    docs: DataFrame, search: ShingleSearch = ShingleSearch()
) -> DataFrame:
    """Cluster ``doc_id, text`` rows whose shingle sets meet the forest's Jaccard threshold.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in
    the connected component) and ``kept`` (whether the row has that id). Every edge is verified
    against the full shingle sets.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle
    produces one shingle. Null texts and texts without words never match. Every row is treated as
    a document, so duplicate rows get the same result. A row with a null id matches like any other,
    but is kept only if all ids in its component are null. Other columns are not read.
    """
    doc_id = col("key.doc_id")
    component_id = col("leader.doc_id")
    return _assign_representatives(docs, search).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, search: ShingleSearch = ShingleSearch()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each ``near_duplicates`` cluster.

    The row with the lowest id is kept. Ties between different texts are broken by hash, and ties
    between rows with the same id and text are broken arbitrarily.
    """
    representatives = (
        _assign_representatives(docs, search)
        .filter(col("key") == col("leader"))
        .distinct()
    )
    keyed_docs = docs.select(row_key(), struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(representatives, "key", "left_semi")
        .select("row.*")
    )
