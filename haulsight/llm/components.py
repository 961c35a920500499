"""Connected components of the duplicate graph, using union-find within each task.

Nodes are hash-partitioned into buckets. In each iteration, a bucket's task runs union-find on the
edges incident to its nodes and replaces them with two-level stars: each node points to the
smallest node of its component in the same bucket, and only that node has a cross-bucket edge.
This keeps a giant component distributed over all buckets (Park et al., "Partition aware connected
component computation", ICDM 2016).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, count_if, explode

from haulsight.llm.arrays import splitmix64, rebatch
from haulsight.operators.skew import salted_join
from haulsight.sources.scratch import materialize, materialize_with_metrics

EDGES_PER_TASK = 500_000

_STAR_SCHEMA = "src bigint, dst bigint, src_bucket int, dst_bucket int, component bigint, settled boolean"


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``left``/``right`` pair and return every element's root (its set's minimum)."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _contract_to_stars(
    edges: pa.Table | pa.RecordBatch, num_buckets: int, local_bucket: int = -1
) -> pa.RecordBatch:
    """Contract to one edge per node, with a provisional ``component`` for ``local_bucket`` nodes.

    ``settled`` is True if every cross-bucket input edge already pointed to its component's smallest
    node. Once that holds in every task, all tasks agree on every component.
    """
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    nodes, endpoint_indices = np.unique(endpoints, return_inverse=True)
    src, dst = np.split(endpoint_indices, 2)
    node_indices = np.arange(len(nodes))
    root = union_roots(node_indices, src, dst)
    bucket = (splitmix64(nodes) % np.uint64(num_buckets)).astype(np.int32)
    _, local_roots, star_indices = np.unique(
        root * num_buckets + bucket, return_index=True, return_inverse=True
    )
    parent = np.where(
        local_roots[star_indices] == node_indices, root, local_roots[star_indices]
    )
    converged = np.all((bucket[src] == bucket[dst]) | (root[dst] == dst))
    return pa.record_batch(
        {
            "src": nodes,
            "dst": nodes[parent],
            "src_bucket": bucket,
            "dst_bucket": bucket[parent],
            "component": pa.array(nodes[root], mask=bucket != local_bucket),
            "settled": np.full(len(nodes), converged),
        }
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the component's smallest node.

    ``edges`` should be a materialized DataFrame with ``src`` and ``dst`` columns.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, math.ceil(edges.count() / EDGES_PER_TASK))

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _contract_to_stars(batch, num_buckets)
            for batch in rebatch(batches, EDGES_PER_TASK)
        )

    def contract_bucket(key: tuple, incident_edges: pa.Table) -> pa.Table:
        return pa.table(_contract_to_stars(incident_edges, num_buckets, key[0].as_py()))

    stars = edges.select("src", "dst").mapInArrow(contract_partition, _STAR_SCHEMA)
    bucket = explode(array_distinct(array("src_bucket", "dst_bucket"))).alias("bucket")
    while True:
        stars, metrics = materialize_with_metrics(
            stars.select("src", "dst", bucket)
            .groupBy("bucket")
            .applyInArrow(contract_bucket, _STAR_SCHEMA),
            open=count_if(~col("settled")),
        )
        if not metrics["open"]:
            return stars.select(col("src").alias("node"), "component").dropna()


def assign_component_ids(components: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each connected ``node`` a ``component_id``: its component's minimum ``first_id``."""
    members = materialize(components.join(nodes.select("node", "first_id"), "node"))
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return salted_join(members, component_ids, ["component"], "inner").select(
        "node", "component_id"
    )
