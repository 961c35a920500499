"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to shared storage to truncate lineage and tolerate executor loss,
and is deleted once the next one is written. The driver reads only a few metrics observed during
that write, and iterates until convergence. Input edges must be deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from haulsight.functions.aggregates import sums
from haulsight.operators.keyed import first_per_key
from haulsight.operators.skew import (
    salted_join,
    salts_per_key,
    explode_salts,
    with_salt,
)
from haulsight.sources.scratch import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
    release,
)


class SaltedEdges:
    """Materialized edges whose hot ``src`` keys are detected once and salted in every join."""

    def __init__(self, edges: DataFrame):
        self._edges = edges
        self._salts = salts_per_key(edges, ["src"])

    def leaving(self, nodes: DataFrame) -> DataFrame:
        """Join ``nodes`` to their outgoing edges on null-safe equality of ``node`` and ``src``."""
        join_condition = col("node").eqNullSafe(col("src"))
        if self._salts is None:
            return self._edges.join(nodes, join_condition)
        replicated = explode_salts(nodes.withColumnRenamed("node", "src"), self._salts)
        replicated = replicated.withColumnsRenamed({"src": "node", "_salt": "_copy"})
        salted_condition = join_condition & (col("_salt") == col("_copy"))
        return (
            with_salt(self._edges, self._salts)
            .join(replicated, salted_condition)
            .drop("_salt", "_copy")
        )


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the shortest path to each reachable node as ``node, cost, previous`` (Bellman-Ford).

    ``edges`` has ``src, dst`` and a positive ``weight``; ``sources`` has ``node``. Each iteration
    relaxes only the outgoing edges of nodes whose cost improved in the previous one. ``edges`` is
    read in every iteration, so it should be materialized.
    """
    salted_edges = SaltedEdges(edges)
    null_node = lit(None).cast(edges.schema["src"].dataType)
    initial = sources.withColumns(
        {"cost": lit(0.0), "previous": null_node, "cheaper": lit(True)}
    )
    paths, metrics = materialize_with_metrics(initial, cheaper=count("*"))
    while metrics["cheaper"]:
        relaxed = salted_edges.leaving(paths.filter("cheaper")).select(
            col("dst").alias("node"),
            (col("cost") + col("weight")).alias("cost"),
            col("src").alias("previous"),
            "cheaper",
        )
        prev_paths = paths
        candidates = paths.withColumn("cheaper", lit(False)).unionByName(relaxed)
        paths, metrics = materialize_with_metrics(
            first_per_key(candidates, ["node"], ["cost", "cheaper", "previous"]),
            cheaper=count_if("cheaper"),
        )
        release(prev_paths)
    return paths.drop("cheaper")


@keeps_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected ``src, dst`` edges with its ``component``'s minimum node.

    Edges are relinked to smaller nodes until each component is a star, which takes a
    polylogarithmic number of iterations even for a long chain (Kiveris et al., "Connected
    components in MapReduce and beyond", SoCC 2014).
    """
    high = col("high")
    low = col("low")
    node = col("node")
    canonical_edges = edges.select(greatest("src", "dst"), least("src", "dst")).toDF(
        "high", "low"
    )
    distinct_edges = materialize(canonical_edges.distinct())
    current_edges = distinct_edges.filter(high != low)
    pending_release = []
    while True:
        endpoints = current_edges.select(explode(array(high, low)).alias("node"), low)
        min_neighbours, metrics = materialize_with_metrics(
            endpoints.groupBy("node").agg(
                F.min(low).alias("component"), count("*").alias("links")
            ),
            inner_nodes=count_if((col("component") < node) & (col("links") > 1)),
        )
        if not metrics["inner_nodes"]:
            break
        relinked = materialize(_relink_to_min_neighbour(current_edges, min_neighbours))
        to_release = [min_neighbours, relinked, *pending_release]
        current_edges = materialize(_small_star(relinked))
        pending_release = [current_edges]
        release(*to_release)
    self_loops = distinct_edges.filter(high == low).select(
        high.alias("node"), low.alias("component")
    )
    return min_neighbours.drop("links").unionByName(
        self_loops.join(min_neighbours, "node", "left_anti")
    )


def _relink_to_min_neighbour(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with the minimum of that node and its neighbours."""
    joined = salted_join(
        edges, min_neighbours.withColumnRenamed("node", "low"), ["low"], "inner"
    )
    return joined.select("high", col("component").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = salted_join(edges, min_neighbours, ["high"], "inner")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


@keeps_only_result
def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    steps_per_pass: int = 6,
) -> DataFrame:
    """Return weighted PageRank of ``src, dst, weight`` edges as ``node, score, outbound, inbound``.

    Scores sum to 1, and a dangling node's score is distributed over all nodes. Iteration stops
    when the L1 change in scores over a pass of ``steps_per_pass`` steps is below ``tolerance``.
    """
    nodes, node_metrics = materialize_with_metrics(
        _weighted_degrees(edges), size=count("*")
    )
    uniform_prob = 1 / (node_metrics["size"] + 1)
    transitions = materialize(_transition_probabilities(edges, nodes, uniform_prob))
    node, score = col("node"), col("score")
    next_score = (1 - damping) * uniform_prob + damping * F.sum(score * col("chance"))
    initial = (
        transitions.filter(col("src").isNull())
        .select("dst", "chance")
        .toDF("node", "score")
    )
    salted_edges = SaltedEdges(transitions)
    scores = materialize(initial)
    while True:
        to_release = scores
        prev_scores = scores.select(node, score.alias("before"))
        for _ in range(steps_per_pass):
            contributions = salted_edges.leaving(scores)
            scores = contributions.groupBy(col("dst").alias("node")).agg(
                next_score.alias("score")
            )
        combined = scores.unionByName(prev_scores, allowMissingColumns=True)
        scores, metrics = materialize_with_metrics(
            combined.groupBy(node).agg(*sums("score", "before")),
            moved=F.sum(F.abs(score - col("before"))),
            without_relay=F.sum(when(node.isNotNull(), score)),
        )
        release(to_release)
        if metrics["moved"] < tolerance:
            normalized_score = score / lit(metrics["without_relay"])
            return scores.select(node, normalized_score.alias("score")).join(
                nodes, "node"
            )


def _weighted_degrees(edges: DataFrame) -> DataFrame:
    """Return the total ``outbound`` and ``inbound`` edge weight of each node."""
    endpoints = edges.select("src", "weight", lit(0)).union(
        edges.select("dst", lit(0), "weight")
    )
    directions = ("outbound", "inbound")
    return endpoints.toDF("node", *directions).groupBy("node").agg(*sums(*directions))


def _transition_probabilities(
    edges: DataFrame, nodes: DataFrame, uniform_prob: float
) -> DataFrame:
    """Return the ``src`` to ``dst`` transition probabilities as ``chance``, adding a virtual node.

    Dangling nodes link to the virtual node (null), which links uniformly to all nodes. This keeps
    the real nodes' relative scores and lets steps be chained without collecting the dangling mass.
    """
    node = col("node")
    virtual_node = lit(None).cast(nodes.schema["node"].dataType)
    edge_transitions = salted_join(
        edges, nodes.withColumnRenamed("node", "src"), ["src"], "inner"
    ).select("src", "dst", (col("weight") / col("outbound")).alias("chance"))
    to_virtual = nodes.filter(col("outbound") == 0).select(node, virtual_node, lit(1.0))
    virtual_row = nodes.sparkSession.range(1, numPartitions=1).select(virtual_node)
    from_virtual = (
        nodes.select(node)
        .union(virtual_row)
        .select(virtual_node, node, lit(uniform_prob))
    )
    return edge_transitions.union(to_virtual).union(from_virtual)


def find_roots(nodes: DataFrame) -> DataFrame:
    """Resolve the root of each ``node, parent, weight`` row by pointer jumping.

    Returns one row per node whose parent exists, with its ``root``, ``depth`` and ``total`` path
    weight including both endpoints. All three are null if the parent chain leads into a cycle.

    Each iteration doubles the distance covered. If an iteration resolves no new node, all
    remaining chains lead into cycles.
    """
    nodes = materialize(nodes)
    parents = nodes.select(
        col("node").alias("parent"), col("weight").alias("top_weight")
    )
    chains = materialize(
        salted_join(
            nodes.dropna(subset=["parent"]), parents, ["parent"], "inner"
        ).select(
            "node",
            col("parent").alias("top"),
            "top_weight",
            lit(1).cast("bigint").alias("depth"),
            "weight",
            lit(False).alias("rooted"),
        )
    )
    prev_unresolved = None
    while True:
        prev_chains = chains
        chains, metrics = materialize_with_metrics(
            _extend_chains(prev_chains), open=count_if(~col("rooted"))
        )
        release(prev_chains)
        if metrics["open"] in (0, prev_unresolved):
            break
        prev_unresolved = metrics["open"]
    is_rooted = col("rooted")
    return chains.select(
        "node",
        when(is_rooted, col("top")).alias("root"),
        when(is_rooted, col("depth")).alias("depth"),
        when(is_rooted, col("weight") + col("top_weight")).alias("total"),
    )


def _extend_chains(chains: DataFrame) -> DataFrame:
    """Extend each unresolved chain by its ``top`` node's chain, or mark it rooted if none exists."""
    ancestors = chains.select(
        col("node").alias("top"), struct(*chains.columns).alias("above")
    )
    extended = salted_join(
        chains.filter(~col("rooted")), ancestors, ["top"], "left"
    ).select(
        "node",
        coalesce("above.top", "top").alias("top"),
        coalesce("above.top_weight", "top_weight").alias("top_weight"),
        coalesce(col("depth") + col("above.depth"), "depth").alias("depth"),
        coalesce(col("weight") + col("above.weight"), "weight").alias("weight"),
        coalesce("above.rooted", lit(True)).alias("rooted"),
    )
    return extended.unionByName(chains.filter("rooted"))
