"""Graph algorithms on edge lists with the bigint columns ``src`` and ``dst``.

The iterative algorithms are built from joins and aggregations. Each pass checkpoints its state to
shared storage, replacing the previous checkpoint. This truncates the lineage and limits
recomputation after an executor failure to one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.operators.joins import broadcast_if_small, join_null_safe
from ridemill.storage import IterationCheckpoint, temporary_table

_RANK_ITERATIONS_PER_PASS = 5

# Path cost packs the length into the high bits and the hop count into the low bits, so a single
# min() finds the shortest path and breaks ties by hop count.
_HOP_BITS = 20
_HOPS_PER_PASS = 4


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge together with its reverse."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", *other_cols)


def pagerank(
    edges: DataFrame,
    graph_keys: Sequence[str],
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` for multiple graphs at once.

    ``edges`` must have one row with a ``weight`` per graph, ``src`` and ``dst``, and no nulls.
    Dangling nodes distribute their score evenly across all nodes. Each iteration is one join and
    one aggregation and reads the scores only once, so chaining several keeps the plan small.
    """
    keys = list(graph_keys)
    checkpoint = IterationCheckpoint(edges.sparkSession, "ranks")
    contribution = F.expr(
        f"share * ({damping}d * score + if(src IS NULL, 1 - {damping}d, 0))"
    )
    with (
        temporary_table(edges, "ranked-edges") as stored_edges,
        temporary_table(
            _build_transition_matrix(stored_edges, keys), "score-flows"
        ) as transitions,
    ):
        scores = transitions.filter("src IS NULL").selectExpr(
            *keys, "dst AS src", "share AS score"
        )
        for pass_start in range(0, max(iterations, 1), _RANK_ITERATIONS_PER_PASS):
            for _ in range(
                pass_start, min(pass_start + _RANK_ITERATIONS_PER_PASS, iterations)
            ):
                scores = (
                    join_null_safe(
                        scores, broadcast_if_small(transitions), [*keys, "src"]
                    )
                    .groupBy(*keys, F.col("dst").alias("src"))
                    .agg(F.sum(contribution).alias("score"))
                )
            scores = checkpoint.advance(scores)
    return scores.dropna(subset="src").withColumnRenamed("src", "node")


def _build_transition_matrix(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the ``share`` of each score that is transferred from ``src`` to ``dst``.

    Null represents a virtual node that links to all nodes with equal weight. It receives the same
    contributions as the dangling nodes, so its score is always the sum of theirs.
    """
    nodes = (
        edges.selectExpr(
            *keys, "stack(2, src, double(weight), dst, 0d) AS (src, outflow)"
        )
        .groupBy(*keys, "src")
        .agg(F.sum("outflow").alias("outflow"))
    )
    edge_shares = edges.join(nodes, [*keys, "src"]).withColumn(
        "share", F.expr("weight / outflow")
    )
    from_virtual_node = nodes.join(nodes.groupBy(keys).count(), keys)
    to_real_nodes = edge_shares.select(*keys, "src", "dst", "share").union(
        from_virtual_node.selectExpr(*keys, "NULL", "src", "1 / count")
    )
    to_virtual_node = (
        to_real_nodes.join(nodes.withColumnRenamed("src", "dst"), [*keys, "dst"])
        .filter("outflow = 0 OR src IS NULL")
        .groupBy(*keys, "src")
        .agg(F.lit(None), F.expr("sum(if(outflow = 0, share, 0))"))
    )
    return to_real_nodes.union(to_virtual_node)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path ``length`` per connected ordered pair, breaking ties by ``hops``.

    ``edges`` must have a non-negative integer ``length``. Only paths that improved in the previous
    step are extended. Paths are partitioned by source node, so one stage can cover several hops
    when the edge list is small enough to broadcast.
    """
    cost = F.col("length") * (1 << _HOP_BITS) + 1
    paths = edges.select("src", "dst", cost.alias("cost"))
    self_loops = edges.select(
        F.col("dst").alias("src"), "dst", F.lit(0).alias("cost")
    ).distinct()
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    checkpoint = IterationCheckpoint(edges.sparkSession, "paths")

    with temporary_table(
        paths.union(self_loops).toDF("via", "next", "step"), "path-steps"
    ) as steps:
        paths = paths.withColumn("improved", F.lit(True))
        while not paths.filter("improved").isEmpty():
            paths = paths.repartition(num_partitions, "src")
            for _ in range(_HOPS_PER_PASS):
                paths = _extend_paths(paths, broadcast_if_small(steps))
            paths = checkpoint.advance(paths)
    return paths.filter("src != dst").select(
        "src",
        "dst",
        F.shiftright("cost", _HOP_BITS).alias("length"),
        (F.col("cost") % (1 << _HOP_BITS)).cast("int").alias("hops"),
    )


def _extend_paths(paths: DataFrame, steps: DataFrame) -> DataFrame:
    """Extend paths by one hop, retaining existing ones via zero-cost self-loops or the left join."""
    old_cost = "min(cost) FILTER (WHERE coalesce(step, 0) = 0)"
    new_cost = "min(cost + coalesce(step, 0))"
    return (
        paths.join(steps, F.expr("if(improved, dst, NULL) = via"), "left")
        .groupBy("src", F.coalesce("next", "dst").alias("dst"))
        .agg(
            F.expr(f"{new_cost} AS cost"),
            F.expr(f"NOT {new_cost} <=> {old_cost} AS improved"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with the minimum node ID of its ``component``.

    The minimum node itself is omitted, and edges are treated as undirected. Uses the alternating
    large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014): the edge list never grows, and even a long chain converges to a star in a
    logarithmic number of passes.
    """
    links = edges.filter("src != dst").selectExpr(
        "greatest(src, dst) src", "least(src, dst) dst"
    )
    checkpoint = IterationCheckpoint(edges.sparkSession, "links")
    links = checkpoint.advance(links.distinct())
    while not _is_star_forest(links):
        links = checkpoint.advance(_small_star(_large_star(links)))
    return links.toDF("node", "component")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each source node's minimum neighbour as ``least``.

    Uses a join rather than a window so that adaptive query execution (AQE) can split the skewed
    partitions of high-degree nodes. AQE only does this when both join inputs are plain shuffles,
    so the join key is derived from an aggregate to force a separate shuffle on the aggregated side.
    """
    minimums = edges.groupBy("src").agg(
        F.min("src").alias("node"), F.min("dst").alias("least")
    )
    return edges.join(minimums.selectExpr("node AS src", "least"), "src")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(add_reverse_edges(edges))
    return neighbours.filter("dst > src").selectExpr(
        "dst AS src", "least(src, least) AS dst"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    neighbours = _with_min_neighbour(edges)
    return neighbours.selectExpr(
        "if(dst = least, src, dst) AS src", "least AS dst"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(is_leaf) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
