"""Community detection by local moves that increase modularity.

Simultaneous moves can cancel out, for example when two neighbours swap communities. Moves are
therefore ranked by gain, and a move is applied only if its gain stays positive under any
combination of higher-ranked moves. Modularity then increases in every iteration, which guarantees
termination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemill.operators.joins import broadcast_if_small
from ridemill.storage import IterationCheckpoint, temporary_table


def refine_communities(
    edges: DataFrame, seeds: DataFrame, tolerance: float = 5e-5
) -> DataFrame:
    """Refine communities until no single-node move improves modularity by more than ``tolerance``.

    ``edges`` lists each edge in both directions as ``src``, ``dst`` and an integer ``weight``, and
    is read in every iteration. ``seeds`` maps each ``node`` to its initial ``community``. Returns
    the ``community`` and ``degree`` of every node with an edge, independent of partitioning.
    """
    degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    checkpoint = IterationCheckpoint(edges.sparkSession, "communities")
    nodes = checkpoint.advance(degrees.join(seeds, "node"))
    (total_degree,) = nodes.agg(F.sum("degree")).first()
    while total_degree:
        with temporary_table(
            _find_best_moves(edges, nodes, total_degree), "options"
        ) as best_moves:
            moves = best_moves.filter(F.col("gain") > tolerance * total_degree / 2)
            if moves.isEmpty():
                break
            assignments = best_moves.join(
                _filter_safe_moves(edges, moves, total_degree), "node", "left"
            )
            community = F.coalesce("new_community", "community").alias("community")
            nodes = checkpoint.advance(assignments.select("node", "degree", community))
    return nodes


def _find_best_moves(
    edges: DataFrame, nodes: DataFrame, total_degree: int
) -> DataFrame:
    """Find each node's best ``target`` community and the move's ``gain``, in edge weight units.

    A community's score (``appeal``) is the node's edge weight into it minus the weight expected by
    chance. A node's scores have a positive sum, so the best is always an adjacent community.
    """
    community_degrees = nodes.groupBy(F.col("community").alias("target")).agg(
        F.sum("degree").alias("size")
    )
    neighbours = broadcast_if_small(
        nodes.selectExpr("node AS dst", "community AS target")
    )
    node_community_weights = (
        edges.join(neighbours, "dst")
        .selectExpr("src AS node", "target", "weight")
        .union(nodes.selectExpr("node", "community", "0"))
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    other_nodes_degree = F.expr("size - if(target = community, degree, 0)")
    score = F.col("weight") - F.col("degree") * (other_nodes_degree / total_degree)
    return (
        node_community_weights.join(broadcast_if_small(nodes), "node")
        .join(broadcast_if_small(community_degrees), "target")
        .withColumn("appeal", score)
        .groupBy("node", "degree", "community")
        .agg(
            F.expr("max(struct(appeal, target)).target AS target"),
            F.expr(
                "max(appeal) - max(appeal) FILTER (WHERE target = community) AS gain"
            ),
        )
    )


def _filter_safe_moves(
    edges: DataFrame, moves: DataFrame, total_degree: int
) -> DataFrame:
    """Keep moves whose gain exceeds the worst-case loss caused by higher-priority moves.

    Gain is reduced by neighbours that leave the target community or join the source community,
    and by any node that grows the target or shrinks the source.
    """
    moves = moves.withColumn("priority", F.struct("gain", "node"))
    neighbour_moves = moves.selectExpr(
        "node AS dst", "struct(priority, community, target) AS rival"
    )
    loss_factor_sql = (
        "int(rival.community = target) + int(rival.target = community)"
        " - int(rival.target = target) - int(rival.community = community)"
    )
    lost_weight = (
        edges.withColumnRenamed("src", "node")
        .join(broadcast_if_small(moves), "node")
        .join(broadcast_if_small(neighbour_moves), "dst")
        .filter("rival.priority > priority")
        .groupBy("node")
        .agg(F.expr(f"sum(weight * greatest({loss_factor_sql}, 0)) AS lost_weight"))
    )
    shifted_degree = sum(
        F.sum("degree").over(Window.partitionBy(column).orderBy(F.desc("priority")))
        - F.col("degree")
        for column in ("target", "community")
    )
    return (
        moves.withColumn("crowding", F.col("degree") * (shifted_degree / total_degree))
        .join(lost_weight, "node", "left")
        .filter("gain > crowding + coalesce(lost_weight, 0)")
        .selectExpr("node", "target AS new_community")
    )
