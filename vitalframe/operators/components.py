"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain of n nodes converges in about log n iterations rather than n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.operators.skew import ROWS_PER_TASK, salted_join
from vitalframe.sources.scratch import materialize


def find_connected_components(
    edge_list: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return ``node, root`` for each non-root node, where the root is its component's minimum.

    ``edge_list`` has two columns, the endpoints of an undirected edge.
    """
    src, dst = edge_list.columns
    oriented = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("peer")
    )
    edges = materialize(oriented.filter(F.col("node") != F.col("peer")).distinct())
    may_be_skewed = edges.count() > rows_per_task

    def with_min_peer(directed_edges: DataFrame) -> DataFrame:
        min_peers = directed_edges.groupBy("node").agg(F.min("peer").alias("least"))
        if may_be_skewed:
            return salted_join(
                directed_edges,
                min_peers,
                ["node"],
                ["peer"],
                rows_per_task=rows_per_task,
            )
        return directed_edges.join(min_peers, "node")

    node = F.col("node")
    peer = F.col("peer")
    min_peer = F.col("least")
    while not _is_star_forest(edges):
        # Large star: connect each node's larger neighbours to the minimum of it and its neighbours.
        large_star = (
            with_min_peer(_symmetrize_edges(edges))
            .filter(peer > node)
            .select(peer.alias("node"), F.least(node, min_peer).alias("peer"))
        )
        # Small star: connect each node and its other smaller neighbours to its minimum neighbour.
        small_star = with_min_peer(large_star.distinct()).select(
            F.when(peer == min_peer, node).otherwise(peer).alias("node"),
            min_peer.alias("peer"),
        )
        edges = materialize(small_star.distinct())
    return edges.withColumnRenamed("peer", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("peer").alias("node"), F.col("node").alias("peer"))
    return edges.select(F.inline(F.array(F.struct("node", "peer"), reversed_edge)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("peers"),
            F.count_if(F.col("peer") < F.col("node")).alias("lesser"),
        )
    )
    return degrees.filter((F.col("lesser") > 0) & (F.col("peers") > 1)).isEmpty()
