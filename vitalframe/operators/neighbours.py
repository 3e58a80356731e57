"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

A k-d tree built on a bounded sample partitions the space into cells with similar point counts. A
point's neighbours within its own cell give an upper bound on the distance to its true neighbours.
Only the cells within that radius are then searched. Oversized cells are subdivided by a local tree
in the task that processes them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.operators.skew import salted_join
from vitalframe.sources.scratch import materialize

POINTS_PER_CELL = 512

_SAMPLE_PER_CELL = 16
# The tree shared by all tasks has at most 2^16 cells, which caps its sample at a million points.
SHARED_DEPTH = 16
_DISTANCES_PER_BLOCK = 50_000
# Pads every radius so that floating-point error cannot exclude a neighbour on the boundary.
_DISTANCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KDTree:
    """A complete k-d tree over principal axes, in heap order: node n has children 2n and 2n + 1."""

    rotation: np.ndarray
    axes: np.ndarray
    thresholds: np.ndarray
    depth: int

    @classmethod
    def plan(cls, sample: np.ndarray, depth: int) -> KDTree:
        """Build a tree of the given depth using median splits on the axis of highest variance."""
        rotation = (
            np.linalg.eigh(np.atleast_2d(np.cov(sample.T)))[1]
            if depth
            else np.array(1.0)
        )
        axes = np.zeros(2**depth, int)
        thresholds = np.zeros(2**depth)
        subsets = {1: sample.dot(rotation)}
        for node in range(1, 2**depth):
            subset = subsets.pop(node)
            axes[node] = subset.var(axis=0).argmax()
            sorted_subset = subset[subset[:, axes[node]].argsort()]
            subsets[2 * node], subsets[2 * node + 1] = np.array_split(sorted_subset, 2)
            thresholds[node] = subsets[2 * node][-1, axes[node]]
        return cls(rotation, axes, thresholds, depth)

    def cells_of(self, points: np.ndarray) -> np.ndarray:
        rotated = points.dot(self.rotation)
        node = np.ones(len(points), int)
        for _ in range(self.depth):
            is_right = (
                rotated[np.arange(len(points)), self.axes[node]] > self.thresholds[node]
            )
            node = 2 * node + is_right
        return node

    def cells_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point index and cell for each cell within a point's radius."""
        rotated = points.dot(self.rotation)
        padded_radii = radii + _DISTANCE_TOLERANCE * np.linalg.norm(points, axis=1)
        point_idx = np.arange(len(points))
        node = np.ones(len(points), int)
        cell_offsets = np.zeros_like(rotated)
        for _ in range(self.depth):
            axis = self.axes[node]
            split_offset = rotated[point_idx, axis] - self.thresholds[node]
            far_offsets = cell_offsets.copy()
            far_offsets[np.arange(len(point_idx)), axis] = split_offset
            crosses_split = (
                np.linalg.norm(far_offsets, axis=1) <= padded_radii[point_idx]
            )
            near_child = 2 * node + (split_offset > 0)
            point_idx = np.concatenate([point_idx, point_idx[crosses_split]])
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            cell_offsets = np.concatenate([cell_offsets, far_offsets[crosses_split]])
        return point_idx, node


def find_nearest_neighbours(
    points: DataFrame, count: int, points_per_cell: int = POINTS_PER_CELL
) -> DataFrame:
    """Return ``id, place, peer, distance`` for each point's ``count`` nearest other points.

    ``points`` has a unique string ``id`` and an ``array<double>`` ``position``. Ties are broken by
    ``peer``. Positions are deduplicated into sites, so each distinct position is searched once.
    """
    points = materialize(points)
    k = count + 1
    id_window = Window.partitionBy("position").orderBy("id")
    # Only the first k ids at a position can be neighbours; the rest always lose the tie-break.
    sites = materialize(
        points.withColumn("turn", F.row_number().over(id_window))
        .filter(F.col("turn") <= k)
        .groupBy("position")
        .agg(F.collect_list("id").alias("peers"))
    )
    distance_window = Window.partitionBy("position").orderBy("distance", "peer")
    candidates = (
        _find_nearest_sites(sites, k, points_per_cell)
        .withColumn("peer", F.explode("peers"))
        .withColumn("turn", F.row_number().over(distance_window))
        .filter(F.col("turn") <= k)
        .groupBy("position")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "peer"))).alias(
                "shortlist"
            )
        )
    )
    neighbours = F.slice(
        F.filter("shortlist", lambda entry: entry["peer"] != F.col("id")), 1, count
    )
    return (
        salted_join(points, candidates, ["position"], ["id"])
        .select("id", F.posexplode(neighbours))
        .select("id", (F.col("pos") + 1).alias("place"), "col.peer", "col.distance")
    )


def _find_nearest_sites(sites: DataFrame, k: int, points_per_cell: int) -> DataFrame:
    """Return ``position, peers, distance`` for at least the ``k`` nearest sites, including self."""
    tree = _build_partition_tree(sites, points_per_cell)

    @F.arrow_udf("bigint")
    def assign_cell(positions: pa.Array) -> pa.Array:
        return pa.array(
            tree.cells_of(_to_matrix(positions)) if len(positions) else [], pa.int64()
        )

    def build_queries(cell: pa.Table) -> pa.Table:
        coords = _to_matrix(cell["position"])
        radii = np.empty(len(coords))
        for leaf_idx in _partition_points(coords, points_per_cell)[1].values():
            blocks = _distances(coords[leaf_idx], coords[leaf_idx])
            radii[leaf_idx] = np.concatenate(
                [_kth_smallest(block, k) for _, block in blocks]
            )
        radii *= 1 + _DISTANCE_TOLERANCE
        site_idx, cell_ids = tree.cells_within(coords, radii)
        columns = [cell["position"].take(site_idx), cell_ids, radii[site_idx]]
        return pa.table(columns, ["position", "cell", "radius"])

    def search(queries: pa.Table, cell: pa.Table) -> pa.Table:
        query_idx, site_idx, distances = _search_cell(queries, cell, k, points_per_cell)
        columns = [
            queries["position"].take(query_idx),
            cell["peers"].take(site_idx),
            distances,
        ]
        return pa.table(columns, ["position", "peers", "distance"])

    sites_with_cell = sites.withColumn("cell", assign_cell("position"))
    # Arrow results must match their schema exactly, including the nullability of array elements.
    query_points = sites_with_cell.select("position", "cell")
    double_placeholder = F.lit(0.0)
    queries = query_points.groupBy("cell").applyInArrow(
        build_queries, query_points.withColumn("radius", double_placeholder).schema
    )
    return (
        queries.groupBy("cell")
        .cogroup(sites_with_cell.groupBy("cell"))
        .applyInArrow(search, sites.withColumn("distance", double_placeholder).schema)
    )


def _search_cell(
    queries: pa.Table, cell: pa.Table, k: int, points_per_cell: int
) -> Iterator[np.ndarray]:
    """Find the ``k`` nearest sites in each leaf that lie within each query's radius.

    Returns parallel arrays of query index, site index and distance.
    """
    matches = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    if len(queries) and len(cell):
        query_points = _to_matrix(queries["position"])
        sites = _to_matrix(cell["position"])
        radii, (tree, leaves) = queries["radius"].to_numpy(), _partition_points(
            sites, points_per_cell
        )
        pair_queries, pair_leaves = tree.cells_within(query_points, radii)
        pairs_by_leaf = _group_indices_by_value(pair_leaves)
        for leaf_id in leaves.keys() & pairs_by_leaf.keys():
            query_idx = pair_queries[pairs_by_leaf[leaf_id]]
            site_idx = leaves[leaf_id]
            for row_slice, block in _distances(
                query_points[query_idx], sites[site_idx]
            ):
                max_distance = np.minimum(
                    radii[query_idx[row_slice]], _kth_smallest(block, k)
                )
                rows, cols = np.nonzero(block <= max_distance[:, None])
                matches.append(
                    (query_idx[row_slice][rows], site_idx[cols], block[rows, cols])
                )
    return map(np.concatenate, zip(*matches, strict=True))


def _partition_points(
    points: np.ndarray, points_per_cell: int
) -> tuple[KDTree, dict[int, np.ndarray]]:
    """Return a local tree over one cell's points and the point indices in each of its leaves."""
    tree = KDTree.plan(points, int(math.log2(max(len(points) / points_per_cell, 1))))
    return tree, _group_indices_by_value(tree.cells_of(points))


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = values.argsort()
    unique_values, starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, starts[1:]), strict=True))


def _to_matrix(positions: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(positions).to_numpy().reshape(len(positions), -1)


def _build_partition_tree(sites: DataFrame, points_per_cell: int) -> KDTree:
    """Build the shared tree from a sample, which affects cell boundaries but not the results."""
    num_sites = sites.count()
    depth = min(math.ceil(math.log2(max(num_sites / points_per_cell, 1))), SHARED_DEPTH)
    fraction = min(_SAMPLE_PER_CELL * 2**depth / max(num_sites, 1), 1.0)
    sample_table = (
        sites.sample(fraction, seed=0).select("position").toArrow() if depth else []
    )
    sample = _to_matrix(sample_table["position"]) if len(sample_table) else np.zeros(0)
    return KDTree.plan(sample, min(depth, int(math.log2(max(len(sample), 1)))))


def _distances(
    points: np.ndarray, others: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield pairwise distances from ``points`` to ``others`` in row blocks of bounded size."""
    rows_per_block = max(_DISTANCES_PER_BLOCK // len(others), 1)
    for start in range(0, len(points), rows_per_block):
        row_slice = slice(start, start + rows_per_block)
        diffs = map(np.subtract.outer, points[row_slice].T, others.T)
        yield row_slice, np.sqrt(sum(map(np.square, diffs)))


def _kth_smallest(block: np.ndarray, k: int) -> np.ndarray:
    """Return each row's k-th smallest value, or infinity if there are fewer than ``k`` columns."""
    if block.shape[1] < k:
        return np.full(len(block), np.inf)
    return np.partition(block, k - 1, axis=1)[:, k - 1]
