"""Distributed k-nearest-neighbour search over feature vectors, using a k-d tree.

Median splits partition the space into cells with equal numbers of points, even in dense regions.
Each point searches its own cell first, then only the cells that could hold a closer neighbour.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    col,
    collect_list,
    explode,
    inline,
    lit,
    row_number,
    size,
    sort_array,
)
from pyspark.sql.types import ArrayType

from postlake.models.pixels import N_FEATURES, as_matrix
from postlake.operators.joins import lookup_join
from postlake.operators.ranking import top_per_group
from postlake.schemas import DOUBLE, LONG, STRING, concat_schemas, record
from postlake.session import get_shuffle_partitions
from postlake.workspace import materialize, materialize_with_metrics

POINTS_PER_CELL = 1024
# The tree is sent to every task, so it is capped at 2^22 splits (38 MB). Beyond that, cells grow.
MAX_DEPTH = 22
LEVELS_PER_PASS = 8
SAMPLE_PER_NEW_CELL = 64
# Maximum number of pairwise distances computed per block.
BLOCK_SIZE = 1 << 18
# In twelve dimensions, a neighbour's offset along one axis is rarely much over half its distance.
DEFAULT_REACH = 0.6

# Splits are made in a rotated space, where distinct points do not tie on any single coordinate.
_ROTATION = np.linalg.qr(
    np.random.default_rng(0).normal(size=(N_FEATURES, N_FEATURES))
)[0]
_NEIGHBOUR = record(neighbour_id=STRING, distance=DOUBLE)
_PAIR = concat_schemas(record(id=STRING), _NEIGHBOUR)
_HOME = record(
    cell=LONG,
    id=STRING,
    features=ArrayType(DOUBLE),
    radius=DOUBLE,
    closest=ArrayType(_NEIGHBOUR),
)


class _KDTree:
    """A complete, array-backed k-d tree. Node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, depth: int, splits: list[pa.Table]):
        self.depth = depth
        self._axes = np.zeros(1 << depth, dtype=np.int8)
        self._positions = np.full(1 << depth, np.inf)
        for table in splits:
            self._axes[table["node"].to_numpy()] = table["axis"].to_numpy()
            self._positions[table["node"].to_numpy()] = table["position"].to_numpy()

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``cell``, the leaf node that contains each point."""

        def find_cell(features: pa.Array) -> pa.Array:
            rotated = as_matrix(features) @ _ROTATION
            rows = np.arange(len(rotated))
            nodes = np.ones(len(rotated), dtype=np.int64)
            for _ in range(self.depth):
                nodes = 2 * nodes + (
                    rotated[rows, self._axes[nodes]] > self._positions[nodes]
                )
            return pa.array(nodes)

        return points.withColumn("cell", arrow_udf(find_cell, "long")("features"))

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row index and cell for all cells within each point's radius."""
        rotated = points @ _ROTATION
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        offsets = np.zeros_like(rotated)
        for _ in range(self.depth):
            axes = self._axes[nodes]
            split_offsets = rotated[rows, axes] - self._positions[nodes]
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(rows)), axes] = split_offsets
            crosses_split = np.linalg.norm(far_offsets, axis=1) < radii[rows]
            near_children = 2 * nodes + (split_offsets > 0)
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate([near_children, near_children[crosses_split] ^ 1])
            offsets = np.concatenate([offsets, far_offsets[crosses_split]])
        return rows, nodes


def _compute_splits(samples: DataFrame, n_levels: int) -> pa.Table:
    """Split each cell ``n_levels`` deep, at the sample median of the highest-variance axis."""

    def split_cell(sample: pa.Table) -> pa.Table:
        points_by_node = {
            sample["cell"][0].as_py(): as_matrix(sample["features"]) @ _ROTATION
        }
        splits = []
        for _ in range(n_levels):
            children = {}
            for node, points in points_by_node.items():
                axis = int(points.var(axis=0).argmax())
                position = float(np.median(points[:, axis]))
                splits.append({"node": node, "axis": axis, "position": position})
                right_mask = points[:, axis] > position
                children.update(
                    {2 * node: points[~right_mask], 2 * node + 1: points[right_mask]}
                )
            points_by_node = {
                node: points for node, points in children.items() if len(points)
            }
        return pa.Table.from_pylist(splits)

    splits = samples.groupBy("cell").applyInArrow(
        split_cell, "node long, axis long, position double"
    )
    return splits.toArrow()


def _build_kd_tree(points: DataFrame, n_points: int, points_per_cell: int) -> _KDTree:
    """Build the tree a few levels per pass, so each task needs only a small sample."""
    depth = min(MAX_DEPTH, math.ceil(math.log2(max(1, n_points / points_per_cell))))
    splits: list[pa.Table] = []
    tree = _KDTree(0, splits)
    while tree.depth < depth:
        new_depth = min(depth, tree.depth + LEVELS_PER_PASS)
        fraction = min(1.0, (SAMPLE_PER_NEW_CELL << new_depth) / n_points)
        samples = tree.assign(
            points.select("features").sample(fraction, seed=new_depth)
        )
        splits.append(_compute_splits(samples, new_depth - tree.depth))
        tree = _KDTree(new_depth, splits)
    return tree


def _find_k_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest points, nearest first."""
    k = min(k, len(points))
    centroid = points.mean(axis=0)
    centred = points - centroid
    half_sq_norms = (centred**2).sum(axis=1) / 2
    n_blocks = math.ceil(len(queries) * len(points) / BLOCK_SIZE)
    indices = np.vstack(
        [
            (half_sq_norms - block @ centred.T)
            .argpartition(k - 1, axis=1)[:, :k]
            .copy()
            for block in np.array_split(queries - centroid, n_blocks)
        ]
    )
    distances = np.linalg.norm(queries[:, None] - points[indices], axis=2)
    order = distances.argsort(axis=1)
    return np.take_along_axis(indices, order, 1), np.take_along_axis(
        distances, order, 1
    )


def _ids(points: pa.Table) -> pa.Array:
    return points["id"].combine_chunks().cast(pa.string())


def _search_own_cells(assigned_points: DataFrame, k: int) -> DataFrame:
    """Add each point's nearest neighbours in its own cell and the ``radius`` for further search."""

    def search_cell(cell: pa.Table) -> pa.Table:
        points = as_matrix(cell["features"])
        indices, distances = _find_k_nearest(points, points, k + 1)
        radii = distances[:, k] if len(points) > k else np.full(len(points), np.inf)
        entries = pa.StructArray.from_arrays(
            [_ids(cell).take(indices.ravel()), distances.ravel()],
            ["neighbour_id", "distance"],
        )
        offsets = np.arange(0, indices.size + 1, indices.shape[1], dtype=np.int32)
        neighbours = pa.ListArray.from_arrays(offsets, entries)
        columns = [cell["cell"], _ids(cell), cell["features"], radii, neighbours]
        return pa.table(columns, _HOME.names)

    return assigned_points.groupBy("cell").applyInArrow(search_cell, _HOME)


def _search_other_cells(
    local_knn: DataFrame, tree: _KDTree, k: int, radius_factor: float, n_partitions: int
) -> DataFrame:
    """Return cross-cell neighbour pairs that lie within the query point's radius."""

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), POINTS_PER_CELL):
                chunk = batch.slice(start, POINTS_PER_CELL)
                radii = radius_factor * chunk["radius"].to_numpy()
                rows, cells = tree.within(as_matrix(chunk["features"]), radii)
                is_other_cell = cells != chunk["cell"].to_numpy()[rows]
                yield chunk.take(rows[is_other_cell]).set_column(
                    0, "cell", pa.array(cells[is_other_cell])
                )

    def search_cell(probes: pa.Table, cell: pa.Table) -> pa.Table:
        if not probes.num_rows or not cell.num_rows:
            empty_ids = pa.array([], pa.string())
            return pa.table(
                {"id": empty_ids, "neighbour_id": empty_ids, "distance": np.zeros(0)}
            )
        indices, distances = _find_k_nearest(
            as_matrix(probes["features"]), as_matrix(cell["features"]), k
        )
        within_radius = distances < probes["radius"].to_numpy()[:, None]
        return pa.table(
            {
                "id": _ids(probes).take(within_radius.nonzero()[0]),
                "neighbour_id": _ids(cell).take(indices[within_radius]),
                "distance": distances[within_radius],
            }
        )

    points = local_knn.select("cell", "id", "features", "radius")
    probes = points.mapInArrow(generate_probes, points.schema)
    probes = probes.repartition(n_partitions, "cell").groupBy("cell")
    points = points.repartition(n_partitions, "cell").groupBy("cell")
    return probes.cogroup(points).applyInArrow(search_cell, _PAIR)


def _pair_excess_duplicates(items: DataFrame, indexed: DataFrame, k: int) -> DataFrame:
    """Pair each duplicate excluded from the search with ``k`` indexed items of equal features."""
    groups = indexed.groupBy("features").agg(
        sort_array(collect_list("id")).alias("ids")
    )
    duplicates = lookup_join(items, groups.filter(size("ids") > k), ["features"])
    return duplicates.filter(~array_contains("ids", col("id"))).select(
        "id",
        explode(F.slice("ids", 1, k)).alias("neighbour_id"),
        lit(0.0).alias("distance"),
    )


def nearest_neighbours(
    items: DataFrame,
    k: int,
    radius_factor: float = DEFAULT_REACH,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return each unique ``id``'s ``k`` nearest neighbours by Euclidean distance on ``features``.

    Another cell is searched if it lies within ``radius_factor`` times the distance to the ``k``-th
    neighbour in the point's own cell. A factor of 1 gives an exact search; the default trades a
    little recall for much less work. Reported distances are always exact. At most ``k + 1`` items
    with identical features are indexed, since no result needs more.
    """
    items = materialize(items.select("id", "features"))
    capped_items = top_per_group(items, ["features"], ["id"], k + 1, "copy_no").drop(
        "copy_no"
    )
    indexed, metrics = materialize_with_metrics(capped_items)
    tree = _build_kd_tree(indexed, metrics["n_rows"], points_per_cell)

    # The search is compute-heavy for its data size, so set the partition count explicitly.
    n_partitions = min(get_shuffle_partitions(items.sparkSession), 1 << tree.depth)
    local_knn = materialize(
        _search_own_cells(tree.assign(indexed).repartition(n_partitions, "cell"), k)
    )
    pairs = (
        local_knn.select("id", inline("closest"))
        .filter(col("id") != col("neighbour_id"))
        .union(_search_other_cells(local_knn, tree, k, radius_factor, n_partitions))
        .union(_pair_excess_duplicates(items, indexed, k))
    )
    rank = row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour_id")
    )
    ranked = pairs.select(
        "id", rank.alias("neighbour_rank"), "neighbour_id", "distance"
    )
    return ranked.filter(col("neighbour_rank") <= k)
