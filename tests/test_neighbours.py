"""Tests for nearest-neighbour search against a brute-force baseline."""

import numpy as np
import pytest

from postlake.operators import neighbours
from postlake.operators.images import archived_images, readable_features
from postlake.reports.reposts import similar_images
from postlake.sources.datasets import load


def _check_and_compute_recall(result_df, points: dict, k: int = 5) -> float:
    """Validate neighbour ranks, uniqueness and distances, and return recall@k."""
    neighbours_by_id = {point_id: [] for point_id in points}
    for row in result_df.orderBy("neighbour_rank").collect():
        neighbours_by_id[row.id].append(row)
    matrix = np.array(list(points.values()))
    k = min(k, len(points) - 1)
    hits = []
    for point_id, rows in neighbours_by_id.items():
        assert [row.neighbour_rank for row in rows] == list(range(1, k + 1))
        assert len({row.neighbour_id for row in rows} - {point_id}) == k
        exact_distances = [
            np.linalg.norm(np.subtract(points[point_id], points[row.neighbour_id]))
            for row in rows
        ]
        assert [row.distance for row in rows] == pytest.approx(
            sorted(exact_distances), abs=1e-12
        )
        kth_distance = np.sort(np.linalg.norm(matrix - points[point_id], axis=1))[k]
        hits += [distance <= kth_distance + 1e-9 for distance in exact_distances]
    return np.mean(hits) if hits else 1.0


def _make_points_df(spark, points: dict):
    rows = [(point_id, point.tolist()) for point_id, point in points.items()]
    return spark.createDataFrame(rows, "id string, features array<double>")


@pytest.mark.parametrize(
    ("reach", "least_share"), [(1.0, 1.0), (neighbours.DEFAULT_REACH, 0.9)]
)
def test_recall_with_many_exact_and_near_duplicates(
    spark, like_a_cluster, monkeypatch, reach, least_share
):
    monkeypatch.setattr(neighbours, "LEVELS_PER_PASS", 4)
    rng = np.random.default_rng(0)
    uniform_points = rng.random((1200, 12))
    near_duplicates = uniform_points[0] + rng.normal(scale=1e-4, size=(600, 12))
    duplicates = np.repeat(uniform_points[1:4], [600, 4, 5], axis=0)
    points = {
        str(i): point
        for i, point in enumerate(
            np.vstack([uniform_points, near_duplicates, duplicates])
        )
    }
    result_df = neighbours.nearest_neighbours(
        _make_points_df(spark, points), 5, reach, points_per_cell=32
    )
    assert _check_and_compute_recall(result_df, points) >= least_share


@pytest.mark.parametrize("n_points", [0, 1, 4, 9])
def test_full_recall_when_cells_have_fewer_than_k_points(spark, n_points):
    rng = np.random.default_rng(1)
    points = {str(i): rng.random(12) for i in range(n_points)}
    result_df = neighbours.nearest_neighbours(
        _make_points_df(spark, points), 5, points_per_cell=2
    )
    assert _check_and_compute_recall(result_df, points) == 1


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_similar_images_meets_recall_threshold(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    features_df = readable_features(
        archived_images(load(spark, data_dir, "image_files"))
    )
    result_df = similar_images(spark, data_dir)
    assert _check_and_compute_recall(result_df, dict(features_df.collect())) >= 0.9
