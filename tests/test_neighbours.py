import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapstand.operators import neighbours
from tapstand.operators.kdtree import KdTree
from tapstand.operators.neighbours import majority_vote, nearest_neighbours
from tests.support import rows, table


def brute_force_knn(queries, points, k):
    sq_dists = sum(
        (queries[:, None, d] - points[None, :, d]) ** 2 for d in range(points.shape[1])
    )
    return np.argsort(np.sqrt(sq_dists), axis=1, kind="stable")[:, :k]


def located(spark, positions):
    records = [(i, *position) for i, position in enumerate(positions)]
    return table(spark, "id long, x double, y double", *records)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 400),
    st.integers(1, 7),
    st.integers(1, 8),
    st.sampled_from([2, 5, 10**6]),
)
def test_kdtree_matches_brute_force_including_ties(n, dimensions, k, grid_size):
    rng = np.random.default_rng(n)
    points = rng.integers(grid_size, size=(n, dimensions)) / 10
    queries = rng.integers(-grid_size, 2 * grid_size, size=(40, dimensions)) / 10
    actual, _ = KdTree(points, leaf_size=4).nearest(queries, k)
    assert (actual == brute_force_knn(queries, points, k)).all()


@pytest.mark.parametrize(
    "task_rows, sample_rows", [(9000, 9000), (50, 9000), (99, 200), (400, 3)]
)
def test_knn_join_is_exact_regardless_of_spatial_partitioning(
    spark, task_rows, sample_rows
):
    rng = np.random.default_rng(9)
    duplicates = np.full((500, 2), 3.0)
    cluster = rng.normal(3, 1e-6, (400, 2))
    lattice = rng.integers(12, size=(600, 2))
    outliers = rng.uniform(-500, 500, (8, 2))
    points = rng.permutation(np.concatenate([duplicates, cluster, lattice, outliers]))
    queries = np.concatenate(
        [duplicates[:300], cluster[:50], lattice[:100] + 0.5, outliers * 7]
    )
    actual = nearest_neighbours(
        located(spark, queries),
        located(spark, points),
        ["x", "y"],
        5,
        "id",
        task_rows,
        sample_rows,
    )
    neighbour_ids = [row.neighbour for row in actual.orderBy("id", "place").collect()]
    assert neighbour_ids == brute_force_knn(queries, points, 5).ravel().tolist()


def test_knn_join_searches_few_cells_per_query_in_seven_dimensions(spark, monkeypatch):
    original_route = neighbours._route_onwards
    forwarded_counts = []

    def route_spy(*args):
        forwarded_counts.append((forwarded := original_route(*args)).count())
        return forwarded

    monkeypatch.setattr(neighbours, "_route_onwards", route_spy)
    positions = np.random.default_rng(4).normal(size=(60_000, 7))
    axes = list("abcdefg")
    points = spark.createDataFrame(
        pa.table([np.arange(60_000), *positions.T], ["id", *axes])
    )
    # Use a small sample to reproduce the few sampled points per cell seen on the largest tables.
    actual = nearest_neighbours(
        points.filter("id < 200"), points, axes, 5, "id", 1000, 2000
    )
    neighbour_ids = [row.neighbour for row in actual.orderBy("id", "place").collect()]
    assert (
        neighbour_ids == brute_force_knn(positions[:200], positions, 5).ravel().tolist()
    )
    assert forwarded_counts[0] / 200 < 15, forwarded_counts


def test_knn_join_ignores_null_and_non_finite_coordinates(spark):
    points = located(spark, [(0.0, 0.0), (None, 1.0), (math.nan, 1.0), (3.0, 4.0)])
    queries = located(spark, [(3.0, 4.0), (math.inf, 0.0)])
    actual = nearest_neighbours(queries, points, ["x", "y"], 5)
    assert rows(actual) == [(0, 0, 5, 2), (0, 3, 0, 1)]
    assert nearest_neighbours(queries, points.limit(0), ["x", "y"], 5).count() == 0


def test_majority_vote_breaks_ties_by_smallest_label(spark):
    votes = [(1, label, float(distance)) for distance, label in enumerate("cbbca")]
    votes_df = table(spark, "id int, label string, distance double", *votes)
    assert rows(majority_vote(votes_df, "id", "label")) == [(1, "b", 2, 4)]
