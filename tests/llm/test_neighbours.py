"""Test nearest-neighbour search against brute-force distances in double precision."""

import math

import numpy as np
import pytest

from tests.llm import corpora
from varloom.llm.neighbours import (
    compute_distance_bounds,
    find_nearest_neighbours,
    quantise,
)


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")


@pytest.mark.parametrize("width", [1, 64, 1100])
def test_bounds_contain_exact_distances_and_are_tight(width):
    rng = np.random.default_rng(width)
    points = rng.normal(size=(60, width)) * rng.choice([1e-20, 1, 1e20], size=(60, 1))
    points[1] = points[0]
    tile = quantise(np.arange(60), points)
    lower, upper = compute_distance_bounds(tile, tile)
    exact_distances = np.linalg.norm(points[:, None] - points, axis=2)
    norms = np.linalg.norm(points, axis=1)
    assert (lower <= exact_distances).all() and (exact_distances <= upper).all()
    assert (upper - lower < 0.03 * (norms[:, None] + norms)).all()


@pytest.mark.parametrize(("count", "block_values"), [(1500, 200), (40_000, 1 << 21)])
def test_has_full_recall_and_breaks_ties_by_smallest_id(spark, count, block_values):
    points = np.random.default_rng(7).normal(size=(count, 16)).astype(np.float32)
    points[::3] = points[0]
    vectors_df = vectors(spark, list(enumerate(points.tolist())))
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 100 = 0"), vectors_df, block_values=block_values
    )
    expected = []
    for query_id in range(0, count, 100):
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        distances[query_id] = np.inf
        for rank, i in enumerate(np.argsort(distances, kind="stable")[:10], 1):
            expected.append((query_id, rank, i, pytest.approx(distances[i], rel=1e-14)))
    assert sorted(neighbours_df.collect()) == expected


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [1.0, 9.0]),
        (1, [1.0, 2.0]),
        (2, [4.0, 4.0]),
    ]
    vectors_df = vectors(
        spark, [*enumerate(invalid_embeddings, 10), (None, [1.0, 0.0]), *valid_rows]
    )
    vectors_df = corpora.with_conflicting_columns(vectors_df)
    actual = find_nearest_neighbours(
        vectors_df.filter("vec_id NOT IN (1, 2)"), vectors_df
    ).collect()
    assert sorted(actual) == [(0, 1, 1, 2.0), (0, 2, 2, 5.0)]


def test_handles_empty_input(spark):
    vectors_df = vectors(spark, [(1, [1.0]), (2, [2.0])])
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df).collect() == []
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0)).collect() == []
