import math

import numpy as np
import pytest

from ledgerloom.llm import embeddings, queries
from ledgerloom.plans.frames import create_literal_df
from tests.comparison import assert_matches_sql
from tests.llm import corpora

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize(("dimensions", "threshold"), [(3, 0.99), (24, 0.93)])
def test_partitioned_search_matches_brute_force(large_scale, dimensions, threshold):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(80, dimensions))
    points = centroids[rng.integers(80, size=700)] + rng.normal(
        0, 0.25, (700, dimensions)
    )
    points[:150] = points[150] + rng.normal(0, 0.01, (150, dimensions))
    points[600:] = points[599]
    labels = rng.integers(2, size=700)
    adjacency = (l2_normalize(points) @ l2_normalize(points).T >= threshold) & (
        labels[:, None] == labels
    )
    component_ids = corpora.find_connected_components(
        range(700), np.argwhere(adjacency).tolist()
    )

    rows = zip(range(700), points.tolist(), labels.tolist(), strict=True)
    vectors = create_literal_df(large_scale, rows, SCHEMA)
    actual = embeddings.find_near_duplicate_vectors(
        vectors, threshold, cell_rows=30, tile_rows=25
    )
    assert sorted(actual.collect()) == [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(700)
    ]


def test_only_boundary_vectors_are_routed_to_multiple_cells():
    points = l2_normalize(np.random.default_rng(0).normal(size=(2_000, 3)))
    routes = embeddings._route_points(points, points[:50], reach=0.05)
    assert 1 < np.mean([*map(len, routes)]) < 1.5


def test_invalid_or_incomparable_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(23, [1.0, 1.0, 1.0], 1)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [1e300, 1e300], 1), (31, [1e-300, 1e-300], 1), (None, [1.0, 1.0], 1)]
    rows += [(32, [2.0, 2.1], 1)] * 2
    vectors = corpora.with_extra_columns(
        create_literal_df(spark, rows, SCHEMA), "group", "kept", "cell"
    )
    expected_cluster = [(30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)]
    actual = embeddings.find_near_duplicate_vectors(vectors, cell_rows=1)
    assert sorted(actual.collect()) == expected_singletons + expected_cluster


def test_empty_input(spark):
    assert (
        embeddings.find_near_duplicate_vectors(
            create_literal_df(spark, [], SCHEMA)
        ).collect()
        == []
    )


def test_sample_groups_match_sql(spark, sample_dir):
    result = queries.embedding_groups(spark, sample_dir)
    assert_matches_sql(result, queries.EMBEDDING_GROUPS_SQL, sample_dir)
