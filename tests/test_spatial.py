"""Test nearest-neighbour search and DBSCAN against brute-force results on spatially skewed data."""

import numpy as np
import pytest

from lodgewind.functions import geo
from lodgewind.operators.columns import literal_table
from lodgewind.operators.density import density_clusters
from lodgewind.operators.proximity import find_nearest_neighbours, with_search_radius
from tests.compare import assert_rows_equal
from tests.sessions import settings

METRES_PER_DEGREE = 111_195


def generate_coordinates(seed, *clusters):
    """Generate clusters near the antimeridian from (east_m, north_m, spread_m, count) tuples."""
    rng = np.random.default_rng(seed)
    offsets_m = np.vstack(
        [
            rng.uniform(-spread, spread, (count, 2)) + centre
            for *centre, spread, count in clusters
        ]
    )
    east, north = rng.permutation(offsets_m).T / METRES_PER_DEGREE
    return np.column_stack([north, east % 360 - 180]).round(6)


def create_points_df(spark, coordinates):
    rows = [(n, *lat_lon) for n, lat_lon in enumerate(coordinates.tolist())]
    df = literal_table(spark, rows, "id bigint, latitude double, longitude double")
    return df.select("id", geo.point().alias("point"))


def haversine_distances(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        np.radians(a).T[:, :, None],
        np.radians(b).T[:, None, :],
    )
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * geo.EARTH_RADIUS_M
        * np.arcsin(np.sqrt(np.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def reference_nearest_neighbours(
    query_coords, target_coords, k, radius_m, exclude_self
):
    for query_id, distances in enumerate(
        haversine_distances(query_coords, target_coords)
    ):
        candidates = [
            n
            for n in np.flatnonzero(distances <= radius_m)
            if n != query_id or not exclude_self
        ]
        for rank, target_id in enumerate(
            sorted(candidates, key=lambda n: (round(distances[n], 3), n))[:k], 1
        ):
            yield query_id, rank, target_id


def reference_dbscan(coordinates, radius_m, min_neighbours):
    in_radius = haversine_distances(coordinates, coordinates) <= radius_m
    is_core = in_radius.sum(axis=1) >= min_neighbours
    labels = np.where(is_core, np.arange(len(is_core)), np.inf)
    prev_labels = None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(in_radius & is_core, labels, np.inf).min(axis=1),
            labels,
        )
    for n, label in enumerate(labels):
        yield (
            (n, "noise", None)
            if np.isinf(label)
            else (n, "core" if is_core[n] else "border", label)
        )


@pytest.mark.parametrize("exclude_self", [True, False])
def test_nearest_neighbours_match_brute_force_around_dense_clusters(
    spark, exclude_self
):
    target_coords = generate_coordinates(
        1, (0, 0, 0, 100), (5, 5, 3, 300), (400, 0, 60, 300), (0, 0, 3000, 150)
    )
    query_coords = (
        target_coords
        if exclude_self
        else generate_coordinates(2, (0, 0, 1500, 400), (9000, 0, 0, 1))
    )
    queries_df = create_points_df(spark, query_coords).toDF("query_id", "point")
    targets_df = create_points_df(spark, target_coords).toDF("target_id", "target")
    neighbours_df = find_nearest_neighbours(
        queries_df, targets_df, 5, 1000, (), exclude_self, crowd=12
    )
    assert_rows_equal(
        neighbours_df.select("query_id", "rank", "target_id"),
        reference_nearest_neighbours(
            query_coords, target_coords, 5, 1000, exclude_self
        ),
    )


def test_precomputed_radius_narrows_search_without_changing_results(spark):
    coordinates = generate_coordinates(
        4, (0, 0, 0, 100), (5, 5, 0.3, 200), (400, 0, 60, 400), (0, 0, 3000, 150)
    )
    targets_df = create_points_df(spark, coordinates).toDF("target_id", "target")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        queries_df = with_search_radius(targets_df.toDF("query_id", "point"), 5)
        assert queries_df.filter("reach < 30").count() > 600
        neighbours_df = find_nearest_neighbours(
            queries_df, targets_df, 5, 1000, exclude_self=True
        )
        expected = reference_nearest_neighbours(
            coordinates, coordinates, 5, 1000, exclude_self=True
        )
        assert_rows_equal(
            neighbours_df.select("query_id", "rank", "target_id"), expected
        )


@pytest.mark.parametrize(
    ("min_neighbours", "crowd"), [(1, 2), (5, 5), (5, 16), (30, 16)]
)
def test_density_clusters_match_dbscan_when_gaps_are_near_radius(
    spark, min_neighbours, crowd
):
    adjacent_clusters = [
        (east, 0, 20, 40) for east in np.cumsum([0, 132, 135, 137, 139, 141, 136])
    ]
    coordinates = generate_coordinates(
        3, *adjacent_clusters, (0, 600, 0, 90), (0, -900, 150, 200), (0, 0, 1200, 300)
    )
    clusters_df = density_clusters(
        create_points_df(spark, coordinates), [], 100, min_neighbours, crowd
    )
    assert_rows_equal(clusters_df, reference_dbscan(coordinates, 100, min_neighbours))
