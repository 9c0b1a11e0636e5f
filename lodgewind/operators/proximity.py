"""Spatial distance joins, implemented as equi-joins on grid cells. Uses `functions.geo` points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    getbit,
    least,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    transform,
    when,
)

from lodgewind.functions import geo
from lodgewind.operators.columns import union_by_name
from lodgewind.operators.joins import lookup
from lodgewind.operators.ranking import top_k
from lodgewind.runtime import checkpoint, checkpoint_with_count

# Distances are compared in whole millimetres, so pad every search radius by a little more than that.
DISTANCE_TOLERANCE_M = 0.002

# Initial cell size as a multiple of the search radius; a search overlaps three cells on average.
CELL_TO_RADIUS_RATIO = 4
# Cells with more targets than this are split before being joined to queries.
DENSE_CELL_THRESHOLD = 64
# Each split divides a cell's side length by this power of two.
CELL_SPLIT_FACTOR = 4
# Roughly the resolution of coordinates with six decimal places.
Z_ORDER_CELL_M = 0.125


def _explode_cells_in_radius(queries: DataFrame, cell_size_m: float) -> DataFrame:
    """Emit one row per `cell` within `reach` of `point`. Requires `reach` <= `cell_size_m` / 2."""
    # Each of the three bits of `_corner` selects the lower or upper cell along one axis.
    cell = geo.from_coordinates(
        floor((coord - col("reach")) / cell_size_m) + getbit("_corner", lit(bit))
        for bit, coord in enumerate(geo.coordinates("point"))
    )
    return (
        queries.withColumn("_corner", explode(sequence(lit(0), lit(7))))
        .withColumn("cell", cell)
        .withColumn("_walls", geo.cell_box("cell", cell_size_m))
        .filter(geo.min_distance_to_box_m("point", "_walls") <= col("reach"))
        .drop("_corner", "_walls")
    )


def find_pairs_within_radius(
    queries: DataFrame, targets: DataFrame, radius_m: float, by: Sequence[str] = ()
) -> DataFrame:
    """Join each query `point` to every `target` in its group within `radius_m`.

    The result grows with the product of both sides' densities, so one side must be sparse.
    """
    search_radius = radius_m + DISTANCE_TOLERANCE_M
    cell_size_m = CELL_TO_RADIUS_RATIO * search_radius
    probes = _explode_cells_in_radius(
        queries.withColumn("reach", lit(search_radius)), cell_size_m
    ).drop("reach")
    indexed_targets = targets.withColumn("cell", geo.cell("target", cell_size_m))
    candidates = lookup(probes, indexed_targets, [*by, "cell"], "inner")
    return candidates.filter(
        (geo.chord_distance_m("point", "target") <= search_radius)
        & (geo.distance_m("point", "target") <= radius_m)
    )


def with_search_radius(points: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Add `reach`, a radius around each `query_id` that contains `k` other points of its group.

    Any `k` other points give an upper bound. Neighbours on a Z-order curve take one sort to find
    and usually give a tight bound, which prunes most of the search in `find_nearest_neighbours`.
    `reach` is null where the window along the curve has fewer than `k` other points.
    """
    partitioned = (
        points.withColumn("_place", geo.z_order("point", Z_ORDER_CELL_M))
        .repartitionByRange(*by, "_place", "query_id")
        .withColumn("_range", spark_partition_id())
    )
    neighbour_window = (
        Window.partitionBy(*by, "_range").orderBy("_place").rowsBetween(-k, k)
    )
    # The point itself sorts first, so its k-th neighbour is at index k.
    distances = sort_array(
        transform("_nearby", lambda neighbour: geo.chord_distance_m("point", neighbour))
    )
    return partitioned.withColumn(
        "_nearby", collect_list("point").over(neighbour_window)
    ).select(*points.columns, get(distances, k).alias("reach"))


def _refine_probes(
    probes: DataFrame,
    targets: DataFrame,
    by: Sequence[str],
    cell_size_m: float,
    wanted: int,
) -> DataFrame:
    """Reassign probes from dense cells to the subcells that may contain a nearest neighbour.

    A subcell with at least `wanted` targets caps the search radius at its farthest corner.
    """
    subcells = targets.groupBy(
        *by, "cell", geo.cell("target", cell_size_m).alias("part")
    ).agg(count("*").alias("targets"), geo.bounding_box("target").alias("box"))
    within_radius = geo.min_distance_to_box_m("point", "box") <= col("reach")
    upper_bound = when(
        col("targets") >= wanted,
        geo.max_distance_to_box_m("point", "box") + DISTANCE_TOLERANCE_M,
    )
    return (
        lookup(probes, subcells, [*by, "cell"], "inner")
        .filter(within_radius)
        .withColumn("gap", geo.min_distance_to_box_m("point", "box"))
        .withColumn(
            "reach",
            F.min(least("reach", upper_bound)).over(Window.partitionBy("query_id")),
        )
        .filter("gap <= reach")
        .withColumn("cell", col("part"))
        .select(*probes.columns)
    )


def find_nearest_neighbours(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    radius_m: float,
    by: Sequence[str] = (),
    exclude_self: bool = False,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Find the exact `k` nearest targets of each query within its group and `radius_m`.

    `queries` has `query_id` and `point`; `targets` has `target_id`, `target` and any pass-through
    columns; both have `by`. The result adds `rank` and `distance_m`. Targets are ranked by distance
    in whole millimetres, then by `target_id`. `exclude_self` skips a target with the query's id.
    Queries may include a `reach` radius known to contain `k` targets (see `with_search_radius`).

    Cells with more than `crowd` targets are recursively split before being joined to queries, and
    subcells outside the search radius are pruned. The cost per query is therefore logarithmic
    rather than linear in the target density.
    """
    required_count = k + exclude_self
    join_keys = [*by, "cell"]
    cell_size_m = CELL_TO_RADIUS_RATIO * (radius_m + DISTANCE_TOLERANCE_M)
    known_radius = col("reach") if "reach" in queries.columns else lit(None)
    search_radius = least(known_radius, lit(radius_m)) + DISTANCE_TOLERANCE_M
    probes = _explode_cells_in_radius(
        queries.withColumn("reach", search_radius), cell_size_m
    )
    # Among targets with identical coordinates, only those with the lowest ids can make the top k.
    remaining_targets = top_k(
        targets, [*by, "target"], ["target_id"], required_count
    ).drop("rank")

    candidates = []
    while True:
        indexed_targets = checkpoint(
            remaining_targets.withColumn("cell", geo.cell("target", cell_size_m))
        )
        is_dense = col("count") > max(crowd, required_count)
        dense_cells, dense_count = checkpoint_with_count(
            indexed_targets.groupBy(*join_keys).count().filter(is_dense)
        )
        if not dense_count or cell_size_m < DISTANCE_TOLERANCE_M:
            candidates.append(lookup(probes, indexed_targets, join_keys, "inner"))
            break
        candidates.append(
            lookup(
                probes,
                lookup(indexed_targets, dense_cells, join_keys, "anti"),
                join_keys,
                "inner",
            )
        )
        remaining_targets = lookup(indexed_targets, dense_cells, join_keys, "semi")
        cell_size_m /= CELL_SPLIT_FACTOR
        probes = checkpoint(
            _refine_probes(probes, remaining_targets, by, cell_size_m, required_count)
        )

    pairs = (
        union_by_name(candidates)
        .filter(geo.chord_distance_m("point", "target") <= col("reach"))
        .withColumn("distance_m", geo.distance_m("point", "target"))
        .filter(col("distance_m") <= radius_m)
        .drop("cell", "reach", "point", "target")
    )
    if exclude_self:
        pairs = pairs.filter("query_id != target_id")
    distance_mm = floor(col("distance_m") * 1000 + 0.5)
    return top_k(pairs, ["query_id"], [distance_mm, "target_id"], k)
