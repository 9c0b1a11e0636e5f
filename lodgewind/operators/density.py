"""Exact grid-based DBSCAN that avoids enumerating point pairs in dense regions.

Grid cells are small enough that all points in a cell are mutual neighbours. A cell with enough
points therefore contains only core points and collapses to one node, and a single pair within the
radius is enough to connect two such cells (Gan and Tao, "DBSCAN Revisited", 2015).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    when,
)

from lodgewind.functions import geo
from lodgewind.operators.columns import union_by_name
from lodgewind.operators.components import connected_components
from lodgewind.operators.joins import lookup
from lodgewind.operators.proximity import DISTANCE_TOLERANCE_M, find_pairs_within_radius
from lodgewind.runtime import checkpoint, checkpoint_with_metrics

# Core cells with more points than this are dense and skip the per-point neighbour search.
DENSE_CELL_THRESHOLD = 16

# Points closer together than this are indistinguishable in double precision.
_RESOLUTION_M = 1e-8


def _bounding_box_aggregates() -> list[Column]:
    """Return aggregates for a group's bounding box and a representative point (`witness`)."""
    representative = geo.from_coordinates(
        min_by(coord, "id") for coord in geo.coordinates("point")
    )
    return [geo.bounding_box("point").alias("box"), representative.alias("witness")]


def _find_dense_cell_edges(
    dense_points: DataFrame, by: Sequence[str], radius_m: float, cell_size_m: float
) -> DataFrame:
    """Return edges (`a`, `b`) between dense cells that have a pair of points within `radius_m`.

    A candidate pair is linked if its representative points are within the radius, and pruned if its
    bounding boxes are not. Only unresolved pairs are subdivided and checked again.
    """
    cells = dense_points.groupBy(
        *by, "node", geo.cell("point", cell_size_m).alias("part")
    ).agg(*_bounding_box_aggregates())

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        non_key_cols = [name for name in df.columns if name not in by]
        return df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in non_key_cols}
        )

    pairs = find_pairs_within_radius(
        add_suffix(cells, "a").withColumn("point", col("witness_a")),
        add_suffix(cells, "b").withColumn("target", col("witness_b")),
        3 * radius_m,
        by,
    ).filter("node_a < node_b")

    edge_key, edge_dfs = ["node_a", "node_b"], []
    while True:
        is_linked = geo.distance_m("witness_a", "witness_b") <= radius_m
        candidates = pairs.filter(
            geo.min_distance_between_boxes_m("box_a", "box_b") <= radius_m
        )
        candidates, metrics = checkpoint_with_metrics(
            candidates.select(*edge_key, "part_a", "part_b", is_linked.alias("linked")),
            undecided=count_if(~col("linked")),
        )
        edge_dfs.append(candidates.filter("linked").select(*edge_key).distinct())
        if not metrics["undecided"] or cell_size_m < _RESOLUTION_M:
            return union_by_name(edge_dfs).toDF("a", "b")

        parent_cell = geo.cell("point", cell_size_m)
        child_cell = geo.cell("point", cell_size_m / 2)
        subcells = dense_points.groupBy(
            "node", parent_cell.alias("whole"), child_cell.alias("part")
        ).agg(*_bounding_box_aggregates())
        cell_size_m /= 2
        pairs = lookup(candidates, edge_dfs[-1], edge_key, "anti").selectExpr(
            *edge_key, "part_a AS whole_a", "part_b AS whole_b"
        )
        for side in "ab":
            pairs = lookup(
                pairs,
                add_suffix(subcells, side),
                [f"node_{side}", f"whole_{side}"],
                "inner",
            )


def _assign_nodes(
    points: DataFrame,
    by: Sequence[str],
    cell_size_m: float,
    min_neighbours: int,
    dense_threshold: int,
) -> DataFrame:
    """Assign each point a `node`: the cell's smallest id in a core cell, otherwise its own id."""
    binned = checkpoint(
        points.select("id", *by, "point", geo.cell("point", cell_size_m).alias("cell"))
    )
    cells = binned.groupBy(*by, "cell").agg(
        count("*").alias("size"), F.min("id").alias("first")
    )
    is_core_cell = col("size") >= min_neighbours
    return lookup(binned, cells, [*by, "cell"], "inner").select(
        "id",
        *by,
        "point",
        when(is_core_cell, col("first")).otherwise(col("id")).alias("node"),
        is_core_cell.alias("in_full_cell"),
        (is_core_cell & (col("size") > dense_threshold)).alias("crowded"),
    )


def _count_neighbours(
    assignments: DataFrame, by: Sequence[str], radius_m: float
) -> DataFrame:
    """For each node `a` outside the dense cells, count its `neighbours` in each node `b`."""
    targets = assignments.groupBy(
        *by, col("point").alias("target"), col("node").alias("b")
    ).count()
    sparse_points = assignments.filter("NOT crowded").select(
        *by, "point", col("node").alias("a")
    )
    pairs = find_pairs_within_radius(sparse_points, targets, radius_m, by)
    return pairs.groupBy("a", "b").agg(F.sum("count").alias("neighbours"))


def _find_core_nodes(
    assignments: DataFrame, adjacency: DataFrame, min_neighbours: int
) -> DataFrame:
    """Return the core nodes: core cells, and points with at least `min_neighbours` neighbours."""
    core_points = (
        adjacency.groupBy(col("a").alias("node"))
        .agg(F.sum("neighbours").alias("neighbours"))
        .filter(col("neighbours") >= min_neighbours)
    )
    core_cells = assignments.filter("in_full_cell AND id = node")
    return core_cells.select("node").union(core_points.select("node"))


def _label_nodes(
    adjacency: DataFrame, core_nodes: DataFrame, dense_edges: Sequence[DataFrame]
) -> DataFrame:
    """Assign a `role` and `cluster` to every `node` that is a core node or adjacent to one."""
    edges_to_core = lookup(
        adjacency.select("a", "b"), core_nodes.toDF("b"), ["b"], "semi"
    )
    core_edges = lookup(edges_to_core, core_nodes.toDF("a"), ["a"], "semi")
    components = connected_components(union_by_name([core_edges, *dense_edges]))
    self_loops = core_nodes.select("node", "node")
    return (
        lookup(
            edges_to_core.union(self_loops), components.toDF("b", "component"), ["b"]
        )
        .groupBy(col("a").alias("node"))
        .agg(
            expr("if(bool_or(a = b), 'core', 'border')").alias("role"),
            F.min(coalesce("component", "b")).alias("cluster"),
        )
    )


def density_clusters(
    points: DataFrame,
    by: Sequence[str],
    radius_m: float,
    min_neighbours: int,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Run DBSCAN on each group's points (`id`, `point`); return `id`, `by`, `role` and `cluster`.

    A "core" point has at least `min_neighbours` points within `radius_m`, including itself.
    Transitively connected core points form a cluster, identified by its smallest core id. A
    "border" point takes the lowest cluster id among its core neighbours; "noise" has no cluster.
    """
    cell_size_m = (radius_m - DISTANCE_TOLERANCE_M) / math.sqrt(3)
    assignments, metrics = checkpoint_with_metrics(
        _assign_nodes(points, by, cell_size_m, min_neighbours, dense_threshold),
        crowded=count_if("crowded"),
    )
    adjacency = _count_neighbours(assignments, by, radius_m)
    dense_edges = []
    if metrics["crowded"]:
        dense_edges = [
            _find_dense_cell_edges(
                assignments.filter("crowded"), by, radius_m, cell_size_m
            )
        ]

    if min_neighbours <= 1:
        components = connected_components(
            union_by_name([adjacency.select("a", "b"), *dense_edges])
        )
        return lookup(assignments, components, ["node"]).select(
            "id",
            *by,
            lit("core").alias("role"),
            coalesce("component", "node").alias("cluster"),
        )

    adjacency = checkpoint(adjacency)
    labels = _label_nodes(
        adjacency,
        checkpoint(_find_core_nodes(assignments, adjacency, min_neighbours)),
        dense_edges,
    )
    return lookup(assignments, labels, ["node"]).select(
        "id", *by, coalesce("role", lit("noise")).alias("role"), "cluster"
    )
