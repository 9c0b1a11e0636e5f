"""Positions and distances on a spherical Earth.

A point is a struct of x, y and z in metres from the Earth's centre. Space is divided into a grid of
cubic cells, which nest exactly when halved and need no special case at the poles or the
antimeridian. Chord distance never exceeds great-circle distance, so a Euclidean radius search
finds every point within the same great-circle distance.

A box is a struct of two points, its `low` and `high` corners. Points and boxes are passed by
column name.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    conv,
    cos,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")

# Bits per axis, so that three interleaved indexes fit in a bigint.
_Z_ORDER_BITS = 21


def coordinates(col: Column | str) -> list[Column]:
    """Return the x, y and z fields of a point or cell."""
    struct = F.col(col) if isinstance(col, str) else col
    return [struct[axis] for axis in AXES]


def from_coordinates(values: Iterable[Column]) -> Column:
    """Build a point or cell struct from x, y and z values."""
    return F.struct(
        *[value.alias(axis) for axis, value in zip(AXES, values, strict=True)]
    )


def _euclidean_norm(components: Iterable[Column]) -> Column:
    x, y, z = components
    return sqrt(x**2 + y**2 + z**2)


def _coordinate_deltas(start: str, end: Column | str) -> list[Column]:
    return [b - a for a, b in zip(coordinates(start), coordinates(end), strict=True)]


def _distance_between_bounds(
    low_a: str, high_a: str, low_b: str, high_b: str
) -> Column:
    axis_gaps = zip(
        _coordinate_deltas(high_a, low_b),
        _coordinate_deltas(high_b, low_a),
        strict=True,
    )
    return _euclidean_norm(
        greatest(gap_ab, gap_ba, lit(0.0)) for gap_ab, gap_ba in axis_gaps
    )


def has_valid_coordinates() -> Column:
    """Check that a row's `latitude` and `longitude` are within their valid ranges."""
    return expr("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def point() -> Column:
    """Convert a row's `latitude` and `longitude` to a Cartesian point."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    xy_radius = EARTH_RADIUS_M * cos(latitude)
    z = EARTH_RADIUS_M * sin(latitude)
    return from_coordinates([xy_radius * cos(longitude), xy_radius * sin(longitude), z])


def chord_distance_m(a: str, b: Column | str) -> Column:
    """Return the Euclidean distance between two points."""
    return _euclidean_norm(_coordinate_deltas(a, b))


def distance_m(a: str, b: str) -> Column:
    """Return the great-circle distance between two points."""
    diameter = 2 * EARTH_RADIUS_M
    return diameter * asin(least(chord_distance_m(a, b) / diameter, lit(1.0)))


def cell(point_col: str, cell_size_m: float) -> Column:
    """Return the grid cell containing a point, as a struct of three indexes."""
    return from_coordinates(
        floor(value / cell_size_m) for value in coordinates(point_col)
    )


def cell_box(cell_col: str, cell_size_m: float) -> Column:
    """Return the bounding box of a grid cell."""
    return F.struct(
        from_coordinates(index * cell_size_m for index in coordinates(cell_col)).alias(
            "low"
        ),
        from_coordinates(
            (index + 1) * cell_size_m for index in coordinates(cell_col)
        ).alias("high"),
    )


def z_order(point_col: str, cell_size_m: float) -> Column:
    """Return the Z-order (Morton) code of a point's grid cell, which mostly preserves locality.

    The bits of the three cell indexes are interleaved: parsing binary digits as octal inserts two
    zero bits between them. The codes wrap around about every two million cells along each axis.
    """
    indexes = [
        pmod(floor(value / cell_size_m), lit(2**_Z_ORDER_BITS))
        for value in coordinates(point_col)
    ]
    x, y, z = (conv(F.bin(index), 8, 10).cast("bigint") for index in indexes)
    return 4 * x + 2 * y + z


def bounding_box(point_col: str) -> Column:
    """Aggregate points into their axis-aligned bounding box."""
    return F.struct(
        from_coordinates(map(F.min, coordinates(point_col))).alias("low"),
        from_coordinates(map(F.max, coordinates(point_col))).alias("high"),
    )


def min_distance_to_box_m(point_col: str, box_col: str) -> Column:
    """Return a lower bound on the Euclidean distance from a point to any point in a box."""
    return _distance_between_bounds(
        point_col, point_col, f"{box_col}.low", f"{box_col}.high"
    )


def max_distance_to_box_m(point_col: str, box_col: str) -> Column:
    """Return an upper bound on the Euclidean distance from a point to any point in a box."""
    return _euclidean_norm(
        map(
            greatest,
            _coordinate_deltas(f"{box_col}.low", point_col),
            _coordinate_deltas(point_col, f"{box_col}.high"),
        )
    )


def min_distance_between_boxes_m(a: str, b: str) -> Column:
    """Return a lower bound on the Euclidean distance between points in two boxes."""
    return _distance_between_bounds(f"{a}.low", f"{a}.high", f"{b}.low", f"{b}.high")
