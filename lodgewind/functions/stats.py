"""Statistical column expressions. An undefined result is null, never NaN or an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    cos,
    hypot,
    lit,
    pmod,
    radians,
    sin,
    when,
)

EPSILON = 1e-9
MISSING_BAND = -1


def snap_to_zero(value: Column) -> Column:
    """Round values within `EPSILON` of zero to zero, to remove floating-point noise."""
    return when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to [lower, upper], preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def band(value: Column, edges: Sequence[float]) -> Column:
    """Return the bucket index: the number of `edges` at or below the value, or -1 for null."""
    bucket = when(value.isNull(), MISSING_BAND)
    for index, edge in enumerate(sorted(edges)):
        bucket = bucket.when(value < edge, index)
    return bucket.otherwise(len(edges))


def mean(col_name: str) -> Column:
    """Average a column as a double. Spark would round a decimal mean to six places."""
    return avg(col(col_name).cast("double"))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate non-null values with a positive weight into their weighted mean."""
    valid_weight = when(value.isNotNull() & (weight > 0), weight)
    return F.sum(value * valid_weight) / F.sum(valid_weight)


def circular_mean(degrees: Column) -> Column:
    """Aggregate compass directions into their mean in [0, 360), or null if they cancel out."""
    mean_sin = avg(sin(radians(degrees)))
    mean_cos = avg(cos(radians(degrees)))
    angle = F.round(F.degrees(atan2(mean_sin, mean_cos)), 6)
    return when(hypot(mean_sin, mean_cos) >= EPSILON, pmod(angle, lit(360.0)))
