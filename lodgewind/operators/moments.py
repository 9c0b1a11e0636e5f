"""Mergeable bivariate summary statistics for computing correlations and slopes.

A summary has the columns `pairs`, `mean_x`, `mean_y`, the centred sums `sxx`, `syy` and `sxy`, and
the bounds `min_x`, `max_x`, `min_y` and `max_y`. The bounds detect a constant variable exactly;
a sum of squares cannot, as rounding error may leave it just above zero.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnan,
    signum,
    sqrt,
    try_divide,
    when,
)

from lodgewind.operators.joins import lookup

_VALUE_AGGREGATES = (
    "count(x) AS pairs",
    "avg(x) AS mean_x",
    "avg(y) AS mean_y",
    "var_pop(x) * count(x) AS sxx",
    "var_pop(y) * count(x) AS syy",
    "covar_pop(x, y) * count(x) AS sxy",
    "min(x) AS min_x",
    "max(x) AS max_x",
    "min(y) AS min_y",
    "max(y) AS max_y",
)

_MERGE_AGGREGATES = (
    "sum(pairs) AS pairs",
    "min(anchor_x) + sum(pairs * dx) / sum(pairs) AS mean_x",
    "min(anchor_y) + sum(pairs * dy) / sum(pairs) AS mean_y",
    "sum(sxx + pairs * dx * dx) - sum(pairs * dx) * sum(pairs * dx) / sum(pairs) AS sxx",
    "sum(syy + pairs * dy * dy) - sum(pairs * dy) * sum(pairs * dy) / sum(pairs) AS syy",
    "sum(sxy + pairs * dx * dy) - sum(pairs * dx) * sum(pairs * dy) / sum(pairs) AS sxy",
    "min(min_x) AS min_x",
    "max(max_x) AS max_x",
    "min(min_y) AS min_y",
    "max(max_y) AS max_y",
)


def summarise(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarise each group's rows with non-null `x` and `y`. Groups without any have 0 pairs."""
    is_complete = col("x").isNotNull() & col("y").isNotNull()
    masked = df.select(
        *keys, *[when(is_complete, col(name)).alias(name) for name in "xy"]
    )
    return masked.groupBy(*keys).agg(*map(expr, _VALUE_AGGREGATES))


def summarise_pairwise(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Summarise each pair of columns per group; `a` < `b` are their indices in `columns`.

    Pairs are exploded into rows, because hundreds of aggregate columns would exceed Spark's field
    limit for whole-stage code generation.
    """
    index_pairs = ", ".join(
        f"({a} AS a, {b} AS b)" for a, b in combinations(range(len(columns)), 2)
    )
    values = array(*[col(name).cast("double") for name in columns])
    pairs = (
        df.select(*keys, values.alias("values"))
        .selectExpr("*", f"inline(array({index_pairs}))")
        .selectExpr(*keys, "a", "b", "values[a] AS x", "values[b] AS y")
    )
    return summarise(pairs, [*keys, "a", "b"])


def merge_anchored_summaries(
    summaries: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge each group's partial summaries, which must include `anchor_x` and `anchor_y`.

    Anchors must be constant per group and within its value range. Summing deviations from them
    preserves precision when values are large and close together, such as seconds of daylight.
    """
    shifted = summaries.selectExpr(
        "*", "mean_x - anchor_x AS dx", "mean_y - anchor_y AS dy"
    )
    return shifted.groupBy(*keys).agg(*map(expr, _MERGE_AGGREGATES), *extra_aggs)


def merge_summaries(
    summaries: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge each group's partial summaries, with any extra aggregates. Scans `summaries` twice."""
    anchors = summaries.groupBy(*keys).agg(
        F.min("mean_x").alias("anchor_x"), F.min("mean_y").alias("anchor_y")
    )
    return merge_anchored_summaries(lookup(summaries, anchors, keys), keys, *extra_aggs)


def has_variance(axis: str) -> Column:
    """Check whether the summarised variable "x" or "y" has at least two distinct values."""
    return col(f"min_{axis}") < col(f"max_{axis}")


def correlation() -> Column:
    """Compute Pearson's r from the centred sums, clamped to [-1, 1]; null if undefined."""
    r = try_divide(col("sxy"), sqrt("sxx") * sqrt("syy"))
    return when(F.abs(r) <= 1, r).when(~isnan(r), signum(r))


def pearson() -> Column:
    """Return a summary's Pearson correlation; null unless both variables vary."""
    return when(has_variance("x") & has_variance("y"), correlation())
