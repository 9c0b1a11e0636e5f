"""Distributed ridge regression on two crossed factors, such as hosts and neighbourhoods.

One factor's effects are eliminated exactly, leaving a linear system with one unknown (`node`) per
level of the other. It is solved by conjugate gradients with a diagonal preconditioner, using the
variant that needs one pass per iteration (Chronopoulos and Gear, 1989). All vectors are DataFrame
columns; only three scalars are collected to the driver per iteration.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sqrt,
)

from lodgewind.operators.joins import broadcast_if_small, lookup
from lodgewind.runtime import checkpoint, checkpoint_with_count, checkpoint_with_metrics

MAX_ITERATIONS = 1000


def _with_matrix_vector_product(
    state: DataFrame, nodes: int, links: DataFrame, link_count: int
) -> DataFrame:
    """Add `product`, the system matrix multiplied by the vector `scaled`.

    Two nodes are coupled through every `other` that they share. Aggregating by `other` and then by
    `node` applies all these couplings without materialising node pairs.
    """
    vector = broadcast_if_small(state.select("node", "scaled"), nodes)
    sums_by_other = (
        lookup(links, vector, ["node"], "inner")
        .groupBy("other")
        .agg(F.sum(col("weight") * col("scaled")).alias("pull"))
    )
    coupling_terms = lookup(
        links, broadcast_if_small(sums_by_other, link_count), ["other"], "inner"
    ).select("node", (-col("weight") * col("pull")).alias("product"))
    diagonal_terms = state.withColumn("product", col("size") * col("scaled"))
    return (
        diagonal_terms.unionByName(coupling_terms, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in diagonal_terms.columns
                if name != "node"
            ]
        )
    )


def _solve_linear_system(
    system: DataFrame, with_product: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Solve for each `node`'s `effect`, given `size`, `diagonal` and the initial `residual`.

    Each matrix row is diagonally dominant by `margin`. Once every absolute residual is at most
    `tolerance` times its margin, the error in every effect is therefore at most `tolerance`.
    """
    residual = col("residual")
    scaled = col("scaled")
    product = col("product")
    metric_exprs = {
        "norm": F.sum(residual * scaled),
        "curvature": F.sum(product * scaled),
        "worst": F.max(F.abs(residual) / col("margin")),
    }
    state = system.withColumns(
        dict.fromkeys(("effect", "direction", "change"), lit(0.0))
    )
    step_size, previous_norm = 1.0, float("inf")
    for _ in range(MAX_ITERATIONS):
        state = with_product(state.withColumn("scaled", residual / col("diagonal")))
        state, metrics = checkpoint_with_metrics(state, **metric_exprs)
        if (metrics["worst"] or 0.0) <= tolerance:
            return state.select("node", "effect")

        beta = metrics["norm"] / previous_norm
        step_size = metrics["norm"] / (
            metrics["curvature"] - beta * metrics["norm"] / step_size
        )
        previous_norm = metrics["norm"]
        direction = scaled + beta * col("direction")
        direction_product = product + beta * col("change")
        state = state.withColumns(
            {
                "direction": direction,
                "change": direction_product,
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * direction_product,
            }
        )
    raise ArithmeticError(
        f"the effects did not converge in {MAX_ITERATIONS} iterations"
    )


def fit_two_way_ridge(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    other_col: str,
    penalty: float,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Return each group's `effect` in the ridge model: value = group effect + `other_col` effect."""
    cell_stats = checkpoint(
        df.groupBy(*group_cols, col(other_col).alias("other")).agg(
            count("*").alias("rows"), F.sum(value_col).alias("total")
        )
    )
    other_stats = cell_stats.groupBy("other").agg(
        (F.sum("rows") + penalty).alias("other_size"),
        F.sum("total").alias("other_total"),
    )
    weighted = lookup(cell_stats, other_stats, ["other"], "inner").withColumn(
        "weight", col("rows") / sqrt("other_size")
    )
    system, node_count = checkpoint_with_count(
        weighted.groupBy(*group_cols)
        .agg(
            (F.sum("rows") + penalty).alias("size"),
            (expr("sum(rows - weight * weight)") + penalty).alias("diagonal"),
            ((expr("sum(rows / other_size)") + 1) * penalty).alias("margin"),
            expr("sum(total - rows * other_total / other_size)").alias("residual"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    node_mapping = system.select(*group_cols, "node")
    links, link_count = checkpoint_with_count(
        lookup(weighted, node_mapping, group_cols, "inner").select(
            "node", "other", "weight"
        )
    )
    with_product = partial(
        _with_matrix_vector_product,
        nodes=node_count,
        links=links,
        link_count=link_count,
    )
    effects = _solve_linear_system(system.drop(*group_cols), with_product, tolerance)
    return node_mapping.join(effects, "node").drop("node")
