"""Group means with shrinkage, for high-cardinality groupings that do not fit on one machine."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from lodgewind.operators.joins import lookup


def _update_group_effect(
    effect_col: str, value_col: str, prior_weight: float
) -> Column:
    """Blend the current effect with the leave-one-out mean of `value_col` in the row's `_group`."""
    group_stats = col("_group")[value_col]
    loo_sum = group_stats["sum"] - coalesce(value_col, lit(0.0))
    loo_count = group_stats["count"] - col(value_col).isNotNull().cast("int")
    return coalesce(
        (loo_sum + prior_weight * col(effect_col)) / (loo_count + prior_weight),
        effect_col,
    )


def with_group_effects(
    df: DataFrame,
    effects: Mapping[str, str],
    levels: Sequence[Sequence[str]],
    prior_weight: float,
) -> DataFrame:
    """Add smoothed leave-one-out group means; `effects` maps output columns to value columns.

    `levels` are ordered from coarse to fine. Each level's mean is shrunk towards the previous
    estimate with a pseudo-count of `prior_weight`, so small or unseen groups fall back on a coarser
    level. A row's own value never affects its effect. Scans `df` once per level, plus once more.
    """
    aggregates = [
        struct(F.sum(value).alias("sum"), count(value).alias("count")).alias(value)
        for value in effects.values()
    ]
    updates = {
        effect: _update_group_effect(effect, value, prior_weight)
        for effect, value in effects.items()
    }
    result = df.withColumns(dict.fromkeys(effects, lit(0.0)))
    for keys in levels:
        group_stats = (
            df.dropna(subset=list(keys))
            .groupBy(*keys)
            .agg(struct(*aggregates).alias("_group"))
        )
        result = lookup(result, group_stats, keys).withColumns(updates).drop("_group")
    return result
