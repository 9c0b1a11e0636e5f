"""Ranking within groups of any size: top-k rows, exact positions and exact quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc_nulls_last,
    floor,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from lodgewind.operators.joins import lookup
from lodgewind.runtime import checkpoint


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    Spark applies a small limit on `row_number` both before and after the shuffle, so a skewed
    group shuffles only `k` rows per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= k)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key by `version_cols`, treating nulls as oldest."""
    newest_first = [desc_nulls_last(name) for name in version_cols]
    return top_k(df, keys, newest_first, 1, "_rank").drop("_rank")


def deduplicate(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per `id_col`, assuming rows with the same id are exact duplicates."""
    return get_latest_records(df, [id_col], [id_col])


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Add `position` (cumulative weight of the group's preceding rows) and `total` (group weight).

    The default weight is 1, which makes `position` a zero-based row number. `order` must be unique
    within a group. A window over `keys` would sort a skewed group in a single task. Instead, the
    table is range-partitioned evenly, running sums are computed per partition, and offsets are
    accumulated from one subtotal per group and partition.
    """
    row_weight = col(weight_col) if weight_col else lit(1)
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id())
    )
    partition_keys = [*keys, "_range"]
    ordered_window = Window.partitionBy(*partition_keys).orderBy(*order)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_positions = partitioned.withColumns(
        {
            "position": F.sum(row_weight).over(running_window) - row_weight,
            "total": F.sum(row_weight).over(full_window),
        }
    )

    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(F.sum(row_weight).alias("_size"))
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_range")) - col("_size"),
        )
        .withColumn("_whole", F.sum("_size").over(group_window))
        .filter("_size < _whole")
    )
    # Only a partition's first and last groups can span partitions, so each broadcasts at most two rows.
    return lookup(local_positions, broadcast(offsets), partition_keys).select(
        *df.columns,
        (col("position") + coalesce("_before", lit(0))).alias("position"),
        coalesce("_whole", "total").alias("total"),
    )


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each non-null value per group, as the column `frequency`."""
    non_null_rows = df.filter(col(value_col).isNotNull())
    return non_null_rows.groupBy(*keys, value_col).agg(count("*").alias("frequency"))


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate a histogram with positions to the value at a zero-based sorted position."""
    return F.max(when(col("position") <= position, col(value_col)))


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate a histogram with positions to an exact, linearly interpolated quantile."""
    position = (col("total") - 1) * probability
    lower = value_at(value_col, floor(position)).cast("double")
    upper = value_at(value_col, ceil(position)).cast("double")
    return lower + (upper - lower) * F.max(position - floor(position))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute one quantile column per entry in `probabilities` for groups with a non-null value.

    Unlike Spark's `percentile`, this does not hold a group's distinct values in one task's memory.
    """
    cumulative_histogram = with_positions(
        histogram(df, keys, value_col), keys, [value_col], "frequency"
    )
    return cumulative_histogram.groupBy(*keys).agg(
        *[
            quantile(value_col, probability).alias(name)
            for name, probability in probabilities.items()
        ]
    )
