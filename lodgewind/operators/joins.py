"""Joins for nullable or skewed keys, and size-checked broadcast hints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from lodgewind.runtime import checkpoint_with_metrics

BROADCAST_BYTES = 16 << 20
# Fixed size of a field in a Spark row, excluding variable-length data.
FIELD_BYTES = 8


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if all columns are numeric and `max_rows` rows fit the size limit.

    Spark has no size statistics for a checkpoint, and would shuffle both sides of a join to get
    them. Tables over the limit, or with variable-width columns, are still joined that way.
    """
    is_fixed_width = all(isinstance(field.dataType, NumericType) for field in df.schema)
    can_broadcast = (
        is_fixed_width and max_rows * len(df.columns) * FIELD_BYTES <= BROADCAST_BYTES
    )
    return broadcast(df) if can_broadcast else df


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df` with null-safe equality, keeping only the left side's key columns.

    Spark broadcasts a side that is below its size threshold, and otherwise splits skewed
    partitions. Skew handling requires both sides to come directly from a shuffle, which is not the
    case when `lookup_df` was just grouped by the same keys. Null-safe equality partitions on
    derived expressions, so each side always gets its own shuffle.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    condition = F.expr(" AND ".join(f"`{key}` <=> `{right_keys[key]}`" for key in keys))
    return df.join(lookup_df.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _estimate_row_bytes(columns: Sequence[str]) -> Column:
    return FIELD_BYTES * len(columns) + octet_length(concat_ws("", *columns))


class KeySet:
    """A set of distinct keys, checkpointed and measured once, for filtering large tables.

    Incremental jobs look up a few keys in many stored rows. The keys' min/max bounds enable Parquet
    file skipping, and sets of up to `max_bytes` are broadcast to avoid shuffling the stored rows.
    """

    def __init__(self, keys: DataFrame, max_bytes: int = BROADCAST_BYTES):
        self.columns = keys.columns
        # Cast to string so dates and times round-trip through Python without time zone or calendar shifts.
        bounds = [
            array(F.min(key), F.max(key)).cast("array<string>") for key in self.columns
        ]
        distinct_keys, metrics = checkpoint_with_metrics(
            keys.distinct(),
            size=coalesce(F.sum(_estimate_row_bytes(self.columns)), lit(0)),
            extremes=array(*bounds),
        )
        self.is_empty = metrics["size"] == 0
        self._extremes = dict(zip(self.columns, metrics["extremes"], strict=True))
        self._stored = distinct_keys
        self._keys = (
            broadcast(distinct_keys) if metrics["size"] <= max_bytes else distinct_keys
        )

    def distinct(self, expr: Column) -> list:
        """Collect the distinct values of `expr` over the keys; its cardinality must be low."""
        return [row[0] for row in self._stored.select(expr).distinct().collect()]

    def find_in(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` that match a key, using a null-safe semi join."""
        for name, bounds in self._extremes.items():
            lower, upper = (
                lit(bound).cast(df.schema[name].dataType) for bound in bounds
            )
            df = df.filter(col(name).between(lower, upper) | col(name).isNull())
        return lookup(df, self._keys, self.columns, "semi")


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Upsert `incoming` into `existing` and add an `action` column. Both must be unique on `keys`.

    An incoming row overwrites all `attributes` of its key, even with nulls, and nothing is deleted.
    `action` is "inserted", "updated", "unchanged", or "kept" for a key absent from `incoming`. Any
    extra columns of `incoming` are passed through.
    """
    extra_cols = [name for name in incoming.columns if name not in (*keys, *attributes)]
    old, new = col("_old"), col("_new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        existing.select(*keys, struct(*attributes).alias("_old"))
        .join(
            incoming.select(*keys, struct(*attributes).alias("_new"), *extra_cols),
            [*keys],
            "full",
        )
        .withColumn("_merged", coalesce(new, old))
        .select(*keys, "_merged.*", *extra_cols, action.alias("action"))
    )
