"""Key constraint checks. Parquet enforces no primary or foreign keys, so loads must check them.

Rows are aggregated by key before any comparison, which avoids join skew from hot keys.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from lodgewind.operators.columns import literal_table, union_by_name
from lodgewind.schemas import WEATHER_MEASURES
from lodgewind.warehouse.star import FACT_TABLE, DIMENSION_LINKS


class KeyConstraintError(RuntimeError):
    """Raised when a star schema has null or duplicate primary keys, or orphaned foreign keys."""


def _count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("rows"))


def _count_violations(counts: DataFrame, **violation_exprs: str) -> DataFrame:
    """Return one row per check, given SQL expressions that count the violating rows per key."""
    totals = counts.selectExpr(
        "coalesce(sum(rows), 0) AS checked",
        *[
            f"coalesce(sum({expr}), 0) AS {name}"
            for name, expr in violation_exprs.items()
        ],
    )
    return totals.unpivot("checked", list(violation_exprs), "check_name", "violations")


def _count_orphans(
    check_name: str, child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    parent_keys = parent.select(*keys, lit(True).alias("known")).distinct()
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    counts = _count_by_key(child, keys).join(parent_keys, list(keys), "left")
    return _count_violations(
        counts, **{check_name: f"if({keys_not_null} AND known IS NULL, rows, 0)"}
    )


def check_input_keys(
    staged: DataFrame, weather: DataFrame, hosts: DataFrame, markets: DataFrame
) -> DataFrame:
    """Count the input rows with null, duplicate or orphaned keys before a load.

    A duplicate weather day also counts as a conflict if its rows differ in any measure.
    """
    weather_versions = (
        _count_by_key(weather, ["market_id", "date", *WEATHER_MEASURES])
        .groupBy("market_id", "date")
        .agg(F.sum("rows").alias("rows"), count("*").alias("variants"))
    )
    scrapes = staged.select("market_id", col("last_scraped").alias("date"))
    checks = [
        _count_violations(
            _count_by_key(staged, ["id", "snapshot_date"]),
            listing_key_null="if(id IS NULL, rows, 0)",
            listing_key_repeated="if(id IS NULL, 0, rows - 1)",
        ),
        _count_orphans("listing_host_orphan", staged, hosts, ["host_id"]),
        _count_orphans("listing_market_orphan", staged, markets, ["market_id"]),
        _count_orphans(
            "listing_weather_orphan", scrapes, weather, ["market_id", "date"]
        ),
        _count_violations(
            weather_versions,
            weather_key_null="if(date IS NULL, rows, 0)",
            weather_key_repeated="if(date IS NULL, 0, rows - 1)",
            weather_key_conflict="if(date IS NOT NULL AND variants > 1, rows, 0)",
        ),
        _count_orphans("weather_market_orphan", weather, markets, ["market_id"]),
    ]
    return union_by_name(checks).select("check_name", "checked", "violations")


def _count_key_usage(
    table_name: str, dimension: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count the dimension `rows` and the referencing `facts` for each dimension key."""
    link = DIMENSION_LINKS[table_name]
    primary_keys = dimension.selectExpr(f"{link.primary_key} AS key", "true AS is_row")
    foreign_keys = facts.selectExpr(
        f"{link.foreign_key} AS key", "false AS is_row"
    ).dropna()
    return (
        primary_keys.unionByName(foreign_keys)
        .groupBy("key")
        .agg(count_if("is_row").alias("rows"), count_if(~col("is_row")).alias("facts"))
        .selectExpr(
            f"'{table_name}' AS table_name", "key IS NULL AS is_null", "rows", "facts"
        )
    )


def audit_star_schema(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, key violations and fact references for each star schema table.

    For a dimension, `used_rows` counts the rows referenced by a fact, `linked_facts` the facts that
    reference an existing row, and `orphans` the facts that reference a missing row. Each key is
    scanned and grouped separately in its native type, so the tables should be materialised first.
    """
    facts = tables[FACT_TABLE]
    fact_keys = _count_by_key(facts, ["listing_id", "snapshot_date"]).selectExpr(
        f"'{FACT_TABLE}' AS table_name",
        "listing_id IS NULL OR snapshot_date IS NULL AS is_null",
        "rows",
        "0L AS facts",
    )
    placeholder_rows = literal_table(
        facts.sparkSession,
        [(name, True, 0, 0) for name in (*DIMENSION_LINKS, FACT_TABLE)],
        "table_name string, is_null boolean, rows bigint, facts bigint",
    )
    dimension_keys = [
        _count_key_usage(name, tables[name], facts) for name in DIMENSION_LINKS
    ]
    key_counts = union_by_name(
        [*dimension_keys, fact_keys, placeholder_rows.coalesce(1)]
    )
    is_dimension = col("table_name") != FACT_TABLE
    return key_counts.groupBy("table_name").agg(
        F.sum("rows").alias("row_count"),
        when(is_dimension, F.expr("sum(if(facts > 0, rows, 0))")).alias("used_rows"),
        when(is_dimension, F.expr("sum(if(rows > 0, facts, 0))")).alias("linked_facts"),
        F.expr("sum(if(is_null, rows, 0))").alias("null_keys"),
        F.expr("sum(if(is_null, 0, greatest(rows - 1, 0)))").alias("repeated_keys"),
        F.expr("sum(if(rows = 0, facts, 0))").alias("orphans"),
    )


def require_sound_keys(audit: DataFrame) -> None:
    """Raise `KeyConstraintError` if the star schema audit reports any violation."""
    violations = [
        f"{row.table_name}: {row[check]} {check.replace('_', ' ')}"
        for row in audit.collect()
        for check in ("null_keys", "repeated_keys", "orphans")
        if row[check]
    ]
    if violations:
        raise KeyConstraintError("; ".join(sorted(violations)))
