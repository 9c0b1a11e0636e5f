"""Column profiles: missing values, distinct values and the spread of numbers."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, expr, inline
from pyspark.sql.types import NumericType

from lodgewind.operators.columns import literal_table
from lodgewind.operators.joins import lookup
from lodgewind.operators.ranking import quantile, with_positions
from lodgewind.runtime import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# 2^13 registers estimate a distinct count with a standard error of about 1.2%.
HLL_LG_CONFIG_K = 13
# A KLL sketch of this size places a quartile within about 0.3% of the values.
QUARTILE_SKETCH_SIZE = 1000


def get_numeric_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Those of the named columns that hold numbers."""
    return [name for name in names if isinstance(df.schema[name].dataType, NumericType)]


def compute_exact_profile(
    df: DataFrame, names: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """One row per column in `names`; those among `measures` also get extremes, quartiles and mean.

    One scan counts every distinct value of every column, and all figures follow from these counts.
    """
    cells = ", ".join(
        (
            f"{index}, NULL, CAST({name} AS double)"
            if name in measures
            else f"{index}, CAST({name} AS string), NULL"
        )
        for index, name in enumerate(names)
    )
    counts = checkpoint(
        df.selectExpr(f"stack({len(names)}, {cells}) AS (index, text, number)")
        .groupBy("index", col("text").cast("string"), col("number").cast("double"))
        .agg(count("*").alias("frequency"))
        .selectExpr(
            "index", "text IS NULL AND number IS NULL AS missing", "number", "frequency"
        )
    )
    tallies = counts.groupBy("index").agg(
        expr("sum(if(missing, frequency, 0))").alias("null_count"),
        expr("count_if(NOT missing)").alias("distinct_count"),
    )
    positioned = with_positions(
        counts.filter("number IS NOT NULL"), ["index"], ["number"], "frequency"
    )
    spreads = positioned.groupBy("index").agg(
        F.min("number").alias("min_value"),
        *[
            quantile("number", fraction).alias(name)
            for name, fraction in QUARTILES.items()
        ],
        F.max("number").alias("max_value"),
        expr("sum(number * frequency) / sum(frequency)").alias("mean"),
    )
    return (
        literal_table(
            df.sparkSession, enumerate(names), "index int, column_name string"
        )
        .join(tallies, "index", "left")
        .join(spreads, "index", "left")
        .fillna(0, ["null_count", "distinct_count"])
        .drop("index")
    )


def compute_approx_profile(
    df: DataFrame, keys: Sequence[str], names: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """A profile per group of `keys` from fixed-size sketches, so that no values are shuffled.

    Null counts and extremes are exact; distinct counts and quartiles are estimates. Spark
    generates no code for an aggregate with sketches, so that one does nothing else.
    """
    fractions = ", ".join(f"{fraction}D" for fraction in QUARTILES.values())

    def exact(name: str) -> str:
        number = f"double({name if name in measures else 'NULL'})"
        extremes = f"min({number}) AS min_value, max({number}) AS max_value"
        nulls = f"count(*) - count({name}) AS null_count"
        return f"struct('{name}' AS column_name, {nulls}, {extremes})"

    def sketched(name: str) -> str:
        hashed = f"if({name} IS NULL, NULL, xxhash64({name}))"
        ranks = f"kll_sketch_agg_double(double({name}), {QUARTILE_SKETCH_SIZE})"
        ranks = ranks if name in measures else "binary(NULL)"
        return f"struct(hll_sketch_agg({hashed}, {HLL_LG_CONFIG_K}) AS kinds, {ranks} AS ranks)"

    def per_group(figures: Callable[[str], str]) -> DataFrame:
        per_column = expr(f"array({', '.join(map(figures, names))})")
        return df.groupBy(*keys).agg(per_column.alias(figures.__name__))

    quartiles = f"kll_sketch_get_quantile_double(sketched.ranks, array({fractions}))"
    return (
        lookup(per_group(exact), per_group(sketched), keys, "inner")
        .select(*keys, inline(arrays_zip("exact", "sketched")))
        .withColumn(
            "quartiles", expr(f"if(exact.min_value IS NULL, NULL, {quartiles})")
        )
        .selectExpr(
            *keys,
            "exact.column_name",
            "exact.null_count",
            "hll_sketch_estimate(sketched.kinds) AS approx_distinct",
            "exact.min_value",
            *[f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)],
            "exact.max_value",
        )
    )
