"""Schema and column operators: validation, renaming, null handling, casts and unions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, transform, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgewind.functions.parsing import parse_number

# Values treated as null in listing files. Matched against the whole field, case-sensitively.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select `columns` in order, raising if any are missing. Case-sensitive, unlike `select`."""
    columns, available = list(columns), set(df.columns)
    missing = [name for name in columns if name not in available]
    if missing:
        raise MissingColumnsError(f"missing columns: {','.join(missing)}")
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in a single pass so that renames never chain. Missing columns are ignored."""
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def normalize_nulls(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = MISSING_VALUE_TOKENS
) -> DataFrame:
    """Replace values that match one of `tokens` with null in the given string columns."""
    # On wide tables, a separate check per column makes codegen emit a method too large for the JIT.
    normalized = transform(
        array(*columns), lambda value: when(~value.isin(*tokens), value)
    )
    unpacked = {name: col("_texts")[index] for index, name in enumerate(columns)}
    return df.withColumn("_texts", normalized).withColumns(unpacked).drop("_texts")


def cast_numerics(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their declared numeric types; unparseable values become null."""
    return df.withColumns(
        {name: parse_number(col(name), sql_type) for name, sql_type in types.items()}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def explode_labelled_rows(
    label_col: str, rows: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator that emits one row per entry: its key as `label_col`, then its columns."""
    structs = [
        F.struct(
            lit(key).alias(label_col),
            *[value.alias(name) for name, value in columns.items()],
        )
        for key, columns in rows.items()
    ]
    return inline(array(*structs))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
