"""Readers and writers for the input tables, each a Parquet file or directory `<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, when

from lodgewind.operators.columns import literal_table, require_columns
from lodgewind.schemas import INPUT_TABLES, to_ddl
from lodgewind.sources.folders import Folder


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, skipping schema inference."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_checked_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table for loading, failing fast if a declared column is missing."""
    require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), INPUT_TABLES[name]
    )
    return read_input(spark, data_dir, name)


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # The file source treats a plain path as a directory; a glob also matches a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def read_if_present(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read an input table with `schema`, or return an empty DataFrame if it does not exist."""
    if not Folder(spark, data_dir).holds(f"{name}.parquet"):
        return literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def append_input(
    rows: DataFrame,
    data_dir: str,
    name: str,
    *extra_columns: str,
    outdated: Column | None = None,
    **writer_options: str,
) -> DataFrame:
    """Append rows to an input table, including any `extra_columns`, and return the written rows.

    Generates the table's id (its first column). New ids are greater than all existing ids and
    increase in the order of `rows`, with gaps. `outdated` rows get ids below all existing ids.
    """
    spark, (id_column, *_) = rows.sparkSession, INPUT_TABLES[name]
    ids = read_if_present(spark, data_dir, name, f"{id_column} bigint")
    min_id, max_id = (
        bound or 0 for bound in ids.agg(F.min(id_column), F.max(id_column)).first()
    )
    id_offset = monotonically_increasing_id() + 1
    new_id = max_id + id_offset
    if outdated is not None:
        new_id = when(outdated, min_id - id_offset).otherwise(new_id)
    rows_with_ids = rows.withColumn(id_column, new_id).select(
        *[
            col(column).cast(sql_type)
            for column, sql_type in INPUT_TABLES[name].items()
        ],
        *extra_columns,
    )
    path = f"{data_dir}/{name}.parquet"
    rows_with_ids.write.options(**writer_options).mode("append").parquet(path)
    stored = spark.read.schema(rows_with_ids.schema).parquet(path)
    return stored.filter(~col(id_column).between(min_id, max_id))
