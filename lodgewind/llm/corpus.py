"""Helpers for reading corpus tables and joining annotations back to their documents.

Operators compute annotations from hashes and counts, so texts are shuffled at most once. The join
key is `doc_id` plus a hash of the text. Rows with a null or duplicate id are therefore still
annotated according to their own text, and duplicate rows get the same annotation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    lit,
    make_valid_utf8,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lodgewind.llm.expressions import let
from lodgewind.operators.joins import lookup

DOCUMENT_KEYS = ("doc_id", "text_key")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `conversations`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return `text` with invalid UTF-8 bytes replaced and nulls converted to empty strings."""
    return coalesce(make_valid_utf8("text"), lit(""))


def text_key(*scope_cols: Column) -> Column:
    """Hash `text` into a key shared by exact duplicates, optionally scoped (by host, say)."""
    return xxhash64(coalesce("text", lit("")), *scope_cols).alias("text_key")


def join_annotations(
    docs: DataFrame, annotations: DataFrame, *scope_cols: Column
) -> DataFrame:
    """Left-join `docs` to `annotations`, which must be unique on `DOCUMENT_KEYS`.

    Annotation columns replace existing columns of the same name and are null for unmatched rows.
    """
    annotation_cols = [
        name for name in annotations.columns if name not in DOCUMENT_KEYS
    ]
    keyed_docs = docs.drop(*annotation_cols).select(
        "doc_id", text_key(*scope_cols), struct("*").alias("_row")
    )
    return lookup(keyed_docs, annotations, DOCUMENT_KEYS).select(
        "_row.*", *annotation_cols
    )


def remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at the given zero-based positions from a text."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return when(
        size(positions) > 0, let(split(text, "\n"), join_remaining_lines)
    ).otherwise(text)
