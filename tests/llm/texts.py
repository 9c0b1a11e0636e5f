"""Synthetic documents and shared helpers for the text-processing tests."""

import random
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lodgewind.llm.statements import statement
from tests.compare import assert_rows_equal

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "Four words in all",
    "ÉCOLE école İstanbul ΟΔΟΣ 中文 😀 é a b a b a\x1cb a\x85b nul\x00byte",
    "#*$%&|<> ### | a|b\r\nsame line\r\nsame line\r\nsame line\n\n\nsame line",
    "la " * 40,
    "x" * 200_000,
]


def generate_text(seed, num_words):
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdfgklmnprstaeiou", k=6)) for _ in range(num_words)
    )


def replace_words(text, *positions):
    """Replace the words at the given positions with generated words."""
    words = text.split(" ")
    for position in positions:
        words[position] = generate_text(f"{position} {words[position]} {positions}", 1)
    return " ".join(words)


def tokenize_lowercase(text):
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def build_document_table(rows):
    """Build an Arrow table of documents from (doc_id, text[, source]) tuples."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None if text is None else "en",
            "source": source[0] if source else "site",
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def documents(spark, rows, *extra_columns):
    """Build a multi-partition documents DataFrame, with extra columns to test name collisions."""
    table = build_document_table(rows)
    for name in extra_columns:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def write_corpus(data_dir, rows, benchmark_texts=()):
    """Write the documents, benchmark and empty labels tables as Parquet and return the directory."""
    tables = {
        "documents": build_document_table(rows),
        "benchmark": pa.table(
            {
                "item_id": pa.array(range(len(benchmark_texts)), "int64"),
                "text": pa.array(benchmark_texts, "string"),
            }
        ),
        "labels": pa.schema(
            {"doc_id": pa.int64(), "quality": pa.int32()}
        ).empty_table(),
    }
    for name, table in tables.items():
        pq.write_table(table, Path(data_dir, f"{name}.parquet"))
    return str(data_dir)


def assert_matches_reference_sql(result, statement_name, data_dir):
    """Assert that the result matches the reference SQL run in DuckDB, on the columns the SQL returns."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        ids = [
            str(doc_id)
            for doc_id, in connection.sql("SELECT doc_id FROM documents").fetchall()
        ]
        checksums = {doc_id: zlib.crc32(doc_id.encode()) for doc_id in ids}
        connection.execute(f"CREATE MACRO crc32(id) AS (MAP {checksums})[id]")
        expected = connection.sql(statement(statement_name))
        assert_rows_equal(result.select(*expected.columns), expected.fetchall())


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
