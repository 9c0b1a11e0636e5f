"""From raw documents to token ids: clean, deduplicate, decontaminate and encode a corpus.

    python corpus_pipeline.py DATA OUTPUT

Each stage takes a session, the previous stage's output and the data directory. Its result is
materialised as Parquet, so losing an executor never recomputes more than one stage.

Every stage processes texts without truncation, ignores columns outside the `documents` schema, and
returns an empty result for empty input. Rows are never dropped for a null id, language or source.
Duplicate rows are treated identically until near-deduplication keeps one of them.

Stages that run Python apply `SMALL_ARROW_BATCH_SETTINGS` unless the session already has a batch
size configured.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from lodgewind.llm import bpe
from lodgewind.llm.corpus import read_table
from lodgewind.llm.decontamination import flag_contamination
from lodgewind.llm.line_templates import drop_template_lines
from lodgewind.llm.near_duplicates import drop_near_duplicates
from lodgewind.llm.quality_rules import apply_quality_rules
from lodgewind.llm.queries import round_trip_digests, load_word_vocabulary
from lodgewind.runtime import SMALL_ARROW_BATCH_SETTINGS, apply_defaults, store
from lodgewind.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _update_char_counts(docs: DataFrame, removed_lines_col: str) -> DataFrame:
    """Recompute `n_chars` for texts with removed lines and select the `documents` columns."""
    n_chars = when(size(removed_lines_col) > 0, length("text")).otherwise(
        col("n_chars")
    )
    return docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Strip per-source boilerplate; drop null, short, repetitive and boilerplate-heavy texts."""
    apply_defaults(spark, SMALL_ARROW_BATCH_SETTINGS)
    return _update_char_counts(
        apply_quality_rules(docs).filter("kept"), "removed_lines"
    )


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that match a recurring template, and drop documents left blank as a result."""
    became_blank = (size("dropped_lines") > 0) & ~col("text").rlike(r"\S")
    return _update_char_counts(
        drop_template_lines(docs).filter(~became_blank), "dropped_lines"
    )


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster, and all texts that are null or wordless."""
    apply_defaults(spark, SMALL_ARROW_BATCH_SETTINGS)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    apply_defaults(spark, SMALL_ARROW_BATCH_SETTINGS)
    flagged = flag_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return flagged.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return token ids with digests of the ids and the decoded text. Null texts have no tokens."""
    apply_defaults(spark, SMALL_ARROW_BATCH_SETTINGS)
    return round_trip_digests(
        bpe.round_trip(docs.select("doc_id", "text"), load_word_vocabulary())
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
