"""Predefined queries that each apply one operator to a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    sort_array,
)

from lodgewind.llm import bpe, shards
from lodgewind.llm.corpus import read_table
from lodgewind.llm.decontamination import flag_contamination
from lodgewind.llm.language_model import score_texts
from lodgewind.llm.license_rules import RULES
from lodgewind.llm.licenses import scan_licenses
from lodgewind.llm.line_templates import drop_template_lines
from lodgewind.llm.near_duplicates import group_near_duplicates
from lodgewind.llm.quality_model import classify_quality
from lodgewind.llm.quality_rules import MEASURES, apply_quality_rules
from lodgewind.llm.vocabulary import Vocabulary
from lodgewind.runtime import new_scratch_path

# Phrases that are always reported, even when a more specific match suppresses them.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
# Documents are assigned to folds by id: one is held out from training, one tunes the weights.
FOLDS, HELD_OUT_FOLD, TUNING_FOLD = 7, 2, 3


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """The vocabulary `word_bpe_49k.json` of a folder, by default the one in `TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary(os.path.join(directory, "word_bpe_49k.json"))


def _concat_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of its `BASE_PHRASES` matches."""
    base_rule_ids = [i for i, rule in enumerate(RULES) if rule.pattern in BASE_PHRASES]
    return (
        scan_licenses(read_table(spark, data_dir, "documents"))
        .withColumn(
            "base", F.filter("matches", lambda match: match.rule.isin(base_rule_ids))
        )
        .select(
            "doc_id",
            "n_words",
            size("base").cast("bigint").alias("n_base"),
            array_min("base.first_word").alias("first_word"),
            array_max("base.first_word").alias("last_word"),
            _concat_distinct_labels(col("base.label")).alias("base_labels"),
            _concat_distinct_labels(concat("base.label", "labels")).alias("labels"),
            "score",
            size("detections").alias("n_detections"),
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using `source` as the host and `lang` as the path."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels, host="source", path="lang")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    deduplicated = drop_template_lines(read_table(spark, data_dir, "documents"))
    n_dropped = size("dropped_lines").cast("bigint").alias("n_dropped_lines")
    return deduplicated.select("doc_id", "text", n_dropped, "dropped_lines")


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram (`score`) and unigram (`base_score`) log10 probability."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    docs = read_table(spark, data_dir, "documents")
    return score_texts(
        docs, trains=fold != HELD_OUT_FOLD, tunes=fold == TUNING_FOLD
    ).selectExpr(
        "doc_id",
        "NOT trains AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def round_trip_digests(decoded: DataFrame) -> DataFrame:
    """Return `doc_id` and `token_ids`, with the token count and hashes of the ids and `text`."""
    ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return decoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip_digests(bpe.round_trip(docs, load_word_vocabulary())).drop(
        "token_ids"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("overlaps").cast("bigint").alias("n_overlaps"),
        array_min("overlaps.first_word").alias("first_word"),
        array_max("overlaps.last_word").alias("last_word"),
        sort_array(array_distinct("overlaps.item_id")).alias("item_ids"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one retained."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text measures, boilerplate statistics and quality flags."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *MEASURES,
        "base_failed",
        "kept",
        size("removed_lines").cast("bigint").alias("n_removed_lines"),
        "remaining_words",
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenized documents as shards, then read them back and summarise each record."""
    vocabulary = load_word_vocabulary()
    output_dir = new_scratch_path(spark, "training-shards")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    end_token = vocabulary.special_ids["<|endoftext|>"]
    encoded = bpe.encode(docs, vocabulary, as_bytes=True)
    shards.write_shards(
        encoded, output_dir, end_token, token_bytes=vocabulary.token_bytes
    )
    n_tokens = expr(f"length(token_ids) div {vocabulary.token_bytes}")
    return (
        shards.read_sequences(spark, output_dir)
        .withColumns({"n_tokens": n_tokens, "sha256": sha2("token_ids", 256)})
        .drop("token_ids")
        .join(shards.sequence_documents(spark, output_dir), "sequence")
    )
