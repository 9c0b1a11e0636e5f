"""Rule-based quality filtering using cross-document line frequency.

Lines shared by many documents on a host, such as menus, footers and consent notices, are removed
as boilerplate. Documents that consist mostly of boilerplate are rejected.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_distinct,
    lower,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    transform,
    xxhash64,
)

from lodgewind.llm.corpus import (
    DOCUMENT_KEYS,
    join_annotations,
    text_key,
    sanitized_text,
    remove_lines,
)
from lodgewind.llm.measures import text_measures
from lodgewind.operators.joins import lookup
from lodgewind.runtime import store

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document filtering."""

    # Remove a line found in more than this many documents on its host, regardless of host size.
    max_line_documents: int = 5
    # Requirements a document must meet before and after boilerplate removal.
    min_words: int = 10
    min_remaining_percent: int = 25
    max_repeated_percent: int = 20


def _profile_documents(docs: DataFrame, host: str) -> DataFrame:
    """Compute each document's line hashes and text measures in a single pass."""
    alphanumeric = regexp_replace(lower(sanitized_text()), r"[^\p{L}\p{M}\p{N}\n]+", "")
    normalised = regexp_replace(alphanumeric, "[0-9]+", "0")
    return docs.select(
        "doc_id",
        text_key(col(host)),
        xxhash64(host).alias("host"),
        transform(split(normalised, "\n"), lambda line: xxhash64(line)).alias(
            "line_hash"
        ),
        text_measures(sanitized_text()).alias("measures"),
    ).select(
        *DOCUMENT_KEYS,
        "host",
        "line_hash",
        *[f"measures.{m}" for m in (*MEASURES, "line_words")],
    )


def _find_boilerplate_lines(
    profiles: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the positions of boilerplate lines for each document that has any."""
    lines = (
        profiles.select(
            *DOCUMENT_KEYS, "host", posexplode(arrays_zip("line_hash", "line_words"))
        )
        .filter("col.line_words > 0")
        .select(*DOCUMENT_KEYS, "host", "pos", "col.line_hash")
    )
    frequent_lines = (
        lines.groupBy("host", "line_hash")
        .agg(count_distinct("text_key").alias("documents"))
        .filter(col("documents") > limits.max_line_documents)
    )
    frequent_lines = store(frequent_lines.select("host", "line_hash"), "frequent-lines")
    return (
        lookup(lines, frequent_lines, ["host", "line_hash"], "semi")
        .groupBy(*DOCUMENT_KEYS)
        .agg(sort_array(collect_set("pos")).alias("removed_lines"))
    )


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove per-host boilerplate from `text` and add quality flags to every row of `docs`.

    Lines are compared ignoring case, whitespace, punctuation and symbols, with all numbers treated
    as equal. Exact duplicates count as one document, so that a widely duplicated page is not
    mistaken for boilerplate.

    Adds these columns, replacing any with the same name: the `MEASURES` of the original text (see
    `text_measures`), `removed_lines` (zero-based positions), `remaining_words`, `base_failed` (the
    original is too short or too repetitive), `depleted` (too little remains) and `kept` (neither).

    Null text stays null and, like empty text, has no words and is rejected. Null hosts are grouped
    as one host. Rows with a null or duplicate id are each evaluated on their own text and host.
    Texts are never truncated, and empty input returns an empty result.
    """
    profiles = store(_profile_documents(docs, host), "line-profiles")
    removed = coalesce("removed_lines", array())
    remaining_expr = aggregate(
        removed, "n_words", lambda acc, i: acc - col("line_words")[i]
    )
    n_words = col("n_words")
    n_remaining = col("remaining_words")
    too_repetitive = col("n_repeat_words") * 100 > n_words * limits.max_repeated_percent
    mostly_removed = n_remaining * 100 < n_words * limits.min_remaining_percent
    annotations = (
        lookup(profiles, _find_boilerplate_lines(profiles, limits), DOCUMENT_KEYS)
        .withColumns({"removed_lines": removed, "remaining_words": remaining_expr})
        .select(*DOCUMENT_KEYS, *MEASURES, "removed_lines", "remaining_words")
        .distinct()
        .withColumn("base_failed", (n_words < limits.min_words) | too_repetitive)
        .withColumn(
            "depleted",
            (n_remaining < n_words)
            & ((n_remaining < limits.min_words) | mostly_removed),
        )
        .withColumn("kept", ~col("base_failed") & ~col("depleted"))
    )
    return join_annotations(docs, annotations, col(host)).withColumn(
        "text", remove_lines(col("text"), col("removed_lines"))
    )
