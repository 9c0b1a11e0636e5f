"""Line deduplication with a log-template parse tree, using only DataFrame functions.

As in Drain (He, Zhu, Zheng and Lyu, 2017), a fixed-depth tree assigns each line to a leaf by its
token count and leading tokens, and the lines in a leaf are generalised into templates. Drain
processes lines sequentially, so its result depends on input order. Here a line's template keeps
the fields with the highest support (document count for the same leaf, position and token), and the
other fields are variable. This needs only grouped counts, regardless of leaf size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    exists,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lodgewind.llm.corpus import DOCUMENT_KEYS, join_annotations, text_key, remove_lines
from lodgewind.llm.expressions import let
from lodgewind.operators.columns import union_by_name
from lodgewind.operators.joins import broadcast_if_small, lookup
from lodgewind.runtime import store, materialise_with_metrics

# Tokens containing a digit (numbers, dates, addresses, ids) are masked as variables up front.
_NUMERIC_TOKEN_PATTERN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
WILDCARD = "<*>"
# Leaves with up to this many tokens are pre-filtered in a single row and ranked in a single task.
# Larger leaves are ranked with a distributed aggregation.
MAX_SCREENED_TOKENS = 20_000


@dataclass(frozen=True)
class ParseTreeConfig:
    """Parse tree depth and limits on template generalisation."""

    leading_tokens: int = 2
    # Minimum number and fraction of fields that must match for lines to share a template.
    min_constant_fields: int = 4
    min_constant_share: float = 0.6


def _mask_numeric_tokens(line: Column) -> Column:
    """Replace numeric tokens with wildcards, except in data-only lines with no other words."""
    masked = regexp_replace(line, _NUMERIC_TOKEN_PATTERN, WILDCARD)
    return when(line.rlike("[0-9]") & masked.rlike(r"\p{L}"), masked).otherwise(line)


def _parse_lines(docs: DataFrame, config: ParseTreeConfig) -> DataFrame:
    """Return one row per non-blank line, with its `position`, `leaf` and hashed token `fields`."""

    def parse_tokens(tokens: Column) -> Column:
        length = size(tokens)
        leaf = xxhash64(length, F.slice(tokens, 1, config.leading_tokens))
        fields = transform(tokens, lambda token: F.hash(token))
        return struct(
            leaf.alias("leaf"), length.alias("length"), fields.alias("fields")
        )

    tokens = regexp_extract_all(_mask_numeric_tokens(col("line")), lit(r"\S+"), 0)
    return (
        docs.select("doc_id", text_key(), "text")
        .select(
            *DOCUMENT_KEYS, posexplode(split("text", "\n")).alias("position", "line")
        )
        .filter(col("line").rlike(r"\S"))
        .withColumn("parsed", let(tokens, parse_tokens))
        .select(*DOCUMENT_KEYS, "position", "parsed.*")
        .withColumn("variant", xxhash64("leaf", "fields"))
    )


def _constant_field_count(length: Column, config: ParseTreeConfig) -> Column:
    """Return the number of constant fields in the template for a line of `length` tokens."""
    min_by_share = ceil(length * config.min_constant_share)
    return greatest(min_by_share, lit(config.min_constant_fields)).cast("int")


def _find_candidate_lines(lines: DataFrame, config: ParseTreeConfig) -> DataFrame:
    """Return the lines of leaves in which distinct lines could share a template.

    To share a template, a line must share each of its constant fields with another line. If no line
    in a leaf shares enough fields, each distinct line has its own template and needs no ranking.
    """

    def encode_positions(fields: Column) -> Column:
        return transform(fields, lambda field, position: field.bitwiseXOR(position))

    def find_duplicates(values: Column) -> Column:
        return array_distinct(
            F.filter(values, lambda value, i: value == get(values, i - 1))
        )

    def has_candidate_variant(shared: Column) -> Column:
        required = _constant_field_count(col("length"), config)
        return exists(
            "variants", lambda v: size(array_intersect(shared, v)) >= required
        )

    return (
        lines.groupBy("leaf", "length")
        .agg(
            collect_set(encode_positions(col("fields"))).alias("variants"),
            collect_list(struct("variant", "text_key", "fields")).alias("lines"),
        )
        .filter(
            let(
                let(sort_array(flatten("variants")), find_duplicates),
                has_candidate_variant,
            )
        )
        .select("leaf", inline("lines"))
    )


def _explode_variant_tokens(lines: DataFrame) -> DataFrame:
    """Return one row per token of each `variant` (a distinct line within a leaf)."""
    return (
        lines.groupBy("variant", "leaf", "fields")
        .agg(count_distinct("text_key").alias("documents"))
        .select(
            "variant", "leaf", "documents", posexplode("fields").alias("place", "field")
        )
        .withColumn("value", xxhash64("leaf", "place", "field"))
    )


def _rank_fields_by_support(support: Column) -> Column:
    """Aggregate a variant's fields into an array sorted by descending support."""
    return sort_array(collect_list(struct(-support, "place", "value"))).alias("ranked")


def _rank_fields_in_small_leaves(
    lines: DataFrame, leaves: DataFrame, config: ParseTreeConfig
) -> DataFrame:
    """Return each candidate variant's `ranked` fields, using a single shuffle by leaf."""
    leaf_lines = lines.join(leaves.hint("shuffle_hash"), "leaf", "semi")
    return (
        _explode_variant_tokens(_find_candidate_lines(leaf_lines, config))
        .withColumn(
            "support", F.sum("documents").over(Window.partitionBy("leaf", "value"))
        )
        .groupBy("leaf", "variant")
        .agg(_rank_fields_by_support(col("support")))
        .drop("leaf")
    )


def _rank_fields_in_large_leaves(lines: DataFrame) -> DataFrame:
    """Return each variant's `ranked` fields without shuffling a whole leaf to one task."""
    tokens = _explode_variant_tokens(lines)
    counts = (
        tokens.groupBy("value")
        .agg(F.sum("documents").alias("support"))
        .filter("support > 1")
    )
    support = coalesce("support", lit(1))
    return (
        lookup(tokens, counts, ["value"])
        .groupBy("variant")
        .agg(_rank_fields_by_support(support))
    )


def _build_templates(ranked: DataFrame, config: ParseTreeConfig) -> DataFrame:
    """Hash the highest-support fields of each `variant` into its `template`."""
    constants = F.slice(
        "ranked.value", 1, _constant_field_count(size("ranked"), config)
    )
    return ranked.select("variant", xxhash64(sort_array(constants)).alias("template"))


def _find_recurring_lines(
    docs: DataFrame, config: ParseTreeConfig, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return lines with a recurring template, excluding its first document if `keep_first`."""
    lines = store(_parse_lines(docs, config), "parsed-lines")
    is_recurring = (count_distinct("text_key") >= min_documents).alias("recurs")
    has_multiple_variants = (F.min("variant") != F.max("variant")).alias("varied")
    # A template cannot occur in more documents than its leaf, which rules out most lines early.
    leaves = lines.groupBy("leaf").agg(
        is_recurring, has_multiple_variants, F.sum("length").alias("tokens")
    )
    is_large = col("tokens") > MAX_SCREENED_TOKENS
    leaves, metrics = materialise_with_metrics(
        leaves.filter(col("recurs") | is_large), "busy-leaves", large=count_if(is_large)
    )

    def join_large_leaves(leaf_stats: DataFrame, how: str) -> DataFrame:
        large_leaves = broadcast_if_small(
            leaf_stats.filter(is_large).select("leaf"), metrics["large"]
        )
        return lookup(lines, large_leaves, ["leaf"], how)

    candidate_leaves = leaves.filter("recurs AND varied")
    rankings = [
        _rank_fields_in_small_leaves(
            join_large_leaves(leaves, "anti"), candidate_leaves, config
        ),
        _rank_fields_in_large_leaves(join_large_leaves(candidate_leaves, "semi")),
    ]
    # Materialise the two rankings sequentially so their shuffle files are never on disk together.
    variant_templates = union_by_name(
        store(_build_templates(ranked, config), "voted-templates")
        for ranked in rankings
    )

    lines = lookup(
        lookup(lines, leaves.filter("recurs"), ["leaf"], "semi"),
        variant_templates,
        ["variant"],
    )
    template = coalesce("template", "variant").alias("template")
    lines = store(lines.select(*DOCUMENT_KEYS, "position", template), "line-templates")
    first_text_key = F.min(struct(isnull("doc_id"), *DOCUMENT_KEYS)).text_key.alias(
        "first_text"
    )
    templates = (
        lines.groupBy("template").agg(is_recurring, first_text_key).filter("recurs")
    )
    lines = lookup(lines, templates, ["template"], "inner")
    return lines.filter("text_key != first_text") if keep_first else lines


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    config: ParseTreeConfig = ParseTreeConfig(),
) -> DataFrame:
    """Remove lines from `text` whose template recurs across documents, keeping every row.

    A template recurs if it appears in at least `min_documents` distinct texts. With `keep_first`,
    its lines are kept in the text with the smallest `doc_id`, so no passage is lost entirely. Exact
    duplicates count as one text and get the same result; deduplicate them at the document level.

    Adds or replaces `dropped_lines`, the zero-based positions of the removed lines. Blank lines and
    lines repeated only within one text are kept. Null text stays null; a text with every line
    removed becomes empty. Null ids sort last, and rows with duplicate ids are evaluated separately.
    Texts are never truncated, and empty input returns an empty result.
    """
    dropped_lines = (
        _find_recurring_lines(docs, config, min_documents, keep_first)
        .groupBy(*DOCUMENT_KEYS)
        .agg(sort_array(collect_set("position")).alias("dropped_lines"))
    )
    return (
        join_annotations(docs, dropped_lines)
        .withColumn("dropped_lines", coalesce("dropped_lines", array()))
        .withColumn("text", remove_lines(col("text"), col("dropped_lines")))
    )
