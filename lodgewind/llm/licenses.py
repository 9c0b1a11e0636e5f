"""License detection with prioritised signature rules, using only built-in DataFrame functions.

Each text is read once, with no shuffle. Rules are prefiltered so that only those whose keyword
occurs in the text are applied. Each word is prefixed with its index before matching
(" 0:all 1:rights 2:reserved "), so start and end positions can be parsed from the matched string.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from lodgewind.llm.corpus import sanitized_text
from lodgewind.llm.expressions import array_literal, let
from lodgewind.llm.license_rules import RULES, Rule

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_SCHEMA = "rule: int, label: string, keyword: string, priority: int, confidence: double, regex: string"
_DISTANCES = [1, 4, 16, 64, 256, 1024]


def _extract_words(text: Column) -> Column:
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _candidate_rules(words: Column, rules: Sequence[Rule]) -> Column:
    """Return the rules whose keyword is in `words`, each with a regex for index-prefixed words."""
    regexes = [
        f" (?:{rule.pattern})".replace(" ", r" \d+:") + "(?= )" for rule in rules
    ]
    rows = [
        {**rule._asdict(), "rule": i, "regex": regexes[i]}
        for i, rule in enumerate(rules)
    ]
    all_rules = array_literal(rows, f"array<struct<{_RULE_SCHEMA}>>")
    keywords = array_literal(sorted({rule.keyword for rule in rules}), "array<string>")

    def filter_rules(found_keywords: Column) -> Column:
        candidates = F.filter(
            all_rules, lambda rule: array_contains(found_keywords, rule.keyword)
        )
        return when(size(found_keywords) > 0, candidates).otherwise(array())

    return let(array_intersect(words, keywords), filter_rules)


def _parse_word_index(indexed_word: Column) -> Column:
    return trim(substring_index(indexed_word, ":", 1)).cast("bigint")


def _find_matches(words: Column, candidate_rules: Column) -> Column:
    """Return all matches of the given rules, sorted by start position."""

    def apply_rule(rule: Column, indexed_text: Column) -> Column:
        return transform(
            regexp_extract_all(indexed_text, rule.regex, 0),
            lambda match: struct(
                _parse_word_index(match).alias("first_word"),
                _parse_word_index(substring_index(match, " ", -1)).alias("last_word"),
                *[
                    rule[name].alias(name)
                    for name in ("rule", "label", "priority", "confidence")
                ],
            ),
        )

    def apply_all_rules(indexed_text: Column) -> Column:
        return sort_array(
            flatten(
                transform(candidate_rules, lambda rule: apply_rule(rule, indexed_text))
            )
        )

    indexed_words = transform(
        words, lambda word, i: concat_ws(":", i.cast("string"), word)
    )
    text = concat(lit(" "), concat_ws(" ", indexed_words), lit(" "))
    return let(when(size(candidate_rules) > 0, text), apply_all_rules)


def _suppresses(other: Column, match: Column) -> Column:
    overlaps = (other.first_word <= match.last_word) & (
        other.last_word >= match.first_word
    )
    contains = (other.first_word <= match.first_word) & (
        other.last_word >= match.last_word
    )
    is_longer = other.last_word - other.first_word > match.last_word - match.first_word
    wins_tiebreak = contains & (is_longer | (other.rule < match.rule))
    return when(other.priority == match.priority, wins_tiebreak).otherwise(
        overlaps & (other.priority > match.priority)
    )


def _drop_suppressed_matches(matches: Column) -> Column:
    """Drop matches that are suppressed by another match.

    Each match is compared only with its neighbours in the array, up to an index distance at which
    no two matches overlap.
    """
    last_index = size(matches) - 1

    def has_no_overlaps(distance: Column) -> Column:
        def overlaps_at_distance(match: Column, i: Column) -> Column:
            return get(matches, i + distance).first_word <= match.last_word

        return size(F.filter(matches, overlaps_at_distance)) == 0

    def filter_matches(distance: Column) -> Column:
        def is_unsuppressed(match: Column, i: Column) -> Column:
            neighbours = sequence(
                greatest(i - distance, lit(0)), least(i + distance, last_index)
            )
            return ~exists(neighbours, lambda j: _suppresses(matches[j], match))

        return F.filter(matches, is_unsuppressed)

    return let(
        coalesce(array_min(F.filter(lit(_DISTANCES), has_no_overlaps)), last_index),
        filter_matches,
    )


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Annotate every row of `docs` with the license statements found in its `text`.

    Adds the following columns, replacing any with the same names:

    - `n_words`, and `matches`: every rule match, with its zero-based `first_word` and `last_word`
      and the index, label, priority and confidence of its `rule`.
    - `detections`: the unsuppressed matches. A match is suppressed by an overlapping match of
      higher priority, or by a match of equal priority that contains it; for identical spans the
      earlier rule takes precedence. Unlabelled rules only suppress other matches.
    - `labels`: the detections' distinct labels, sorted; `score`: their highest confidence, or 0.

    Rows are scanned independently, so ids and duplicates have no effect. Null text is treated as
    empty. Texts are never truncated, and empty input returns an empty result.
    """

    def scan_words(words: Column) -> Column:
        matches = let(
            _candidate_rules(words, rules),
            lambda candidates: _find_matches(words, candidates),
        )
        return struct(
            size(words).cast("bigint").alias("n_words"), matches.alias("found")
        )

    detections = F.filter(
        _drop_suppressed_matches(col("matches")), lambda match: match.label.isNotNull()
    )
    return (
        docs.withColumn("matches", let(_extract_words(sanitized_text()), scan_words))
        .withColumns(
            {"n_words": col("matches.n_words"), "matches": col("matches.found")}
        )
        .withColumn("detections", detections)
        .withColumn("labels", sort_array(array_distinct("detections.label")))
        .withColumn("score", coalesce(array_max("detections.confidence"), lit(0.0)))
    )
