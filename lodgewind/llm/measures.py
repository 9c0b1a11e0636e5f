"""Per-document text metrics: length, character class counts and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from lodgewind.llm.arrays import (
    distinct,
    is_first_in_text,
    list_array,
    mix64,
    segment_positions,
    segment_sums,
    window_hashes,
    salt_hashes_by_text,
)
from lodgewind.llm.words import Words, apply_text_udf
from lodgewind.runtime import register_module_by_value

register_module_by_value(__name__)

REPEAT_WINDOW = 5

CHARACTER_COUNTS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".,;:",
    "n_exclamations": "!?",
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_distinct_words",
    "n_repeat_words",
    *CHARACTER_COUNTS,
)


def _count_repeated_words(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by a window repeated within that text."""
    starts = np.flatnonzero(
        segment_positions(counts) + REPEAT_WINDOW <= np.repeat(counts, counts)
    )
    windows = salt_hashes_by_text(window_hashes(hashes, range(REPEAT_WINDOW)), counts)[
        starts
    ]
    _, ranks = distinct(windows)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[
        starts[np.bincount(ranks)[ranks] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return segment_sums(is_repeated, counts)


def _compute_text_metrics(texts: pa.Array) -> pa.StructArray:
    lines = pc.split_pattern(texts, "\n")
    line_counts = lines.value_lengths().to_numpy()
    line_words = Words.split(lines.flatten())
    words = Words(
        line_words.spellings,
        line_words.index,
        segment_sums(line_words.counts, line_counts),
    )
    hashes = words.hashes()

    has_words = line_words.counts > 0
    n_lines = segment_sums(has_words, line_counts)
    line_ids = (
        lines.flatten()
        .dictionary_encode()
        .indices.to_numpy()[has_words]
        .astype(np.uint64)
    )
    columns = {
        "n_words": words.counts,
        "word_chars": segment_sums(words.lengths(), words.counts),
        "n_lines": n_lines,
        "n_dup_lines": segment_sums(
            ~is_first_in_text(mix64(line_ids), n_lines), n_lines
        ),
        "n_distinct_words": segment_sums(
            is_first_in_text(hashes, words.counts), words.counts
        ),
        "n_repeat_words": _count_repeated_words(hashes, words.counts),
        **{
            name: words.count_characters(chars)
            for name, chars in CHARACTER_COUNTS.items()
        },
        "line_words": list_array(line_words.counts, line_counts),
    }
    return pa.record_batch(columns).to_struct_array()


def text_measures(text: Column) -> Column:
    """Return a struct of `COUNT_COLUMNS` and `line_words` (words per line) for a non-null text.

    Words are split on ASCII whitespace and lines on line feeds. `n_lines` counts non-blank lines,
    and `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words` counts the words
    in five-word windows that occur at least twice, including the first occurrence.
    """
    fields = ", ".join(f"{name}: bigint" for name in COUNT_COLUMNS)
    return apply_text_udf(
        _compute_text_metrics, text, f"struct<{fields}, line_words: array<bigint>>"
    )
