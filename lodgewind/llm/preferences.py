"""Preference pair formatting for training, using only DataFrame functions.

The chosen and rejected conversations share a prefix of turns, which is rendered once as the
prompt. The remainder of each becomes a completion with a loss mask over the assistant's messages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    get,
    greatest,
    isnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lodgewind.operators.joins import lookup

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters (ChatML by default) and the role to train on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def header(self, message: Column) -> Column:
        """Return a message's role header, which is model input but excluded from the loss."""
        return concat(lit(self.before_role), message.role, lit(self.after_role))

    def body(self, message: Column) -> Column:
        """Return a message's text followed by the end delimiter."""
        return concat(message.text, lit(self.after_text))

    def render(self, messages: Column) -> Column:
        """Render an array of messages as a single string."""
        rendered = transform(messages, lambda m: concat(self.header(m), self.body(m)))
        return array_join(rendered, "")

    def mask(self, messages: Column) -> Column:
        """Return zero-based, end-exclusive character spans of `render(messages)` to train on."""

        def append_span(spans: Column, message: Column) -> Column:
            previous_end = coalesce(get(spans, size(spans) - 1).end, lit(0))
            start = previous_end + length(self.header(message))
            end = start + length(self.body(message))
            return concat(spans, array(struct(start.alias("start"), end.alias("end"))))

        spans = aggregate(
            messages, array().cast("array<struct<start: int, end: int>>"), append_span
        )
        loss_spans = zip_with(
            messages, spans, lambda m, s: when(m.role == self.trained_role, s)
        )
        return array_compact(loss_spans)


def _prepare_messages(turns: DataFrame, side: str, turns_per_part: int) -> DataFrame:
    return turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        greatest(floor(col("turn") / turns_per_part), lit(0)).alias("part"),
        lit(side).alias("side"),
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )


def _collect_pair_messages(messages: DataFrame) -> DataFrame:
    """Collect both sides' messages per pair and part, with the common prefix length as `shared`."""
    message = struct("turn", "role", "text")
    side_messages = [
        sort_array(collect_set(when(col("side") == side, message))).alias(side)
        for side in SIDES
    ]
    matches = zip_with(
        *SIDES, lambda a, b: a.role.eqNullSafe(b.role) & a.text.eqNullSafe(b.text)
    )
    prefix_length = array_position(array_append(matches, False), False) - 1
    return (
        messages.groupBy("conv_id", "part")
        .agg(*side_messages)
        .withColumn("shared", prefix_length.cast("int"))
    )


def _find_parts_after_divergence(messages: DataFrame) -> DataFrame:
    """Return the parts after the one where a pair's sides first differ, comparing text hashes."""
    multipart_ids = messages.filter("part > 0").select("conv_id").distinct()
    hashed = messages.withColumn("text", xxhash64("text"))
    parts = _collect_pair_messages(lookup(hashed, multipart_ids, ["conv_id"], "inner"))
    divergences = (
        parts.filter(col("shared") < greatest(*map(size, SIDES)))
        .groupBy("conv_id")
        .agg(F.min("part").alias("fork"))
    )
    return lookup(
        parts.select("conv_id", "part"), divergences, ["conv_id"], "inner"
    ).filter("part > fork")


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Pair two tables of `conv_id`, `turn`, `role` and `text` by `conv_id`, and render each pair.

    Returns `conv_id`, `part`, `prompt_turns`, `prompt`, the completions `chosen` and `rejected`,
    their loss masks `chosen_mask` and `rejected_mask` (see `ChatTemplate.mask`), and `trainable`
    (both masks are non-empty). Each pair is a single row (part 0) unless its turn numbers reach
    `turns_per_part`. Longer pairs are split so that no conversation has to fit in one task;
    concatenate their texts in `part` order.

    Identical conversations go entirely into the prompt, and an unmatched one into its completion.
    Duplicate rows count once. Null turn numbers sort first, with ties broken by role and text. Null
    roles become "unknown" and null texts become empty. Rows with a null `conv_id` and extra columns
    are ignored. Texts are never truncated, and empty input returns an empty result.
    """
    messages = _prepare_messages(chosen, "chosen", turns_per_part).union(
        _prepare_messages(rejected, "rejected", turns_per_part)
    )
    prompt_turns = col("prompt_turns")
    parts = (
        _collect_pair_messages(messages)
        .join(_find_parts_after_divergence(messages), ["conv_id", "part"], "left")
        .withColumn("prompt_turns", when(isnull("fork"), col("shared")).otherwise(0))
        .withColumn("prompt", F.slice("chosen", 1, prompt_turns))
        .withColumns(
            {side: F.slice(side, prompt_turns + 1, size(side)) for side in SIDES}
        )
    )
    return parts.select(
        "conv_id",
        "part",
        "prompt_turns",
        *[template.render(col(name)).alias(name) for name in ("prompt", *SIDES)],
        *[template.mask(col(side)).alias(f"{side}_mask") for side in SIDES],
    ).withColumn("trainable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0))
