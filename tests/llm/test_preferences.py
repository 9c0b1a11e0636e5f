"""Test preference pairs against hand-computed prompts and masks. All chat turns are synthetic."""

import re
from collections import defaultdict

import pytest

from lodgewind.llm.preferences import ChatTemplate, format_preferences
from tests.llm.texts import get_physical_plan

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate("[", "]", ";", trained_role="bot")
LONG_TEXT = "ü" * 300_000

CHOSEN = {
    1: [("user", "hi 😀"), ("bot", "hello"), ("user", "and?"), ("bot", "good 😀")],
    2: [("user", "a"), ("bot", "b"), ("user", "same"), ("bot", "again"), ("user", "z")],
    3: [("user", "twin"), ("bot", "twin")],
    4: [("user", "alone"), ("bot", LONG_TEXT)],
    5: [(None, None), ("bot", "short")],
}
REJECTED = {
    1: [*CHOSEN[1][:3], ("bot", "bad")],
    2: [("user", "a"), ("bot", "B"), *CHOSEN[2][2:]],
    3: CHOSEN[3],
    5: [(None, ""), ("bot", "short"), ("bot", "and more")],
    6: [("bot", "")],
}
# The prompt, the chosen and rejected completions, and the text selected by each loss mask.
EXPECTED = {
    1: (
        "[user]hi 😀;[bot]hello;[user]and?;",
        "[bot]good 😀;",
        "[bot]bad;",
        "good 😀;",
        "bad;",
    ),
    2: (
        "[user]a;",
        "[bot]b;[user]same;[bot]again;[user]z;",
        "[bot]B;[user]same;[bot]again;[user]z;",
        "b;again;",
        "B;again;",
    ),
    3: ("[user]twin;[bot]twin;", "", "", "", ""),
    4: ("", f"[user]alone;[bot]{LONG_TEXT};", "", f"{LONG_TEXT};", ""),
    5: ("[unknown];[bot]short;", "", "[bot]and more;", "", "and more;"),
    6: ("", "", "[bot];", "", ";"),
    7: ("[user]first;[bot]tie a;[bot]tie b;", "", "", "", ""),
}


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    rows += [(7, 0, "bot", "tie b"), (7, 0, "bot", "tie a"), (7, None, "user", "first")]
    rows += [rows[0], (None, 0, "user", "stray")]
    return spark.createDataFrame(rows[::-1], TURN_SCHEMA).selectExpr(
        "*", "1 AS side", "2 AS chosen"
    )


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_uses_common_prefix_as_prompt(spark, turns_per_part):
    turn_dfs = create_turns_df(spark, CHOSEN), create_turns_df(spark, REJECTED)
    pairs = format_preferences(*turn_dfs, TEMPLATE, turns_per_part)
    assert not re.search("EvalPython|InArrow|InPandas", get_physical_plan(pairs))
    parts_by_id = defaultdict(list)
    for row in pairs.orderBy("part").collect():
        target_texts = [
            "".join(row[side][start:end] for start, end in row[f"{side}_mask"])
            for side in ("chosen", "rejected")
        ]
        assert row.trainable == all(
            target_texts
        ) and row.prompt_turns == row.prompt.count(";")
        parts_by_id[row.conv_id].append(
            (row.prompt, row.chosen, row.rejected, *target_texts)
        )
    assert len(parts_by_id[2]) == -(-5 // turns_per_part)
    actual = {
        conv_id: tuple(map("".join, zip(*parts, strict=True)))
        for conv_id, parts in parts_by_id.items()
    }
    assert actual == EXPECTED


def test_empty_inputs_produce_no_pairs(spark):
    empty_df = spark.createDataFrame([], TURN_SCHEMA)
    assert format_preferences(empty_df, empty_df).collect() == []
