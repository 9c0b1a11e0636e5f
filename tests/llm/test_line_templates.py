"""Test the template tree against handwritten cases and a brute-force reference."""

import math
import random
import re
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest

from lodgewind.llm import line_templates
from lodgewind.llm.line_templates import drop_template_lines
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    replace_words,
)
from tests.sessions import settings

PASSAGE = generate_text("passage", 70)


def brute_force_template_lines(rows, min_documents):
    """Map each text to the positions of lines whose template occurs in at least `min_documents` texts."""
    occurrences, variant_texts = [], defaultdict(set)
    for text in {text for _, text in rows if text}:
        for position, line in enumerate(text.split("\n")):
            tokens = re.findall(r"\S+", line, re.ASCII)
            masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
            if tokens := masked if any(map(str.isalpha, "".join(masked))) else tokens:
                leaf = (len(tokens), *tokens[:2])
                variant = tuple(
                    (leaf, index, token) for index, token in enumerate(tokens)
                )
                occurrences.append((text, position, variant))
                variant_texts[variant].add(text)
    support = Counter(
        field for v, texts in variant_texts.items() for field in v for _ in texts
    )

    def get_template(variant):
        num_fields = max(math.ceil(len(variant) * 0.6), 4)
        return frozenset(sorted(variant, key=support.get, reverse=True)[:num_fields])

    template_texts = defaultdict(set)
    dropped = defaultdict(list)
    for variant, texts in variant_texts.items():
        template_texts[get_template(variant)] |= texts
    for text, position, variant in occurrences:
        if len(template_texts[get_template(variant)]) >= min_documents:
            dropped[text].append(position)
    return dropped


@pytest.fixture(scope="module")
def texts(spark):
    # Synthetic bylines and log lines.
    rows = [
        (n, f"Posted by {generate_text(-n, 1)} in the ski forum\n{generate_text(n, 9)}")
        for n in range(1, 5)
    ]
    rows += [
        (n, f"{generate_text(n, 9)}\n\n10.0.0.{n} GET /item/{n * 31} ok")
        for n in range(5, 8)
    ]
    rows += [
        (n, f"{replace_words(PASSAGE, n * 3)}\n{generate_text(n, 9)}")
        for n in range(10, 15)
    ]
    rows += [
        (n, f"Of the {generate_text(n, 1)}\nOf the {generate_text(n, 6)}\n{n} {n + 1}")
        for n in range(20, 26)
    ]
    rows += [(n, "a copied page\na copied page") for n in range(30, 36)]
    rows += [
        (None, "Posted by someone in the ski forum"),
        (40, None),
        (40, ""),
        rows[2],
    ]
    rows += [
        (41, "\n".join(f"10.1.1.{n} GET /{n} ok" for n in range(30_000)) + "\nthe end")
    ]
    result = drop_template_lines(
        documents(spark, rows, "line", "dropped_lines", "position")
    )
    assert not re.search("Python|Arrow", get_physical_plan(result))
    texts_by_id = defaultdict(list)
    for row in result.collect():
        assert row.line == row.position == "extra"
        texts_by_id[row.doc_id].append(row.text)
    return dict(rows), texts_by_id


def test_lines_differing_in_variable_fields_are_kept_only_in_first_document(texts):
    before, after = texts
    for first_id, other_ids in [(1, [2, 4]), (5, [6, 7]), (10, [11, 12, 13, 14])]:
        assert after[first_id] == [before[first_id]]
        assert all(
            after[n] in ([generate_text(n, 9)], [f"{generate_text(n, 9)}\n"])
            for n in other_ids
        )


def test_preserves_prose_numeric_lines_and_duplicate_documents(texts):
    before, after = texts
    assert all(after[n] == [before[n]] for n in [*range(20, 26), *range(30, 36)])


def test_handles_null_empty_duplicate_and_large_rows(texts):
    _, after = texts
    assert (after[None], set(after[40]), after[41]) == ([""], {None, ""}, ["the end"])
    assert after[3] == [generate_text(3, 9)] * 2


def test_passage_shared_by_two_documents_is_kept_only_in_first(spark):
    other_passage = generate_text("other passage", 60)
    lines = [PASSAGE, PASSAGE, other_passage, replace_words(other_passage, 9, 30, 51)]
    rows = [(n, f"{generate_text(n, 9)}\n{line}") for n, line in enumerate(lines)]
    result = drop_template_lines(documents(spark, rows))
    assert {row.doc_id: row.text for row in result.collect()} == {
        n: generate_text(n, 9) if n % 2 else text for n, text in rows
    }


def test_drops_long_templates_with_scattered_variable_words(spark):
    rows = []
    for size, num_slots in [(18, 4), (52, 6), (160, 7), (200, 66)]:
        for n in range(5):
            words = generate_text(f"template {size}", size).split()
            for index in range(2, size, size // num_slots)[:num_slots]:
                words[index] += "x" * (n + 1)
            rows.append((size * 10 + n, " ".join(words)))
    result = drop_template_lines(documents(spark, rows))
    assert {row.doc_id: row.dropped_lines for row in result.collect()} == {
        doc_id: [0] if doc_id % 10 else [] for doc_id, _ in rows
    }


@pytest.mark.parametrize("screened", [0, 100, 20_000])
def test_template_tree_matches_brute_force(spark, monkeypatch, screened):
    monkeypatch.setattr(line_templates, "MAX_SCREENED_TOKENS", screened)
    rng = random.Random(2)

    def generate_line():
        size = rng.choice([0, 1, 3, 5, 6, 8, 20, 35])
        return " ".join(
            rng.choices(["a", "b", "c", "é", "7", "x9"], [30, 6, 2, 1, 1, 1], k=size)
        )

    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *("\n".join(generate_line() for _ in range(6)) for _ in range(150)),
            ]
        )
    )
    expected = brute_force_template_lines(rows, min_documents=4)
    result = drop_template_lines(
        documents(spark, rows), min_documents=4, keep_first=False
    )
    assert 100 < sum(map(len, expected.values())) < 700
    assert {row.doc_id: row.dropped_lines for row in result.collect()} == {
        doc_id: expected[text] for doc_id, text in rows
    }


def test_template_voting_shuffles_lines_once_for_small_leaves(spark):
    rows = [(n, replace_words(PASSAGE, n + 5)) for n in range(3)]
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.object(line_templates, "store", wraps=line_templates.store) as store_spy,
    ):
        result = drop_template_lines(documents(spark, rows))
        voted_df = next(
            df
            for (df, label), _ in store_spy.call_args_list
            if label == "voted-templates"
        )
        assert re.findall(
            r"Exchange hashpartitioning\((\w+)", get_physical_plan(voted_df)
        ) == ["leaf", "leaf"]
    assert {row.doc_id: row.dropped_lines for row in result.collect()} == {
        0: [],
        1: [0],
        2: [0],
    }
