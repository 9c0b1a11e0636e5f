"""Tests for spaced-seed decontamination against a brute-force sliding-window reference."""

import random
import re
from itertools import combinations

import pytest

from lodgewind.llm.decontamination import SeedConfig, find_overlaps, flag_contamination
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    replace_words,
)

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (n, generate_text(f"item {n}", size)) for n, size in enumerate([13, 40, 25, 9, 4])
]
BENCHMARK_ITEMS += [
    BENCHMARK_ITEMS[1],
    (None, generate_text("nameless", 20)),
    (7, None),
    (8, ""),
]


def brute_force_overlaps(text):
    def tokenize(raw_text):
        return [
            token
            for word in (raw_text or "").lower().split()
            if (token := re.sub(r"\W", "", word))
        ]

    words, overlaps = tokenize(text), set()
    for item_id, item in {
        (item_id, tuple(tokenize(item_text))) for item_id, item_text in BENCHMARK_ITEMS
    }:
        size = min(len(item), 13)
        offsets = {
            pos - item.index(word) for pos, word in enumerate(words) if word in item
        }
        for offset in offsets if size >= 7 else []:
            matches = [
                n
                for n, w in enumerate(item, offset)
                if n >= 0 and words[n : n + 1] == [w]
            ]
            starts = range(offset, offset + len(item) - size + 1)
            windows = [
                [n for n in matches if start <= n < start + size] for start in starts
            ]
            min_matches = size - 1 if size < 13 else 11
            if overlap_positions := [
                n for w in windows if len(w) >= min_matches for n in w
            ]:
                overlaps.add((min(overlap_positions), max(overlap_positions), item_id))
    return overlaps


def test_overlaps_match_brute_force(spark):
    rng = random.Random(4)
    texts = [
        replace_words(BENCHMARK_ITEMS[0][1], *positions)
        for positions in combinations(range(13), 2)
    ]
    for i in range(150):
        words = rng.choice(BENCHMARK_ITEMS[:7])[1].split()[
            rng.randrange(2) * rng.randrange(3) :
        ]
        passage = replace_words(
            " ".join(words), *rng.choices(range(len(words)), k=i % 9)
        )
        texts.append(f"{generate_text(i, i % 20)} {passage} {generate_text(-i, i % 3)}")
    texts += [
        BENCHMARK_ITEMS[2][1].upper().replace(" ", ", - \n"),
        f"{generate_text(0, 100_000)} {BENCHMARK_ITEMS[1][1]}",
    ]
    rows = [
        (n % 200 or None, text)
        for n, text in enumerate([*texts, texts[0], *EDGE_CASE_TEXTS])
    ]

    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    docs_df = documents(spark, rows, "seed", "item_id", "contaminated")
    results = flag_contamination(
        docs_df, benchmark_df.selectExpr("*", "1 AS doc_id")
    ).collect()
    assert (
        len(results) == len(rows)
        and 120 < sum(row.contaminated for row in results) < 200
    )
    for row in results:
        assert set(map(tuple, row.overlaps)) == brute_force_overlaps(row.text)
        assert (row.contaminated, row.item_id) == (bool(row.overlaps), "extra")


def test_short_items_allow_one_mismatch_and_too_short_items_are_logged(spark, caplog):
    # Synthetic benchmark items and modified copies.
    items = {size: generate_text(f"short {size}", size) for size in (3, *range(6, 13))}
    cases = [(size, (pos,)) for size in range(7, 13) for pos in range(size)]
    cases += [(size, (0, size - 1)) for size in range(7, 13)]
    rows = [
        (
            n,
            f"{generate_text(n, 5)} {replace_words(items[size], *positions)} {generate_text(-n, 5)}",
        )
        for n, (size, positions) in enumerate(cases)
    ]
    benchmark_df = spark.createDataFrame(
        list(items.items()), "item_id long, text string"
    )
    flagged_df = flag_contamination(documents(spark, rows), benchmark_df)
    assert dict(flagged_df.select("doc_id", "overlaps.item_id").collect()) == {
        n: [size] if len(positions) == 1 else []
        for n, (size, positions) in enumerate(cases)
    }
    assert "2 benchmark items have under 7 words" in caplog.text


def test_empty_benchmark_flags_no_documents(spark):
    benchmark_df = spark.createDataFrame([], "item_id long, text string")
    flagged_df = flag_contamination(
        documents(spark, [(1, BENCHMARK_ITEMS[1][1])]), benchmark_df
    )
    assert [(row.overlaps, row.contaminated) for row in flagged_df.collect()] == [
        ([], False)
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SeedConfig(masks=("#######",))


def test_uses_one_python_worker_per_task(spark):
    benchmark_df = spark.createDataFrame(
        BENCHMARK_ITEMS[:1], "item_id bigint, text string"
    )
    overlaps_df = find_overlaps(
        documents(spark, [(5, BENCHMARK_ITEMS[0][1])]), benchmark_df
    )
    assert get_physical_plan(overlaps_df).count("MapInArrow") == 1
    assert [(row.doc_id, row.item_id) for row in overlaps_df.collect()] == [(5, 0)]
