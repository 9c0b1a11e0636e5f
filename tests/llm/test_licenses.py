"""Tests for license detection against handwritten cases and a brute-force reference."""

import random
import re

import pytest

from lodgewind.llm.license_rules import RULES
from lodgewind.llm.licenses import scan_licenses
from tests.llm.texts import EDGE_CASE_TEXTS, documents, get_physical_plan

# Synthetic license notices and their expected labels.
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "GNU General Public License as published by\n * the Free Software Foundation; either "
    "version 2 of the License": ["gpl-2.0"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: Homemade": ["other"],
    "see https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "Copyright (c) 2031 Nobody. ALL RIGHTS RESERVED": ["copyright", "reserved"],
    "Tous droits réservés. Released under the MIT License.": ["mit", "reserved"],
    "This picture is not in the public domain and not licensed under the GPL.": [],
    "Er kam mit einem General in die Stadt.": [],
}


def brute_force_matches(text):
    """Return the word count, matches and detections, comparing all pairs with no keyword filter."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    normalized = f" {' '.join(words)} "
    matches = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            rule_index,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized, re.ASCII)
    )

    def suppresses(other, match):
        priority_diff = RULES[other[2]].priority - RULES[match[2]].priority
        if priority_diff:
            return priority_diff > 0 and other[0] <= match[1] and match[0] <= other[1]
        if other[:2] == match[:2]:
            return other[2] < match[2]
        return other[0] <= match[0] and match[1] <= other[1]

    detections = [
        m
        for m in matches
        if RULES[m[2]].label and not any(suppresses(other, m) for other in matches)
    ]
    return len(words), matches, detections


@pytest.fixture(scope="module")
def scanned(spark):
    rng = random.Random(1)
    tokenized_notices = [notice.split() for notice in NOTICES]
    mixed_notices = [
        " ".join(
            word
            for words in rng.choices(tokenized_notices, k=9)
            for word in words[rng.randrange(3) :]
        )
        for _ in range(60)
    ]
    rows = [
        (None, text) for text in [*NOTICES, *NOTICES, *EDGE_CASE_TEXTS, *mixed_notices]
    ]
    results = scan_licenses(
        documents(spark, rows, "matches", "score", "found", "rule")
    ).collect()
    assert len(results) == len(rows) and all(
        row.found == row.rule == "extra" for row in results
    )
    return {row.text: row for row in results}


def test_assigns_most_specific_labels(scanned):
    assert {notice: scanned[notice].labels for notice in NOTICES} == NOTICES
    assert scanned["// SPDX-License-Identifier: MIT-0"].score == 1
    assert (scanned[None].n_words, scanned[None].labels, scanned[None].score) == (
        0,
        [],
        0,
    )


def test_scan_matches_brute_force(scanned):
    for text, row in scanned.items():
        actual = [
            [tuple(match[:3]) for match in matches]
            for matches in (row.matches, row.detections)
        ]
        assert (row.n_words, *actual) == brute_force_matches(text)


def test_every_rule_pattern_requires_its_keyword():
    assert len(RULES) > 200
    for rule in RULES:
        required = rule.pattern
        while "(" in required:
            required = re.sub(r"\([^()]*\)(\?|\{[0-9,]+\}\?)?", "", required)
        assert rule.keyword in required.split(), rule


def test_detects_all_notices_in_long_text(spark):
    docs_df = spark.range(1).selectExpr("repeat('CC BY-NC ', 20000 + int(id)) AS text")
    scanned_df = scan_licenses(docs_df).selectExpr(
        "size(matches)", "size(detections)", "labels"
    )
    assert tuple(scanned_df.first()) == (40_000, 20_000, ["cc-by-nc"])
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(scanned_df))
