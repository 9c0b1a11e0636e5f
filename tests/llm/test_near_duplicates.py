"""Test HyperMinHash against theory, and clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from lodgewind.llm.hyperminhash import (
    estimate_jaccard,
    expected_collisions,
    compute_registers,
)
from lodgewind.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_lowercase,
    generate_text,
    replace_words,
)


def brute_force_clusters(rows):
    shingles = {}
    for doc_id, text in rows:
        words = tokenize_lowercase(text)
        starts = range(max(len(words) - 4, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + 5]) for start in starts}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (n, len(shingles[n]), min(clusters[n]), n == min(clusters[n])) for n in shingles
    ]


def random_hash_sets(rng, num_sets, size):
    return rng.integers(0, 2**64, (num_sets, size), np.uint64)


def registers(hash_sets):
    return compute_registers(
        hash_sets.ravel(), np.full(len(hash_sets), hash_sets.shape[1])
    )


def test_register_encodes_leading_zero_count_and_following_bits():
    hashes = np.array([0b00011010000001 << 50 | 7, 1 << 63 | 7], np.uint64)
    (row,) = compute_registers(hashes, np.array([2]))
    assert row[7] == 3 << 10 | 0b1010000001
    assert set(np.delete(row, 7)) == {1 << 15 | row[7]}


@pytest.mark.parametrize("unit", [1, 20, 1000])
def test_jaccard_estimates_are_unbiased_and_pairs_at_threshold_share_lsh_band(unit):
    union = random_hash_sets(np.random.default_rng(unit), 500, 8 * unit)
    a = registers(union[:, unit:])
    b = registers(union[:, :-unit])
    sizes = np.full(500, 7 * unit)
    assert estimate_jaccard(a, b, sizes, sizes)[0].mean() == pytest.approx(
        0.75, abs=0.005
    )
    assert (a == b)[:, :255].reshape(500, 51, 5).all(axis=2).any(axis=1).all()


def test_random_collision_rate_matches_expected_collisions():
    sketches = registers(random_hash_sets(np.random.default_rng(0), 300, 2000))
    observed = np.mean([(a == b).sum() for a, b in combinations(sketches, 2)])
    assert observed == pytest.approx(
        expected_collisions(np.array([2000]), np.array([2000]))[0], 0.1
    )


def test_clusters_match_brute_force(spark):
    rng = random.Random(5)
    original = generate_text("family", 120)
    passage = generate_text("passage", 100)
    variant = replace_words(original, 10, 40, 70, 100)
    chain_words = generate_text("chain", 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text("copy", 30)] * 40,
        generate_text("copy", 30).upper().replace(" ", "\n"),
    ]
    # One pair is exactly at the Jaccard threshold; the other is one shingle below it.
    texts += [
        generate_text("at", 79),
        generate_text("at", 104),
        generate_text("below", 78),
        generate_text("below", 104),
    ]
    texts += [
        generate_text("long", 50_000),
        generate_text("long", 45_000) + " " + generate_text("other end", 20_000),
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        f"{passage} {generate_text(n, rng.randrange(12, 60))}" for n in range(120)
    ]
    for base in [original, variant] * 60:
        texts.append(replace_words(base, *rng.sample(range(120), rng.randrange(1, 6))))
    rng.shuffle(texts)
    rows = [(n * 10**15 - 5, text) for n, text in enumerate(texts)]
    docs = documents(spark, rows, "node", "size", "kept", "set")
    assert_rows_equal(group_near_duplicates(docs), brute_force_clusters(rows))


def test_deduplicates_repeated_rows_and_keeps_null_ids(spark):
    text = generate_text(1, 50)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, None),
        (4, None),
        (1, "other"),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows, "row", "text_key"))
    expected = [(1, text), (None, text), (3, None), (4, None), (1, "other")]
    assert_rows_equal(
        deduplicated.select("doc_id", "text", "row"),
        [(*row, "extra") for row in expected],
    )
