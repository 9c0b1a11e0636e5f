"""Tests for deleted interpolation against a pure-Python reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from lodgewind.llm.language_model import score_texts
from tests.llm.texts import EDGE_CASE_TEXTS, documents, tokenize_lowercase


def trigrams(text):
    tokens = [" start", " start", *tokenize_lowercase(text), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


def count(texts):
    ngrams = [gram[-n:] for text in texts for gram in trigrams(text) for n in (1, 2, 3)]
    return Counter(ngrams), Counter(gram[:-1] for gram in ngrams)


def brute_force_model(training_texts, tuning_texts, tolerance=1e-3):
    """Fit the reference model and return a function that computes a text's log10 probability."""
    ngrams, contexts = count(training_texts)
    uniform_prob = 1 / (sum(len(gram) == 1 for gram in ngrams) + 1)

    def iter_events(text, excluded_texts):
        excluded_ngrams, excluded_contexts = count(excluded_texts)
        for trigram in trigrams(text):
            bucket, estimates = (0, 0), [uniform_prob]
            for gram in (trigram[2:], trigram[1:], trigram):
                if context_count := contexts[gram[:-1]] - excluded_contexts[gram[:-1]]:
                    bucket = len(gram), context_count.bit_length() * (len(gram) > 1)
                    estimates.append(
                        (ngrams[gram] - excluded_ngrams[gram]) / context_count
                    )
            yield bucket, estimates

    def apply_weights(bucket, estimates):
        weights = [
            1 + expected_counts[bucket, order] for order in range(len(estimates))
        ]
        return [
            weight / sum(weights) * e
            for weight, e in zip(weights, estimates, strict=True)
        ]

    held_out = [event for text in tuning_texts for event in iter_events(text, [text])]
    expected_counts, prev_log_likelihood, gain = defaultdict(float), -math.inf, math.inf
    while gain >= tolerance:
        new_counts, log_likelihood = defaultdict(float), 0
        for bucket, estimates in held_out:
            mixture = apply_weights(bucket, estimates)
            log_likelihood += math.log(sum(mixture)) / len(held_out)
            for order, component in enumerate(mixture):
                new_counts[bucket, order] += component / sum(mixture)
        expected_counts, prev_log_likelihood, gain = (
            new_counts,
            log_likelihood,
            log_likelihood - prev_log_likelihood,
        )
    return lambda text: sum(
        math.log10(sum(apply_weights(*event))) for event in iter_events(text, [])
    )


def generate_patterned_text(rng):
    """Generate text in which most words are determined by the previous two."""
    word_ids = [0, rng.randrange(12)]
    for _ in range(rng.randrange(5, 80)):
        word_ids.append(
            sum(word_ids[-2:]) % 12 if rng.random() < 0.8 else rng.randrange(40)
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


def test_scores_match_brute_force_and_outperform_unigrams_on_unseen_texts(spark):
    rng = random.Random(6)
    rows = list(
        enumerate(
            [*(generate_patterned_text(rng) for _ in range(200)), *EDGE_CASE_TEXTS]
        )
    )
    rows += [rows[1], (None, "w1 w2 unheard"), (0, "w0 w1 " * 5000)]
    fold = col("doc_id") % 4
    docs_df = documents(spark, rows, "trains", "block", "score")
    results = score_texts(docs_df, fold != 0, fold < 2, block_bytes=4000).collect()

    training = [(doc_id, text) for doc_id, text in rows if doc_id and doc_id % 4]
    score = brute_force_model(
        [text for _, text in training], [t for n, t in training if n % 4 == 1]
    )
    expected = {(doc_id, len(trigrams(text))): score(text) for doc_id, text in rows}
    assert len(results) == len(rows)
    assert {(row.doc_id, row.n_tokens): row.score for row in results} == pytest.approx(
        expected
    )
    unseen = [row for row in results if not row.trains and row.n_tokens < 100]
    assert sum(row.score for row in unseen) > 0.7 * sum(
        row.unigram_score for row in unseen
    )


def test_scores_are_zero_without_training_data(spark):
    docs_df = documents(spark, [(1, "a b"), (2, None)])
    results = (
        score_texts(docs_df, lit(False), lit(True), order=1).orderBy("doc_id").collect()
    )
    assert [(row.n_tokens, row.n_known, row.score) for row in results] == [
        (3, 0, 0),
        (1, 0, 0),
    ]
