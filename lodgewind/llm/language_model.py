"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of
every order. Mixture weights are bucketed by the longest context seen in training and by its count
on a log2 scale. They are fitted by expectation-maximisation (EM) on leave-one-out counts: each
tuning document is subtracted from the counts and then predicted from the remainder.
"""

import logging
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log

from lodgewind.llm.arrays import (
    distinct,
    segment_positions,
    segment_sums,
    salt_hashes_by_text,
)
from lodgewind.llm.corpus import sanitized_text
from lodgewind.llm.expressions import array_literal
from lodgewind.llm.ngram_counts import (
    BLOCK_BYTES,
    TrainingTotals,
    iter_blocks,
    count_ngrams,
)
from lodgewind.runtime import register_module_by_value, store

register_module_by_value(__name__)

# Buckets per order: one for each possible bit length of a context count.
LEVELS = 64
MAX_ITERATIONS = 100


def _compute_ngram_estimates(
    counts: list[np.ndarray],
    is_first: np.ndarray,
    n_docs: int,
    n_tokens: np.ndarray | int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Compute each token's bucket and per-order estimates from counts of n-grams ending at it."""
    # Every word is followed by a token, so a context's count equals that of the same n-gram.
    context_counts = [
        n_tokens,
        *(np.where(is_first, n_docs, np.roll(c, 1)) for c in counts[:-1]),
    ]
    bucket = np.zeros(len(is_first), np.int32)
    for order, context_count in enumerate(context_counts, start=1):
        level = np.frexp(context_count)[1] if order > 1 else 0
        bucket = np.where(context_count > 0, order * LEVELS + level, bucket)
    return bucket, [
        c / np.maximum(total, 1)
        for c, total in zip(counts, context_counts, strict=True)
    ]


def _held_out_events(
    batches: Iterable[pa.RecordBatch], order: int, size: TrainingTotals
) -> Iterator[pa.RecordBatch]:
    """Yield each tuning token's bucket and estimates, excluding its document from the counts."""
    for block in iter_blocks(batches):
        is_tuning = block.tokens_with("tunes")
        lengths = segment_sums(is_tuning, block.lengths)
        counts = []
        for n in range(1, order + 1):
            _, ranks = distinct(
                salt_hashes_by_text(block.ngrams(n)[is_tuning], lengths)
            )
            counts.append(block.counts(n)[is_tuning] - np.bincount(ranks)[ranks])
        n_tokens = size.tokens - np.repeat(lengths, lengths)
        bucket, estimates = _compute_ngram_estimates(
            counts, segment_positions(lengths) == 0, size.documents - 1, n_tokens
        )
        columns = {
            f"estimate_{n}": e.astype(np.float32)
            for n, e in enumerate(estimates, start=1)
        }
        yield pa.record_batch({"bucket": bucket, **columns})


def fit_mixture_weights(
    events: DataFrame, order: int, uniform_prob: float, tolerance: float
) -> np.ndarray:
    """Fit one row of mixture weights per bucket from `events` (`bucket`, `estimate_1`, ...).

    Each EM iteration runs one aggregation. Fitting stops when the mean log-likelihood improves by
    less than `tolerance`. Every order available to a bucket has a pseudocount of one, so its weight
    never drops to zero and buckets without events get uniform weights.
    """
    max_order = np.arange((order + 1) * LEVELS) // LEVELS
    prior = (np.arange(order + 1) <= max_order[:, None]).astype(float)
    weights, log_likelihood = prior / prior.sum(axis=1, keepdims=True), -np.inf
    estimates = [
        lit(uniform_prob),
        *(col(f"estimate_{n}") for n in range(1, order + 1)),
    ]
    for _ in range(MAX_ITERATIONS):
        components = [
            array_literal(order_weights.tolist(), "array<double>")[col("bucket")]
            * estimate
            for order_weights, estimate in zip(weights.T, estimates, strict=True)
        ]
        mixture = col("mixture")
        sums = (
            events.withColumn("mixture", sum(components))
            .groupBy("bucket")
            .agg(
                F.sum(log(mixture)),
                *[F.sum(component / mixture) for component in components],
            )
        )
        sums = np.array(sums.collect()).reshape(-1, order + 3)
        expected_counts = prior.copy()
        expected_counts[sums[:, 0].astype(int)] += sums[:, 2:]
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        prev_log_likelihood = log_likelihood
        log_likelihood = sums[:, 1].sum() / max(sums[:, 2:].sum(), 1)
        if log_likelihood - prev_log_likelihood < tolerance:
            break
    else:
        logging.getLogger(__name__).warning("the mixture weights were still improving")
    return weights


def _score_batches(
    batches: Iterable[pa.RecordBatch], size: TrainingTotals, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        counts = [block.counts(n) for n in range(1, weights.shape[1])]
        is_first = segment_positions(block.lengths) == 0
        bucket, estimates = _compute_ngram_estimates(
            counts, is_first, size.documents, size.tokens
        )
        estimates = [1 / (size.types + 1), *estimates]
        mixture = sum(w[bucket] * e for w, e in zip(weights.T, estimates, strict=True))
        unigram_probs = (counts[0] + 1) / (size.tokens + size.types + 1)
        yield (
            block.documents.select(["doc_id", "trains", "n_tokens"])
            .append_column(
                "n_known", pa.array(segment_sums(counts[0] > 0, block.lengths))
            )
            .append_column(
                "unigram_score",
                pa.array(segment_sums(np.log10(unigram_probs), block.lengths)),
            )
            .append_column(
                "score", pa.array(segment_sums(np.log10(mixture), block.lengths))
            )
        )


def score_texts(
    docs: DataFrame,
    trains: Column,
    tunes: Column,
    order: int = 3,
    tolerance: float = 1e-3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train a model on the rows of `docs` where `trains` is true, then score every row.

    All n-grams in all training texts are counted. The mixture weights are fitted on the training
    rows where `tunes` is also true. See `count_ngrams` for tokenisation details.

    The result has `doc_id`, `trains`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `perplexity`, and two log10 probabilities of the text: `score` from the n-gram
    model and `unigram_score` from word frequencies with add-one smoothing.

    A null or empty text consists of just the end token. Null conditions are treated as false. With
    no training texts, every token maps to the unknown token, so scores are 0. Each row counts as a
    document, even if its id is null or duplicated. Other columns are ignored. Texts are never
    truncated, and empty input returns an empty result.
    """
    trains, tunes = (
        coalesce(condition, lit(False)) for condition in (trains, trains & tunes)
    )
    texts = docs.select(col("doc_id").cast("bigint"), trains, tunes, sanitized_text())
    blocks, totals = count_ngrams(
        texts.toDF("doc_id", "trains", "tunes", "text"), order, block_bytes
    )

    estimate_fields = ", ".join(f"estimate_{n} float" for n in range(1, order + 1))
    extract_events = partial(_held_out_events, order=order, size=totals)
    events = store(
        blocks.mapInArrow(extract_events, f"bucket int, {estimate_fields}"),
        "held-out-events",
    )
    weights = fit_mixture_weights(events, order, 1 / (totals.types + 1), tolerance)
    return (
        blocks.mapInArrow(
            partial(_score_batches, size=totals, weights=weights),
            "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, "
            "unigram_score double, score double",
        )
        .withColumn("train_tokens", lit(totals.tokens).cast("bigint"))
        .withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
    )
