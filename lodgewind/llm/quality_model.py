"""Document quality classifier with a hierarchical host and path prior.

A logistic regression scores each document from its text statistics. The scores are then pooled
at the corpus, host and path levels (Jewell's hierarchical credibility model): a site with many
documents stays close to its own mean, while a sparse one is shrunk towards its parent level. The
shrinkage is estimated from the corpus by the method of moments. Each site's posterior is used as
the prior for its documents.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    regexp_extract,
    sqrt,
    try_parse_url,
)

from lodgewind.llm.corpus import text_key, sanitized_text
from lodgewind.llm.measures import CHARACTER_COUNTS, text_measures
from lodgewind.operators.joins import lookup
from lodgewind.runtime import store

SITE_KEYS = ("host", "path")
# Clamp the site prior so that a document's own text can always outweigh it.
PRIOR_BOUNDS = (0.05, 0.95)
_NEWTON_STEPS = 100
_MIN_VARIANCE = 1e-6


def parse_url_site(url: Column) -> dict[str, Column]:
    """Extract a URL's `host` and first `path` directory, for use with `DataFrame.withColumns`."""
    path = try_parse_url(url, lit("PATH"))
    return {
        "host": lower(try_parse_url(url, lit("HOST"))),
        "path": regexp_extract(path, "^/([^/]*)/", 1),
    }


def _feature_columns() -> list[Column]:
    """Build the classifier's features from the text measure columns."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    ratios = [
        *[ratio(name, "word_chars") for name in CHARACTER_COUNTS],
        ratio("n_distinct_words", "n_words"),
        ratio("n_repeat_words", "n_words"),
        ratio("n_dup_lines", "n_lines"),
        1 / (col("n_words") + 1),
    ]
    sizes = [
        col("n_words"),
        ratio("word_chars", "n_words"),
        ratio("n_words", "n_lines"),
    ]
    return [*ratios, *map(sqrt, ratios), *map(log1p, sizes)]


class Classifier(NamedTuple):
    """Logistic regression coefficients and the log odds of a positive label in the training set."""

    intercept: float
    weights: list[float]
    base_log_odds: float

    def log_odds(self) -> Column:
        """Compute the log odds that a text is high quality from its measure columns."""
        terms = (
            feature * w
            for feature, w in zip(_feature_columns(), self.weights, strict=True)
        )
        return sum(terms, lit(self.intercept))


def _fit_classifier(
    measures: DataFrame, labels: DataFrame, max_examples: int
) -> Classifier:
    """Fit an L2-regularised logistic regression on up to `max_examples` texts, sampled by hash."""
    doc_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg((col("quality").cast("double") > 0).cast("int")).alias("good"))
    )
    features = [feature.alias(f"x{i}") for i, feature in enumerate(_feature_columns())]
    sample = (
        measures.join(doc_labels, "doc_id")
        .select("text_key", "good", *features)
        .distinct()
    )
    sample = (
        sample.orderBy("text_key", "good")
        .limit(max_examples)
        .drop("text_key")
        .toArrow()
    )
    y, *columns = (column.to_numpy() for column in sample.columns)
    if not len(y):
        return Classifier(0.0, [0.0] * len(columns), 0.0)

    values = np.column_stack(columns)
    mean = values.mean(axis=0)
    std = np.maximum(values.std(axis=0), 1e-2)
    design = np.column_stack([np.ones(len(y)), (values - mean) / std])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + np.eye(len(weights))
        step = np.linalg.solve(hessian, design.T @ (y - probs) - weights)
        weights += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    slopes = weights[1:] / std
    base_log_odds = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    return Classifier(
        float(weights[0] - slopes @ mean), slopes.tolist(), float(base_log_odds)
    )


class HierarchicalPrior(NamedTuple):
    """The corpus-wide mean evidence and the between-host and between-path variance ratios.

    Both spreads are variances divided by the within-path variance. The reciprocal of a spread is
    the weight of the parent level, expressed as an equivalent number of documents.
    """

    mean: float
    host_spread: float
    path_spread: float


def _effective_path_evidence(
    size: Column, total: Column, path_spread: float
) -> tuple[Column, Column]:
    """Return the effective sample size and total evidence that a path contributes to its host."""
    discount = 1 + size * path_spread
    return size / discount, total / discount


def _host_totals(path_stats: DataFrame, path_spread: float) -> DataFrame:
    size, total = _effective_path_evidence(col("size"), col("total"), path_spread)
    return path_stats.groupBy("host").agg(
        F.sum(size).alias("host_size"), F.sum(total).alias("host_total")
    )


def _anova_aggregates(size: str, total: str) -> list[Column]:
    """Build the between-group ANOVA aggregates from the given group size and total columns."""
    return [
        expr(
            f"sum(pow({total}, 2) / {size}) - pow(sum({total}), 2) / sum({size}) AS squares"
        ),
        expr("count(*) - 1 AS freedom"),
        expr(f"sum({size}) - sum(pow({size}, 2)) / sum({size}) AS weight"),
    ]


def _estimate_variance_ratio(
    sum_squares: float, dof: int, weight: float, noise: float
) -> float:
    """Estimate the ratio of between-group variance to noise variance, corrected for noise."""
    return max(sum_squares / noise - dof, 0.0) / weight if dof else 0.0


def fit_hierarchical_prior(path_stats: DataFrame) -> HierarchicalPrior:
    """Estimate the prior from each path's `size`, `total` evidence and sum of `squares`."""
    hosts = path_stats.groupBy("host").agg(
        expr("sum(squares - pow(total, 2) / size) AS noise"),
        expr("sum(size - 1) AS noise_freedom"),
        *_anova_aggregates("size", "total"),
    )
    noise, noise_dof, *between_paths = hosts.agg(*map(F.sum, hosts.columns[1:])).first()
    if noise is None:
        return HierarchicalPrior(0.5, 0.0, 0.0)
    # Between-site variance cannot be separated from noise unless some path has two documents.
    noise = max(noise / noise_dof, _MIN_VARIANCE) if noise_dof else np.inf
    path_spread = _estimate_variance_ratio(*between_paths, noise)

    mean, *between_hosts = (
        _host_totals(path_stats, path_spread)
        .agg(
            F.sum("host_total") / F.sum("host_size"),
            *_anova_aggregates("host_size", "host_total"),
        )
        .first()
    )
    return HierarchicalPrior(
        mean, _estimate_variance_ratio(*between_hosts, noise), path_spread
    )


def with_site_posteriors(scored: DataFrame) -> DataFrame:
    """Add `host_quality` and `path_quality` to rows of `host`, `path`, `text_key` and `evidence`.

    Both are leave-one-out posterior means: they exclude the row's own evidence.
    """
    path_stats = (
        scored.select(*SITE_KEYS, "text_key", "evidence")
        .distinct()
        .groupBy(*SITE_KEYS)
        .agg(
            count("*").alias("size"),
            F.sum("evidence").alias("total"),
            F.sum(col("evidence") ** 2).alias("squares"),
        )
    )
    path_stats = store(path_stats, "path-evidence")
    mean, host_spread, path_spread = fit_hierarchical_prior(path_stats)
    site_stats = lookup(
        path_stats, _host_totals(path_stats, path_spread), ["host"], "inner"
    )

    size = col("size") - 1
    total = col("total") - col("evidence")
    full_size, full_total = _effective_path_evidence(
        col("size"), col("total"), path_spread
    )
    loo_size, loo_total = _effective_path_evidence(size, total, path_spread)
    host_size = col("host_size") - full_size + loo_size
    host_total = col("host_total") - full_total + loo_total
    host_quality = (mean + host_total * host_spread) / (1 + host_size * host_spread)
    path_quality = (host_quality + total * path_spread) / (1 + size * path_spread)
    return lookup(scored, site_stats, SITE_KEYS, "inner").select(
        *scored.columns,
        host_quality.alias("host_quality"),
        path_quality.alias("path_quality"),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: str = "host",
    path: str = "path",
    min_score: float = 0.5,
    max_examples: int = 50_000,
) -> DataFrame:
    """Train on `labels` (`doc_id` and a 0 or 1 `quality`) and score every row of `docs`.

    The classifier is fitted on at most `max_examples` labelled texts. Site statistics cover all
    documents, with exact duplicates counted once. The result has `doc_id`, `host`, `path`,
    `text_score` (the classifier alone), `host_quality`, `path_quality`, `score` (the probability
    that the document is high quality, given all three) and `kept`. Other input columns are ignored.

    Null text is treated as empty, and null hosts or paths form their own site. Null labels are
    skipped and duplicate labels are averaged; with no labels, every score is 0.5. Rows with a null
    or duplicate id are scored normally. Texts are never truncated, and empty input returns an
    empty result.
    """
    measures = docs.select(
        "doc_id",
        text_key(),
        col(host).alias("host"),
        col(path).alias("path"),
        text_measures(sanitized_text()).alias("measures"),
    ).select("doc_id", "text_key", *SITE_KEYS, "measures.*")
    measures = store(measures.drop("line_words"), "text-measures")
    classifier = _fit_classifier(measures, labels, max_examples)
    scored = measures.select(
        "doc_id", "text_key", *SITE_KEYS, classifier.log_odds().alias("log_odds")
    )
    scored = with_site_posteriors(
        scored.withColumn("evidence", _sigmoid(col("log_odds")))
    )

    min_prior, max_prior = map(lit, PRIOR_BOUNDS)
    prior = least(greatest("path_quality", min_prior), max_prior)
    log_likelihood_ratio = col("log_odds") - classifier.base_log_odds
    return scored.select(
        "doc_id",
        *SITE_KEYS,
        col("evidence").alias("text_score"),
        "host_quality",
        "path_quality",
        _sigmoid(log(prior / (1 - prior)) + log_likelihood_ratio).alias("score"),
    ).withColumn("kept", col("score") >= min_score)
