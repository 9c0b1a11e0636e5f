"""Test the quality classifier on held-out labels and its hierarchical prior on simulated sites."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from lodgewind.llm.corpus import read_table
from lodgewind.llm.quality_model import (
    classify_quality,
    fit_hierarchical_prior,
    with_site_posteriors,
    parse_url_site,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scored = classify_quality(docs, labels.filter("doc_id % 2 = 0"), "source", "lang")
    held_out = scored.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.15


def test_prior_recovers_mean_and_variance_ratios_of_simulated_sites(spark):
    rng = np.random.default_rng(3)
    rows = []
    for host in range(600):
        for mean in rng.normal(rng.normal(0.6, 0.1), 0.05, 4):
            evidence = rng.normal(mean, 0.2, rng.integers(1, 40))
            sums = {"total": evidence.sum(), "squares": evidence @ evidence}
            rows.append({"host": host, "size": len(evidence), **sums})
    prior = fit_hierarchical_prior(spark.createDataFrame(pa.Table.from_pylist(rows)))
    assert prior == pytest.approx((0.6, 0.1**2 / 0.2**2, 0.05**2 / 0.2**2), rel=0.2)


def test_posteriors_shrink_sparse_sites_and_are_leave_one_out(spark):
    sites = {
        ("good", "a"): (0.8, 100),
        ("good", "spam"): (0.4, 100),
        ("fine", "a"): (0.8, 100),
        ("fine", "b"): (0.8, 100),
        ("bad", "a"): (0.2, 100),
        ("bad", "b"): (0.2, 100),
        ("sparse", "a"): (0.2, 2),
    }
    rows = [
        (*site, n, mean + (0.2 if n % 2 else -0.2))
        for site, (mean, size) in sites.items()
        for n in range(size)
    ]
    rows += [(None, None, 0, 0.0)] * 50
    evidence_df = spark.createDataFrame(
        rows, "host string, path string, text_key long, evidence double"
    )
    means = (
        with_site_posteriors(evidence_df)
        .groupBy("host", "path")
        .avg("host_quality", "path_quality")
    )
    posteriors = {(host, path): qualities for host, path, *qualities in means.collect()}
    corpus_mean, single_text_quality = posteriors[None, None]
    assert single_text_quality == pytest.approx(corpus_mean)
    assert (
        0.19
        < posteriors["bad", "a"][1]
        < 0.22
        < posteriors["sparse", "a"][1]
        < corpus_mean
    )
    assert (
        posteriors["good", "spam"][1]
        < 0.45
        < posteriors["good", "spam"][0]
        < posteriors["good", "a"][1]
    )


def test_same_text_scores_higher_on_better_site_and_edge_cases_are_scored(spark):
    junk_texts = [generate_text(n, 40).replace(" ", "$$$ ") for n in range(40)]
    borderline_text = generate_text("doubtful", 40).replace(" ", "$$$ ", 12)
    rows = [(n, junk_texts[n], "bad") for n in range(40)]
    rows += [(n, generate_text(n, 40), "good") for n in range(40, 80)]
    rows += [(100, borderline_text, "bad"), (100, borderline_text, "good"), rows[0]]
    rows += [(None, text, None) for text in EDGE_CASE_TEXTS]
    labels = [(n, int(n >= 40)) for n in range(0, 80, 2)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = documents(spark, rows, "host", "score", "quality", "measures")
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    scored = classify_quality(docs, labels, "source", "lang", max_examples=30).collect()

    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert all(
        row.kept == (row.doc_id >= 40) for row in scored if row.doc_id in range(80)
    )
    bad, good = sorted(
        (row for row in scored if row.doc_id == 100), key=lambda row: row.host
    )
    assert bad.text_score == good.text_score and bad.score < bad.text_score < good.score


def test_scores_default_to_one_half_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scored = classify_quality(
        documents(spark, [(1, "a"), (2, None)]), labels, "source", "lang"
    )
    assert [(row.score, row.kept) for row in scored.collect()] == [(0.5, True)] * 2


def test_parses_host_and_path_from_url(spark):
    urls = [
        "https://News.example.org/sport/1?x=2",
        "http://example.org/page",
        "no url",
        None,
    ]
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    assert [
        row[1:] for row in pages.withColumns(parse_url_site(col("url"))).collect()
    ] == [
        ("news.example.org", "sport"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]
