"""Test the built-in queries against their reference SQL and on empty tables."""

import pytest

from lodgewind.llm import queries
from tests.llm.texts import assert_matches_reference_sql


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.license_scan, "license_phrases"),
        (queries.lm_scores, "unigram_scores"),
        (queries.near_duplicates, "near_duplicates"),
        (queries.quality_rules, "quality_rules"),
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, name):
    assert_matches_reference_sql(query(spark, corpus_dir), name, corpus_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.license_scan,
        queries.quality_scores,
        queries.lm_scores,
        queries.training_shards,
    ],
)
def test_standalone_queries_handle_empty_tables(spark, no_corpus_dir, query):
    assert query(spark, no_corpus_dir).collect() == []
