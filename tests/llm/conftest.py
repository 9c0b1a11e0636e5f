"""Shared corpus fixtures for the text operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, write_corpus


@pytest.fixture(scope="session")
def corpus_rows(small_dir):
    """Return the rows of the small documents table, followed by edge-case texts."""
    table = pq.read_table(
        f"{small_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    rows = [tuple(row.values()) for row in table.to_pylist()]
    notice = "CC-BY, cc\nby: ALL Rights_Reserved (General Public License) écc by cc bye"
    return rows + [
        (-n, text, None) for n, text in enumerate([*EDGE_CASE_TEXTS, notice], start=1)
    ]


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, corpus_rows):
    return write_corpus(tmp_path_factory.mktemp("corpus"), corpus_rows)


@pytest.fixture(scope="session")
def no_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no_corpus"), [])
