"""Tests for the pair-index BPE tokenizer, using the `tokenizers` library as the reference."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lodgewind.llm import bpe, queries
from lodgewind.llm.vocabulary import Vocabulary
from tests.compare import assert_rows_equal
from tests.llm.texts import documents

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "aaa",
    "!!",
    " ",
    "̸",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_word_vocabulary()


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def assert_matches_library(texts, vocabulary, tokenizer):
    encoded = bpe.encode_batch(pa.record_batch({"text": texts}), vocabulary)
    decoded = [
        part for batch in encoded for part in bpe.decode_batch(batch, vocabulary)
    ]
    for text, row in zip(
        texts, pa.Table.from_batches(decoded).to_pylist(), strict=True
    ):
        assert (row["token_ids"], row["text"]) == round_trip(tokenizer, text), ascii(
            text
        )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.text() | st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_library_for_arbitrary_text(vocabulary, library, texts):
    assert_matches_library(texts, vocabulary, library)


def test_encoding_matches_library_for_low_code_points(vocabulary, library):
    texts = [f"a{c}b {c}{c}{c} 1{c}. '{c}" for c in map(chr, range(0x600))]
    assert_matches_library(texts, vocabulary, library)


def test_round_trip_query_digests_match_library(
    spark, corpus_dir, corpus_rows, library
):
    def compute_digests(ids, decoded):
        texts = " ".join(map(str, ids)), decoded
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    expected = [
        (doc_id, *compute_digests(*round_trip(library, text)))
        for doc_id, text, _ in corpus_rows
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, corpus_dir), expected)


def test_encode_preserves_extra_columns_and_duplicate_rows(spark, vocabulary, library):
    docs_df = documents(
        spark, [(None, "Hello"), (None, "Hello"), (1, None)], "token_ids", "more"
    )
    encoded_df = bpe.encode(docs_df, vocabulary).select("doc_id", "more", "token_ids")
    hello_row = (None, "extra", round_trip(library, "Hello")[0])
    assert_rows_equal(encoded_df, [hello_row, hello_row, (1, "extra", [])])


def test_encode_batch_supports_binary_output(vocabulary, library):
    (batch,) = bpe.encode_batch(
        pa.record_batch({"text": ["Hello, 世界", ""]}), vocabulary, True
    )
    actual = [
        np.frombuffer(ids, "<u2").tolist() for ids in batch["token_ids"].to_pylist()
    ]
    assert actual == [round_trip(library, "Hello, 世界")[0], []]


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    encoded_df = spark.createDataFrame(
        [([0, None, 10**6, -1, 1],), (None,)], "token_ids array<int>"
    )
    assert [row.text for row in bpe.decode(encoded_df, vocabulary).collect()] == [
        '! "',
        "",
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
