"""Byte-pair encoding and decoding of DataFrames, matching the output of the `tokenizers` library.

No shuffle is required. Each task applies the merges once per distinct word in its partition, using
an index of pair occurrences. Large partitions are processed in chunks so the index fits in memory.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, lit

from lodgewind.llm.arrays import (
    binary_array,
    balanced_slices,
    concat_to_numpy,
    list_array,
    segment_sums,
)
from lodgewind.llm.corpus import sanitized_text
from lodgewind.llm.pair_index import merge_words
from lodgewind.llm.vocabulary import Vocabulary
from lodgewind.llm.words import Words, iter_text_chunks
from lodgewind.runtime import register_module_by_value

register_module_by_value(__name__)

# Bytes of text per pair index, and words or tokens per output batch.
INDEX_BYTES = 16 << 20
_BATCH_ITEMS = 1 << 16


def _gather_bytes(
    values: pa.BinaryArray, indices: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `values` at `indices`, and the byte count of each row."""
    selected = values.take(indices.flatten())
    byte_counts = segment_sums(
        pc.binary_length(selected).to_numpy(), indices.value_lengths().to_numpy()
    )
    return concat_to_numpy(selected), byte_counts


def encode_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, as_bytes: bool = False
) -> Iterator[pa.RecordBatch]:
    """Replace the `text` column, which must not contain nulls, with `token_ids`."""
    words = Words.split(batch["text"])
    byte_width = vocabulary.token_bytes
    word_pieces = vocabulary.pieces(words.spellings)
    pieces = word_pieces.flatten().dictionary_encode()
    ids, lengths = merge_words(
        *vocabulary.symbols(pieces.dictionary), vocabulary.merges
    )
    encoded_pieces = binary_array(ids.astype(f"<u{byte_width}"), lengths * byte_width)
    piece_indices = list_array(pieces.indices, word_pieces.value_lengths().to_numpy())
    encoded_words = binary_array(*_gather_bytes(encoded_pieces, piece_indices))

    word_indices = list_array(words.index, words.counts)
    passthrough = batch.drop_columns("text")
    for rows in balanced_slices(words.counts, _BATCH_ITEMS):
        id_bytes, byte_counts = _gather_bytes(encoded_words, word_indices[rows])
        if as_bytes:
            token_ids = binary_array(id_bytes, byte_counts)
        else:
            token_ids = list_array(
                id_bytes.view(f"<u{byte_width}").astype(np.int32),
                byte_counts // byte_width,
            )
        yield passthrough[rows].append_column("token_ids", token_ids)


def decode_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Append a `text` column decoded from `token_ids`, which must not contain null lists."""
    counts = batch["token_ids"].value_lengths().to_numpy()
    for rows in balanced_slices(counts, _BATCH_ITEMS):
        ids = batch["token_ids"][rows].flatten().fill_null(-1).to_numpy()
        tokens = vocabulary.tokens.take(
            np.ma.masked_outside(ids, 0, len(vocabulary.tokens) - 1)
        )
        valid_counts = segment_sums(
            tokens.is_valid().to_numpy(zero_copy_only=False), counts[rows]
        )
        texts = pc.binary_join(list_array(tokens.drop_null(), valid_counts), " ")
        yield batch[rows].append_column("text", texts)


def _map_texts(
    docs: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    **output_types: str,
) -> DataFrame:
    """Apply `batch_fn` to each chunk of `docs`, replacing `text` with `output_types` columns."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, INDEX_BYTES):
            yield from batch_fn(chunk)
        # Release the index's memory, because the Python worker is reused by later stages.
        pa.default_memory_pool().release_unused()

    texts = docs.drop("token_ids").withColumn("text", sanitized_text())
    placeholders = {
        name: lit(None).cast(sql_type) for name, sql_type in output_types.items()
    }
    return texts.mapInArrow(
        map_partition, texts.drop("text").withColumns(placeholders).schema
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, as_bytes: bool = False
) -> DataFrame:
    """Tokenise `docs`, replacing `text` and any existing `token_ids` with the new `token_ids`.

    No special tokens are added and there is no truncation or padding, whatever the text length. A
    special token's literal string is encoded as that token. Null, empty and blank texts have no
    tokens. Document ids and duplicate rows do not affect encoding, and empty input gives an empty
    result. With `as_bytes`, each row's ids are packed into one little-endian binary value instead
    of an array, using `vocabulary.token_bytes` bytes per id.
    """
    batch_fn = partial(encode_batch, vocabulary=vocabulary, as_bytes=as_bytes)
    return _map_texts(docs, batch_fn, token_ids="binary" if as_bytes else "array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `text` column, replacing any existing one.

    Token strings are joined with spaces, including special tokens and end-of-word markers. Null
    and unknown ids are skipped, and a null list decodes to an empty string.
    """

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from decode_batch(batch, vocabulary)

    input_df = encoded.drop("text").withColumn(
        "token_ids", coalesce("token_ids", array())
    )
    output_template = input_df.withColumn("text", lit(None).cast("string"))
    return input_df.mapInArrow(decode_partition, output_template.schema)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run the equivalent of `encode` then `decode`, with one Python worker per task, not two."""

    def encode_and_decode(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for encoded in encode_batch(chunk, vocabulary):
            yield from decode_batch(encoded, vocabulary)

    return _map_texts(docs, encode_and_decode, token_ids="array<int>", text="string")
