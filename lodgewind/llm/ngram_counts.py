"""Distributed corpus-wide n-gram counting with per-token lookup.

One row per token and n-gram order would shuffle many times the corpus size. Instead, the corpus is
split into blocks of about a million tokens. Each block pre-aggregates its n-gram counts and
hash-partitions them into shards; each shard sums the counts and returns totals in request order.
An n-gram is shuffled once per block regardless of its frequency, which avoids skew across shards.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from lodgewind.llm.arrays import (
    binary_array,
    distinct,
    concat_to_numpy,
    segment_offsets,
    pad_segments,
    window_hashes,
)
from lodgewind.llm.words import Words, iter_text_chunks
from lodgewind.runtime import register_module_by_value, store

register_module_by_value(__name__)

BLOCK_BYTES = 6 << 20
TOKENS_PER_SHARD = 2_000_000
# Within a shard, unigrams are keyed by their full hash and longer n-grams by the low six bytes. The
# high bits select the shard, whose size is bounded, so about one lookup in 10^8 has a collision.
WORD_KEY_BYTES, NGRAM_KEY_BYTES = 8, 6
_END_OF_TEXT = np.uint64(0x2545F4914F6CDD1D)
# Rows are several megabytes each, so check the row group size after one row rather than 100.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
_BLOCK_SCHEMA = (
    "block bigint, documents array<struct<doc_id: bigint, trains: boolean, tunes: boolean, "
    "n_tokens: bigint>>, hashes binary, tokens binary"
)


def _compress_int64(values: np.ndarray) -> bytes:
    """Compress 64-bit integers by byte plane, so unused high bytes take almost no space."""
    planes = values.view(np.uint8).reshape(-1, 8).T.copy()
    return planes.size.to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def _decompress_int64(compressed: pa.Scalar) -> np.ndarray:
    data = compressed.as_py()
    planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), np.uint8
    )
    return np.stack(planes.reshape(8, -1), axis=1).view(np.int64).ravel()


def _tokenise(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk_index, chunk in enumerate(iter_text_chunks(batches, block_bytes)):
        words = Words.split(pc.ascii_lower(chunk["text"]))
        hashes = np.append(words.spelling_hashes(), _END_OF_TEXT)
        tokens = np.insert(
            words.index.astype(np.int64),
            segment_offsets(words.counts)[1:],
            len(hashes) - 1,
        )
        documents = chunk.drop_columns("text").append_column(
            "n_tokens", pa.array(words.counts + 1)
        )
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | chunk_index],
                "documents": pa.ListArray.from_arrays(
                    [0, len(chunk)], documents.to_struct_array()
                ),
                "hashes": [_compress_int64(hashes)],
                "tokens": [_compress_int64(tokens)],
            }
        )


class Block:
    """A block deserialised within a task: its `documents` and their concatenated tokens."""

    def __init__(self, row: pa.StructScalar):
        self._row = row
        self._hashes = _decompress_int64(row["hashes"]).view(np.uint64)[
            _decompress_int64(row["tokens"])
        ]
        self.number = row["block"].as_py()
        self.documents = pa.RecordBatch.from_struct_array(row["documents"].values)
        self.lengths = self.documents["n_tokens"].to_numpy()

    def tokens_with(self, flag: str) -> np.ndarray:
        """Return a mask of the tokens whose document has `flag` (`trains` or `tunes`) set."""
        return np.repeat(
            self.documents[flag].to_numpy(zero_copy_only=False), self.lengths
        )

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token, left-padding each text."""
        hashes, positions = pad_segments(self._hashes, self.lengths, order - 1)
        return window_hashes(hashes, range(order))[positions - (order - 1)]

    def counts(self, order: int) -> np.ndarray:
        """Return the training-set count of the n-gram ending at each token."""
        return _decompress_int64(self._row[f"counts_{order}"])[
            distinct(self.ngrams(order))[1]
        ]


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Yield a `Block` for each row in a task's batches, deserialising one at a time."""
    for batch in batches:
        yield from map(Block, batch.to_struct_array())


def _key_bytes(order: int, shards: int) -> int:
    """Return the key width. Short keys require the two omitted bytes to identify the shard."""
    return NGRAM_KEY_BYTES if order > 1 and shards <= 1 << 16 else WORD_KEY_BYTES


def _build_shard_requests(
    batches: Iterable[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block and shard, with its n-gram keys and partial training counts."""
    key_width = _key_bytes(order, shards)
    for block in iter_blocks(batches):
        ngrams = block.ngrams(order)
        first_indices, ranks = distinct(ngrams)
        keys = ngrams[first_indices]
        counts = np.bincount(ranks[block.tokens_with("trains")], minlength=len(keys))
        shard_ids, sizes = np.unique((keys >> 32) * shards >> 32, return_counts=True)
        short_keys = (
            keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :key_width].copy()
        )
        yield pa.record_batch(
            {
                "block": np.full(len(shard_ids), block.number),
                "shard": shard_ids.view(np.int64),
                "keys": binary_array(short_keys, sizes * key_width),
                "counts": binary_array(counts.astype(np.uint32), sizes * 4),
            }
        )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Sum one shard's counts. The first row's `types` is its distinct training n-gram count."""
    counts = concat_to_numpy(requests["counts"].combine_chunks(), np.uint32)
    short_keys = concat_to_numpy(requests["keys"].combine_chunks()).reshape(
        len(counts), -1
    )
    keys = (
        np.pad(short_keys, [(0, 0), (8 - short_keys.shape[1], 0)]).view("<u8").ravel()
    )
    _, ranks = distinct(keys)
    sums = np.bincount(ranks, counts).astype(np.int64)
    sizes = pc.binary_length(requests["counts"]).to_numpy() // 4
    return (
        requests.select(["block", "shard"])
        .append_column("counts", binary_array(sums[ranks], sizes * 8))
        .append_column(
            "types", pa.array(np.pad([np.count_nonzero(sums)], (0, len(sizes) - 1)))
        )
    )


def _merge_shard_responses(responses: pa.Table) -> pa.Table:
    """Concatenate one block's shard responses in the order of its distinct n-grams."""
    counts = concat_to_numpy(
        responses.sort_by("shard")["counts"].combine_chunks(), np.int64
    )
    n_types = pc.sum(responses["types"])
    return pa.table(
        {
            "block": responses["block"][:1],
            "counts": [_compress_int64(counts)],
            "types": [n_types],
        }
    )


def _count(blocks: DataFrame, order: int, shards: int) -> DataFrame:
    routing_schema = "block bigint, shard bigint"
    build_requests = partial(_build_shard_requests, order=order, shards=shards)
    return (
        blocks.mapInArrow(
            build_requests, f"{routing_schema}, keys binary, counts binary"
        )
        .groupBy("shard")
        .applyInArrow(
            _aggregate_shard_counts, f"{routing_schema}, counts binary, types bigint"
        )
        .groupBy("block")
        .applyInArrow(
            _merge_shard_responses, "block bigint, counts binary, types bigint"
        )
    )


class TrainingTotals(NamedTuple):
    """Training set totals; `types` is the number of distinct tokens."""

    documents: int
    tokens: int
    types: int


def count_ngrams(
    texts: DataFrame, order: int, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, TrainingTotals]:
    """Split texts into blocks and attach the training counts of their n-grams up to `order`.

    `texts` must have `doc_id`, the flags `trains` and `tunes`, and `text`; only `doc_id` is
    nullable. Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an
    end-of-text token. Use `iter_blocks` to read the resulting rows within a task.
    """
    tokenised = texts.mapInArrow(
        partial(_tokenise, block_bytes=block_bytes), _BLOCK_SCHEMA
    )
    blocks = store(tokenised, "token-blocks", **_LARGE_ROW_PARQUET_OPTIONS)
    totals = blocks.select(inline("documents")).selectExpr(
        "nvl(sum(n_tokens), 0)",
        "count_if(trains)",
        "nvl(sum(n_tokens) FILTER (WHERE trains), 0)",
    )
    n_tokens, n_train_docs, n_train_tokens = totals.first()
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(math.ceil(n_tokens / TOKENS_PER_SHARD), 4 * n_partitions)

    counts_by_order = {
        n: store(
            _count(blocks, n, shards), "ngram-counts", **_LARGE_ROW_PARQUET_OPTIONS
        )
        for n in range(1, order + 1)
    }
    for n, counts in counts_by_order.items():
        blocks = blocks.join(
            counts.select("block", col("counts").alias(f"counts_{n}")), "block"
        )
    (vocab_size,) = counts_by_order[1].selectExpr("nvl(sum(types), 0)").first()
    return blocks, TrainingTotals(n_train_docs, n_train_tokens, vocab_size)
