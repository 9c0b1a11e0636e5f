"""Write and read token ids as binary shards in training order.

Documents are concatenated, each followed by an end token, and split into fixed-length sequences.
A keyed permutation assigns each sequence a slot, and each range of slots is written as one file.
A trainer reads the files sequentially and can resume at any slot with a single seek.

    <folder>/layout.json                          the `ShardLayout`, written last
    <folder>/documents/                           each document's token offset and length
    <folder>/shards/wave=<w>/shard=<s>/part-*     one record per slot

A record is a sequence of little-endian unsigned ids, followed by a single 0 id as a separator.
"""

import json
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from lodgewind.llm.arrays import (
    binary_array,
    binary_rows,
    balanced_slices,
    list_array,
    segment_positions,
    segment_sums,
)
from lodgewind.llm.feistel import permute
from lodgewind.runtime import (
    SHUFFLE_CLEANUP_SETTINGS,
    default_settings,
    register_module_by_value,
    store,
)
from lodgewind.sources.folders import Folder

register_module_by_value(__name__)

# Documents are hashed into this many buckets, each of which is sorted by a single task.
SHUFFLE_BUCKETS = 1 << 16
_LAYOUT_FILE = "layout.json"
_BATCH_TOKENS = 1 << 20


class ShardLayout(NamedTuple):
    """Metadata needed to read a set of shards. `tokens` includes the end tokens."""

    tokens: int
    end_token: int
    token_bytes: int
    sequence_tokens: int
    shard_sequences: int
    key: int

    def sequences(self) -> int:
        """Return the number of sequences. The last one is padded with end tokens."""
        return -(-self.tokens // self.sequence_tokens)

    def shards(self) -> int:
        """Return the number of shards. Only the last one can be partial."""
        return -(-self.sequences() // self.shard_sequences)

    def stride(self) -> int:
        """Return the record size in bytes, including the separator."""
        return (self.sequence_tokens + 1) * self.token_bytes

    def locate(self, slot: int) -> tuple[int, int]:
        """Return the shard index and byte offset of a slot's record."""
        shard, record_index = divmod(slot, self.shard_sequences)
        return shard, record_index * self.stride()


def _serialise_tokens(
    encoded: DataFrame, end_token: int, token_bytes: int
) -> DataFrame:
    """Return each `doc_id` with its `tokens` in the shard binary format, end token appended."""

    def pack(id_lists: pa.Array) -> pa.Array:
        is_valid = id_lists.flatten().is_valid().to_numpy(zero_copy_only=False)
        counts = segment_sums(is_valid, id_lists.value_lengths().to_numpy())
        ids = id_lists.flatten().drop_null().to_numpy()
        if ids.min(initial=0) < 0 or ids.max(initial=0) >= 256**token_bytes:
            raise ValueError(f"a token id does not fit into {token_bytes} bytes")
        return binary_array(ids.astype(f"<u{token_bytes}"), counts * token_bytes)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, id_lists in (batch.columns for batch in batches):
            for rows in balanced_slices(
                id_lists.value_lengths().to_numpy(), _BATCH_TOKENS
            ):
                yield pa.record_batch(
                    {"doc_id": doc_ids[rows], "tokens": pack(id_lists[rows])}
                )

    packed = encoded.select(
        col("doc_id").cast("bigint"), col("token_ids").alias("tokens")
    )
    if packed.schema["tokens"].dataType != BinaryType():
        id_lists = packed.withColumn("tokens", coalesce("tokens", array()))
        packed = id_lists.mapInArrow(pack_partition, "doc_id bigint, tokens binary")
    end_bytes = lit(end_token.to_bytes(token_bytes, "little"))
    return packed.withColumn("tokens", coalesce(concat("tokens", end_bytes), end_bytes))


def _assign_token_offsets(
    packed: DataFrame, key: int, token_bytes: int
) -> tuple[DataFrame, int]:
    """Return the documents with `first_token` offsets in keyed hash order, and the token total.

    The order depends only on the data, so shards are identical for any cluster or partitioning.
    """
    sort_key = xxhash64(lit(key), "doc_id", "tokens")
    size = col("n_tokens")
    window = Window.partitionBy("pile").orderBy("lot", "doc_id")
    cumsum = F.sum(size).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bucketed = store(
        packed.withColumns(
            {"lot": sort_key, "n_tokens": expr(f"length(tokens) div {token_bytes}")}
        )
        .withColumn("pile", pmod("lot", lit(SHUFFLE_BUCKETS)))
        .select(
            "doc_id", "tokens", "n_tokens", "pile", (cumsum - size).alias("first_token")
        ),
        "piled-documents",
    )
    bucket_offsets = store(
        bucketed.groupBy("pile")
        .agg(F.sum(size).alias("size"))
        .withColumn("before", F.sum("size").over(Window.orderBy("pile")) - col("size")),
        "pile-offsets",
    )
    with_offsets = bucketed.join(
        broadcast(bucket_offsets.drop("size")), "pile"
    ).selectExpr("doc_id", "tokens", "n_tokens", "before + first_token AS first_token")
    return with_offsets, bucket_offsets.selectExpr("nvl(sum(size), 0)").first()[0]


def _document_slots(layout: ShardLayout) -> Column:
    """Return the slots of the sequences that a document spans, in document order."""

    def compute_slots(first_token: pa.Array, n_tokens: pa.Array) -> pa.Array:
        start = first_token.to_numpy()
        first_sequence = start // layout.sequence_tokens
        counts = (
            (start + n_tokens.to_numpy() - 1) // layout.sequence_tokens
            - first_sequence
            + 1
        )
        sequences = np.repeat(first_sequence, counts) + segment_positions(counts)
        return list_array(permute(sequences, layout.sequences(), layout.key), counts)

    return arrow_udf(compute_slots, "array<bigint>")("first_token", "n_tokens")


def _build_shard_records(
    documents: DataFrame, layout: ShardLayout, shards: range
) -> DataFrame:
    """Build the records for a range of shards, one shard per partition, sorted by slot."""
    seq_len = layout.sequence_tokens
    width = layout.token_bytes

    def slice_fragment(slot: Column, index: Column) -> Column:
        start = (index * seq_len - col("first_token") % seq_len).cast("int")
        offset = greatest(start, lit(0))
        tokens = substring(
            "tokens", offset * width + 1, (start + seq_len - offset) * width
        )
        return struct(slot.alias("slot"), "first_token", tokens.alias("tokens"))

    fragments = sort_array(collect_list(struct("first_token", "tokens"))).tokens
    concatenated = concat_ws("", fragments.cast("array<string>")).cast("binary")
    padding = lit(layout.end_token.to_bytes(width, "little"))
    # Spark's text sink writes string bytes unchanged and uses the standard commit protocol.
    record = rpad(concatenated, seq_len * width, padding).cast("string")
    return (
        documents.withColumn("slots", _document_slots(layout))
        .select(inline(transform("slots", slice_fragment)))
        .withColumn("shard", expr(f"int(slot div {layout.shard_sequences})"))
        .filter(col("shard").between(shards[0], shards[-1]))
        .repartitionById(len(shards), "shard")
        .groupBy("shard", "slot")
        .agg(record.alias("record"))
        .sortWithinPartitions("shard", "slot")
        .drop("slot")
    )


def write_shards(
    encoded: DataFrame,
    path: str,
    end_token: int,
    key: int = 0,
    sequence_tokens: int = 2048,
    shard_sequences: int = 4096,
    token_bytes: int = 2,
    waves: int = 3,
) -> ShardLayout:
    """Write the `token_ids` of every row of `encoded` as shards in a new or empty directory.

    `token_ids` may be an array or packed binary. `key` seeds the order; change it to reshuffle, for
    example for the next epoch. Shards are written in `waves` passes, so that shuffle files hold
    only one pass's tokens at a time. A shard should fit in a task's memory; on larger executors,
    increase `shard_sequences` to get fewer files.

    Each row is one document, even if its `doc_id` is null or duplicated. Null token ids are
    skipped, and a null or empty array produces only the end token. Other columns are ignored. Empty
    input produces a layout with no shards. Long documents span as many sequences as needed.
    """
    spark = encoded.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    documents, n_tokens = _assign_token_offsets(
        _serialise_tokens(encoded, end_token, token_bytes), key, token_bytes
    )
    layout = ShardLayout(
        n_tokens, end_token, token_bytes, sequence_tokens, shard_sequences, key
    )

    documents.drop("tokens").write.parquet(f"{folder.path}/documents")
    shards = range(layout.shards())
    wave_size = max(math.ceil(len(shards) / waves), 1)
    for wave, start in enumerate(shards[::wave_size]):
        writer = _build_shard_records(
            documents, layout, shards[start : start + wave_size]
        ).write
        with default_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            wave_path = f"{folder.path}/shards/wave={wave}"
            writer.partitionBy("shard").text(
                wave_path, "none", lineSep="\0" * token_bytes
            )
    folder.create_text(_LAYOUT_FILE, json.dumps(layout._asdict()))
    return layout


def read_layout(spark: SparkSession, path: str) -> ShardLayout:
    """Read the layout of a fully written set of shards."""
    return ShardLayout(**json.loads(Folder(spark, path).read_text(_LAYOUT_FILE)))


def read_sequences(spark: SparkSession, path: str, first_slot: int = 0) -> DataFrame:
    """Read records starting at `first_slot`, without opening earlier shards.

    Each row has its `slot`, `shard` and `byte_offset`, its `sequence` index before permutation,
    and its `token_ids` in the stored binary format.
    """
    layout = read_layout(spark, path)
    schema = "slot bigint, shard bigint, byte_offset bigint, sequence bigint, token_ids binary"
    if not layout.tokens:
        return spark.createDataFrame([], schema)

    def parse_shard(shard: int, content: pa.Buffer) -> Iterator[pa.RecordBatch]:
        ids = np.frombuffer(content, f"<u{layout.token_bytes}")
        records = ids.reshape(-1, layout.sequence_tokens + 1)[:, :-1]
        base_slot = shard * layout.shard_sequences
        step = _BATCH_TOKENS // layout.sequence_tokens + 1
        for start in range(max(first_slot - base_slot, 0), len(records), step):
            token_ids = binary_rows(records[start : start + step].copy())
            slots = base_slot + start + np.arange(len(token_ids))
            sequences = permute(slots, layout.sequences(), layout.key, inverse=True)
            names = ["slot", "shard", "byte_offset", "sequence", "token_ids"]
            yield pa.record_batch(
                [slots, *layout.locate(slots), sequences, token_ids], names
            )

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(*batch.columns, strict=True):
                yield from parse_shard(shard.as_py(), content.as_buffer())

    files = spark.read.format("binaryFile").load(f"{path}/shards")
    selected_files = files.filter(col("shard") >= layout.locate(first_slot)[0])
    return selected_files.select("shard", "content").mapInArrow(parse_partition, schema)


def sequence_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return the ordered `doc_ids` of the documents in each `sequence`."""
    seq_len = read_layout(spark, path).sequence_tokens
    sequences = f"sequence(first_token div {seq_len}, (first_token + n_tokens - 1) div {seq_len})"
    sorted_docs = sort_array(collect_list(struct("first_token", "doc_id")))
    return (
        spark.read.parquet(f"{path}/documents")
        .withColumn("sequence", explode(expr(sequences)))
        .groupBy("sequence")
        .agg(sorted_docs.doc_id.alias("doc_ids"))
    )
