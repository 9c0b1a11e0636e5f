"""Parquet tables written in numbered batches, for incremental and streaming jobs.

Each write attempt uses a new directory, `batch=<number>/try=<id>`, and is committed once Spark
writes its success marker. Writes are idempotent, so a job that fails at any point can safely rerun
its last batch. Files from failed attempts are ignored but not cleaned up.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from lodgewind.operators.columns import literal_table
from lodgewind.operators.joins import KeySet
from lodgewind.operators.ranking import get_latest_records
from lodgewind.runtime import checkpoint_with_count
from lodgewind.sources.folders import Folder

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Target rows per bucket when hash-partitioning a large batch of a keyed table.
BUCKET_ROWS = 500_000
_MAX_BUCKET_BITS = 18


class BatchTable:
    """An append-only table with exactly-once batch writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.partition_by = partition_by
        self.schema = schema
        self.folder = Folder(spark, path)

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            {
                int(batch_dir.removeprefix("batch="))
                for batch_dir, _ in self._complete("*")
            }
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return bool(self._complete(batch_id))

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        if not self.has_batch(batch_id):
            writer = rows.select(*self.schema.names).write.options(
                **_SUCCESS_MARKER_OPTIONS
            )
            path = f"{self.folder.path}/batch={batch_id}/try={uuid.uuid4().hex}"
            writer.partitionBy(*self.partition_by).parquet(path)
        return self.read([batch_id]).drop("batch")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (by default, all committed batches) with a `batch` column."""
        batch_ids = self.numbers() if batch_ids is None else batch_ids
        schema = StructType([*self.schema, StructField("batch", LongType())])
        if not batch_ids:
            return literal_table(self.spark, [], schema.toDDL())
        reader = self.spark.read.schema(schema.add("try", "string"))
        reader.option("basePath", self.folder.path)
        return reader.parquet(*map(self.path, batch_ids)).drop("try")

    def path(self, batch_id: int) -> str:
        """Return a committed batch's path. If several attempts succeeded, use the first by name."""
        if not (committed_attempts := self._complete(batch_id)):
            raise LookupError(f"{self.folder.path} has no complete batch {batch_id}")
        return "/".join([self.folder.path, *committed_attempts[0]])

    def _complete(self, batch_id: int | str) -> list[list[str]]:
        return self.folder.parents_of(f"batch={batch_id}/try=*/{_SUCCESS_MARKER}")


class KeyedTable:
    """A merge-on-read streaming table with one row per key. Each batch stores only changed rows.

    Batch IDs are consecutive from 0, and the latest batch takes precedence for each key. Rows are
    hash-bucketed on `bucket_by`, which defaults to the key columns, and larger batches get more
    buckets. A lookup on those columns reads one bucket per value and batch, regardless of table
    size.

    Compaction is tiered: every `compact_every` batches, the changes since the previous compaction
    are merged. Every `compact_every` compacted batches are merged in turn, and so on. This keeps
    read and write amplification low, and batch 0, usually the backfill, is never rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        bucket_by: Sequence[str] | None = None,
        compact_every: int = 8,
    ):
        self.columns = schema.names
        self.keys = keys
        self.bucket_by = bucket_by or keys
        self.compact_every = compact_every
        storage_schema = (
            StructType([*schema]).add("present", "boolean").add("bucket", "long")
        )
        self.batches = BatchTable(spark, path, storage_schema, ["bucket"])

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int,
        withdrawn: DataFrame | None = None,
        count: int | None = None,
    ) -> None:
        """Upsert `rows` (one per key) and delete the keys in `withdrawn` that are not in `rows`.

        Unless an approximate `count` is given, the rows are first materialised and counted. This
        happens even if the batch is already committed, as stateful streaming requires.
        """
        changes_df = rows.select(*self.columns, lit(True).alias("present"))
        if withdrawn is not None:
            tombstones_df = withdrawn.select(*self.columns, lit(False).alias("present"))
            changes_df = get_latest_records(
                changes_df.unionByName(tombstones_df), self.keys, ["present"]
            )
        if ids_to_compact := [
            n for n in self._needed(batch_id - 1) if n > batch_id - self._span(batch_id)
        ]:
            previous_df = self.batches.read(ids_to_compact).drop("bucket")
            history_df = previous_df.unionByName(
                changes_df.withColumn("batch", lit(batch_id))
            )
            changes_df = get_latest_records(history_df, self.keys, ["batch"])
            count = None
        if count is None:
            changes_df, count = checkpoint_with_count(changes_df)
        # With 2^k buckets, IDs start at 2^k, so each bucket ID also encodes the bucket count.
        num_buckets = 1 << min((count // BUCKET_ROWS).bit_length(), _MAX_BUCKET_BITS)
        bucketed_df = changes_df.withColumn(
            "bucket", num_buckets + self._hash() % num_buckets
        )
        if num_buckets > 1:
            bucketed_df = bucketed_df.hint("rebalance", "bucket")
        self.batches.append(bucketed_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        batch_ids = self._needed(max(self.batches.numbers(), default=-1))
        return self._current(self.batches.read(batch_ids), batch_ids)

    def matching(self, wanted: KeySet, as_of: int) -> DataFrame:
        """Return the rows matching `wanted` as of batch `as_of`, inclusive."""
        batch_ids = self._needed(as_of)
        stored_df = self.batches.read(batch_ids)
        if not set(self.bucket_by) <= set(wanted.columns) <= set(self.keys):
            return wanted.find_in(self._current(stored_df, batch_ids))
        if bucket_counts := self._cuts(batch_ids) - {1}:
            hashes = wanted.distinct(self._hash())
            bucket_ids = {1} | {
                count + key_hash % count
                for count in bucket_counts
                for key_hash in hashes
            }
            stored_df = stored_df.filter(
                f"bucket IN ({', '.join(map(str, bucket_ids))})"
            )
        return self._current(wanted.find_in(stored_df), batch_ids)

    def _hash(self) -> Column:
        return pmod(xxhash64(*self.bucket_by), lit(1 << _MAX_BUCKET_BITS))

    def _cuts(self, batch_ids: Sequence[int]) -> set[int]:
        """Return the distinct bucket counts used by the given batches."""
        dir_listings = (
            Folder(self.batches.spark, self.batches.path(n)).names() for n in batch_ids
        )
        bucket_ids = (
            name.removeprefix("bucket=")
            for names in dir_listings
            for name in names[-1:]
        )
        return {
            1 << int(bucket_id).bit_length() - 1
            for bucket_id in bucket_ids
            if bucket_id.isdigit()
        }

    def _current(self, stored_df: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
        latest_df = (
            get_latest_records(stored_df, self.keys, ["batch"])
            if len(batch_ids) > 1
            else stored_df
        )
        return latest_df.filter("present").select(*self.columns)

    def _span(self, batch_id: int) -> int:
        """Return the number of batches compacted into this batch, including itself."""
        span = 1
        while batch_id and batch_id % (span * self.compact_every) == 0:
            span *= self.compact_every
        return span

    def _needed(self, as_of: int) -> list[int]:
        return [*self._needed(as_of - self._span(as_of)), as_of] if as_of >= 0 else []
