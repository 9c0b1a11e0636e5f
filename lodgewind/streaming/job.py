"""Shared utilities for streaming jobs.

Rows may arrive weeks late and must still be processed, so no job sets a watermark. Each job stores
its checkpoint and tables in one directory; restarting with that directory resumes the job without
losing or duplicating rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lodgewind.operators.joins import KeySet
from lodgewind.operators.ranking import deduplicate
from lodgewind.runtime import default_settings
from lodgewind.sources.batches import KeyedTable

# Without a watermark, state grows with the data, so store it on disk instead of on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job; `result` reads its output table."""

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    result: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger of `interval`. It runs until stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the output table."""
        self._start(availableNow=True).awaitTermination()
        return self.result()

    def _start(self, **trigger_options: str | bool) -> StreamingQuery:
        writer = self.writer.option("checkpointLocation", f"{self.folder}/progress")
        with default_settings(self.spark, ROCKSDB_STATE_SETTINGS):
            return writer.trigger(**trigger_options).start()


def build_upsert_job(updates: DataFrame, keys: list[str], folder: str) -> StreamJob:
    """Build a job that upserts only the changed groups of a streaming aggregation into a table."""
    table = KeyedTable(updates.sparkSession, f"{folder}/result", updates.schema, keys)
    writer = updates.writeStream.outputMode("update").foreachBatch(table.upsert)
    return StreamJob(updates.sparkSession, writer, folder, table.read)


class RecordDeduplicator:
    """Track seen record ids to deduplicate a stream within and across micro-batches."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = StructType.fromDDL("record_id bigint")
        self._seen = KeyedTable(spark, f"{folder}/seen", schema, ["record_id"])

    def first(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate a batch by `record_id` and drop records seen in earlier batches.

        Duplicates are reduced map-side, so even a heavily duplicated id does not cause task skew.
        """
        ids = batch.select("record_id")
        self._seen.upsert(ids.distinct(), batch_id)
        records = deduplicate(batch, "record_id")
        if batch_id == 0:
            return records
        return records.join(
            self._seen.matching(KeySet(ids), batch_id - 1), "record_id", "anti"
        )
