"""Append-only streaming jobs that load downloads into the raw layer and raw rows into staging."""

from pyspark.sql import DataFrame

from lodgewind.plans.archive import ListingArchive
from lodgewind.sources.batches import BatchTable
from lodgewind.streaming.job import RecordDeduplicator, StreamJob
from lodgewind.warehouse.staging import stage_listings


def ingest_downloads(files: DataFrame, folder: str) -> StreamJob:
    """Append records from valid listing downloads to an archive and track rejected downloads.

    The result counts loaded files, rejected files and stored records per market and snapshot.
    """
    archive = ListingArchive(files.sparkSession, folder)
    writer = files.writeStream.foreachBatch(archive.add)
    return StreamJob(files.sparkSession, writer, folder, archive.history_summary)


def stage_records(listings_raw: DataFrame, folder: str) -> StreamJob:
    """Cast incoming listing records and append each to a staging table exactly once."""
    spark = listings_raw.sparkSession
    staged = stage_listings(listings_raw)
    table = BatchTable(spark, f"{folder}/result", staged.schema)
    deduplicator = RecordDeduplicator(spark, folder)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(deduplicator.first(batch, batch_id), batch_id)

    writer = staged.writeStream.foreachBatch(append_batch)
    return StreamJob(spark, writer, folder, lambda: table.read().drop("batch"))
