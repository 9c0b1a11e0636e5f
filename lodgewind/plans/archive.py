"""Incremental batch ingestion of listing downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if
from pyspark.sql.types import StructType

from lodgewind.operators.joins import KeySet, lookup
from lodgewind.operators.ranking import get_latest_records
from lodgewind.schemas import LISTING_FEED_TYPES, MARKET_SNAPSHOT_KEY, to_ddl
from lodgewind.sources.batches import BatchTable
from lodgewind.sources.downloads import download_outcomes, get_loaded_records
from lodgewind.sources.listing_files import FILE_COLUMNS, decode_listing_files

_DOWNLOAD_SCHEMA = """
    file_id bigint, market_id bigint, snapshot_date date, fetched_at timestamp_ntz,
    status string, message string
"""


def _with_record_counts(snapshots: DataFrame, records: DataFrame) -> DataFrame:
    """Add the record count (`stored_rows`) and distinct `listings` count per market and snapshot."""
    counts = records.groupBy(*MARKET_SNAPSHOT_KEY).agg(
        count("*").alias("stored_rows"), count_distinct("id").alias("listings")
    )
    return lookup(snapshots, counts, MARKET_SNAPSHOT_KEY).fillna(
        0, ["stored_rows", "listings"]
    )


class ListingArchive:
    """An archive of all ingested listing records, with a ledger of download outcomes.

    A batch writes its records before its ledger entries. Records are visible only once their batch
    is in the ledger, so each download is committed atomically even if a run is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        record_schema = StructType.fromDDL(
            f"{_DOWNLOAD_SCHEMA}, position bigint, {to_ddl(LISTING_FEED_TYPES)}"
        )
        ledger_schema = StructType.fromDDL(f"{_DOWNLOAD_SCHEMA}, rows_loaded bigint")
        self._decoded = BatchTable(spark, f"{path}/records", record_schema)
        self._ledger = BatchTable(spark, f"{path}/ledger", ledger_schema)

    def add(self, files: DataFrame, batch_id: int) -> None:
        """Decode and store downloads under `batch_id`. This operation is idempotent."""
        records = self._decoded.append(decode_listing_files(files), batch_id)
        self._ledger.append(
            download_outcomes(records, [*FILE_COLUMNS, "fetched_at"]), batch_id
        )

    def add_unseen(self, files: DataFrame) -> int | None:
        """Store downloads missing from the ledger as a new batch; return its id, or None if empty.

        The ledger also tracks rejected downloads, so no file is decoded twice.
        """
        new_ids = KeySet(files.select("file_id").join(self.ledger(), "file_id", "anti"))
        if new_ids.is_empty:
            return None
        batch_id = max(self._decoded.numbers(), default=0) + 1
        self.add(new_ids.find_in(files), batch_id)
        return batch_id

    def ledger(self) -> DataFrame:
        """Return one row per download, with `status`, `message`, `rows_loaded` and `batch`."""
        return self._ledger.read()

    def all_records(self) -> DataFrame:
        """Return the records of all successfully loaded downloads."""
        return get_loaded_records(self._decoded.read(self._ledger.numbers()))

    def current_files(self) -> DataFrame:
        """Return the ledger entry of the latest successful download per market and snapshot."""
        loaded_files = self.ledger().filter("status = 'ok'")
        return get_latest_records(
            loaded_files, MARKET_SNAPSHOT_KEY, ["fetched_at", "file_id"]
        )

    def current_records(self) -> DataFrame:
        """Return the records of the latest successful download per market and snapshot."""
        return KeySet(self.current_files().select("file_id")).find_in(
            self.all_records()
        )

    def current_summary(self) -> DataFrame:
        """Return the current file, its `batch` and its record counts per market and snapshot."""
        files = self.current_files().select(*MARKET_SNAPSHOT_KEY, "file_id", "batch")
        return _with_record_counts(files, self.current_records())

    def history_summary(self) -> DataFrame:
        """Count loaded files, rejected files and all stored records per market and snapshot."""
        is_loaded = col("status") == "ok"
        by_snapshot = self.ledger().groupBy(*MARKET_SNAPSHOT_KEY)
        file_counts = by_snapshot.agg(
            count_if(is_loaded).alias("files_loaded"),
            count_if(~is_loaded).alias("files_rejected"),
        )
        return _with_record_counts(file_counts, self.all_records())
