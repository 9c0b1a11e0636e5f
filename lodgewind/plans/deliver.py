"""Load downloads into the two raw tables read by the warehouse, reports and streams.

Downloads may arrive out of order. Each raw table has a ledger of processed downloads, written
after their records. Every raw row keeps its `download_id` and `position`, so if a run stops
between the two writes, the next run completes it without creating duplicates.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from lodgewind.operators.columns import union_by_name
from lodgewind.operators.joins import KeySet
from lodgewind.runtime import (
    SMALL_ARROW_BATCH_SETTINGS,
    default_settings,
    run_concurrently,
    store,
)
from lodgewind.schemas import INPUT_TABLES, to_ddl
from lodgewind.sources.batches import BatchTable
from lodgewind.sources.downloads import download_outcomes, get_loaded_records
from lodgewind.sources.inputs import append_input, read_if_present
from lodgewind.sources.listing_files import decode_listing_files
from lodgewind.sources.weather_responses import decode_weather_responses

_LINEAGE_COLUMNS = ["download_id", "position"]
_LEDGER_SCHEMA = "download_id bigint, market_id bigint, status string, rows_loaded bigint, message string"


class _Feed(NamedTuple):
    """Feed configuration: download id column, decoder, target raw table and business key."""

    id_column: str
    decode: Callable[[DataFrame], DataFrame]
    table: str
    key: list[str]


_WEATHER_FEED = _Feed(
    "response_id", decode_weather_responses, "weather_raw", ["market_id", "date"]
)
_LISTINGS_FEED = _Feed(
    "file_id", decode_listing_files, "listings_raw", ["id", "snapshot_date"]
)


def _append_new_records(records: DataFrame, feed: _Feed, data_dir: str) -> None:
    """Append records missing from the raw table, without superseding newer versions."""
    schema = to_ddl(
        INPUT_TABLES[feed.table] | dict.fromkeys(_LINEAGE_COLUMNS, "bigint")
    )
    existing = read_if_present(records.sparkSession, data_dir, feed.table, schema)
    already_loaded = KeySet(records.select("download_id")).find_in(existing)
    existing_versions = KeySet(records.select(feed.key).dropna()).find_in(existing)
    latest_versions = existing_versions.groupBy(feed.key).agg(
        F.max(struct(*_LINEAGE_COLUMNS)).alias("newest")
    )
    new_records = records.join(already_loaded, _LINEAGE_COLUMNS, "anti").join(
        latest_versions, feed.key, "left"
    )
    is_outdated = struct(*_LINEAGE_COLUMNS) < col("newest")
    append_input(
        new_records.orderBy(_LINEAGE_COLUMNS),
        data_dir,
        feed.table,
        *_LINEAGE_COLUMNS,
        outdated=is_outdated,
    )


def _load_raw_table(downloads: DataFrame, feed: _Feed, data_dir: str) -> DataFrame:
    ledger_path = f"{data_dir}/{feed.table}_ledger"
    ledger = BatchTable(
        downloads.sparkSession, ledger_path, StructType.fromDDL(_LEDGER_SCHEMA)
    )
    processed_ids = ledger.read().select(col("download_id").alias(feed.id_column))
    new_ids = KeySet(
        downloads.select(feed.id_column).join(processed_ids, feed.id_column, "anti")
    )
    new_entries = ledger.read([])
    if not new_ids.is_empty:
        decoded = store(
            feed.decode(new_ids.find_in(downloads))
            .withColumnsRenamed(
                {feed.id_column: "download_id", "fetched_at": "landed_at"}
            )
            .withColumn("position", col("position").cast("bigint")),
            "decoded",
        )
        _append_new_records(get_loaded_records(decoded), feed, data_dir)
        outcomes = download_outcomes(decoded, ["download_id", "market_id"])
        new_entries = ledger.append(outcomes, len(ledger.numbers()))
    return new_entries.filter("rows_loaded > 0").selectExpr(
        f"'{feed.table}' AS table_name",
        "download_id",
        "market_id",
        "rows_loaded AS rows_delivered",
    )


def deliver(responses: DataFrame, files: DataFrame, data_dir: str) -> DataFrame:
    """Append records from new downloads to the raw tables and return row counts per download.

    For each key, the version with the highest (`download_id`, `position`) gets the highest
    `record_id`, regardless of arrival order. Downloads that fail to load add no records.
    """
    load_tasks = {
        feed.table: partial(_load_raw_table, downloads, feed, data_dir)
        for feed, downloads in [(_WEATHER_FEED, responses), (_LISTINGS_FEED, files)]
    }
    with default_settings(files.sparkSession, SMALL_ARROW_BATCH_SETTINGS):
        return union_by_name(run_concurrently(files.sparkSession, load_tasks).values())
