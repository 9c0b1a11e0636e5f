"""Ingest downloads into one weather CSV and one combined listings CSV.

Exports are written to `weather_csv` and `listings_csv` in the output directory. Each run also
stores its decoded records and per-download outcomes under `runs`. An invalid download is recorded
there without stopping the job; a failed write fails the run.
"""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit

from lodgewind.runtime import (
    SMALL_ARROW_BATCH_SETTINGS,
    default_settings,
    run_concurrently,
)
from lodgewind.schemas import LISTING_FEED_TYPES, WEATHER_MEASURES
from lodgewind.sources.catalog import new_run_id, store
from lodgewind.sources.csv_files import write_csv, write_if_nonempty
from lodgewind.sources.downloads import download_outcomes, get_loaded_records
from lodgewind.sources.listing_files import FILE_COLUMNS, decode_listing_files
from lodgewind.sources.weather_responses import decode_weather_responses

logger = logging.getLogger(__name__)

WEATHER_EXPORT_COLUMNS = (
    "response_id",
    "market_id",
    "date",
    *WEATHER_MEASURES,
    "latitude",
    "longitude",
)


class IngestResult(NamedTuple):
    """The loaded records and one outcome row per download."""

    records: DataFrame
    outcomes: DataFrame


def get_source_outcomes(decoded: DataFrame, kind: str, id_column: str) -> DataFrame:
    """Return per-download outcomes in the schema shared by listing and weather sources."""
    tagged = decoded.withColumns({"kind": lit(kind), "source_id": col(id_column)})
    return download_outcomes(tagged, ["kind", "source_id", "market_id"])


def _ingest(
    decoded: DataFrame,
    kind: str,
    id_column: str,
    out_dir: str,
    export: Callable[[DataFrame, str], object],
) -> IngestResult:
    run_dir = f"{out_dir}/runs/{kind}-{new_run_id()}"
    stored = store(decoded, f"{run_dir}/decoded")
    records = get_loaded_records(stored)
    failure_metrics = Observation()
    outcomes = get_source_outcomes(stored, kind, id_column).observe(
        failure_metrics, count("message").alias("downloads")
    )
    write_results = run_concurrently(
        decoded.sparkSession,
        {
            "export": partial(export, records, f"{out_dir}/{kind}_csv"),
            "outcomes": partial(store, outcomes, f"{run_dir}/outcomes"),
        },
    )
    if failed_count := failure_metrics.get["downloads"]:
        logger.warning(
            "%d %s downloads did not load; see %s/outcomes", failed_count, kind, run_dir
        )
    return IngestResult(records, write_results["outcomes"])


def ingest_weather(responses: DataFrame, out_dir: str) -> IngestResult:
    """Export daily records from valid responses, keeping the previous export if there are none."""

    def export(records: DataFrame, path: str) -> None:
        write_if_nonempty(records.select(*WEATHER_EXPORT_COLUMNS), path)

    decoded = decode_weather_responses(responses)
    records, outcomes = _ingest(decoded, "weather", "response_id", out_dir, export)
    return IngestResult(records.select(*WEATHER_EXPORT_COLUMNS), outcomes)


def ingest_listings(files: DataFrame, out_dir: str) -> IngestResult:
    """Union all valid files and export the 40 feed columns without cleaning or deduplication."""

    def export(records: DataFrame, path: str) -> None:
        write_csv(records.select(*LISTING_FEED_TYPES), path)

    decoded = decode_listing_files(files)
    with default_settings(files.sparkSession, SMALL_ARROW_BATCH_SETTINGS):
        records, outcomes = _ingest(decoded, "listings", "file_id", out_dir, export)
    return IngestResult(records.select(*FILE_COLUMNS, *LISTING_FEED_TYPES), outcomes)


def ingest(responses: DataFrame, files: DataFrame, out_dir: str) -> DataFrame:
    """Ingest weather and listings concurrently and return the outcome of every download."""
    results = run_concurrently(
        responses.sparkSession,
        {
            "weather": partial(ingest_weather, responses, out_dir),
            "listings": partial(ingest_listings, files, out_dir),
        },
    )
    return results["weather"].outcomes.unionByName(results["listings"].outcomes)
