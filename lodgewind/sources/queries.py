"""Request, fetch and export queries for the input tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from lodgewind.runtime import new_scratch_path
from lodgewind.sources import fetch, listing_files, weather_responses
from lodgewind.sources.catalog import store
from lodgewind.sources.csv_files import read_csv, write_csv
from lodgewind.sources.inputs import read_input


def weather_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather request URL and timeout for each market."""
    return weather_responses.build_weather_requests(
        read_input(spark, data_dir, "markets")
    )


def fetch_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded downloads into a landing directory and store each request's status."""
    scratch_dir = new_scratch_path(spark, "fetch_sources")
    request_columns = ["kind", "source_id", "timeout_s"]
    manifest = fetch.build_replay_manifest(
        read_input(spark, data_dir, "listing_files"),
        read_input(spark, data_dir, "weather_responses"),
    )
    responses = fetch.fetch(manifest, request_columns, fetch.replay_transport)
    landed = store(responses, f"{scratch_dir}/landing", **fetch.LANDING_OPTIONS)
    return store(
        fetch.summarise_fetch_status(landed, request_columns), f"{scratch_dir}/status"
    )


def listing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns in the downloaded snapshots."""
    return listing_files.detect_header_drift(
        read_input(spark, data_dir, "listing_files")
    )


def listing_retry_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retry requests for snapshots that have never loaded successfully."""
    return listing_files.build_retry_requests(
        read_input(spark, data_dir, "listing_files")
    )


def export_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw listings to CSV and read the export back."""
    listings = read_input(spark, data_dir, "listings_raw").drop("landed_at")
    path = new_scratch_path(spark, "listings_csv")
    write_csv(listings, path)
    return read_csv(spark, path, listings.schema)
