"""Download job: fetch weather and listing snapshots into the two landing tables for ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lodgewind.plans.ingest import ingest
from lodgewind.sources.fetch import LANDING_OPTIONS, Transport, fetch, http_transport
from lodgewind.sources.inputs import append_input
from lodgewind.sources.listing_files import LISTINGS_TIMEOUT_S
from lodgewind.sources.weather_responses import WEATHER_TIMEOUT_S, build_weather_url


def read_snapshot_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the snapshots to download from a CSV file with a header and any line ending style."""
    reader = spark.read.schema("market_id bigint, snapshot_date date, url string")
    return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")


def download_weather(
    markets: DataFrame,
    endpoint: str,
    data_dir: str,
    transport: Transport = http_transport,
    tasks: int | None = None,
) -> DataFrame:
    """Fetch each market's daily weather and append the responses to `weather_responses`."""
    manifest = markets.withColumns(
        {"url": build_weather_url(endpoint), "timeout_s": lit(WEATHER_TIMEOUT_S)}
    )
    request_cols = ["market_id", "latitude", "longitude", "start_date", "end_date"]
    responses = fetch(manifest, request_cols, transport, tasks)
    return append_input(responses, data_dir, "weather_responses", **LANDING_OPTIONS)


def download_listings(
    snapshots: DataFrame,
    data_dir: str,
    transport: Transport = http_transport,
    tasks: int | None = None,
) -> DataFrame:
    """Fetch each snapshot (`market_id`, `snapshot_date`, `url`) and append it to `listing_files`."""
    manifest = snapshots.withColumn("timeout_s", lit(LISTINGS_TIMEOUT_S))
    responses = fetch(manifest, ["market_id", "snapshot_date", "url"], transport, tasks)
    return append_input(responses, data_dir, "listing_files", **LANDING_OPTIONS)


def download_and_ingest(
    markets: DataFrame,
    snapshots: DataFrame,
    endpoint: str,
    data_dir: str,
    out_dir: str,
    transport: Transport = http_transport,
    tasks: int | None = None,
) -> DataFrame:
    """Fetch all sources, export this run's downloads as CSV, and return each source's outcome."""
    responses = download_weather(markets, endpoint, data_dir, transport, tasks)
    files = download_listings(snapshots, data_dir, transport, tasks)
    return ingest(responses, files, out_dir)
