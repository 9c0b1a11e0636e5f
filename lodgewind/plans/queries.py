"""Multi-step jobs over the input tables in `data_dir`, each using a new shared scratch path."""

from pyspark.sql import DataFrame, SparkSession

from lodgewind.plans import dashboard, deliver, ingest, merges, study, warehouse
from lodgewind.plans.load import Load
from lodgewind.runtime import new_scratch_path
from lodgewind.sources.catalog import Catalog
from lodgewind.sources.inputs import read_checked_input, read_input
from lodgewind.warehouse.dimensions import dim_weather
from lodgewind.warehouse.layers import Layers


def _create_catalog(spark: SparkSession, label: str) -> Catalog:
    return Catalog(spark, new_scratch_path(spark, label))


def ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all downloads to weather and listings CSVs and return each download's outcome."""
    return ingest.ingest(
        read_input(spark, data_dir, "weather_responses"),
        read_input(spark, data_dir, "listing_files"),
        new_scratch_path(spark, "ingest"),
    )


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode weather API responses into daily rows and export them as CSV."""
    responses = read_input(spark, data_dir, "weather_responses")
    return ingest.ingest_weather(
        responses, new_scratch_path(spark, "ingest_weather")
    ).records


def ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all valid listing downloads and export their feed columns as CSV."""
    files = read_input(spark, data_dir, "listing_files")
    return ingest.ingest_listings(
        files, new_scratch_path(spark, "ingest_listings")
    ).records


def deliver_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append records from valid downloads to the raw tables and return per-download counts."""
    return deliver.deliver(
        read_input(spark, data_dir, "weather_responses"),
        read_input(spark, data_dir, "listing_files"),
        new_scratch_path(spark, "raw_tables"),
    )


def stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw listings into a staging table with typed dates, prices, rates and flags."""
    return warehouse.load_staged_listings(
        _create_catalog(spark, "stage_listings"),
        read_checked_input(spark, data_dir, "listings_raw"),
    )


def stage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw weather as CSV and load it into a typed staging table."""
    catalog = _create_catalog(spark, "stage_weather")
    weather_raw = read_input(spark, data_dir, "weather_raw")
    return warehouse.load_staged_weather(
        catalog, weather_raw, f"{catalog.root}/weather_csv"
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and publish the star schema; return row and reference counts per table."""
    tables = warehouse.build_warehouse(
        Load(_create_catalog(spark, "warehouse")),
        read_checked_input(spark, data_dir, "listings_raw"),
        read_checked_input(spark, data_dir, "weather_raw"),
    )
    audit = tables[warehouse.KEY_AUDIT]
    return audit.select("table_name", "row_count", "used_rows", "linked_facts")


def downloads_to_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return the rating-temperature correlation by neighbourhood."""
    return study.run_study(
        Load(_create_catalog(spark, "study")),
        read_input(spark, data_dir, "listing_files"),
        read_input(spark, data_dir, "weather_responses"),
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard reports and return the headline metrics per market and snapshot."""
    layers = Layers(spark, data_dir)
    reports = dashboard.refresh_dashboard(
        _create_catalog(spark, "dashboard"),
        layers.facts,
        layers.weather_days,
        layers.table("markets"),
    )
    return reports[dashboard.HEADLINES_TABLE]


def merge_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scraped host attributes into a copy of the stored host dimension."""
    layers = Layers(spark, data_dir)
    catalog = _create_catalog(spark, "merge_hosts")
    catalog.replace(dim_host=layers.table("stored_hosts"))
    return merges.merge_hosts(catalog, layers.staged)


def merge_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weather dimension, then upsert daily records from the downloaded responses."""
    layers = Layers(spark, data_dir)
    catalog = _create_catalog(spark, "merge_weather")
    catalog.replace(dim_weather=dim_weather(layers.weather_days))
    return merges.merge_weather(catalog, layers.table("weather_responses")).drop(
        "weather_id"
    )
