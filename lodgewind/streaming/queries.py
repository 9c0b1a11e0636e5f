"""Queries that run each streaming job over all available input in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from lodgewind.runtime import new_scratch_path
from lodgewind.sources.inputs import stream_input
from lodgewind.streaming import aggregates, corrections, feeds


def stream_ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming listing downloads and count loaded and rejected files and stored records."""
    files = stream_input(spark, data_dir, "listing_files")
    return feeds.ingest_downloads(
        files, new_scratch_path(spark, "downloads")
    ).catch_up()


def stream_stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage incoming listings, dropping duplicate records."""
    listings = stream_input(spark, data_dir, "listings_raw")
    return feeds.stage_records(listings, new_scratch_path(spark, "staging")).catch_up()


def stream_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each listing's latest state, handling out-of-order scrapes."""
    listings = stream_input(spark, data_dir, "listings_raw")
    return aggregates.current_listings(
        listings, new_scratch_path(spark, "current_listings")
    ).catch_up()


def stream_scrape_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late-arriving records per market in six-hour windows."""
    listings = stream_input(spark, data_dir, "listings_raw")
    return aggregates.scrape_progress(
        listings, new_scratch_path(spark, "scrape_progress")
    ).catch_up()


def stream_monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each market's monthly weather summary, handling late and revised readings."""
    weather = stream_input(spark, data_dir, "weather_raw")
    return aggregates.monthly_weather(
        weather, new_scratch_path(spark, "monthly_weather")
    ).catch_up()


def stream_neighbourhood_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update listing counts and mean ratings per neighbourhood on every new scrape."""
    listings = stream_input(spark, data_dir, "listings_raw")
    return corrections.neighbourhood_ratings(
        listings, new_scratch_path(spark, "ratings")
    ).catch_up()


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alerts for price changes of at least 20%, correcting them when late rows arrive."""
    listings = stream_input(spark, data_dir, "listings_raw")
    return corrections.price_alerts(
        listings, new_scratch_path(spark, "price_alerts")
    ).catch_up()


def stream_listing_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join listings to their scrape date's weather, handling late and revised readings."""
    listings = stream_input(spark, data_dir, "listings_raw")
    weather = stream_input(spark, data_dir, "weather_raw")
    scratch_dir = new_scratch_path(spark, "listing_weather")
    return corrections.listing_weather(listings, weather, scratch_dir).catch_up()
