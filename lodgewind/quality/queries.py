"""Data-quality and load-health checks over the input tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from lodgewind.quality import coverage, feeds, keys, loads, profile, rules
from lodgewind.runtime import new_scratch_path
from lodgewind.schemas import LISTING_FEED_TYPES
from lodgewind.sources.catalog import Catalog
from lodgewind.sources.inputs import read_input
from lodgewind.warehouse.layers import Layers

_ID_COLUMNS = ("id", "host_id")


def _get_feed_measures(staged: DataFrame) -> list[str]:
    return profile.get_numeric_columns(
        staged, [name for name in LISTING_FEED_TYPES if name not in _ID_COLUMNS]
    )


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate keys and orphaned references in the data before it is loaded."""
    layers = Layers(spark, data_dir)
    return keys.check_input_keys(
        layers.staged,
        layers.table("weather_raw"),
        layers.table("stored_hosts"),
        layers.table("markets"),
    )


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine listing records with unparseable or invalid values and list their violations."""
    catalog = Catalog(spark, new_scratch_path(spark, "validate_listings"))
    records = read_input(spark, data_dir, "listings_raw")
    return rules.quarantine(
        catalog, "listings", records, rules.get_listing_rules()
    ).select(
        "record_id",
        explode("rules").alias("rule"),
        col("id").alias("listing_id"),
        "market_id",
        "snapshot_date",
    )


def validate_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine undated, empty or physically impossible weather records and list violations."""
    catalog = Catalog(spark, new_scratch_path(spark, "validate_weather"))
    records = read_input(spark, data_dir, "weather_raw")
    return rules.quarantine(
        catalog, "weather", records, rules.get_weather_rules()
    ).select("record_id", explode("rules").alias("rule"), "market_id", "date")


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges with missing weather data for each market."""
    return coverage.find_weather_gaps(
        read_input(spark, data_dir, "markets"),
        read_input(spark, data_dir, "weather_raw"),
    )


def weather_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the requests needed to backfill each market's missing weather data."""
    return coverage.build_backfill_requests(
        read_input(spark, data_dir, "markets"),
        read_input(spark, data_dir, "weather_raw"),
    )


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how much each weather measure changes when the provider revises a day."""
    return feeds.summarise_weather_revisions(read_input(spark, data_dir, "weather_raw"))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing column completeness per market, including sudden drops between snapshots."""
    return feeds.compute_column_completeness(
        Layers(spark, data_dir).staged, list(LISTING_FEED_TYPES)
    )


def neighbourhood_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map variant spellings of neighbourhood names to the canonical spelling in each market."""
    return feeds.find_neighbourhood_variants(Layers(spark, data_dir).facts)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw listing row counts with the fact counts in the load log."""
    return loads.reconcile_row_counts(
        read_input(spark, data_dir, "listings_raw"),
        read_input(spark, data_dir, "load_log"),
    )


def load_step_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise failures, retries, rows written and durations per load step and snapshot."""
    return loads.summarise_step_health(read_input(spark, data_dir, "load_log"))


def load_restart_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incomplete loads and the step from which each should resume."""
    return loads.build_restart_plan(read_input(spark, data_dir, "load_log"))


def profile_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null counts, distinct counts and quartiles of all 40 staged listing columns."""
    staged = Layers(spark, data_dir).staged
    return profile.compute_exact_profile(
        staged, list(LISTING_FEED_TYPES), _get_feed_measures(staged)
    )


def approx_profile_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost, sketch-based profile of the staged listing columns for each snapshot."""
    staged = Layers(spark, data_dir).staged
    return profile.compute_approx_profile(
        staged, ["snapshot_date"], list(LISTING_FEED_TYPES), _get_feed_measures(staged)
    )
