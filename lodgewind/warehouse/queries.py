"""Staging and star schema queries, each computed from the input tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from lodgewind.runtime import new_scratch_path
from lodgewind.schemas import RATING
from lodgewind.sources.catalog import store
from lodgewind.warehouse import dimensions, history, star
from lodgewind.warehouse.layers import Layers


def dim_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest attributes for each host."""
    return dimensions.dim_host(Layers(spark, data_dir).staged)


def dim_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct property attribute combinations, with surrogate keys stable across loads."""
    return dimensions.dim_property(Layers(spark, data_dir).staged)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct neighbourhoods and coordinates, with surrogate keys stable across loads."""
    return dimensions.dim_location(Layers(spark, data_dir).staged)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a date spine over all scrape and weather dates, with southern hemisphere seasons."""
    layers = Layers(spark, data_dir)
    return dimensions.dim_date(layers.staged, layers.table("weather_raw"))


def dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather record for each market and day."""
    return dimensions.dim_weather(Layers(spark, data_dir).weather_days)


def fact_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listing and snapshot, with its measures and dimension keys."""
    layers = Layers(spark, data_dir)
    return star.fact_listings(layers.facts, dimensions.dim_weather(layers.weather_days))


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each listing, including delisted ones."""
    return Layers(spark, data_dir).current.select(
        "listing_id",
        "snapshot_date",
        "market_id",
        "host_id",
        "room_type",
        "last_scraped",
        "price",
        "occupancy_rate",
        "estimated_revenue",
        RATING,
    )


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the facts to all five dimensions and register the result as temp view `star_view`."""
    layers = Layers(spark, data_dir)
    wide_df = star.star_view(
        star.build_star_tables(layers.staged, layers.table("weather_raw"))
    )
    wide_df.createOrReplaceTempView(star.STAR_VIEW)
    return wide_df


def host_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 host history, with a validity range for each version."""
    history_df = history.host_history(Layers(spark, data_dir).staged)
    return store(history_df, new_scratch_path(spark, "host_history"))


def listing_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes to each listing's tracked attributes between its consecutive snapshots."""
    return history.detect_listing_changes(Layers(spark, data_dir).table("listings_raw"))
