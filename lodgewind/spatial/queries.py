"""Spatial queries over the input tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from lodgewind.spatial import places
from lodgewind.warehouse.layers import Layers


def listing_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listings, hosts, price and rating by grid cell at three zoom levels."""
    return places.build_density_grid(Layers(spark, data_dir).facts)


def nearby_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each current listing's five nearest comparable listings within 1 km."""
    return places.find_comparables(Layers(spark, data_dir).current)


def nearest_weather_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest point with weather data within 200 km of each current listing."""
    layers = Layers(spark, data_dir)
    return places.find_nearest_weather_points(
        layers.current, layers.table("markets"), layers.table("weather_raw")
    )


def relisted_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group current listings by home to identify homes listed under multiple ids."""
    return places.resolve_homes(Layers(spark, data_dir).current)


def listing_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters of current listings per market, ignoring neighbourhood boundaries."""
    return places.find_hotspots(Layers(spark, data_dir).current)
