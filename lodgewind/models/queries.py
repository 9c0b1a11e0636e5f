"""Query entry points that fit models to the input tables in `data_dir`.

Evaluation metrics and cluster centroids are persisted, registered as temporary views and logged.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from lodgewind.models import (
    bootstrap,
    clustering,
    delisting,
    inference,
    prices,
    ratings,
)
from lodgewind.runtime import new_scratch_path
from lodgewind.sources.catalog import store
from lodgewind.warehouse.layers import Layers

logger = logging.getLogger(__name__)


def _save_summary(summary: DataFrame, name: str) -> None:
    stored = store(summary, new_scratch_path(summary.sparkSession, name))
    stored.createOrReplaceTempView(name)
    if logger.isEnabledFor(logging.INFO):
        # Safe to collect: one row per model or cluster.
        logger.info("%s: %s", name, [row.asDict() for row in stored.collect()])


def correlation_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each weather measure's correlation with the rating."""
    layers = Layers(spark, data_dir)
    return bootstrap.correlation_intervals(layers.facts, layers.weather_days)


def rating_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress ratings on scrape-day weather, controlling for listing size and superhost status."""
    layers = Layers(spark, data_dir)
    return inference.rating_on_weather(layers.facts, layers.weather_days)


def host_adjusted_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighbourhood's rating, adjusted for host effects."""
    return inference.host_adjusted_ratings(Layers(spark, data_dir).current)


def rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings with and without recent weather; save metrics to `rating_model_quality`."""
    layers = Layers(spark, data_dir)
    predictions, metrics = ratings.predict_ratings(layers.current, layers.weather_days)
    _save_summary(metrics, "rating_model_quality")
    return predictions


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict nightly prices for current listings; save metrics to `price_model_quality`."""
    predictions, metrics = prices.predict_prices(Layers(spark, data_dir).current)
    _save_summary(metrics, "price_model_quality")
    return predictions


def delisting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delisting risk by the next snapshot; save metrics to `delisting_model_quality`."""
    predictions, metrics = delisting.predict_delistings(Layers(spark, data_dir).facts)
    _save_summary(metrics, "delisting_model_quality")
    return predictions


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster current listings into six segments; save sizes and centroids to `segment_centres`."""
    assignments, centroids = clustering.segment_listings(
        Layers(spark, data_dir).current
    )
    _save_summary(centroids, "segment_centres")
    return assignments


def weather_day_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster market days into four weather types and add ratings.

    Centroids are saved to `day_type_centres`.
    """
    layers = Layers(spark, data_dir)
    assignments, centroids = clustering.cluster_weather_days(
        layers.weather_days, layers.facts
    )
    _save_summary(centroids, "day_type_centres")
    return assignments
