"""K-means clustering of listings and weather days on standardised features."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    log,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

from lodgewind.models.inference import WEATHER_PREDICTORS
from lodgewind.operators.joins import lookup
from lodgewind.reports.correlation import aggregate_ratings_by_scrape_day
from lodgewind.runtime import checkpoint, checkpoint_with_metrics, run_concurrently
from lodgewind.schemas import RATING
from lodgewind.warehouse.staging import WEATHER_DAY_KEY

SEGMENT_FEATURES = (
    "log_price",
    "accommodates",
    "availability_365",
    "estimated_occupancy_l365d",
    RATING,
)

# K-means can converge to a poor local optimum, so fit this many seeds and keep the best model.
NUM_INITIALISATIONS = 3
MAX_ITERATIONS = 50


class ClusteringResult(NamedTuple):
    """Cluster assignments for all rows, and one summary row per cluster."""

    members: DataFrame
    centres: DataFrame


def with_clusters(
    df: DataFrame, feature_cols: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Drop rows with missing features, then add `cluster` and the `standardised` feature array.

    Features are scaled to zero mean and unit variance so that none dominates because of its units.
    `k` is capped at the estimated number of distinct feature vectors.
    """
    rows, stats = checkpoint_with_metrics(
        df.dropna(subset=list(feature_cols)),
        distinct=hll_sketch_estimate(hll_sketch_agg(xxhash64(*feature_cols))),
        means=array(*[avg(name) for name in feature_cols]),
        deviations=array(
            *[
                when(F.min(name) < F.max(name), stddev_pop(name))
                for name in feature_cols
            ]
        ),
    )
    standardised = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(
            feature_cols, stats["means"], stats["deviations"], strict=True
        )
    ]
    rows = rows.withColumn("standardised", array(*standardised))
    k = min(k, stats["distinct"])
    if k < 2:
        return rows.withColumn("cluster", lit(0))

    features_df = rows.withColumn("features", array_to_vector(col("standardised")))
    fit_jobs = {
        str(init_seed): partial(
            KMeans(
                k=k,
                seed=init_seed,
                maxIter=MAX_ITERATIONS,
                tol=0.01,
                predictionCol="cluster",
            ).fit,
            features_df,
        )
        for init_seed in range(seed, seed + NUM_INITIALISATIONS)
    }
    models = run_concurrently(df.sparkSession, fit_jobs).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        logging.getLogger(__name__).warning("the cluster centres had not come to rest")
    return best_model.transform(features_df).drop("features")


def segment_listings(listings: DataFrame, k: int = 6) -> ClusteringResult:
    """Segment listings with complete features by price, size, availability, occupancy and rating.

    `distance` is the Euclidean distance to the segment centroid in standard deviations; lower
    values indicate more typical listings. Centroids are reported in the original feature units.
    """
    features_df = listings.withColumn("log_price", log(col("price").cast("double")))
    assignments = with_clusters(
        features_df.select("listing_id", "market_id", *SEGMENT_FEATURES),
        SEGMENT_FEATURES,
        k,
    ).withColumnRenamed("cluster", "segment")
    axes = range(len(SEGMENT_FEATURES))
    centroids = checkpoint(
        assignments.groupBy("segment").agg(
            count("*").alias("listings"),
            *[avg(name).alias(name) for name in SEGMENT_FEATURES],
            array(*[expr(f"avg(standardised[{axis}])") for axis in axes]).alias(
                "centre"
            ),
        )
    )
    squared_distance = " + ".join(
        f"pow(standardised[{axis}] - centre[{axis}], 2)" for axis in axes
    )
    # Safe to broadcast: there are only k centroids, regardless of the number of listings.
    joined = assignments.join(
        broadcast(centroids.select("segment", "centre")), "segment"
    )
    return ClusteringResult(
        joined.selectExpr(
            "listing_id",
            "market_id",
            "segment",
            f"sqrt({squared_distance}) AS distance",
        ),
        centroids,
    )


def cluster_weather_days(
    weather_days: DataFrame, facts: DataFrame, k: int = 4
) -> ClusteringResult:
    """Cluster days by temperature, rain, sunshine and wind, and add each day's scraped ratings.

    Ratings are joined after clustering and do not affect the assignments.
    """
    assignments = with_clusters(
        weather_days.select(*WEATHER_DAY_KEY, *WEATHER_PREDICTORS),
        WEATHER_PREDICTORS,
        k,
    )
    ratings = aggregate_ratings_by_scrape_day(facts).withColumnRenamed(
        "last_scraped", "weather_date"
    )
    days = checkpoint(
        lookup(assignments, ratings, WEATHER_DAY_KEY)
        .withColumnRenamed("cluster", "day_type")
        .fillna(0, ["rated"])
        .drop("standardised", "listings")
    )
    centroids = days.groupBy("day_type").agg(
        *[avg(name).alias(name) for name in WEATHER_PREDICTORS],
        count("*").alias("days"),
        try_divide(F.sum("rating_sum"), F.sum("rated")).alias("mean_rating"),
    )
    mean_rating = try_divide("rating_sum", "rated").alias("mean_rating")
    return ClusteringResult(
        days.select(*WEATHER_DAY_KEY, "day_type", "rated", mean_rating), centroids
    )
