"""Host reports: portfolios, market concentration and listing performance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    try_divide,
    when,
    year,
)

from lodgewind.functions.stats import weighted_mean
from lodgewind.operators.columns import explode_labelled_rows
from lodgewind.operators.joins import lookup
from lodgewind.operators.ranking import exact_quantiles
from lodgewind.runtime import checkpoint
from lodgewind.schemas import MARKET_SNAPSHOT_KEY, RATING

ENTIRE_HOME = "Entire home/apt"
TOP_HOST_COUNT = 10

_HOST_SNAPSHOT_KEY = ("host_id", "snapshot_date")


def summarise_portfolios(facts: DataFrame) -> DataFrame:
    """Aggregate listing and market counts, revenue, price and rating per host and snapshot."""
    input_cols = [
        "market_id",
        "room_type",
        "price",
        "estimated_revenue",
        "number_of_reviews",
        RATING,
    ]
    host_facts = checkpoint(
        facts.filter("host_id IS NOT NULL").select(*_HOST_SNAPSHOT_KEY, *input_cols)
    )
    summary = host_facts.groupBy(*_HOST_SNAPSHOT_KEY).agg(
        count("*").alias("listings"),
        count_distinct("market_id").alias("markets"),
        count_if(col("room_type") == ENTIRE_HOME).alias("entire_homes"),
        F.sum("estimated_revenue").alias("revenue"),
        weighted_mean(col(RATING), col("number_of_reviews")).alias("weighted_rating"),
    )
    medians = exact_quantiles(
        host_facts, _HOST_SNAPSHOT_KEY, "price", {"median_price": 0.5}
    )
    return lookup(summary, medians, _HOST_SNAPSHOT_KEY).select(
        *_HOST_SNAPSHOT_KEY,
        "listings",
        "markets",
        "entire_homes",
        "revenue",
        "median_price",
        "weighted_rating",
    )


def compute_concentration(facts: DataFrame) -> DataFrame:
    """Compute host concentration per market and snapshot: shares, Herfindahl index and Gini.

    All metrics are derived from a histogram of portfolio sizes. A market with n listings has fewer
    than sqrt(2n) distinct sizes, so window partitions stay small and hosts need no self-join.
    """
    size_histogram = (
        facts.filter("host_id IS NOT NULL")
        .groupBy(*MARKET_SNAPSHOT_KEY, "host_id")
        .agg(count("*").alias("size"))
        .groupBy(*MARKET_SNAPSHOT_KEY, "size")
        .agg(count("*").alias("alike"))
    )
    size = col("size")
    frequency = col("alike")
    larger_hosts = col("larger")
    market_window = Window.partitionBy(*MARKET_SNAPSHOT_KEY)
    ranked_sizes = size_histogram.withColumns(
        {
            "larger": F.sum(frequency).over(market_window.orderBy(size.desc()))
            - frequency,
            "all_hosts": F.sum(frequency).over(market_window),
        }
    )
    smaller_hosts = col("all_hosts") - larger_hosts - frequency
    top_hosts = greatest(least(frequency, TOP_HOST_COUNT - larger_hosts), lit(0))
    bucket_listings = (size * frequency).cast("double")
    listings = F.sum(size * frequency)
    hosts = F.sum(frequency)
    return ranked_sizes.groupBy(*MARKET_SNAPSHOT_KEY).agg(
        listings.alias("listings"),
        hosts.alias("hosts"),
        (F.sum(when(size > 1, bucket_listings).otherwise(0.0)) / listings).alias(
            "multi_share"
        ),
        (F.sum(size * top_hosts) / listings).alias(f"top{TOP_HOST_COUNT}_share"),
        (F.sum(bucket_listings * size) / listings / listings).alias("hhi"),
        (
            F.sum(bucket_listings * (smaller_hosts - larger_hosts)) / hosts / listings
        ).alias("gini"),
    )


def summarise_performance_by_trait(facts: DataFrame, dim_host: DataFrame) -> DataFrame:
    """Compute mean rating, price and occupancy by superhost status, response time and signup year.

    Facts are pre-aggregated per host and snapshot before joining the host dimension, so hosts with
    many listings do not skew the join.
    """
    measures = {"rating": RATING, "price": "price", "occupancy": "occupancy_rate"}
    host_totals = facts.groupBy(*_HOST_SNAPSHOT_KEY).agg(
        count("*").alias("listings"),
        *[
            F.sum(column).cast("double").alias(f"{name}_sum")
            for name, column in measures.items()
        ],
        *[count(column).alias(f"{name}_count") for name, column in measures.items()],
    )
    traits = {
        "superhost": col("host_is_superhost"),
        "response_time": col("host_response_time"),
        "joined": year("host_since"),
    }
    trait_rows = {
        name: {"trait_value": value.cast("string")} for name, value in traits.items()
    }
    return (
        lookup(host_totals, dim_host, ["host_id"])
        .select("*", explode_labelled_rows("trait", trait_rows))
        .groupBy("snapshot_date", "trait", "trait_value")
        .agg(
            F.sum("listings").alias("listings"),
            count("host_id").alias("hosts"),
            *[
                try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
                    f"mean_{name}"
                )
                for name in measures
            ],
        )
    )
