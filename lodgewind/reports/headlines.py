"""Headline metrics for the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, month, year

from lodgewind.operators.joins import lookup
from lodgewind.operators.ranking import exact_quantiles
from lodgewind.schemas import MARKET_SNAPSHOT_KEY, NEIGHBOURHOOD, RATING


def market_headlines(
    facts: DataFrame, monthly_weather: DataFrame, markets: DataFrame
) -> DataFrame:
    """Summarise supply, price, rating, revenue and monthly weather per market and snapshot."""
    metrics = facts.groupBy(*MARKET_SNAPSHOT_KEY).agg(
        count("*").alias("listings"),
        count_distinct("host_id").alias("hosts"),
        count_distinct(NEIGHBOURHOOD).alias("neighbourhoods"),
        avg(RATING).alias("mean_rating"),
        avg("occupancy_rate").alias("mean_occupancy"),
        F.sum("estimated_revenue").alias("revenue"),
        year("snapshot_date").alias("year"),
        month("snapshot_date").alias("month"),
    )
    median_prices = exact_quantiles(
        facts, MARKET_SNAPSHOT_KEY, "price", {"median_price": 0.5}
    )
    with_prices = lookup(metrics, median_prices, MARKET_SNAPSHOT_KEY)
    with_names = lookup(
        with_prices, markets.select("market_id", "market_name"), ["market_id"]
    )
    return lookup(with_names, monthly_weather, ["market_id", "year", "month"]).select(
        *MARKET_SNAPSHOT_KEY,
        "market_name",
        "listings",
        "hosts",
        "neighbourhoods",
        "median_price",
        "mean_rating",
        "mean_occupancy",
        "revenue",
        col("mean_temp_c").alias("month_temp_c"),
        col("precipitation_mm").alias("month_precipitation_mm"),
    )
