"""Price and revenue reports: price index, outliers, quantiles and revenue deciles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    log,
    percentile_approx,
    try_divide,
    when,
)

from lodgewind.operators.joins import lookup
from lodgewind.operators.ranking import histogram, value_at, with_positions
from lodgewind.reports.supply import aggregate_retained_listings, lag_within_market
from lodgewind.runtime import checkpoint
from lodgewind.schemas import MARKET_SNAPSHOT_KEY, RATING

PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# Bounds the relative rank error of approximate quantiles at 1 / 1,000.
QUANTILE_ACCURACY = 1000


def compute_chained_index(facts: DataFrame) -> DataFrame:
    """Compute a chained price index per market, with a base value of 100.

    `link` is the geometric mean of the price ratios of listings priced in both the market's current
    and previous snapshots, so added and removed listings do not affect the index.
    """
    price = col("price").cast("double")
    previous_price = col("earlier_price").cast("double")
    log_ratio = when((price > 0) & (previous_price > 0), log(price / previous_price))
    links = aggregate_retained_listings(
        facts.withColumn("earlier_price", lag_within_market("price")),
        matched=count(log_ratio),
        log_link=avg(log_ratio),
    )
    market_window = Window.partitionBy("market_id").orderBy("snapshot_date")
    log_index = F.sum(coalesce("log_link", lit(0.0))).over(market_window)
    return links.select(
        *MARKET_SNAPSHOT_KEY,
        coalesce("matched", lit(0)).alias("matched"),
        exp("log_link").alias("link"),
        (100 * exp(log_index)).alias("price_index"),
    )


def find_outliers(facts: DataFrame, factor: int = 4, min_peers: int = 20) -> DataFrame:
    """Return listings priced above `factor` or below 1 / `factor` times their peer group's median.

    A peer group contains the priced listings with the same market, snapshot and room type. The
    median is not interpolated: even-sized groups use the lower of the two middle prices.
    """
    peer_keys = ["snapshot_date", "market_id", "room_type"]
    priced = checkpoint(
        facts.filter("price IS NOT NULL").select("listing_id", *peer_keys, "price")
    )
    medians = (
        with_positions(
            histogram(priced, peer_keys, "price"), peer_keys, ["price"], "frequency"
        )
        .filter(col("total") >= min_peers)
        .groupBy(*peer_keys)
        .agg(
            value_at("price", expr("(total - 1) DIV 2")).alias("median_price"),
            F.max("total").alias("peers"),
        )
    )
    price = col("price")
    median = col("median_price")
    side = when(price > median * factor, "high").when(price * factor < median, "low")
    return (
        lookup(priced, medians, peer_keys, "inner")
        .withColumn("side", side)
        .filter(side.isNotNull())
    )


def compute_approx_quantiles(facts: DataFrame) -> DataFrame:
    """Compute approximate price quantiles per snapshot, market and room type.

    Rows with a null `market_id` hold the quantiles across all markets.
    """
    keys = ["snapshot_date", "market_id", "room_type"]
    quantiles = percentile_approx(
        "price", list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        facts.filter("price IS NOT NULL")
        .groupingSets([keys, ["snapshot_date", "room_type"]], *keys)
        .agg(
            count("*").alias("listings"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ],
        )
    )


def compute_revenue_deciles(facts: DataFrame) -> DataFrame:
    """Aggregate each snapshot's listings by revenue decile, breaking ties by listing ID."""
    revenue_col = "estimated_revenue"
    revenue_facts = facts.filter(col(revenue_col).isNotNull()).select(
        "snapshot_date", revenue_col, "listing_id", RATING
    )
    deciles = (
        with_positions(revenue_facts, ["snapshot_date"], [revenue_col, "listing_id"])
        .groupBy(
            "snapshot_date", expr("CAST(1 + 10 * position DIV total AS int) AS decile")
        )
        .agg(
            count("*").alias("listings"),
            F.min(revenue_col).alias("min_revenue"),
            F.max(revenue_col).alias("max_revenue"),
            F.sum(revenue_col).alias("revenue"),
            avg(RATING).alias("mean_rating"),
        )
    )
    snapshot_window = Window.partitionBy("snapshot_date")
    cumulative_revenue = (
        F.sum("revenue").over(snapshot_window.orderBy("decile")).cast("double")
    )
    share = try_divide(
        cumulative_revenue, F.sum("revenue").over(snapshot_window).cast("double")
    )
    return deciles.select(
        "snapshot_date",
        "decile",
        "listings",
        "min_revenue",
        "max_revenue",
        "revenue",
        share.alias("cumulative_share"),
        "mean_rating",
    )
