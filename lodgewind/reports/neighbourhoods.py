"""Neighbourhood reports: listing distribution, ratings and rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, try_divide

from lodgewind.operators.joins import lookup
from lodgewind.operators.ranking import quantile, top_k
from lodgewind.runtime import checkpoint
from lodgewind.schemas import MARKET_SNAPSHOT_KEY, NEIGHBOURHOOD, RATING, SCORES

_NEIGHBOURHOOD_KEY = (*MARKET_SNAPSHOT_KEY, NEIGHBOURHOOD)


def distribution(facts: DataFrame) -> DataFrame:
    """Compute listing count, host count and market share per neighbourhood and snapshot."""
    counts = facts.groupBy(*_NEIGHBOURHOOD_KEY).agg(
        count("*").alias("listings"), count_distinct("host_id").alias("hosts")
    )
    market_total = F.sum("listings").over(Window.partitionBy(*MARKET_SNAPSHOT_KEY))
    return counts.withColumn("listing_share", col("listings") / market_total)


def quality(facts: DataFrame) -> DataFrame:
    """Compute mean scores, median rating and superhost share per neighbourhood and snapshot.

    Null scores and superhost flags are excluded from these metrics rather than counted as zero.
    """
    score_cols = {
        f"mean_{score.removeprefix('review_scores_')}": score for score in SCORES
    }
    measures = {**score_cols, "superhost_share": "host_is_superhost"}
    # Pre-aggregate all measures by rating, so even a large neighbourhood is a small histogram.
    histogram = facts.groupBy(*_NEIGHBOURHOOD_KEY, RATING).agg(
        count("*").alias("listings"),
        count(RATING).alias("rated"),
        *[
            F.sum(col(column).cast("double")).alias(f"sum_{n}")
            for n, column in measures.items()
        ],
        *[count(column).alias(f"count_{n}") for n, column in measures.items()],
    )
    window = Window.partitionBy(*_NEIGHBOURHOOD_KEY)
    return (
        histogram.withColumn(
            "position", F.sum("rated").over(window.orderBy(RATING)) - col("rated")
        )
        .withColumn("total", F.sum("rated").over(window))
        .groupBy(*_NEIGHBOURHOOD_KEY)
        .agg(
            F.sum("listings").alias("listings"),
            F.sum("rated").alias("rated"),
            *[
                try_divide(F.sum(f"sum_{n}"), F.sum(f"count_{n}")).alias(n)
                for n in measures
            ],
            quantile(RATING, 0.5).alias("median_rating"),
        )
        .select(
            *_NEIGHBOURHOOD_KEY,
            "listings",
            "rated",
            *score_cols,
            "median_rating",
            "superhost_share",
        )
    )


def get_top_neighbourhoods(
    facts: DataFrame, k: int = 5, min_rated: int = 10
) -> DataFrame:
    """Return the `k` best-rated neighbourhoods per market and snapshot.

    Null neighbourhoods are excluded, and ties are broken by name.
    """
    candidates = (
        facts.filter(col(NEIGHBOURHOOD).isNotNull())
        .groupBy(*_NEIGHBOURHOOD_KEY)
        .agg(count(RATING).alias("rated"), avg(RATING).alias("mean_rating"))
        .filter(col("rated") >= min_rated)
    )
    # Round to six decimals so floating-point summation order cannot break ties between equal means.
    order_by = [F.round("mean_rating", 6).desc(), NEIGHBOURHOOD]
    return top_k(candidates, MARKET_SNAPSHOT_KEY, order_by, k).select(
        *MARKET_SNAPSHOT_KEY, "rank", NEIGHBOURHOOD, "rated", "mean_rating"
    )


def get_top_listings(
    facts: DataFrame, k: int = 3, prior_reviews: int = 10
) -> DataFrame:
    """Return the top `k` listings per neighbourhood and snapshot by Bayesian average rating.

    Each rating is smoothed with `prior_reviews` pseudo-reviews at the market's mean rating, so a
    single five-star review does not outrank many consistently good reviews.
    """
    review_count = col("number_of_reviews").cast("double")
    eligible = facts.filter(col(RATING).isNotNull() & (review_count > 0))
    candidates = checkpoint(
        eligible.select(*_NEIGHBOURHOOD_KEY, "listing_id", "number_of_reviews", RATING)
    )
    market_means = candidates.groupBy(*MARKET_SNAPSHOT_KEY).agg(
        avg(RATING).alias("market_rating")
    )
    weighted_sum = review_count * col(RATING) + prior_reviews * col("market_rating")
    scored = (
        lookup(candidates, market_means, MARKET_SNAPSHOT_KEY, "inner")
        .filter(col(NEIGHBOURHOOD).isNotNull())
        .withColumn("weighted_rating", weighted_sum / (review_count + prior_reviews))
    )
    order_by = [F.round("weighted_rating", 9).desc(), "listing_id"]
    return top_k(scored, _NEIGHBOURHOOD_KEY, order_by, k).select(
        *_NEIGHBOURHOOD_KEY,
        "rank",
        "listing_id",
        "number_of_reviews",
        RATING,
        "weighted_rating",
    )
