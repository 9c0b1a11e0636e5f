"""Rating and price statistics for keywords in listing titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    collate,
    count,
    exp,
    explode,
    expr,
    lit,
    log,
    lower,
    regexp_extract_all,
)

from lodgewind.functions.stats import snap_to_zero
from lodgewind.operators.joins import lookup
from lodgewind.runtime import store
from lodgewind.schemas import RATING


def compute_keyword_stats(listings: DataFrame) -> DataFrame:
    """Compare listing ratings and prices with their market means for each title keyword.

    Titles are lowercased, tokenised into runs of Unicode letters, marks and digits, and the tokens
    deduplicated per title. Prices are compared using geometric means. Listings are pre-aggregated
    per word and market, so frequent words do not skew the join.
    """
    # Unlike the default case mapping, collation-based case mapping is locale-independent.
    title = collate(lower(collate("name", "UNICODE")), "UTF8_BINARY")
    words = array_distinct(regexp_extract_all(title, lit(r"[\p{L}\p{M}\p{Nd}]+"), 0))
    # Add an empty-string sentinel to every listing to compute market aggregates in the same pass.
    word_stats = store(
        listings.withColumn("log_price", log(col("price").cast("double")))
        .withColumn("word", explode(array_append(coalesce(words, array()), "")))
        .groupBy("word", "market_id")
        .agg(
            count("*").alias("listings"),
            count(RATING).alias("rated"),
            count("log_price").alias("priced"),
            avg(RATING).alias("rating"),
            avg("log_price").alias("log_price"),
        ),
        "title-words",
    )
    market_means = word_stats.filter("word = ''").selectExpr(
        "market_id", "rating AS market_rating", "log_price AS market_log_price"
    )
    rating_gap = expr("sum(rated * (rating - market_rating)) / sum(rated)")
    log_ratio = expr("sum(priced * (log_price - market_log_price)) / sum(priced)")
    return (
        lookup(word_stats.filter("word != ''"), market_means, ["market_id"], "inner")
        .groupBy("word")
        .agg(
            F.sum("listings").alias("listings"),
            count("*").alias("markets"),
            F.sum("rated").alias("rated"),
            F.sum("priced").alias("priced"),
            snap_to_zero(rating_gap).alias("rating_gap"),
            exp(log_ratio).alias("price_ratio"),
        )
    )
