"""Weather exposure of listings over a period around the scrape date, rather than a single day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from lodgewind.functions.stats import snap_to_zero
from lodgewind.operators.joins import lookup
from lodgewind.runtime import store
from lodgewind.schemas import RATING
from lodgewind.warehouse.staging import FACT_KEY

# Bin size for joining periods to weather days. Binning turns the range join into an equi-join.
SHORT_BIN_DAYS = 16
# Periods longer than this (e.g. from a mistyped year) use this bin size instead.
LONG_BIN_DAYS = 2048

EXPOSURE_COLUMNS = (
    "weather_days",
    "wet_days",
    "mean_temp_c",
    "precipitation_mm",
    "peak_wind_kmh",
)


def _to_date_bin(date_column: str) -> Column:
    return floor(unix_date(date_column) / col("block_days"))


def with_weather_between(
    df: DataFrame, weather_days: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Add `EXPOSURE_COLUMNS` for each row's market from `start_date` to `end_date`, inclusive.

    There are few distinct periods, so each is aggregated once and joined back. Rows without a
    period get counts of 0. `df` is materialised, so pass only the columns you need.
    """
    period_keys = ["market_id", "_first_day", "_last_day"]
    with_periods = store(
        df.withColumns({"_first_day": start_date, "_last_day": end_date}), "periods"
    )
    is_long = datediff("_last_day", "_first_day") > LONG_BIN_DAYS
    binned_periods = (
        with_periods.filter("_first_day <= _last_day")
        .select(*period_keys)
        .distinct()
        .withColumn(
            "block_days", when(is_long, LONG_BIN_DAYS).otherwise(SHORT_BIN_DAYS)
        )
        .withColumn(
            "block",
            explode(sequence(_to_date_bin("_first_day"), _to_date_bin("_last_day"))),
        )
    )
    binned_weather = weather_days.withColumn(
        "block_days", explode(lit([SHORT_BIN_DAYS, LONG_BIN_DAYS]))
    ).withColumn("block", _to_date_bin("weather_date"))
    summaries = (
        binned_periods.join(binned_weather, ["market_id", "block_days", "block"])
        .filter("weather_date BETWEEN _first_day AND _last_day")
        .groupBy(*period_keys)
        .agg(
            count("*").cast("int").alias("weather_days"),
            count_if(col("precipitation_sum_mm") > 0).cast("int").alias("wet_days"),
            avg("temp_mean_c").alias("mean_temp_c"),
            F.sum("precipitation_sum_mm").alias("precipitation_mm"),
            F.max("wind_max_speed_kmh").alias("peak_wind_kmh"),
        )
    )
    return (
        lookup(with_periods, summaries, period_keys)
        .fillna(0, ["weather_days", "wet_days"])
        .drop("_first_day", "_last_day")
    )


def with_trailing_weather(
    facts: DataFrame, weather_days: DataFrame, days: int = 30
) -> DataFrame:
    """Add `EXPOSURE_COLUMNS` for the `days` calendar days ending on each row's scrape date."""
    scrape_date = col("last_scraped")
    return with_weather_between(
        facts, weather_days, date_sub(scrape_date, days - 1), scrape_date
    )


def with_latest_weather(
    facts: DataFrame, weather_days: DataFrame, *columns: str, max_age_days: int = 7
) -> DataFrame:
    """Add `weather_date`, `age_days` and `columns` from the latest weather as of each scrape date.

    Each weather day is forward-filled until the next one, for at most `max_age_days`. This turns
    the as-of join into an equi-join and avoids sorting the facts by market.
    """
    next_date = lead("weather_date").over(
        Window.partitionBy("market_id").orderBy("weather_date")
    )
    fill_days = least(datediff(next_date, "weather_date") - 1, lit(max_age_days))
    forward_filled = (
        weather_days.withColumn("lasts", fill_days)
        .withColumn("age_days", explode(sequence(lit(0), "lasts")))
        .withColumn("last_scraped", date_add("weather_date", "age_days"))
        .select("market_id", "last_scraped", "weather_date", "age_days", *columns)
    )
    return lookup(facts, forward_filled, ["market_id", "last_scraped"])


def new_review_weather(facts: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Compute the mean rating of reviews added between scrapes, with the weather in that period.

    A listing's rating averages years of stays. The change in (rating * review count) isolates
    the new reviews, which are the only ones that recent weather could have affected.
    """
    current = struct(
        "last_scraped",
        col("number_of_reviews").cast("bigint").alias("reviews"),
        (col(RATING) * col("number_of_reviews")).alias("stars"),
    )
    listing_window = Window.partitionBy("listing_id").orderBy("snapshot_date")
    review_deltas = (
        facts.select(*FACT_KEY, "market_id", current.alias("now"))
        .withColumn("before", lag("now").over(listing_window))
        .selectExpr(
            *FACT_KEY,
            "market_id",
            "now.reviews - before.reviews AS new_reviews",
            "now.stars - before.stars AS new_stars",
            "date_add(before.last_scraped, 1) AS first_day",
            "now.last_scraped AS last_day",
        )
        .filter("new_reviews > 0 AND new_stars IS NOT NULL AND first_day <= last_day")
    )
    return with_weather_between(
        review_deltas, weather_days, col("first_day"), col("last_day")
    ).select(
        *FACT_KEY,
        "market_id",
        "new_reviews",
        snap_to_zero(col("new_stars") / col("new_reviews")).alias("implied_rating"),
        "weather_days",
        "wet_days",
        "mean_temp_c",
    )
