"""Find gaps in each market's weather coverage and build backfill requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, date_add, date_sub, datediff, lag, lit

from lodgewind.operators.joins import lookup
from lodgewind.sources.weather_responses import (
    DEFAULT_ENDPOINT,
    WEATHER_TIMEOUT_S,
    build_weather_url,
)


def find_weather_gaps(markets: DataFrame, weather: DataFrame) -> DataFrame:
    """Return contiguous ranges of missing weather dates within each market's expected range.

    Gaps are derived from neighbouring covered dates, so cost does not depend on the length of the
    range. A sentinel row on the day after `end_date` closes the trailing gap.
    """
    expected_ranges = markets.filter("start_date <= end_date").select(
        "market_id", "start_date", "end_date"
    )
    covered_dates = lookup(
        weather.select("market_id", "date").distinct(),
        expected_ranges,
        ["market_id"],
        "inner",
    )
    boundaries = covered_dates.filter(
        "date BETWEEN start_date AND end_date"
    ).unionByName(expected_ranges.withColumn("date", date_add("end_date", 1)))
    previous_date = lag("date").over(Window.partitionBy("market_id").orderBy("date"))
    candidate_gaps = boundaries.select(
        "market_id",
        coalesce(date_add(previous_date, 1), "start_date").alias("gap_start"),
        date_sub("date", 1).alias("gap_end"),
    )
    return candidate_gaps.withColumn(
        "days", datediff("gap_end", "gap_start") + 1
    ).filter("days > 0")


def build_backfill_requests(
    markets: DataFrame, weather: DataFrame, endpoint: str = DEFAULT_ENDPOINT
) -> DataFrame:
    """Build a request manifest covering exactly the missing days, with one request per gap."""
    gaps = find_weather_gaps(markets, weather).selectExpr(
        "market_id", "gap_start AS start_date", "gap_end AS end_date"
    )
    requests = gaps.join(
        markets.select("market_id", "latitude", "longitude"), "market_id"
    )
    return requests.withColumns(
        {"url": build_weather_url(endpoint), "timeout_s": lit(WEATHER_TIMEOUT_S)}
    )
