"""The staging layer: type conversion and deduplication of raw records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lodgewind.functions.parsing import parse_date, parse_flag, parse_price, parse_rate
from lodgewind.operators.columns import rename_columns, require_columns
from lodgewind.operators.ranking import get_latest_records
from lodgewind.schemas import STAGED_LISTING_TYPES, WEATHER_MEASURES

WEATHER_COLUMNS = (
    "record_id",
    "market_id",
    "date",
    *WEATHER_MEASURES,
    "latitude",
    "longitude",
)

FACT_KEY = ("listing_id", "snapshot_date")
WEATHER_DAY_KEY = ("market_id", "weather_date")

# Parsers for the feed's string columns that are converted during staging.
TEXT_PARSERS = {
    "last_scraped": parse_date,
    "host_since": parse_date,
    "price": parse_price,
    "host_response_rate": parse_rate,
    "host_acceptance_rate": parse_rate,
    "host_is_superhost": parse_flag,
    "has_availability": parse_flag,
    "instant_bookable": parse_flag,
}

DAYS_PER_YEAR = 365


def stage_listings(raw_df: DataFrame) -> DataFrame:
    """Parse dates, prices, rates and flags. Invalid values become null; no rows are dropped."""
    parsed_columns = {name: parser(col(name)) for name, parser in TEXT_PARSERS.items()}
    return require_columns(raw_df, STAGED_LISTING_TYPES).withColumns(parsed_columns)


def stage_weather(raw_df: DataFrame) -> DataFrame:
    """Select the weather staging columns, already typed during ingestion. No rows are dropped."""
    return require_columns(raw_df, WEATHER_COLUMNS)


def deduplicate_listings(listings_df: DataFrame) -> DataFrame:
    """Return the latest raw or staged record for each listing and snapshot."""
    return get_latest_records(
        listings_df.filter("id IS NOT NULL"), ["id", "snapshot_date"], ["record_id"]
    )


def derive_listing_measures(staged_df: DataFrame) -> DataFrame:
    """Drop rows with a null id, apply the warehouse column names and add `occupancy_rate`."""
    column_mapping = {
        "id": "listing_id",
        "estimated_revenue_l365d": "estimated_revenue",
    }
    return rename_columns(
        staged_df.filter("id IS NOT NULL"), column_mapping
    ).withColumn("occupancy_rate", col("estimated_occupancy_l365d") / DAYS_PER_YEAR)


def build_wide_facts(staged_df: DataFrame) -> DataFrame:
    """Build denormalized facts from the latest record for each listing and snapshot."""
    return get_latest_records(
        derive_listing_measures(staged_df), FACT_KEY, ["record_id"]
    )


def current_listings(staged_df: DataFrame) -> DataFrame:
    """Return each listing's wide fact row from the latest snapshot it appears in."""
    return get_latest_records(
        derive_listing_measures(staged_df),
        ["listing_id"],
        ["snapshot_date", "record_id"],
    )


def filter_dated_weather(weather_df: DataFrame) -> DataFrame:
    """Drop weather rows with a null date and rename `date` to `weather_date`."""
    return rename_columns(
        weather_df.filter("date IS NOT NULL"), {"date": "weather_date"}
    )


def weather_days(weather_df: DataFrame) -> DataFrame:
    """Return the latest record per market and day. Nulls are not filled from older records."""
    return get_latest_records(
        filter_dated_weather(weather_df), WEATHER_DAY_KEY, ["record_id"]
    )
