"""The star schema's five dimension tables, built from all staged rows including superseded ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, explode, lit, sequence

from lodgewind.functions.dates import calendar_attributes
from lodgewind.functions.keys import surrogate_key
from lodgewind.operators.ranking import get_latest_records
from lodgewind.schemas import (
    HOST_ATTRIBUTES,
    LOCATION_ATTRIBUTES,
    PROPERTY_ATTRIBUTES,
    WEATHER_MEASURES,
)
from lodgewind.warehouse.staging import WEATHER_DAY_KEY

# Ordering columns that determine a host's latest record.
HOST_VERSION_COLUMNS = ("last_scraped", "snapshot_date", "record_id")


def property_key() -> Column:
    """Return the surrogate key for a row's property attributes."""
    return surrogate_key(*PROPERTY_ATTRIBUTES)


def location_key() -> Column:
    """Return the surrogate key for a row's neighbourhood and coordinates."""
    return surrogate_key(*LOCATION_ATTRIBUTES)


def weather_key() -> Column:
    """Return the surrogate key for a market and date. It is stable when measures are revised."""
    return surrogate_key(*WEATHER_DAY_KEY)


def dim_host(staged: DataFrame) -> DataFrame:
    """Build the host dimension, taking all attributes from each host's latest record."""
    host_records = staged.filter("host_id IS NOT NULL")
    latest_records = get_latest_records(host_records, ["host_id"], HOST_VERSION_COLUMNS)
    return latest_records.select("host_id", *HOST_ATTRIBUTES)


def dim_property(staged: DataFrame) -> DataFrame:
    """Build the property dimension, with one row per distinct combination of attributes."""
    properties = staged.select(*PROPERTY_ATTRIBUTES).distinct()
    return properties.select(property_key().alias("property_id"), *PROPERTY_ATTRIBUTES)


def dim_location(staged: DataFrame) -> DataFrame:
    """Build the location dimension, with one row per distinct neighbourhood and coordinate pair."""
    locations = staged.select(*LOCATION_ATTRIBUTES).distinct()
    return locations.select(location_key().alias("location_id"), *LOCATION_ATTRIBUTES)


def dim_date(
    staged: DataFrame, weather: DataFrame, hemisphere: str = "south"
) -> DataFrame:
    """Build the date dimension for every day from the first to the last scrape or weather date."""
    source_dates = staged.select(col("last_scraped").alias("date")).union(
        weather.select("date")
    )
    date_range = source_dates.agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    # Use integer day offsets because a sequence of dates depends on the time zone.
    offsets = sequence(lit(0), datediff("last", "first"))
    date_spine = date_range.select("first", explode(offsets).alias("offset")).select(
        date_add("first", "offset").alias("full_date")
    )
    return date_spine.withColumns(calendar_attributes(col("full_date"), hemisphere))


def dim_weather(weather_days: DataFrame) -> DataFrame:
    """Build the weather dimension, with the ten measures for each market and date."""
    return weather_days.select(
        weather_key().alias("weather_id"), *WEATHER_DAY_KEY, *WEATHER_MEASURES
    )
