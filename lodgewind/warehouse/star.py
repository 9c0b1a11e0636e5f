"""The star schema: the fact table, its foreign keys, and the denormalized view."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lodgewind.operators.joins import lookup
from lodgewind.schemas import (
    HOST_ATTRIBUTES,
    LOCATION_ATTRIBUTES,
    PROPERTY_ATTRIBUTES,
    SCORES,
    WEATHER_MEASURES,
)
from lodgewind.warehouse import dimensions, staging

FACT_TABLE = "fact_listings"
STAR_VIEW = "star_view"

FACT_MEASURES = (
    "price",
    "minimum_nights",
    "maximum_nights",
    "availability_365",
    "occupancy_rate",
    "estimated_revenue",
    *SCORES,
    "reviews_per_month",
    "has_availability",
    "instant_bookable",
    "number_of_reviews",
    "number_of_reviews_ltm",
)


class DimensionLink(NamedTuple):
    """The join keys between the fact table and a dimension, and the attributes it provides."""

    foreign_key: str
    primary_key: str
    attributes: tuple[str, ...]


DIMENSION_LINKS = {
    "dim_host": DimensionLink("host_id", "host_id", HOST_ATTRIBUTES),
    "dim_property": DimensionLink("property_id", "property_id", PROPERTY_ATTRIBUTES),
    "dim_location": DimensionLink("location_id", "location_id", LOCATION_ATTRIBUTES),
    "dim_date": DimensionLink(
        "last_scraped",
        "full_date",
        ("day", "month", "month_name", "quarter", "year", "season"),
    ),
    "dim_weather": DimensionLink("weather_id", "weather_id", WEATHER_MEASURES),
}


def attach_dimension_keys(facts_df: DataFrame) -> DataFrame:
    """Add `property_id` and `location_id`. Both are derived from the row, so no join is needed."""
    return facts_df.withColumns(
        {
            "property_id": dimensions.property_key(),
            "location_id": dimensions.location_key(),
        }
    )


def attach_weather(
    facts_df: DataFrame, weather_df: DataFrame, *columns: str
) -> DataFrame:
    """Add or replace weather `columns` by market and scrape date. Unmatched rows get nulls."""
    lookup_df = weather_df.select(
        "market_id", col("weather_date").alias("last_scraped"), *columns
    )
    return lookup(facts_df.drop(*columns), lookup_df, ["market_id", "last_scraped"])


def fact_listings(facts_df: DataFrame, dim_weather_df: DataFrame) -> DataFrame:
    """Project wide facts to their measures and dimension keys."""
    keyed_df = attach_dimension_keys(
        attach_weather(facts_df, dim_weather_df, "weather_id")
    )
    return keyed_df.select(
        *staging.FACT_KEY,
        "market_id",
        "host_id",
        "property_id",
        "room_type",
        "location_id",
        "last_scraped",
        "weather_id",
        *FACT_MEASURES,
    )


def build_listing_dimensions(
    staged_df: DataFrame, weather_df: DataFrame, hemisphere: str = "south"
) -> dict[str, DataFrame]:
    """Build the four dimensions that depend on staged listings, keyed by table name."""
    weather_dates_df = weather_df.select(col("weather_date").alias("date"))
    return {
        "dim_host": dimensions.dim_host(staged_df),
        "dim_property": dimensions.dim_property(staged_df),
        "dim_location": dimensions.dim_location(staged_df),
        "dim_date": dimensions.dim_date(staged_df, weather_dates_df, hemisphere),
    }


def build_all_dimensions(
    staged_df: DataFrame, weather_df: DataFrame, hemisphere: str = "south"
) -> dict[str, DataFrame]:
    """Build all five dimensions from staged listings and weather, keyed by table name."""
    return {
        **build_listing_dimensions(
            staged_df, staging.filter_dated_weather(weather_df), hemisphere
        ),
        "dim_weather": dimensions.dim_weather(staging.weather_days(weather_df)),
    }


def build_star_tables(
    staged_df: DataFrame, weather_df: DataFrame, hemisphere: str = "south"
) -> dict[str, DataFrame]:
    """Build the fact and dimension tables from staged listings and weather, keyed by table name."""
    tables = build_all_dimensions(staged_df, weather_df, hemisphere)
    return {
        **tables,
        FACT_TABLE: fact_listings(
            staging.build_wide_facts(staged_df), tables["dim_weather"]
        ),
    }


def star_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Left join the facts to all five dimensions. Unmatched foreign keys get null attributes."""
    wide_df = tables[FACT_TABLE].drop("room_type")
    # Join the dimensions that grow with the fact table first, while shuffled rows are still narrow.
    for name in ("dim_location", "dim_weather", "dim_host", "dim_property", "dim_date"):
        link = DIMENSION_LINKS[name]
        join_key = col(link.primary_key).alias(link.foreign_key)
        wide_df = lookup(
            wide_df, tables[name].select(join_key, *link.attributes), [link.foreign_key]
        )
    return wide_df.select(
        *staging.FACT_KEY,
        "market_id",
        "host_id",
        "last_scraped",
        *FACT_MEASURES,
        *[
            attribute
            for link in DIMENSION_LINKS.values()
            for attribute in link.attributes
        ],
    )
