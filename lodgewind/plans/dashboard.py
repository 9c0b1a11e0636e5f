"""Build and publish the dashboard's report tables."""

from functools import partial

from pyspark.sql import DataFrame

from lodgewind.reports import correlation, headlines, neighbourhoods, weather
from lodgewind.runtime import run_concurrently, store
from lodgewind.schemas import MARKET_SNAPSHOT_KEY, NEIGHBOURHOOD, SCORES
from lodgewind.sources.catalog import Catalog

HEADLINES_TABLE = "market_headlines"

_REPORTED_COLUMNS = (
    *MARKET_SNAPSHOT_KEY,
    NEIGHBOURHOOD,
    "last_scraped",
    "host_id",
    "host_is_superhost",
    "price",
    "occupancy_rate",
    "estimated_revenue",
    *SCORES,
)


def refresh_dashboard(
    catalog: Catalog, facts: DataFrame, weather_days: DataFrame, markets: DataFrame
) -> dict[str, DataFrame]:
    """Atomically replace all five reports, register them as SQL views, and return them by name.

    Facts and daily weather are materialised once, so all reports use the same data.
    """
    spark = catalog.spark
    materialised = run_concurrently(
        spark,
        {
            "facts": partial(store, facts.select(*_REPORTED_COLUMNS), "reported-facts"),
            "days": partial(store, weather_days, "reported-days"),
        },
    )
    facts = materialised["facts"]
    daily_weather = materialised["days"]
    monthly_weather = weather.summarise_by_month(daily_weather)
    reports = run_concurrently(
        spark,
        {
            HEADLINES_TABLE: partial(
                headlines.market_headlines, facts, monthly_weather, markets
            ),
            "neighbourhood_distribution": partial(neighbourhoods.distribution, facts),
            "neighbourhood_quality": partial(neighbourhoods.quality, facts),
            "weather_rating_correlation": partial(
                correlation.weather_rating_correlation, facts, daily_weather
            ),
        },
    )
    catalog.replace(monthly_weather=monthly_weather, **reports)
    return catalog.create_views()
