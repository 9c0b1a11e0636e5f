"""Reports computed from the input tables in `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lodgewind.operators.columns import rename_columns
from lodgewind.reports import (
    correlation,
    exposure,
    hosts,
    neighbourhoods,
    prices,
    supply,
    titles,
    variance,
    weather,
)
from lodgewind.runtime import new_scratch_path
from lodgewind.schemas import RATING, SCORES
from lodgewind.sources.catalog import store
from lodgewind.warehouse.dimensions import dim_host
from lodgewind.warehouse.layers import Layers
from lodgewind.warehouse.staging import FACT_KEY

# First and last snapshots of the analysis period.
JUNE_SNAPSHOT = date(2025, 6, 25)
SEPTEMBER_SNAPSHOT = date(2025, 9, 28)

LISTING_MEASURES = (
    "price",
    "accommodates",
    "availability_365",
    "number_of_reviews",
    "estimated_occupancy_l365d",
    "estimated_revenue_l365d",
    *SCORES,
)


def neighbourhood_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of listings and hosts across each market's neighbourhoods."""
    return neighbourhoods.distribution(Layers(spark, data_dir).facts)


def neighbourhood_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise review scores and the share of superhost listings per neighbourhood."""
    return neighbourhoods.quality(Layers(spark, data_dir).facts)


def top_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-rated neighbourhoods per market and snapshot."""
    return neighbourhoods.get_top_neighbourhoods(Layers(spark, data_dir).facts)


def top_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three listings per neighbourhood and snapshot by Bayesian average rating."""
    return neighbourhoods.get_top_listings(Layers(spark, data_dir).facts)


def monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise temperature, rain, sunshine and wind per market and month."""
    return weather.summarise_by_month(Layers(spark, data_dir).weather_days)


def june_september_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's weather between June and September 2025."""
    weather_days = Layers(spark, data_dir).weather_days
    column_mapping = {
        "days_before": "june_days",
        "days_after": "september_days",
        "mean_before": "june_mean",
        "mean_after": "september_mean",
    }
    return rename_columns(
        weather.compare_months(weather_days, JUNE_SNAPSHOT, SEPTEMBER_SNAPSHOT),
        column_mapping,
    )


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's daily mean temperature, with missing days interpolated."""
    return weather.interpolate_gaps(Layers(spark, data_dir).weather_days)


def weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each market's wet and dry spells of at least three days."""
    return weather.find_spells(Layers(spark, data_dir).weather_days)


def weather_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each weather measure with each review score, per market and overall."""
    layers = Layers(spark, data_dir)
    return correlation.weather_rating_correlation(layers.facts, layers.weather_days)


def neighbourhood_temperature_correlation(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Correlate ratings with the temperature on the scrape date, per neighbourhood."""
    layers = Layers(spark, data_dir)
    return correlation.neighbourhood_correlation(layers.facts, layers.weather_days)


def rating_by_weather_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean ratings by temperature, precipitation and wind band on the scrape date."""
    layers = Layers(spark, data_dir)
    return correlation.aggregate_ratings_by_band(layers.facts, layers.weather_days)


def within_market_weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the association between weather and ratings, controlling for market."""
    layers = Layers(spark, data_dir)
    return correlation.compute_within_market_effect(layers.facts, layers.weather_days)


def within_listing_weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the association between weather and ratings across scrapes of the same listing."""
    layers = Layers(spark, data_dir)
    return correlation.compute_within_listing_effect(layers.facts, layers.weather_days)


def lagged_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate ratings with weather lagged by up to three weeks from the scrape date."""
    layers = Layers(spark, data_dir)
    return correlation.compute_lagged_correlation(layers.facts, layers.weather_days)


def weather_rating_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation between weather and ratings.

    Ranks suit this data because ratings are tightly clustered and precipitation is mostly zero.
    """
    layers = Layers(spark, data_dir)
    return correlation.compute_rank_correlation(layers.facts, layers.weather_days)


def listing_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a correlation matrix of listing measures for each snapshot."""
    facts = Layers(spark, data_dir).facts
    renamed_facts = rename_columns(
        facts, {"estimated_revenue": "estimated_revenue_l365d"}
    )
    return correlation.compute_correlation_matrix(
        renamed_facts, ["snapshot_date"], LISTING_MEASURES
    )


def listing_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to the latest weather as of its scrape date, with a one-week lookback."""
    layers = Layers(spark, data_dir)
    facts = layers.facts.select(*FACT_KEY, "market_id", "last_scraped")
    return exposure.with_latest_weather(
        facts, layers.weather_days, "temp_mean_c", "precipitation_sum_mm"
    )


def trailing_weather_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's rating with the trailing 30-day weather as of its scrape date."""
    layers = Layers(spark, data_dir)
    facts = layers.facts.select(*FACT_KEY, "market_id", RATING, "last_scraped")
    return exposure.with_trailing_weather(facts, layers.weather_days).drop(
        "last_scraped"
    )


def new_review_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating of reviews added between two scrapes, with the weather in that interval."""
    layers = Layers(spark, data_dir)
    return exposure.new_review_weather(layers.facts, layers.weather_days)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise price, occupancy, revenue and rating by room and property type, with subtotals."""
    return supply.segment_summary(Layers(spark, data_dir).facts)


def compare_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify listings as added, removed or retained between the June and September snapshots."""
    facts = Layers(spark, data_dir).facts
    return supply.compare_snapshots(facts, JUNE_SNAPSHOT, SEPTEMBER_SNAPSHOT)


def supply_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning, retained and removed listings per market and snapshot."""
    return supply.compute_turnover(Layers(spark, data_dir).facts)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for cohorts of listings that entered a market in the same snapshot."""
    return supply.compute_cohort_retention(Layers(spark, data_dir).facts)


def approx_distinct_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store HLL sketches per market and snapshot, then estimate distinct listings and hosts."""
    sketches = supply.supply_sketches(Layers(spark, data_dir).table("listings_raw"))
    return supply.estimate_distinct_supply(
        store(sketches, new_scratch_path(spark, "supply_sketches"))
    )


def stratified_listing_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of current listings, stratified by market and room type, with sampling weights."""
    strata = ["market_id", "room_type"]
    listings = Layers(spark, data_dir).current.select("listing_id", *strata, RATING)
    return supply.stratified_sample(listings, strata)


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index per market, unaffected by listing turnover."""
    return prices.compute_chained_index(Layers(spark, data_dir).facts)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings priced far above or below the median for their market and room type."""
    return prices.find_outliers(Layers(spark, data_dir).facts)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles by room type, per market and overall."""
    return prices.compute_approx_quantiles(Layers(spark, data_dir).facts)


def revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each snapshot's listings by estimated revenue decile."""
    return prices.compute_revenue_deciles(Layers(spark, data_dir).facts)


def host_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise listing and market counts, revenue, price and rating per host and snapshot."""
    return hosts.summarise_portfolios(Layers(spark, data_dir).facts)


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each market's listings among its hosts."""
    return hosts.compute_concentration(Layers(spark, data_dir).facts)


def host_trait_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rating, price and occupancy by superhost status, response time and signup year."""
    layers = Layers(spark, data_dir)
    return hosts.summarise_performance_by_trait(layers.facts, dim_host(layers.staged))


def title_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listing ratings and prices with their market means for each title keyword."""
    return titles.compute_keyword_stats(Layers(spark, data_dir).current)


def score_variance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each review score's variance by market, neighbourhood, listing and time."""
    return variance.decompose_variance(Layers(spark, data_dir).facts)
