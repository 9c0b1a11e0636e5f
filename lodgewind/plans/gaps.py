"""Backfill weather gaps: fetch the missing days, insert them and link the matching facts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    datediff,
    expr,
    lit,
    when,
)

from lodgewind.functions.stats import weighted_mean
from lodgewind.operators.joins import lookup
from lodgewind.operators.ranking import get_latest_records
from lodgewind.plans.advance import apply_changes, extend_calendar
from lodgewind.plans.load import Load
from lodgewind.quality.coverage import build_backfill_requests
from lodgewind.runtime import SMALL_ARROW_BATCH_SETTINGS, default_settings
from lodgewind.sources import fetch
from lodgewind.sources.catalog import Catalog
from lodgewind.sources.weather_responses import (
    DEFAULT_ENDPOINT,
    decode_weather_responses,
)
from lodgewind.warehouse import dimensions, staging
from lodgewind.warehouse.star import FACT_TABLE, DIMENSION_LINKS

GAP_RESPONSES_TABLE = "gap_answers"
GAP_DAYS_TABLE = "gap_days"
_GAP_KEY = ["market_id", "gap_start", "gap_end"]
_IN_GAP_CONDITION = "date BETWEEN gap_start AND gap_end"


def _decoded(responses: DataFrame) -> DataFrame:
    """Decode responses into daily rows tagged with their gap.

    A response with no daily records yields one row with a null date.
    """
    request_expr = (
        "struct(start_date AS gap_start, end_date AS gap_end, response_id, failure)"
    )
    tagged = responses.withColumns(
        {"response_id": expr(request_expr), "body": expr("string(body)")}
    )
    unanswered_status = when(col("failure") == fetch.UNANSWERED, col("failure"))
    return (
        decode_weather_responses(tagged)
        .withColumnRenamed("response_id", "request")
        .select("request.*", "*")
        .withColumn("status", coalesce(unanswered_status, "status"))
        .drop("request", "failure")
    )


def _build_gap_report(catalog: Catalog) -> DataFrame:
    days_added = count_distinct(when(expr(_IN_GAP_CONDITION), col("date"))).cast("int")
    gaps = (
        catalog.read(GAP_DAYS_TABLE)
        .groupBy(*_GAP_KEY, "response_id", "status")
        .agg(days_added.alias("days_added"))
        .withColumn(
            "days_missing", datediff("gap_end", "gap_start") + 1 - col("days_added")
        )
    )
    facts_by_scrape_date = catalog.read(FACT_TABLE).groupBy(
        "market_id", "last_scraped", "weather_id"
    )
    temperatures = catalog.read("dim_weather").select("weather_id", "temp_mean_c")
    fact_metrics = (
        lookup(facts_by_scrape_date.count(), temperatures, ["weather_id"])
        .withColumnRenamed("last_scraped", "date")
        .join(gaps.select(_GAP_KEY), "market_id")
        .filter(_IN_GAP_CONDITION)
        .groupBy(_GAP_KEY)
        .agg(
            expr("sum(if(weather_id IS NULL, 0, count)) AS facts_linked"),
            expr("sum(if(weather_id IS NULL, count, 0)) AS facts_unlinked"),
            weighted_mean(col("temp_mean_c"), col("count")).alias("mean_temp_c"),
        )
    )
    return gaps.join(fact_metrics, _GAP_KEY, "left").fillna(
        0, ["facts_linked", "facts_unlinked"]
    )


def backfill_weather_gaps(
    load: Load,
    markets: DataFrame,
    endpoint: str = DEFAULT_ENDPOINT,
    transport: fetch.Transport = fetch.http_transport,
    recordings: DataFrame | None = None,
    hemisphere: str = "south",
) -> DataFrame:
    """Send one request per date range missing from `dim_weather` and publish the fetched days.

    Existing days are never updated, and a failed or rejected request only leaves its gap unfilled.
    To run offline, pass a table of weather responses as `recordings` with `fetch.replay_transport`.

    Returns one row per gap with the request status, the number of days added and still missing,
    and the number of facts scraped during the gap that are now linked to weather.
    """
    published_tables = {
        name: load.catalog.read(name) for name in (*DIMENSION_LINKS, FACT_TABLE)
    }
    existing_weather = published_tables["dim_weather"].withColumnRenamed(
        "weather_date", "date"
    )
    requests = build_backfill_requests(markets, existing_weather, endpoint)
    if recordings is None:
        requests = requests.withColumn("response_id", lit(None).cast("bigint"))
    else:
        requests = fetch.with_weather_recordings(requests, recordings)
    request_columns = [
        "market_id",
        "start_date",
        "end_date",
        "latitude",
        "longitude",
        "response_id",
    ]
    with default_settings(load.catalog.spark, SMALL_ARROW_BATCH_SETTINGS):
        responses = load.write(
            GAP_RESPONSES_TABLE,
            fetch.fetch(requests, request_columns, transport),
            "fetch_weather",
        )
    decoded = load.write(GAP_DAYS_TABLE, _decoded(responses), "ingest_weather")

    gap_weather = staging.filter_dated_weather(decoded.filter(_IN_GAP_CONDITION))
    dimension_rows = {
        "dim_weather": dimensions.dim_weather(
            get_latest_records(gap_weather, staging.WEATHER_DAY_KEY, ["position"])
        ),
        "dim_date": extend_calendar(
            published_tables["dim_date"], gap_weather.select("weather_date"), hemisphere
        ),
    }
    apply_changes(load, published_tables, dimension_rows)
    return _build_gap_report(load.catalog)
