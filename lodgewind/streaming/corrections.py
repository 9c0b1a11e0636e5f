"""Streaming jobs that retract earlier results when a newer version of a fact arrives.

Spark's streaming aggregations do not support retractions. These jobs store the required columns
of every fact, with one copy per lookup key, and each micro-batch reads and recomputes only the
affected rows. The first batch, usually the backlog, skips that lookup.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, struct

from lodgewind.operators.joins import KeySet
from lodgewind.operators.ranking import get_latest_records
from lodgewind.runtime import checkpoint, checkpoint_with_count, run_concurrently
from lodgewind.schemas import MARKET_SNAPSHOT_KEY, NEIGHBOURHOOD, RATING
from lodgewind.sources.batches import KeyedTable
from lodgewind.streaming.job import StreamJob
from lodgewind.warehouse.staging import (
    FACT_KEY,
    WEATHER_DAY_KEY,
    filter_dated_weather,
    derive_listing_measures,
    stage_listings,
)
from lodgewind.warehouse.star import attach_weather

_NEIGHBOURHOOD_KEY = (*MARKET_SNAPSHOT_KEY, NEIGHBOURHOOD)
_SCRAPE_DAY_KEY = ("market_id", "last_scraped")
_WEATHER_OUTPUT_COLUMNS = ("weather_record_id", "temp_mean_c", "precipitation_sum_mm")


def _get_fact_versions(listings_raw: DataFrame, *columns: str) -> DataFrame:
    return derive_listing_measures(stage_listings(listings_raw)).select(
        *FACT_KEY, "record_id", *columns
    )


class _ChangeSet(NamedTuple):
    """Rows for a batch's keys before and after an upsert. `before` is None for the first batch."""

    before: DataFrame | None
    after: DataFrame
    size: int


def _upsert_latest(
    table: KeyedTable, rows: DataFrame, version: str, number: int
) -> _ChangeSet:
    """Upsert a batch, keeping the latest version of each key, and return the change set."""
    before = None
    if number:
        before = checkpoint(
            table.matching(KeySet(rows.select(*table.keys)), number - 1)
        )
        rows = rows.unionByName(before)
    after, row_count = checkpoint_with_count(
        get_latest_records(rows, table.keys, [version])
    )
    table.upsert(after, number, count=row_count)
    return _ChangeSet(before, after, row_count)


class _FactStore:
    """Store the latest version of each fact for lookup by listing or by the `scope` columns."""

    def __init__(self, versions: DataFrame, scope: Sequence[str], folder: str):
        make_table = partial(KeyedTable, versions.sparkSession, schema=versions.schema)
        self._by_listing = make_table(
            f"{folder}/facts", keys=FACT_KEY, bucket_by=["listing_id"]
        )
        self.by_scope = self._by_listing
        if "listing_id" not in scope:
            keys = list(dict.fromkeys([*scope, *FACT_KEY]))
            self.by_scope = make_table(
                f"{folder}/facts_by_scope", keys=keys, bucket_by=scope
            )

    def take(self, batch: DataFrame, number: int) -> _ChangeSet:
        """Upsert a batch and return the change set for the affected facts."""
        changes = _upsert_latest(self._by_listing, batch, "record_id", number)
        if self.by_scope is not self._by_listing:
            self.by_scope.upsert(changes.after, number, changes.before, changes.size)
        return changes


def _build_incremental_job(
    versions: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    scope: Sequence[str],
    result_key: Sequence[str],
    folder: str,
) -> StreamJob:
    """Maintain `transform(facts)` incrementally. Each row must depend on only one `scope` group."""
    spark = versions.sparkSession
    fact_store = _FactStore(versions, scope, folder)
    schema = transform(fact_store.by_scope.read()).schema
    result_table = KeyedTable(
        spark, f"{folder}/result", schema, result_key, bucket_by=scope
    )

    def process_batch(batch: DataFrame, number: int) -> None:
        before, after, _ = fact_store.take(batch, number)
        if before is None:
            result_table.upsert(transform(after), number)
            return
        affected_keys = KeySet(after.unionByName(before).select(*scope))
        stale_rows = result_table.matching(affected_keys, as_of=number - 1)
        result_table.upsert(
            transform(fact_store.by_scope.matching(affected_keys, number)),
            number,
            withdrawn=stale_rows,
        )

    return StreamJob(
        spark,
        versions.writeStream.foreachBatch(process_batch),
        folder,
        result_table.read,
    )


def neighbourhood_ratings(listings_raw: DataFrame, folder: str) -> StreamJob:
    """Maintain listing counts and mean ratings per neighbourhood, handling listings that move."""

    def aggregate_ratings(facts: DataFrame) -> DataFrame:
        return facts.groupBy(*_NEIGHBOURHOOD_KEY).agg(
            count("*").alias("listings"),
            count(RATING).alias("rated"),
            avg(RATING).alias("mean_rating"),
        )

    versions = _get_fact_versions(listings_raw, "market_id", NEIGHBOURHOOD, RATING)
    return _build_incremental_job(
        versions, aggregate_ratings, _NEIGHBOURHOOD_KEY, _NEIGHBOURHOOD_KEY, folder
    )


def price_alerts(
    listings_raw: DataFrame, folder: str, min_change_percent: int = 20
) -> StreamJob:
    """Maintain alerts for large price changes between a listing's consecutive priced snapshots."""

    def detect_price_changes(facts: DataFrame) -> DataFrame:
        listing_window = Window.partitionBy("listing_id").orderBy("snapshot_date")
        price = col("price")
        previous_price = col("previous_price")
        return (
            facts.filter(price > 0)
            .select(
                *FACT_KEY,
                lag("snapshot_date").over(listing_window).alias("previous_snapshot"),
                lag(price).over(listing_window).alias("previous_price"),
                price,
            )
            .filter(
                F.abs(price - previous_price) * 100
                >= previous_price * min_change_percent
            )
            .withColumn(
                "change_ratio", price.cast("double") / previous_price.cast("double") - 1
            )
        )

    versions = _get_fact_versions(listings_raw, "price")
    return _build_incremental_job(
        versions, detect_price_changes, ["listing_id"], FACT_KEY, folder
    )


def listing_weather(
    listings_raw: DataFrame, weather_raw: DataFrame, folder: str
) -> StreamJob:
    """Join each fact to its scrape date's weather, handling late or revised rows on either side.

    Both feeds run through one streaming query, so they share micro-batches and no update is missed.
    """
    spark = listings_raw.sparkSession
    scrapes = _get_fact_versions(listings_raw, "market_id", "last_scraped", RATING)
    readings = (
        filter_dated_weather(weather_raw)
        .withColumnRenamed("record_id", "weather_record_id")
        .select(*WEATHER_DAY_KEY, *_WEATHER_OUTPUT_COLUMNS)
    )

    def join_weather(facts: DataFrame, weather_days: DataFrame) -> DataFrame:
        return attach_weather(
            facts.drop("record_id"), weather_days, *_WEATHER_OUTPUT_COLUMNS
        )

    fact_store = _FactStore(scrapes, _SCRAPE_DAY_KEY, folder)
    weather_table = KeyedTable(
        spark, f"{folder}/weather", readings.schema, WEATHER_DAY_KEY
    )
    schema = join_weather(fact_store.by_scope.read(), weather_table.read()).schema
    result_table = KeyedTable(spark, f"{folder}/result", schema, FACT_KEY)

    def process_batch(batch: DataFrame, number: int) -> None:
        listing_batch, weather_batch = (
            batch.dropna(subset=feed).select(f"{feed}.*") for feed in batch.columns
        )
        upsert_tasks = {
            "listings": partial(fact_store.take, listing_batch, number),
            "weather": partial(
                _upsert_latest,
                weather_table,
                weather_batch,
                "weather_record_id",
                number,
            ),
        }
        (_, affected_facts, row_count), (_, weather_days, _) = run_concurrently(
            batch.sparkSession, upsert_tasks
        ).values()
        if number:
            updated_day_keys = KeySet(
                weather_days.select(*WEATHER_DAY_KEY).toDF(*_SCRAPE_DAY_KEY)
            )
            facts_to_rejoin = fact_store.by_scope.matching(updated_day_keys, number)
            affected_facts, row_count = checkpoint_with_count(
                affected_facts.unionByName(facts_to_rejoin).distinct()
            )
            scrape_day_keys = KeySet(
                affected_facts.select(*_SCRAPE_DAY_KEY).toDF(*WEATHER_DAY_KEY)
            )
            weather_days = weather_table.matching(scrape_day_keys, number)
        result_table.upsert(
            join_weather(affected_facts, weather_days), number, count=row_count
        )

    combined_stream = scrapes.select(struct("*").alias("scrape")).unionByName(
        readings.select(struct("*").alias("reading")), allowMissingColumns=True
    )
    return StreamJob(
        spark,
        combined_stream.writeStream.foreachBatch(process_batch),
        folder,
        result_table.read,
    )
