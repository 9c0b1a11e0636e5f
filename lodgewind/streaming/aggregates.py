"""Stateful streaming aggregations with fixed-size state per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    col,
    count_if,
    datediff,
    expr,
    lit,
    max_by,
    size,
    struct,
    try_divide,
    when,
)

from lodgewind.functions.dates import period_start
from lodgewind.functions.parsing import parse_date
from lodgewind.operators.joins import KeySet
from lodgewind.schemas import RATING
from lodgewind.sources.batches import KeyedTable
from lodgewind.streaming.job import RecordDeduplicator, StreamJob, build_upsert_job
from lodgewind.warehouse.staging import derive_listing_measures, stage_listings

_MAX_DAYS_IN_MONTH = 31


def current_listings(listings_raw: DataFrame, folder: str) -> StreamJob:
    """Maintain each listing's state from its latest snapshot, regardless of arrival order."""
    state = struct(
        "record_id",
        "market_id",
        "snapshot_date",
        "last_scraped",
        "host_id",
        "price",
        "availability_365",
        RATING,
    )
    updates = (
        derive_listing_measures(stage_listings(listings_raw))
        .groupBy("listing_id")
        .agg(max_by(state, struct("snapshot_date", "record_id")).alias("state"))
        .select("listing_id", "state.*")
    )
    return build_upsert_job(updates, ["listing_id"], folder)


def scrape_progress(
    listings_raw: DataFrame,
    folder: str,
    period_hours: int = 6,
    late_after_days: int = 7,
) -> StreamJob:
    """Track record counts and scrape-to-landing delay per market and period."""
    landed_at = col("landed_at")
    arrivals = listings_raw.select(
        "record_id",
        "market_id",
        period_start(landed_at, period_hours).alias("period_start"),
        datediff(landed_at.cast("date"), parse_date(col("last_scraped"))).alias(
            "delay"
        ),
    )
    group_keys = ["market_id", "period_start"]
    delay = col("delay")
    count_conditions = {
        "records": lit(True),
        "undated": delay.isNull(),
        "late": delay > late_after_days,
    }

    def aggregate_progress(records: DataFrame) -> DataFrame:
        count_exprs = [
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ]
        return records.groupBy(*group_keys).agg(
            *count_exprs, F.max(delay).alias("max_delay_days")
        )

    spark = arrivals.sparkSession
    deduplicator = RecordDeduplicator(spark, folder)
    table = KeyedTable(
        spark, f"{folder}/result", aggregate_progress(arrivals).schema, group_keys
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        totals = aggregate_progress(deduplicator.first(batch, batch_id))
        if batch_id:
            previous_totals = table.matching(
                KeySet(batch.select(*group_keys)), batch_id - 1
            )
            grouped = totals.unionByName(previous_totals).groupBy(*group_keys)
            totals = grouped.agg(
                *map(F.sum, count_conditions), F.max("max_delay_days")
            ).toDF(*totals.columns)
        table.upsert(totals, batch_id)

    return StreamJob(
        spark, arrivals.writeStream.foreachBatch(process_batch), folder, table.read
    )


def _aggregate_day_of_month(day: int) -> Column:
    """Aggregate one day of a month to its latest reading (`newest`) and lowest id (`first_id`)."""
    return expr(f"""struct(
            max(if(day = {day}, reading, NULL)) AS newest,
            min(if(day = {day}, record_id, NULL)) AS first_id
        )""")


def _array_sum(values: Column) -> Column:
    return when(size(values) > 0, aggregate(values, lit(0.0), lambda acc, x: acc + x))


def monthly_weather(weather_raw: DataFrame, folder: str) -> StreamJob:
    """Maintain each market's monthly weather summary, handling late and revised readings.

    A revision must retract the day's previous contribution, so a month's state holds one slot
    per day instead of running totals. The totals are recomputed from those slots.
    """
    group_keys = ["market_id", "month_start"]
    day_slots = array(
        *[_aggregate_day_of_month(day) for day in range(1, _MAX_DAYS_IN_MONTH + 1)]
    )
    monthly_state = (
        weather_raw.filter("date IS NOT NULL")
        .selectExpr(
            "market_id",
            "trunc(date, 'month') AS month_start",
            "day(date) AS day",
            "record_id",
            "struct(record_id, temp_mean_c, temp_max_c, precipitation_sum_mm) AS reading",
        )
        .groupBy(*group_keys)
        .agg(F.filter(day_slots, lambda slot: slot["newest"].isNotNull()).alias("days"))
    )
    revised_days = F.filter(
        "days", lambda day: day["first_id"] < day["newest"]["record_id"]
    )
    temperatures = array_compact("days.newest.temp_mean_c")
    precipitation = array_compact("days.newest.precipitation_sum_mm")
    updates = monthly_state.select(
        *group_keys,
        size("days").cast("bigint").alias("days"),
        size(revised_days).cast("bigint").alias("revised_days"),
        size(F.filter(precipitation, lambda mm: mm > 0))
        .cast("bigint")
        .alias("wet_days"),
        try_divide(_array_sum(temperatures), size(temperatures)).alias("mean_temp_c"),
        array_max("days.newest.temp_max_c").alias("max_temp_c"),
        _array_sum(precipitation).alias("precipitation_mm"),
    )
    return build_upsert_job(updates, group_keys, folder)
