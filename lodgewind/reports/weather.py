"""Weather time series reports per market.

These reports read daily weather rather than the star schema, which repeats each day per listing.
The input has one row per market and date, which bounds the size of every window partition.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    trunc,
    unix_date,
    when,
    year,
)

from lodgewind.functions.stats import circular_mean
from lodgewind.schemas import LINEAR_MEASURES

SECONDS_PER_HOUR = 3600


def summarise_by_month(
    weather_days: DataFrame, months: Sequence[int] | None = None
) -> DataFrame:
    """Aggregate temperature, rain, sunshine and wind per market and month.

    If `months` is given, only those months are included.
    """
    daily = weather_days.withColumns(
        {"year": year("weather_date"), "month": F.month("weather_date")}
    )
    if months is not None:
        daily = daily.filter(col("month").isin(*months))
    return daily.groupBy("market_id", "year", "month").agg(
        count("*").alias("days"),
        count_if(col("precipitation_sum_mm") > 0).alias("wet_days"),
        avg("temp_mean_c").alias("mean_temp_c"),
        F.max("temp_max_c").alias("max_temp_c"),
        F.min("temp_min_c").alias("min_temp_c"),
        F.sum("precipitation_sum_mm").alias("precipitation_mm"),
        F.sum("rain_sum_mm").alias("rain_mm"),
        (F.sum("sunshine_duration_s") / SECONDS_PER_HOUR).alias("sunshine_hours"),
        (F.sum("daylight_duration_s") / SECONDS_PER_HOUR).alias("daylight_hours"),
        F.max("wind_max_speed_kmh").alias("peak_wind_kmh"),
        circular_mean(col("wind_dominant_direction_deg")).alias("wind_direction_deg"),
    )


def compare_months(weather_days: DataFrame, before: date, after: date) -> DataFrame:
    """Compare daily weather between the months containing `before` and `after`.

    Returns each month's reading count and mean, and the change in mean, per market and measure.
    """
    month = trunc("weather_date", "month")
    is_before, is_after = (month == day.replace(day=1) for day in (before, after))
    readings = weather_days.filter(is_before | is_after).unpivot(
        ["market_id", "weather_date"], list(LINEAR_MEASURES), "measure", "value"
    )
    value_before = when(is_before, col("value"))
    value_after = when(is_after, col("value"))
    return readings.groupBy("market_id", "measure").agg(
        count(value_before).alias("days_before"),
        count(value_after).alias("days_after"),
        avg(value_before).alias("mean_before"),
        avg(value_after).alias("mean_after"),
        F.round(avg(value_after) - avg(value_before), 6).alias("change"),
    )


def interpolate_gaps(
    weather_days: DataFrame, measure: str = "temp_mean_c"
) -> DataFrame:
    """Return a daily series of `measure` between each market's first and last non-null reading.

    Missing days are linearly interpolated and flagged as `filled`, with the length of the gap in
    `gap_days`.
    """
    market_window = Window.partitionBy("market_id").orderBy("weather_date")
    days_to_next = datediff(lead("weather_date").over(market_window), "weather_date")
    intervals = weather_days.filter(col(measure).isNotNull()).select(
        "market_id",
        "weather_date",
        col(measure).alias("start"),
        lead(measure).over(market_window).alias("end"),
        coalesce(days_to_next, lit(1)).alias("length"),
    )
    start, end, length, step = map(col, ("start", "end", "length", "step"))
    is_filled = step > 0
    interpolated = F.round(start + (end - start) * step / length, 6)
    return intervals.withColumn("step", explode(sequence(lit(0), length - 1))).select(
        "market_id",
        date_add("weather_date", step).alias("weather_date"),
        when(is_filled, interpolated).otherwise(start).alias(measure),
        is_filled.alias("filled"),
        when(is_filled, length - 1).otherwise(0).alias("gap_days"),
    )


def find_spells(weather_days: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of at least `min_days` wet or dry days. Missing or negative readings end a run."""
    precipitation = col("precipitation_sum_mm")
    valid_days = weather_days.filter(precipitation >= 0).withColumn(
        "kind", when(precipitation > 0, "wet").otherwise("dry")
    )
    # Gaps and islands: date minus row number is constant within a run, so it serves as the run ID.
    row_num = row_number().over(
        Window.partitionBy("market_id", "kind").orderBy("weather_date")
    )
    return (
        valid_days.withColumn("run", unix_date("weather_date") - row_num)
        .groupBy("market_id", "kind", "run")
        .agg(
            F.min("weather_date").alias("start_date"),
            F.max("weather_date").alias("end_date"),
            count("*").cast("int").alias("days"),
            F.sum(precipitation).alias("precipitation_mm"),
            avg("temp_mean_c").alias("mean_temp_c"),
        )
        .filter(col("days") >= min_days)
        .select(
            "market_id",
            "start_date",
            "end_date",
            "kind",
            "days",
            "precipitation_mm",
            "mean_temp_c",
        )
    )
