"""Dataset-level checks for completeness drops, inconsistent spellings and weather revisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lag,
    least,
    lit,
    lower,
    posexplode,
    struct,
    trim,
)

from lodgewind.operators.columns import explode_labelled_rows
from lodgewind.operators.joins import lookup
from lodgewind.operators.ranking import top_k
from lodgewind.schemas import MARKET_SNAPSHOT_KEY, NEIGHBOURHOOD, WEATHER_MEASURES
from lodgewind.warehouse.staging import deduplicate_listings


def compute_column_completeness(
    staged: DataFrame,
    columns: Sequence[str],
    min_drop_percent: int = 15,
    min_listings: int = 20,
) -> DataFrame:
    """Compute each column's non-null rate per market and snapshot, flagging declines as `dropped`.

    A field missed by the scraper, or a format that staging can no longer parse, yields nulls
    without failing validation. Snapshots with fewer than `min_listings` listings are too small to
    compare.
    """
    # Shuffle only the non-null flags, not the column values.
    facts = deduplicate_listings(
        staged.withColumn("has_value", array(*map(isnotnull, columns)))
    )
    non_null_counts = [
        count_if(col("has_value")[index]) for index in range(len(columns))
    ]
    counts = facts.groupBy(*MARKET_SNAPSHOT_KEY).agg(
        count("*").alias("listings"), array(*non_null_counts).alias("filled")
    )
    snapshot_window = Window.partitionBy("market_id").orderBy("snapshot_date")
    counts_with_previous = counts.withColumns(
        {
            "previous_snapshot": lag("snapshot_date").over(snapshot_window),
            "previous_listings": lag("listings").over(snapshot_window),
            "previous_filled": lag("filled").over(snapshot_window),
        }
    )
    is_comparable = (
        least("listings", coalesce("previous_listings", lit(0))) >= min_listings
    )
    completeness_drop = F.round(col("previous_share") - col("filled_share"), 9)
    return (
        counts_with_previous.select(
            "*", posexplode(lit(list(columns))).alias("index", "column_name")
        )
        .selectExpr(
            *MARKET_SNAPSHOT_KEY,
            "column_name",
            "previous_snapshot",
            "previous_listings",
            "listings",
            "previous_filled[index] / previous_listings AS previous_share",
            "filled[index] / listings AS filled_share",
        )
        .withColumn(
            "dropped", is_comparable & (completeness_drop >= min_drop_percent / 100)
        )
    )


def find_neighbourhood_variants(facts: DataFrame) -> DataFrame:
    """Find neighbourhood names differing from a more common one only by case or surrounding spaces.

    Reports match names exactly, so each variant is counted as a separate neighbourhood.
    """
    name_key = ["market_id", "plain_name"]
    spellings = (
        facts.filter(col(NEIGHBOURHOOD).isNotNull())
        .groupBy("market_id", NEIGHBOURHOOD)
        .agg(count("*").alias("facts"))
        .withColumn("plain_name", lower(trim(NEIGHBOURHOOD)))
    )
    canonical_spellings = top_k(
        spellings, name_key, [desc("facts"), NEIGHBOURHOOD], 1
    ).selectExpr(
        *name_key, f"{NEIGHBOURHOOD} AS usual_spelling", "facts AS usual_facts"
    )
    return (
        lookup(spellings, canonical_spellings, name_key, "inner")
        .filter(col(NEIGHBOURHOOD) != col("usual_spelling"))
        .drop("plain_name")
    )


def summarise_weather_revisions(weather: DataFrame) -> DataFrame:
    """Summarise, per measure, how often and how much a day's latest record differs from its first.

    `changed_days` includes changes to and from null; the magnitude metrics exclude them.
    """
    record = struct("record_id", *WEATHER_MEASURES)
    revised_days = (
        weather.filter("date IS NOT NULL")
        .groupBy("market_id", "date")
        .agg(F.min(record).alias("first"), F.max(record).alias("last"))
        .filter("first.record_id < last.record_id")
    )
    values_by_measure = {
        measure: {"old": col("first")[measure], "new": col("last")[measure]}
        for measure in WEATHER_MEASURES
    }
    old, new = col("old"), col("new")
    return (
        revised_days.select(explode_labelled_rows("measure", values_by_measure))
        .groupBy("measure")
        .agg(
            count("*").alias("revised_days"),
            count_if(~old.eqNullSafe(new)).alias("changed_days"),
            avg(new - old).alias("mean_change"),
            avg(F.abs(new - old)).alias("mean_absolute_change"),
            F.max(F.abs(new - old)).alias("largest_change"),
        )
    )
