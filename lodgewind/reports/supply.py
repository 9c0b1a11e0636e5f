"""Listing supply reports: segments, turnover, retention, distinct counts and sampling."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    max_by,
    when,
    xxhash64,
)

from lodgewind.functions.stats import mean
from lodgewind.operators.ranking import with_positions
from lodgewind.schemas import MARKET_SNAPSHOT_KEY, RATING

# Grouping sets for reports with subtotals, keyed by aggregation level.
SEGMENT_LEVELS = {
    "room_property": ("room_type", "property_type"),
    "room": ("room_type",),
    "property": ("property_type",),
    "total": (),
}
SUPPLY_LEVELS = {
    "market_snapshot": MARKET_SNAPSHOT_KEY,
    "market": ("market_id",),
    "snapshot": ("snapshot_date",),
    "total": (),
}

# 2^14 registers take at most 16 KB and give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def aggregate_grouping_sets(
    df: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, Sequence[str]],
    *metrics: Column,
) -> DataFrame:
    """Aggregate by `keys` plus each grouping set in `levels`, in a single pass.

    Columns outside a grouping set are null; `level` distinguishes these from nulls in the data.
    """
    group_cols = list(
        dict.fromkeys(name for grouping in levels.values() for name in grouping)
    )

    def is_grouped_by(grouping: Sequence[str]) -> Column:
        return reduce(
            and_, [F.grouping(name) == int(name not in grouping) for name in group_cols]
        )

    level = coalesce(
        *[when(is_grouped_by(cols), name) for name, cols in levels.items()]
    )
    grouped = df.groupingSets(
        [[*keys, *cols] for cols in levels.values()], *keys, *group_cols
    ).agg(level.alias("level"), *metrics)
    key_cols = [*keys, "level"]
    return grouped.select(
        *key_cols, *[name for name in grouped.columns if name not in key_cols]
    )


def segment_summary(
    facts: DataFrame, levels: Mapping[str, Sequence[str]] = SEGMENT_LEVELS
) -> DataFrame:
    """Compute mean price, occupancy, revenue and rating per market, snapshot and segment.

    Snapshots are never combined because their 365-day estimates overlap.
    """
    return aggregate_grouping_sets(
        facts,
        MARKET_SNAPSHOT_KEY,
        levels,
        count("*").alias("listings"),
        mean("price").alias("mean_price"),
        mean("occupancy_rate").alias("mean_occupancy"),
        mean("estimated_revenue").alias("mean_revenue"),
        mean(RATING).alias("mean_rating"),
    )


def compare_snapshots(facts: DataFrame, before: date, after: date) -> DataFrame:
    """Diff two snapshots into added, removed and retained listings, with prices and ratings."""
    snapshot = col("snapshot_date")
    compare_cols = {"market": "market_id", "price": "price", "rating": RATING}
    pivoted = (
        facts.filter(snapshot.isin(before, after))
        .groupBy("listing_id")
        .agg(
            *[
                F.max(when(snapshot == day, col(column))).alias(f"{name}_{suffix}")
                for name, column in compare_cols.items()
                for suffix, day in (("before", before), ("after", after))
            ]
        )
    )
    return pivoted.selectExpr(
        "listing_id",
        "coalesce(market_after, market_before) AS market_id",
        """CASE WHEN market_before IS NULL THEN 'added'
                WHEN market_after IS NULL THEN 'removed'
                ELSE 'retained' END AS status""",
        "price_before",
        "price_after",
        "price_after - price_before AS price_change",
        "rating_before",
        "rating_after",
        "rating_after - rating_before AS rating_change",
    )


def lag_within_market(column: str) -> Column:
    """Return the value of `column` from the listing's previous fact row in the same market."""
    return lag(column).over(
        Window.partitionBy("market_id", "listing_id").orderBy("snapshot_date")
    )


def aggregate_retained_listings(facts: DataFrame, **metrics: Column) -> DataFrame:
    """Aggregate `metrics` per market and snapshot over listings retained from the previous one.

    Also returns `previous_snapshot`, `listings` and `added` (listings new to the market). Metrics
    are null when no listings were retained. Listings are grouped by last-seen date; only the latest
    group can come from the market's previous snapshot, which avoids joining the facts to the
    market's snapshot dates.
    """
    by_last_seen = (
        facts.withColumn("last_seen", lag_within_market("snapshot_date"))
        .groupBy(*MARKET_SNAPSHOT_KEY, "last_seen")
        .agg(
            count("*").alias("listings"),
            *[expr.alias(name) for name, expr in metrics.items()],
        )
    )
    snapshots = by_last_seen.groupBy(*MARKET_SNAPSHOT_KEY).agg(
        F.sum("listings").alias("listings"),
        F.expr("sum(if(last_seen IS NULL, listings, 0))").alias("added"),
        F.max("last_seen").alias("last_seen"),
        *[max_by(name, "last_seen").alias(name) for name in metrics],
    )
    previous_snapshot = lag("snapshot_date").over(
        Window.partitionBy("market_id").orderBy("snapshot_date")
    )
    is_retained = col("last_seen") == col("previous_snapshot")
    return snapshots.withColumn("previous_snapshot", previous_snapshot).select(
        *MARKET_SNAPSHOT_KEY,
        "previous_snapshot",
        "listings",
        "added",
        *[when(is_retained, col(name)).alias(name) for name in metrics],
    )


def compute_turnover(facts: DataFrame) -> DataFrame:
    """Count new, returning, retained and removed listings per market and snapshot."""
    market_window = Window.partitionBy("market_id").orderBy("snapshot_date")
    counts = aggregate_retained_listings(facts, retained=count("*")).fillna(
        0, ["retained"]
    )
    return counts.select(
        *MARKET_SNAPSHOT_KEY,
        "previous_snapshot",
        "listings",
        "added",
        F.expr("listings - added - retained").alias("returned"),
        "retained",
        (lag("listings", default=0).over(market_window) - col("retained")).alias(
            "removed"
        ),
    )


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute listing retention per market, cohort and snapshot.

    `cohort` is the snapshot date on which a listing first appeared in the market. Each cohort has a
    row for every market snapshot from that date on, even if none of its listings are present.
    """
    cohort = F.min("snapshot_date").over(Window.partitionBy("market_id", "listing_id"))
    cohort_stats = (
        facts.withColumn("cohort", cohort)
        .groupBy("market_id", "cohort", "snapshot_date")
        .agg(count("*").alias("listings"), avg(RATING).alias("mean_rating"))
    )
    # After aggregation, each market's window holds at most one row per (cohort, snapshot) pair.
    snapshots = collect_set("snapshot_date").over(Window.partitionBy("market_id"))
    is_same_snapshot = col("snapshot_date") == col("later")
    return (
        cohort_stats.withColumn("snapshots", snapshots)
        .withColumn("later", explode("snapshots"))
        .filter("later = snapshot_date OR snapshot_date = cohort AND later > cohort")
        .groupBy("market_id", "cohort", "later")
        .agg(
            F.max(when(is_same_snapshot, col("listings")).otherwise(0)).alias(
                "staying"
            ),
            F.max(when(is_same_snapshot, col("mean_rating"))).alias("mean_rating"),
            F.max("listings").alias("entered"),
        )
        .selectExpr(
            "market_id",
            "cohort",
            "later AS snapshot_date",
            "staying AS listings",
            "mean_rating",
            "staying / entered AS retention",
        )
    )


def supply_sketches(listings_raw: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of listing and host IDs per market and snapshot."""
    return listings_raw.groupBy(*MARKET_SNAPSHOT_KEY).agg(
        count("*").alias("raw_rows"),
        hll_sketch_agg("id", HLL_LG_CONFIG_K).alias("listings"),
        hll_sketch_agg("host_id", HLL_LG_CONFIG_K).alias("hosts"),
    )


def estimate_distinct_supply(
    sketches: DataFrame, levels: Mapping[str, Sequence[str]] = SUPPLY_LEVELS
) -> DataFrame:
    """Estimate distinct listing and host counts at each level by merging HyperLogLog sketches."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("listings", "hosts")
    ]
    return aggregate_grouping_sets(
        sketches, [], levels, F.sum("raw_rows").alias("raw_rows"), *estimates
    )


def stratified_sample(
    listings: DataFrame,
    strata: Sequence[str],
    downsample_factor: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ceil(size / `downsample_factor`) listings per stratum, with sampling weights.

    Listings are selected in order of their hashed ID, so the sample is deterministic for a given
    seed, regardless of input order or partitioning.
    """
    hashed = listings.withColumn("_lot", xxhash64(lit(seed), "listing_id"))
    sample_size = F.expr(f"(total + {downsample_factor - 1}) DIV {downsample_factor}")
    return (
        with_positions(hashed, strata, ["_lot", "listing_id"])
        .filter(col("position") < sample_size)
        .select(
            *listings.columns,
            col("total").alias("stratum_size"),
            (col("total") / sample_size).alias("weight"),
        )
    )
