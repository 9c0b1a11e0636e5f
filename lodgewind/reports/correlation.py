"""Correlation reports between scrape-day weather and listing review scores.

All listings scraped in one market on the same day have the same weather. Facts are therefore
pre-aggregated by market and day before being joined to the weather. For the same reason, a
correlation is based on far fewer weather observations than pairs, so the reports show both counts.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    date_sub,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from lodgewind.functions.stats import band, snap_to_zero
from lodgewind.operators import moments
from lodgewind.operators.columns import explode_labelled_rows, literal_table
from lodgewind.operators.joins import lookup
from lodgewind.operators.ranking import with_positions
from lodgewind.runtime import checkpoint
from lodgewind.schemas import LINEAR_MEASURES, NEIGHBOURHOOD, RATING, SCORES
from lodgewind.warehouse.star import attach_weather

# Boundaries between consecutive bands of each weather measure.
BAND_EDGES = {
    "temp_mean_c": (10, 15, 20),
    "precipitation_sum_mm": (0.1, 5, 20),
    "wind_max_speed_kmh": (15, 25, 35),
}

# Lags, in days before the scrape date, used to test for a delayed weather effect.
LAG_DAYS = (0, 1, 3, 7, 14, 21)

_SCRAPE_DAY_KEY = ("market_id", "last_scraped")


def _aggregate_score_moments(score: str) -> Column:
    """Aggregate the non-null values of `score` into the y fields of a moment summary."""
    return expr(f"""struct(
            count({score}) AS pairs, avg({score}) AS mean_y,
            var_pop({score}) * count({score}) AS syy,
            min({score}) AS min_y, max({score}) AS max_y
        )""")


def _build_measure_with_offsets(measure: str, window: WindowSpec) -> Column:
    """Build a struct of the daily measure (`x`) and its group's centring offsets.

    The struct is null if the measure is null or the day has no facts with a score.
    """
    has_pairs = (F.col("scored.pairs") > 0) & F.col(measure).isNotNull()
    measure_struct = struct(
        F.col(measure).alias("x"),
        F.min(when(has_pairs, F.col(measure))).over(window).alias("anchor_x"),
        F.min(when(has_pairs, F.col("scored.mean_y"))).over(window).alias("anchor_y"),
    )
    return when(has_pairs, measure_struct)


def compute_weather_score_moments(
    facts: DataFrame,
    weather_days: DataFrame,
    measures: Sequence[str] = LINEAR_MEASURES,
    scores: Sequence[str] = (RATING,),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute moment summaries of each `measure` (x) and `score` (y) per market and `by` columns.

    See `moments` for the summary fields. Every group with facts has a row for each combination,
    even if it has 0 pairs. The `weather_days` column counts the distinct days that contribute pairs.
    """
    return _pool_daily_moments(
        _aggregate_by_scrape_day(facts, scores, by), weather_days, measures, scores, by
    )


def _aggregate_by_scrape_day(
    facts: DataFrame,
    scores: Sequence[str],
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    score_moments = array(*map(_aggregate_score_moments, scores))
    return facts.groupBy("market_id", *by, "last_scraped").agg(
        score_moments.alias("scores"), *extra_aggs
    )


def _pool_daily_moments(
    days: DataFrame,
    weather_days: DataFrame,
    measures: Sequence[str],
    scores: Sequence[str],
    by: Sequence[str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Join daily moments to the weather and merge them per group.

    The `sum_cols` columns are summed over all days, including those without weather data.
    """
    group_cols = ["market_id", *by]
    per_score_df = attach_weather(days, weather_days, *measures).select(
        *group_cols,
        *sum_cols,
        *measures,
        posexplode("scores").alias("score_index", "scored"),
    )

    # Measures are not exploded yet, so each window partition has only one row per calendar day.
    score_window = Window.partitionBy(*group_cols, "score_index")
    measure_structs = array(
        *[_build_measure_with_offsets(measure, score_window) for measure in measures]
    )
    keys = [*group_cols, "score_index", "measure_index"]
    # x is constant within a day, so its mean, min and max equal x and its variance is zero.
    daily_moments_df = (
        per_score_df.withColumn("readings", measure_structs)
        .select("*", posexplode("readings").alias("measure_index", "reading"))
        .withColumn("scored", when(F.col("reading").isNotNull(), F.col("scored")))
        .select(*keys, *sum_cols, "reading.*", "scored.*")
        .selectExpr(
            "*", "x AS mean_x", "x AS min_x", "x AS max_x", "0D AS sxx", "0D AS sxy"
        )
    )
    sum_aggs = [F.sum(name).alias(name) for name in sum_cols]
    return (
        moments.merge_anchored_summaries(
            daily_moments_df, keys, count("pairs").alias("weather_days"), *sum_aggs
        )
        .withColumns(
            {
                "measure": get(lit(list(measures)), "measure_index"),
                "score": get(lit(list(scores)), "score_index"),
                "pairs": coalesce("pairs", lit(0)),
            }
        )
        .drop("measure_index", "score_index")
    )


def fill_missing_measures(
    report_df: DataFrame, measures: Sequence[str], *counts: str
) -> DataFrame:
    """Add a row for each measure missing from the report, with the `counts` columns set to 0."""
    measures_df = literal_table(
        report_df.sparkSession, [(name,) for name in measures], "measure string"
    )
    return measures_df.join(report_df, "measure", "left").fillna(0, list(counts))


def weather_rating_correlation(
    facts: DataFrame,
    weather_days: DataFrame,
    measures: Sequence[str] = LINEAR_MEASURES,
    scores: Sequence[str] = SCORES,
) -> DataFrame:
    """Compute Pearson's r between each measure and each score, per market and overall.

    Overall rows have a null `market_id`.
    """
    keys = ["measure", "score"]
    metric_cols = ["pairs", "weather_days", snap_to_zero(moments.pearson()).alias("r")]
    market_moments_df = checkpoint(
        compute_weather_score_moments(facts, weather_days, measures, scores)
    )
    pooled_df = moments.merge_summaries(
        market_moments_df.filter("pairs > 0"),
        keys,
        F.sum("weather_days").alias("weather_days"),
    )
    combinations_df = literal_table(
        facts.sparkSession,
        [(None, measure, score) for measure in measures for score in scores],
        "market_id bigint, measure string, score string",
    )
    overall_df = combinations_df.join(pooled_df, keys, "left").fillna(
        0, ["pairs", "weather_days"]
    )
    return market_moments_df.unionByName(overall_df).select(
        "market_id", *keys, *metric_cols
    )


def neighbourhood_correlation(
    facts: DataFrame, weather_days: DataFrame, measure: str = "temp_mean_c"
) -> DataFrame:
    """Compute Pearson's r between `measure` and the rating per neighbourhood, over all snapshots."""
    return compute_weather_score_moments(
        facts, weather_days, [measure], by=[NEIGHBOURHOOD]
    ).select(
        "market_id",
        NEIGHBOURHOOD,
        "pairs",
        F.col("weather_days").alias("dates"),
        snap_to_zero(moments.pearson()).alias("r"),
    )


def build_neighbourhood_overview(
    facts: DataFrame, weather_days: DataFrame, measure: str = "temp_mean_c"
) -> DataFrame:
    """Compute `neighbourhood_correlation` plus the count and mean rating of all facts in one pass."""
    extra_aggs = [
        count("*").alias("listings"),
        count(RATING).alias("rated"),
        F.sum(RATING).alias("rating_sum"),
    ]
    daily_df = _aggregate_by_scrape_day(facts, [RATING], [NEIGHBOURHOOD], extra_aggs)
    sum_cols = ["listings", "rated", "rating_sum"]
    neighbourhoods_df = _pool_daily_moments(
        daily_df, weather_days, [measure], [RATING], [NEIGHBOURHOOD], sum_cols
    )
    return neighbourhoods_df.select(
        "market_id",
        NEIGHBOURHOOD,
        "listings",
        "pairs",
        F.col("weather_days").alias("dates"),
        try_divide("rating_sum", "rated").alias("mean_rating"),
        snap_to_zero(moments.pearson()).alias("r"),
    )


def compute_lagged_correlation(
    facts: DataFrame,
    weather_days: DataFrame,
    measures: Sequence[str] = LINEAR_MEASURES,
    lags: Sequence[int] = LAG_DAYS,
) -> DataFrame:
    """Compute Pearson's r between the rating and each lagged measure, across all markets.

    Lags are in days before the scrape. Guests write reviews after their stay, so any weather effect
    should be delayed. Every measure and lag combination has a row, even if it has 0 pairs.
    """
    keys = ["measure", "lag_days"]
    lagged_df = (
        _aggregate_by_scrape_day(facts, [RATING])
        .withColumn("lag_days", explode(lit(list(lags))))
        .withColumn("last_scraped", date_sub("last_scraped", "lag_days"))
    )
    market_moments_df = _pool_daily_moments(
        lagged_df, weather_days, measures, [RATING], ["lag_days"]
    )
    pooled_df = moments.merge_summaries(
        checkpoint(market_moments_df.filter("pairs > 0")),
        keys,
        F.sum("weather_days").alias("weather_days"),
    )
    return (
        literal_table(
            facts.sparkSession, product(measures, lags), "measure string, lag_days int"
        )
        .join(pooled_df, keys, "left")
        .fillna(0, ["pairs", "weather_days"])
        .select(
            *keys, "pairs", "weather_days", snap_to_zero(moments.pearson()).alias("r")
        )
    )


def _aggregate_within_group_sums() -> Column:
    """Aggregate moment summaries into within-group sums of squares and cross-products."""
    x_varies = moments.has_variance("x")
    y_varies = moments.has_variance("y")
    return struct(
        F.sum(when(x_varies, F.col("sxx"))).alias("sxx"),
        F.sum(when(y_varies, F.col("syy"))).alias("syy"),
        F.sum(when(x_varies & y_varies, F.col("sxy")).otherwise(0.0)).alias("sxy"),
    ).alias("within")


def _build_within_group_metrics() -> list[Column]:
    """Build correlation and slope columns from the fields of `_aggregate_within_group_sums`."""
    slope = when(F.col("syy").isNotNull(), try_divide("sxy", "sxx"))
    return [moments.correlation().alias("within_r"), slope.alias("within_slope")]


def compute_within_market_effect(
    facts: DataFrame, weather_days: DataFrame, measures: Sequence[str] = LINEAR_MEASURES
) -> DataFrame:
    """Estimate each measure's association with the rating, pooled and with market fixed effects.

    The market is a possible confounder: warm markets may simply be better rated. Only an
    association that holds within markets suggests an effect of the weather itself.
    """
    market_moments_df = checkpoint(
        compute_weather_score_moments(facts, weather_days, measures).filter("pairs > 0")
    )
    pooled_df = moments.merge_summaries(
        market_moments_df,
        ["measure"],
        count("*").alias("markets"),
        _aggregate_within_group_sums(),
    )
    base_cols = ["measure", "pairs", "markets"]
    effects_df = pooled_df.select(
        *base_cols, moments.pearson().alias("pooled_r"), "within.*"
    ).select(*base_cols, "pooled_r", *_build_within_group_metrics())
    return fill_missing_measures(effects_df, measures, "pairs", "markets")


def _build_within_listing_terms(measure: str) -> Column:
    """Build a struct of each row's contribution to its listing's centred sums.

    The struct also includes the listing's pair count and its min and max of x and y.
    """
    listing_window = Window.partitionBy("listing_id")
    axis_cols = {"x": F.col(measure), "y": when(isnotnull(measure), F.col(RATING))}
    dx, dy = (col - avg(col).over(listing_window) for col in axis_cols.values())
    return struct(
        count(measure).over(listing_window).alias("pairs"),
        (dx * dx).alias("sxx"),
        (dy * dy).alias("syy"),
        (dx * dy).alias("sxy"),
        *[
            F.min(col).over(listing_window).alias(f"min_{axis}")
            for axis, col in axis_cols.items()
        ],
        *[
            F.max(col).over(listing_window).alias(f"max_{axis}")
            for axis, col in axis_cols.items()
        ],
    )


def compute_within_listing_effect(
    facts: DataFrame, weather_days: DataFrame, measures: Sequence[str] = LINEAR_MEASURES
) -> DataFrame:
    """Estimate each measure's association with the rating using listing fixed effects.

    This controls for time-invariant attributes of the property, host and location. Only listings
    with both values in at least two snapshots are included.
    """
    # A window buffers one listing at a time; a groupBy would keep state for every listing in the
    # task, once per measure.
    rated_df = attach_weather(facts.dropna(subset=RATING), weather_days, *measures)
    terms_df = rated_df.select(
        [_build_within_listing_terms(name).alias(name) for name in measures]
    ).select(
        explode_labelled_rows(
            "measure", {measure: {"share": F.col(measure)} for measure in measures}
        )
    )
    base_cols = ["measure", "pairs", "listings"]
    effects_df = (
        terms_df.select("measure", "share.*")
        .filter("pairs > 1 AND sxx IS NOT NULL")
        .groupBy("measure", "pairs")
        .agg(count("*").alias("facts"), _aggregate_within_group_sums())
        .groupBy("measure")
        .agg(
            F.sum("facts").alias("pairs"),
            expr("sum(facts div pairs) AS listings"),
            *[F.sum(f"within.{name}").alias(name) for name in ("sxx", "syy", "sxy")],
        )
        .select(*base_cols, *_build_within_group_metrics())
    )
    return fill_missing_measures(effects_df, measures, "pairs", "listings")


def compute_rank_correlation(
    facts: DataFrame, weather_days: DataFrame, measures: Sequence[str] = LINEAR_MEASURES
) -> DataFrame:
    """Compute the exact Spearman's rho between each measure and the rating, across all markets.

    Only distinct values are ranked, each weighted by its fact count. Ties are assigned their
    average rank.
    """
    rated_df = facts.filter(F.col(RATING).isNotNull())
    rating_counts_df = rated_df.groupBy(*_SCRAPE_DAY_KEY, F.col(RATING).alias("y")).agg(
        count("*").alias("facts")
    )
    weighted_pairs_df = (
        checkpoint(
            attach_weather(rating_counts_df, weather_days, *measures).drop(
                *_SCRAPE_DAY_KEY
            )
        )
        .select("y", "facts", posexplode(array(*measures)).alias("index", "x"))
        .filter("x IS NOT NULL")
    )
    value_counts_df = (
        weighted_pairs_df.unpivot(["index", "facts"], ["x", "y"], "axis", "value")
        .groupBy("index", "axis", "value")
        .agg(F.sum("facts").alias("facts"))
    )
    positions_df = with_positions(
        value_counts_df, ["index", "axis"], ["value"], "facts"
    )
    ranked_df = weighted_pairs_df
    for axis in "xy":
        centred_ranks_df = positions_df.filter(F.col("axis") == axis).selectExpr(
            "index",
            f"value AS {axis}",
            f"position + (facts - total) / 2 AS rank_{axis}",
        )
        ranked_df = lookup(ranked_df, centred_ranks_df, ["index", axis], "inner")
    sums_df = ranked_df.groupBy("index").agg(
        F.sum("facts").alias("pairs"),
        *[
            expr(f"sum(facts * rank_{a} * rank_{b}) AS s{a}{b}")
            for a, b in ("xx", "yy", "xy")
        ],
    )
    measure_col = get(lit(list(measures)), "index").alias("measure")
    rho_df = sums_df.select(measure_col, "pairs", moments.correlation().alias("rho"))
    return fill_missing_measures(rho_df, measures, "pairs")


def aggregate_ratings_by_scrape_day(facts: DataFrame) -> DataFrame:
    """Return the listing count, rated listing count and rating sum per market and scrape day."""
    return facts.groupBy(*_SCRAPE_DAY_KEY).agg(
        count("*").alias("listings"),
        count(RATING).alias("rated"),
        F.sum(RATING).alias("rating_sum"),
    )


def aggregate_ratings_by_band(
    facts: DataFrame,
    weather_days: DataFrame,
    band_edges: Mapping[str, Sequence[float]] = BAND_EDGES,
) -> DataFrame:
    """Compute the mean rating per market, measure and band. Missing weather maps to band -1."""
    band_cols = {
        measure: {"band": band(F.col(measure), edges)}
        for measure, edges in band_edges.items()
    }
    return (
        attach_weather(
            aggregate_ratings_by_scrape_day(facts), weather_days, *band_edges
        )
        .select("*", explode_labelled_rows("measure", band_cols))
        .groupBy("market_id", "measure", "band")
        .agg(
            F.sum("listings").alias("listings"),
            F.sum("rated").alias("rated"),
            try_divide(F.sum("rating_sum"), F.sum("rated")).alias("mean_rating"),
        )
    )


def compute_correlation_matrix(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute Pearson's r for each pair of `measures` per group, using rows where both are non-null."""
    sorted_measures = sorted(measures)
    return moments.summarise_pairwise(df, keys, sorted_measures).select(
        *keys,
        *[get(lit(sorted_measures), side).alias(f"measure_{side}") for side in "ab"],
        "pairs",
        moments.pearson().alias("r"),
    )
