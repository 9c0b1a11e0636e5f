"""Regression estimates of weather, host and neighbourhood effects on ratings."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col, count, lit

from lodgewind.operators import moments
from lodgewind.operators.columns import literal_table
from lodgewind.operators.ridge import fit_two_way_ridge
from lodgewind.runtime import checkpoint_with_metrics
from lodgewind.schemas import NEIGHBOURHOOD, RATING
from lodgewind.warehouse.star import attach_weather

WEATHER_PREDICTORS = (
    "temp_mean_c",
    "precipitation_sum_mm",
    "sunshine_duration_s",
    "wind_max_speed_kmh",
)
CONTROLS = ("accommodates", "host_is_superhost")

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-12


def _solve_ols(
    pair_stats: Sequence[Row], size: int
) -> tuple[list[float], float] | None:
    """Return the coefficients (intercept first) and R squared from pairwise summary statistics.

    The last of the `size` variables is the outcome. Returns None if the input is empty, a variable
    is constant or the predictors are collinear.
    """
    if not pair_stats or any(pair.r is None for pair in pair_stats):
        return None
    correlation = np.eye(size)
    means = np.empty(size)
    scales = np.empty(size)
    for pair in pair_stats:
        correlation[pair.a, pair.b] = correlation[pair.b, pair.a] = pair.r
        means[[pair.a, pair.b]] = pair.mean_x, pair.mean_y
        scales[[pair.a, pair.b]] = np.sqrt([pair.sxx, pair.syy])
    predictor_corr = correlation[:-1, :-1]
    outcome_corr = correlation[:-1, -1]
    if np.linalg.eigvalsh(predictor_corr)[0] <= _SINGULARITY_TOLERANCE:
        return None
    standardised_slopes = np.linalg.solve(predictor_corr, outcome_corr)
    slopes = standardised_slopes * scales[-1] / scales[:-1]
    return [
        means[-1] - slopes @ means[:-1],
        *slopes,
    ], standardised_slopes @ outcome_corr


def least_squares(df: DataFrame, outcome: str, predictors: Sequence[str]) -> DataFrame:
    """Fit ordinary least squares on the complete rows and return one row per term.

    A single aggregation computes the small correlation matrix, which is solved on the driver.
    `coefficient` and `r_squared` are null if the fit is not unique or the outcome is constant.
    """
    columns = [*predictors, outcome]
    complete_df = df.select(*[col(name).cast("double") for name in columns]).dropna()
    pair_stats = (
        moments.summarise_pairwise(complete_df, [], columns)
        .withColumn("r", moments.pearson())
        .collect()
    )
    num_observations = pair_stats[0].pairs if pair_stats else 0
    coefficients, r_squared = _solve_ols(pair_stats, len(columns)) or (
        [None] * len(columns),
        None,
    )
    terms = zip(["intercept", *predictors], coefficients, strict=True)
    return literal_table(
        df.sparkSession,
        [
            (term, coefficient, num_observations, r_squared)
            for term, coefficient in terms
        ],
        "term string, coefficient double, observations bigint, r_squared double",
    )


def rating_on_weather(facts: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Regress ratings on scrape-day weather, controlling for listing size and superhost status."""
    joined = attach_weather(facts, weather_days, *WEATHER_PREDICTORS)
    return least_squares(joined, RATING, [*WEATHER_PREDICTORS, *CONTROLS])


def host_adjusted_ratings(listings: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Return each neighbourhood's raw mean rating and its rating adjusted for host effects.

    A rating is modelled as the global mean plus a host effect plus a neighbourhood effect. Each
    effect is shrunk towards zero as if it had `penalty` additional average listings.
    """
    neighbourhood_key = ["market_id", NEIGHBOURHOOD]
    rated, stats = checkpoint_with_metrics(
        listings.select(*neighbourhood_key, "host_id", RATING).dropna(),
        mean=avg(RATING),
    )
    mean = lit(stats["mean"]).cast("double")
    centred = rated.withColumn("deviation", col(RATING) - mean)
    effects = fit_two_way_ridge(
        centred, "deviation", neighbourhood_key, "host_id", penalty
    )
    return (
        rated.groupBy(*neighbourhood_key)
        .agg(count("*").alias("listings"), avg(RATING).alias("mean_rating"))
        .join(
            effects.select(
                *neighbourhood_key, (mean + col("effect")).alias("adjusted_rating")
            ),
            neighbourhood_key,
        )
    )
