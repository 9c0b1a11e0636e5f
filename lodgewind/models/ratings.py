"""Predict listing ratings and evaluate whether recent weather improves the predictions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, sqrt

from lodgewind.functions.stats import clamp
from lodgewind.models import learning
from lodgewind.reports.exposure import with_trailing_weather
from lodgewind.runtime import checkpoint
from lodgewind.schemas import NEIGHBOURHOOD, RATING

LISTING_PREDICTORS = {
    "superhost": "host_is_superhost",
    "response_rate": "host_response_rate",
    "acceptance_rate": "host_acceptance_rate",
    "log_host_listings": "ln(host_listings_count)",
    "log_guests": "ln(accommodates)",
    "log_price": "ln(price)",
    "log_reviews": "log1p(number_of_reviews)",
    "per_review": "try_divide(1, number_of_reviews)",
    "log_recent_reviews": "log1p(number_of_reviews_ltm)",
}
WEATHER_PREDICTORS = {
    "temperature": "mean_temp_c",
    "wet_share": "try_divide(wet_days, weather_days)",
    "log_precipitation": "log1p(precipitation_mm)",
    "peak_wind": "peak_wind_kmh",
}
MODEL = learning.AdditiveModel(
    categories=("room_type", "host_response_time"),
    levels=(["market_id"], ["market_id", NEIGHBOURHOOD], ["host_id"]),
    prior_listings=12,
    max_residual=1.0,
)
MAX_RATING = 5.0


def predict_ratings(
    listings: DataFrame, weather_days: DataFrame
) -> learning.PredictionResult:
    """Predict each listing's rating with and without trailing 30-day weather features.

    Review scores are not used as predictors, so unrated listings are scored too. Holdout metrics
    include a baseline that always predicts the training mean.
    """
    listing_features = listings.select(
        "listing_id",
        col(RATING).alias("rating"),
        "market_id",
        NEIGHBOURHOOD,
        "host_id",
        "last_scraped",
        *MODEL.categories,
        *learning.predictor_columns(LISTING_PREDICTORS),
    )
    features_df = with_trailing_weather(listing_features, weather_days).select(
        *listing_features.columns, *learning.predictor_columns(WEATHER_PREDICTORS)
    )
    feature_sets = {
        "base": LISTING_PREDICTORS,
        "weather": LISTING_PREDICTORS | WEATHER_PREDICTORS,
    }
    training = learning.build_training_set(
        features_df, col("rating"), feature_sets["weather"]
    )
    clipped_ratings = [
        clamp(coalesce(name, lit(MAX_RATING / 2)), 0.0, MAX_RATING).alias(
            f"predicted_{name}"
        )
        for name in feature_sets
    ]
    scored = MODEL.with_estimates(training, **feature_sets)
    predictions = checkpoint(
        scored.select("listing_id", "held_out", "rating", *clipped_ratings)
    )

    prediction_cols = {name: col(f"predicted_{name}") for name in feature_sets}
    prediction_cols["training_mean"] = lit(training.mean)
    squared_errors = {
        model: (col("rating") - pred) ** 2 for model, pred in prediction_cols.items()
    }
    metrics = learning.held_out_errors(predictions, "rmse", squared_errors)
    return learning.PredictionResult(
        predictions, metrics.withColumn("rmse", sqrt("rmse"))
    )
