"""Predict each listing's nightly price from its property features and nearby asking prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, expr, lit, log

from lodgewind.functions.stats import clamp
from lodgewind.models import learning
from lodgewind.runtime import checkpoint
from lodgewind.schemas import NEIGHBOURHOOD

PREDICTORS = {
    "log_guests": "ln(accommodates)",
    "log_bedrooms": "log1p(bedrooms)",
    "log_beds": "log1p(beds)",
    "log_baths": "log1p(try_cast(regexp_substr(bathrooms_text, '^[0-9.]{1,5}') AS double))",
    "shared_bath": "bathrooms_text ILIKE '%shared%'",
}
MODEL = learning.AdditiveModel(
    categories=("property_type", "room_type"),
    levels=(
        ["market_id"],
        ["market_id", NEIGHBOURHOOD],
        ["market_id", NEIGHBOURHOOD, "map_cell"],
    ),
    prior_listings=8,
    max_residual=1.5,
)
# From just under one cent to just over the maximum storable price.
LOG_PRICE_RANGE = (-5.0, 25.0)


def predict_prices(listings: DataFrame) -> learning.PredictionResult:
    """Return each listing's `predicted_price`, with holdout metrics against a median baseline.

    Log price is regressed on property features. The residuals are modelled as group effects by
    market, neighbourhood and grid cell (about 1 km).
    """
    features_df = listings.select(
        "listing_id",
        "price",
        "market_id",
        NEIGHBOURHOOD,
        expr("struct(floor(latitude * 100), floor(longitude * 100))").alias("map_cell"),
        *MODEL.categories,
        *learning.predictor_columns(PREDICTORS),
    )
    log_price = log(col("price").cast("double"))
    training = learning.build_training_set(features_df, log_price, PREDICTORS)
    predicted_price = exp(clamp(coalesce("estimate", lit(0.0)), *LOG_PRICE_RANGE))
    predictions = checkpoint(
        MODEL.with_estimates(training, estimate=PREDICTORS).select(
            "listing_id", "held_out", "price", predicted_price.alias("predicted_price")
        )
    )
    errors = {
        "model": F.abs(log_price - log("predicted_price")),
        "training_median": F.abs(log_price - lit(training.median)),
    }
    metrics = learning.held_out_errors(predictions, "mean_absolute_log_error", errors)
    return learning.PredictionResult(predictions, metrics)
