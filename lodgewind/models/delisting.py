"""Predict which listings will be absent from their market's next snapshot."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    expr,
    lead,
    lit,
    row_number,
    when,
)

from lodgewind.models import learning
from lodgewind.operators.joins import lookup
from lodgewind.runtime import checkpoint_with_metrics
from lodgewind.schemas import MARKET_SNAPSHOT_KEY, RATING

# All predictors are known as of the fact's snapshot date, which avoids target leakage.
PREDICTORS = {
    "calendar_closed": "availability_365 <= 0",
    "bookable": "has_availability",
    "dormant": "number_of_reviews_ltm = 0",
    "log_reviews": "log1p(number_of_reviews)",
    "occupancy": "occupancy_rate",
    "rating": RATING,
    "superhost": "host_is_superhost",
    "log_price": "ln(price)",
    "newcomer": "first_seen",
}
# Ridge (L2) penalty, relative to the weight of one fact row in the loss.
PENALTY_FACTS = 5


def with_delisting_labels(facts: DataFrame) -> DataFrame:
    """Add the `gone` label (absent from the market's next snapshot) and the `first_seen` flag.

    `gone` is null in a market's latest snapshot. Scans `facts` twice.
    """
    market_window = Window.partitionBy("market_id").orderBy("snapshot_date")
    snapshots = (
        facts.select(*MARKET_SNAPSHOT_KEY)
        .distinct()
        .withColumn("next_snapshot", lead("snapshot_date").over(market_window))
    )
    listing_window = Window.partitionBy("market_id", "listing_id").orderBy(
        "snapshot_date"
    )
    listing_history = facts.withColumns(
        {
            "next_seen": lead("snapshot_date").over(listing_window),
            "first_seen": row_number().over(listing_window) == 1,
        }
    )
    is_delisted = expr(
        "if(next_snapshot IS NULL, NULL, next_seen IS DISTINCT FROM next_snapshot)"
    )
    return (
        lookup(listing_history, snapshots, MARKET_SNAPSHOT_KEY)
        .withColumn("gone", is_delisted)
        .drop("next_seen", "next_snapshot")
    )


def _has_both_classes(positive_rate: float | None) -> bool:
    return positive_rate is not None and 0 < positive_rate < 1


def _fitted_probability(training: learning.TrainingSet) -> Column:
    """Fit a logistic regression on labelled rows and return the probability as an expression."""
    if not _has_both_classes(training.mean):
        return lit(training.mean or 0.0)
    features = learning.numeric_features(PREDICTORS)
    labelled = training.rows.dropna(subset="label").select(
        "label", array_to_vector(array(*features)).alias("features")
    )
    model = LogisticRegression(
        regParam=PENALTY_FACTS / training.labelled, tol=1e-4
    ).fit(labelled)
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    log_odds = model.intercept + sum(feature * weight for feature, weight in terms)
    return 1 / (1 + exp(-log_odds))


def predict_delistings(facts: DataFrame) -> learning.PredictionResult:
    """Predict, for each fact row, the probability of delisting by the market's next snapshot."""
    id_cols = ["listing_id", "snapshot_date"]
    label = col("gone").cast("double")
    predictors = learning.predictor_columns(PREDICTORS)
    training = learning.build_training_set(
        with_delisting_labels(facts).select(*id_cols, "gone", *predictors),
        label,
        PREDICTORS,
    )
    probability = _fitted_probability(training).alias("probability")
    holdout_label = when(col("held_out"), label)
    predictions, holdout_stats = checkpoint_with_metrics(
        training.rows.select(*id_cols, "held_out", "gone", probability),
        share_gone=avg(holdout_label),
    )

    holdout_df = predictions.select(
        "probability", holdout_label.alias("label")
    ).dropna()
    auc = None
    if _has_both_classes(holdout_stats["share_gone"]):
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            holdout_df
        )
    metrics = holdout_df.agg(
        count("*").alias("held_out_facts"),
        avg("label").alias("share_gone"),
        avg("probability").alias("mean_probability"),
        lit(auc).cast("double").alias("area_under_roc"),
    )
    return learning.PredictionResult(predictions, metrics)
