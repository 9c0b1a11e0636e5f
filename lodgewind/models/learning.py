"""Shared utilities for predictive models: holdout split, feature vectors and an additive model.

Every listing is scored. One fifth, selected by id, form the holdout set: their labels are masked
before fitting and used only for evaluation.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    rint,
    stddev_pop,
    transform,
    when,
)

from lodgewind.functions.stats import clamp
from lodgewind.operators.columns import explode_labelled_rows
from lodgewind.operators.effects import with_group_effects
from lodgewind.runtime import run_concurrently, store, materialise_with_metrics

HOLDOUT_MODULUS = 5
# The most frequent categories are one-hot encoded; the rest are modelled as group effects.
CATEGORY_FEATURES = 256
# Ridge penalty: shrinks coefficients towards zero as much as this many uninformative listings.
RIDGE_LISTINGS = 30


class PredictionResult(NamedTuple):
    """Predictions for every row, and a small table of holdout metrics."""

    predictions: DataFrame
    quality: DataFrame


class TrainingSet(NamedTuple):
    """Rows with a `held_out` flag and a nullable `label`, plus summary statistics of the labels."""

    rows: DataFrame
    labelled: int
    mean: float | None
    median: float | None
    deviation: float | None


def build_training_set(
    df: DataFrame, outcome: Column, numeric_cols: Collection[str]
) -> TrainingSet:
    """Materialise the rows with `outcome` as the label, leaving it null for holdout listings.

    `numeric_cols` are centred on their means over the labelled rows.
    """
    is_held_out = col("listing_id") % HOLDOUT_MODULUS == 0
    is_labelled = isnotnull("label")
    rows, stats = materialise_with_metrics(
        df.withColumns({"held_out": is_held_out, "label": when(~is_held_out, outcome)}),
        "training-rows",
        labelled=count("label"),
        mean=avg("label"),
        median=percentile_approx("label", 0.5),
        deviation=stddev_pop("label"),
        centres=array(*[avg(when(is_labelled, col(name))) for name in numeric_cols]),
    )
    means = zip(numeric_cols, stats.pop("centres"), strict=True)
    # Round so that a constant column leaves no floating-point noise for the model to scale up.
    centred = {name: rint((col(name) - lit(mean)) * 1e6) / 1e6 for name, mean in means}
    return TrainingSet(rows.withColumns(centred), **stats)


def predictor_columns(definitions: Mapping[str, str]) -> list[Column]:
    """Build double columns from a mapping of column names to SQL expressions."""
    return [expr(sql).cast("double").alias(name) for name, sql in definitions.items()]


def numeric_features(numeric_cols: Iterable[str]) -> list[Column]:
    """Return two features per centred column: its mean-imputed value and a missing indicator."""
    features = []
    for name in numeric_cols:
        features += [coalesce(name, lit(0.0)), isnull(name).cast("double")]
    return features


@dataclass(frozen=True)
class AdditiveModel:
    """A linear model on listing features, plus group effects estimated from other group members.

    `levels` lists the grouping keys from coarse to fine. A group with `prior_listings` members has
    the same weight as the coarser level. Residuals are clipped to +/- `max_residual` to limit each
    listing's influence on its groups.
    """

    categories: Sequence[str]
    levels: Sequence[Sequence[str]]
    prior_listings: float
    max_residual: float

    def with_estimates(
        self, training: TrainingSet, **feature_sets: Iterable[str]
    ) -> DataFrame:
        """Add one prediction column to the training rows for each named set of numeric columns.

        Unlabelled rows are scored but not used for fitting. Predictions are null if no row has a
        label.
        """
        df = training.rows
        if not training.labelled:
            return df.withColumns(dict.fromkeys(feature_sets, lit(None).cast("double")))

        category_tokens = [concat(lit(f"{name}="), name) for name in self.categories]
        tokens_df = df.select(explode(array(*category_tokens)).alias("name")).dropna()
        token_counts = tokens_df.groupBy("name").count().orderBy(desc("count"), "name")
        top_tokens = token_counts.take(CATEGORY_FEATURES + 1)
        vocabulary = lit([row.name for row in top_tokens[:CATEGORY_FEATURES]]).cast(
            "array<string>"
        )
        one_hot = transform(
            vocabulary,
            lambda token: when(token.isin(*category_tokens), 1.0).otherwise(0.0),
        )
        features = {
            name: array_to_vector(
                concat(array(*numeric_features(numeric_cols)), one_hot)
            )
            for name, numeric_cols in feature_sets.items()
        }

        fit_jobs = {
            name: partial(_fit_ridge, training, vector)
            for name, vector in features.items()
        }
        for name, model in run_concurrently(df.sparkSession, fit_jobs).items():
            residual = clamp(
                col("label") - col(name), -self.max_residual, self.max_residual
            )
            df = (
                model.transform(df.withColumn("features", features[name]))
                .withColumnRenamed("prediction", name)
                .withColumn(f"{name}_residual", residual)
                .drop("features")
            )
        rare_categories = {
            f"rare_{index}": when(~array_contains(vocabulary, token), token)
            for index, token in enumerate(category_tokens)
            if len(top_tokens) > CATEGORY_FEATURES
        }
        predictors = {
            *self.categories,
            *[name for cols in feature_sets.values() for name in cols],
        }
        df = store(df.withColumns(rare_categories).drop(*predictors), "residuals")
        effects = {f"{name}_effect": f"{name}_residual" for name in feature_sets}
        levels = [*zip(rare_categories), *self.levels]
        return with_group_effects(df, effects, levels, self.prior_listings).withColumns(
            {name: col(name) + col(f"{name}_effect") for name in feature_sets}
        )


def _fit_ridge(training: TrainingSet, features: Column) -> LinearRegressionModel:
    # Compensate for Spark dividing the penalty by the standard deviation of the labels.
    penalty = RIDGE_LISTINGS / training.labelled * training.deviation
    labelled = training.rows.dropna(subset="label").withColumn("features", features)
    return LinearRegression(solver="normal", regParam=penalty).fit(labelled)


def held_out_errors(
    predictions: DataFrame, name: str, errors: Mapping[str, Column]
) -> DataFrame:
    """Return one row per model with its holdout listing count and mean error, aliased as `name`."""
    errors_by_model = {model: {"error": error} for model, error in errors.items()}
    return (
        predictions.filter("held_out")
        .select(explode_labelled_rows("model", errors_by_model))
        .groupBy("model")
        .agg(count("error").alias("held_out_listings"), avg("error").alias(name))
    )
