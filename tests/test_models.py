"""Test models against closed-form solutions, synthetic effects and held-out listings."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count, expr, lit, log

from lodgewind.models import bootstrap, clustering, inference, learning, queries
from lodgewind.models.prices import predict_prices
from lodgewind.models.ratings import predict_ratings
from lodgewind.schemas import NEIGHBOURHOOD, RATING
from lodgewind.warehouse.layers import Layers
from lodgewind.warehouse.star import attach_weather
from tests.builders import JULY, JUNE, make_listing, weather, write_inputs
from tests.compare import assert_rows_equal


@pytest.fixture
def medium(spark, medium_dir):
    return Layers(spark, medium_dir)


def collect_matrix(df, *columns):
    return np.array(df.select(*columns).dropna().collect(), dtype=float)


def test_regression_matches_numpy(spark, data_dir):
    layers = Layers(spark, data_dir)
    predictors = inference.WEATHER_PREDICTORS
    joined_df = attach_weather(layers.facts, layers.weather_days, *predictors)
    rows = collect_matrix(joined_df, RATING, lit(1), *predictors, *inference.CONTROLS)
    solution, (residual_ss,), *_ = np.linalg.lstsq(rows[:, 1:], rows[:, 0])
    r_squared = 1 - residual_ss / (rows[:, 0].var() * len(rows))
    terms = zip(["intercept", *predictors, *inference.CONTROLS], solution, strict=True)
    assert_rows_equal(
        queries.rating_weather_regression(spark, data_dir),
        [(term, coefficient, len(rows), r_squared) for term, coefficient in terms],
    )


@pytest.mark.parametrize(
    ("b", "y"), [("0.1 * id + 7", "id % 7"), ("0.1", "id % 7"), ("id % 7", "4.1")]
)
def test_degenerate_regression_returns_nulls(spark, b, y):
    df = spark.range(50).selectExpr("id AS a", f"{b} AS b", f"{y} AS y")
    fit_df = inference.least_squares(df, "y", ["a", "b"])
    assert_rows_equal(
        fit_df, [(term, None, 50, None) for term in ("intercept", "a", "b")]
    )


def test_host_adjusted_ratings_match_closed_form_solution(spark, data_dir):
    ratings_df = Layers(spark, data_dir).current.select(
        "market_id", NEIGHBOURHOOD, "host_id", RATING
    )
    rows = ratings_df.dropna().collect()
    areas = list({row[:2] for row in rows})
    hosts = list({row.host_id for row in rows})
    design = np.array(
        [[level in (row[:2], row.host_id) for level in areas + hosts] for row in rows],
        dtype=int,
    )
    ratings = np.array([row[RATING] for row in rows])
    normal_matrix = design.T @ design + 5 * np.eye(design.shape[1])
    adjusted = ratings.mean() + np.linalg.solve(
        normal_matrix, design.T @ (ratings - ratings.mean())
    )
    assert_rows_equal(
        queries.host_adjusted_neighbourhoods(spark, data_dir),
        [
            (*area, design[:, n].sum(), ratings[design[:, n] == 1].mean(), adjusted[n])
            for n, area in enumerate(areas)
        ],
    )


@pytest.mark.parametrize("markets_per_block", [bootstrap.MARKETS_PER_BLOCK, 4])
def test_bootstrap_intervals_match_numpy_resampling(medium, markets_per_block):
    def collect_intervals(facts_df):
        return bootstrap.correlation_intervals(
            facts_df,
            medium.weather_days,
            ["temp_mean_c", "rain_sum_mm"],
            markets_per_block=markets_per_block,
        ).collect()

    intervals = collect_intervals(medium.facts)
    rng = np.random.default_rng(8)
    assert_rows_equal(collect_intervals(medium.facts.repartition(5)), intervals)
    for row in intervals:
        joined_df = attach_weather(medium.facts, medium.weather_days, row.measure)
        pairs = collect_matrix(joined_df, "market_id", row.measure, RATING)
        markets = [
            pairs[pairs[:, 0] == market, 1:] for market in np.unique(pairs[:, 0])
        ]
        draws = rng.integers(len(markets), size=(4000, len(markets)))
        resamples = (np.vstack([markets[n] for n in draw]) for draw in draws)
        correlations = np.array(
            [np.corrcoef(resample.T)[0, 1] for resample in resamples]
        )
        assert (row.pairs, row.markets) == (len(pairs), len(markets))
        assert row.r == pytest.approx(np.corrcoef(pairs[:, 1:].T)[0, 1])
        assert 0.01 < (correlations < row.r_low).mean() < 0.045
        assert 0.01 < (correlations > row.r_high).mean() < 0.045


def test_price_model_beats_median_baseline_on_holdout(medium):
    predictions_df = queries.price_model(medium.spark, medium.data_dir)
    log_cols = [log("price").alias("actual"), log("predicted_price").alias("predicted")]
    actual, predicted = collect_matrix(predictions_df.filter("held_out"), *log_cols).T
    median = np.median(
        collect_matrix(predictions_df.filter("NOT held_out"), log_cols[0])
    )
    mae = np.abs(actual - predicted).mean()
    assert mae <= 0.6 * np.abs(actual - median).mean()
    metrics_df = medium.spark.table("price_model_quality").filter("model = 'model'")
    assert_rows_equal(metrics_df, [("model", len(actual), mae)])


def test_rating_model_beats_mean_baseline_on_holdout(medium):
    predictions_df = queries.rating_model(medium.spark, medium.data_dir)
    mean = collect_matrix(predictions_df.filter("NOT held_out"), "rating").mean()
    reported_rmse = {
        row.model: row.rmse
        for row in medium.spark.table("rating_model_quality").collect()
    }
    for model in ("base", "weather"):
        actual, predicted = collect_matrix(
            predictions_df.filter("held_out"), "rating", f"predicted_{model}"
        ).T
        rmse = np.sqrt(np.mean((actual - predicted) ** 2))
        assert rmse <= 0.99 * np.sqrt(np.mean((actual - mean) ** 2))
        assert reported_rmse[model] == pytest.approx(rmse)


def test_delisting_model_meets_auc_and_calibration_thresholds(medium):
    predictions_df = queries.delisting_model(medium.spark, medium.data_dir)
    labels, scores = collect_matrix(
        predictions_df.filter("held_out"), "gone", "probability"
    ).T
    auc = (scores[labels == 1, None] > scores[None, labels == 0]).mean()
    assert auc >= 0.6 and abs(scores.mean() - labels.mean()) <= 0.03
    metrics = medium.spark.table("delisting_model_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)


def test_delisting_labels_use_next_snapshot_per_market(spark, awkward_dir):
    facts_df = Layers(spark, awkward_dir).facts.select(
        "listing_id", "market_id", "snapshot_date"
    )
    fact_keys, expected = set(facts_df.collect()), []
    for listing_id, market, snapshot in fact_keys:
        later_dates = [
            day
            for _, market_id, day in fact_keys
            if market_id == market and day > snapshot
        ]
        delisted = (
            (listing_id, market, min(later_dates)) not in fact_keys
            if later_dates
            else None
        )
        expected.append((listing_id, snapshot, listing_id % 5 == 0, delisted, True))
    predictions_df = queries.delisting_model(spark, awkward_dir)
    assert_rows_equal(
        predictions_df.withColumn("probability", col("probability").between(0, 1)),
        expected,
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir):
    layers = Layers(spark, awkward_dir)
    prices, ratings = [], []
    for label_template in ("{}", "if(listing_id % 5 = 0, 1, {})"):
        listings_df = layers.current.withColumn(
            "price", expr(label_template.format("price"))
        )
        prices.append(predict_prices(listings_df).predictions.drop("price").collect())
        listings_df = layers.current.withColumn(
            RATING, expr(label_template.format(RATING))
        )
        scored = predict_ratings(listings_df, layers.weather_days)
        ratings.append(scored.predictions.drop("rating").collect())
    assert_rows_equal(*prices)
    assert_rows_equal(*ratings)
    assert len(prices[0]) == len(ratings[0]) == layers.current.count()
    assert all(0 < row.predicted_price < np.inf for row in prices[0])
    assert all(0 <= row.predicted_base <= 5 for row in ratings[0])
    assert all(0 <= row.predicted_weather <= 5 for row in ratings[0])


def check_clustering_and_get_distances(labels, features, k, max_inertia_ratio):
    """Assert clustering quality and return each row's distance to its centroid."""
    scaled, labels = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), labels.astype(int)
    assert set(labels) == set(range(k))
    centroids = np.array([scaled[labels == label].mean(axis=0) for label in range(k)])
    sq_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(labels)), labels]
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert assigned_sq_distances.sum() <= max_inertia_ratio * (scaled**2).sum()
    return np.sqrt(assigned_sq_distances)


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_listing_segments_have_low_inertia(spark, folder, request):
    layers = Layers(spark, request.getfixturevalue(folder))
    listings_df = layers.current.withColumn("log_price", log("price"))
    segments_df = queries.listing_segments(spark, layers.data_dir).join(
        listings_df, "listing_id"
    )
    rows = collect_matrix(
        segments_df, "segment", "distance", *clustering.SEGMENT_FEATURES
    )
    assert len(rows) == len(collect_matrix(listings_df, *clustering.SEGMENT_FEATURES))
    assert rows[:, 1] == pytest.approx(
        check_clustering_and_get_distances(rows[:, 0], rows[:, 2:], 6, 0.58)
    )
    sizes_df = spark.table("segment_centres").select("segment", "listings")
    assert_rows_equal(sizes_df, enumerate(np.bincount(rows[:, 0].astype(int))))


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_day_types_have_low_inertia_and_include_rating_stats(spark, folder, request):
    layers = Layers(spark, request.getfixturevalue(folder))
    join_keys = ["market_id", "weather_date"]
    types_df = queries.weather_day_types(spark, layers.data_dir)
    rows = collect_matrix(
        types_df.join(layers.weather_days, join_keys),
        "day_type",
        *inference.WEATHER_PREDICTORS,
    )
    check_clustering_and_get_distances(rows[:, 0], rows[:, 1:], 4, 0.5)
    facts_df = layers.facts.withColumnRenamed("last_scraped", "weather_date")
    joined_df = types_df.join(facts_df, join_keys, "left")
    assert_rows_equal(
        types_df.drop("day_type"),
        joined_df.groupBy(join_keys).agg(count(RATING), avg(RATING)),
    )


@pytest.mark.parametrize("listings", [1, 2])
def test_models_handle_minimal_input(spark, tmp_path, listings):
    values = {
        "price": "$50",
        "availability_365": 1,
        "estimated_occupancy_l365d": 1,
        RATING: 4.0,
    }
    readings = dict.fromkeys(inference.WEATHER_PREDICTORS, 1.0)
    input_dir = write_inputs(
        tmp_path,
        listings_raw=[
            make_listing(
                n,
                n,
                [JUNE, JULY][n - 1],
                accommodates=n,
                last_scraped=str(JUNE),
                **values,
            )
            for n in range(1, listings + 1)
        ],
        weather_raw=[weather(1, JUNE, **readings)],
    )
    assert_rows_equal(
        queries.price_model(spark, input_dir).select("predicted_price"),
        [(50.0,)] * listings,
    )
    assert_rows_equal(
        queries.rating_model(spark, input_dir).select("predicted_base"),
        [(4.0,)] * listings,
    )
    assert_rows_equal(
        queries.listing_segments(spark, input_dir).select("distance"),
        [(0.0,)] * listings,
    )
    assert (
        queries.delisting_model(spark, input_dir).dropna(subset="probability").count()
        == listings
    )
    assert queries.weather_day_types(spark, input_dir).first().rated == listings
    assert (
        queries.correlation_bootstrap(spark, input_dir).dropna(subset="r_low").isEmpty()
    )


@pytest.mark.parametrize("features", [learning.CATEGORY_FEATURES, 1])
def test_categorical_features_do_not_collide(spark, tmp_path, monkeypatch, features):
    monkeypatch.setattr(learning, "CATEGORY_FEATURES", features)
    categories = [
        {"property_type": "Shared room in hostel", "price": "$40"},
        {"room_type": "Private room", "price": "$160"},
        {"property_type": "Tent", "price": "$80"},
    ]
    rows = [make_listing(n, n, market_id=n, **categories[n % 3]) for n in range(3000)]
    predictions_df = queries.price_model(
        spark, write_inputs(tmp_path, listings_raw=rows)
    )
    assert predictions_df.filter("abs(predicted_price / price - 1) > 0.05").isEmpty()
