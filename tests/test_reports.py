"""Test reports against hand-computed results and check that their query plans are efficient."""

from datetime import timedelta

from lodgewind.quality.queries import approx_profile_listings, column_completeness
from lodgewind.reports import correlation, queries
from lodgewind.runtime import store
from lodgewind.schemas import NEIGHBOURHOOD, RATING
from tests.builders import AUGUST, JULY, JUNE, make_listing, weather, write_inputs
from tests.compare import assert_rows_equal


def get_plan_lines(df, capsys):
    df.explain()
    return capsys.readouterr().out.splitlines()


def test_fully_churned_cohort_has_zero_retention(spark, tmp_path):
    rows = [
        make_listing(1, 1),
        make_listing(2, 2),
        make_listing(3, 3, JULY),
        make_listing(4, 1, AUGUST, **{RATING: 4}),
    ]
    rows += [make_listing(5, 5, JULY, market_id=2)]
    assert_rows_equal(
        queries.cohort_retention(spark, write_inputs(tmp_path, listings_raw=rows)),
        [
            (1, JUNE, JUNE, 2, None, 1.0),
            (1, JUNE, JULY, 0, None, 0.0),
            (1, JUNE, AUGUST, 1, 4.0, 0.5),
            (1, JULY, JULY, 1, None, 1.0),
            (1, JULY, AUGUST, 0, None, 0.0),
            (2, JULY, JULY, 1, None, 1.0),
        ],
    )


def test_every_measure_and_lag_has_a_row(spark, tmp_path):
    days = {1: JUNE, 2: JULY}
    input_dir = write_inputs(
        tmp_path,
        listings_raw=[
            make_listing(n, n, last_scraped=str(days[n]), **{RATING: n}) for n in days
        ],
        weather_raw=[weather(n, days[n] - timedelta(3), temp_mean_c=-n) for n in days],
    )
    rows = queries.lagged_weather_correlation(spark, input_dir).collect()
    assert len(rows) == 54
    assert_rows_equal(
        [row for row in rows if row[2:] != (0, 0, None)],
        [("temp_mean_c", 3, 2, 2, -1.0)],
    )


def test_title_keywords_use_per_market_baseline(spark, tmp_path):
    rows = [
        make_listing(1, 1, name="Sea-view, SEA! ΟΔΟΣ", price="$40", **{RATING: 5}),
        make_listing(2, 2, price="$10", **{RATING: 3}),
        make_listing(3, 3, name="sea İ", price="$0", market_id=2),
    ]
    assert_rows_equal(
        queries.title_keywords(spark, write_inputs(tmp_path, listings_raw=rows)),
        [
            ("sea", 2, 2, 1, 1, 1.0, 2.0),
            ("view", 1, 1, 1, 1, 1.0, 2.0),
            ("οδος", 1, 1, 1, 1, 1.0, 2.0),
            ("i\N{COMBINING DOT ABOVE}", 1, 1, 0, 0, None, None),
        ],
    )


def test_score_variance_is_decomposed_by_level(spark, tmp_path):
    rows = [
        make_listing(n, n // 2, [JUNE, JULY][n % 2], market_id=n // 8, **{RATING: n})
        | {NEIGHBOURHOOD: [None, "east"][n // 4 % 2]}
        for n in range(16)
    ]
    shares_df = queries.score_variance_shares(
        spark, write_inputs(tmp_path, listings_raw=rows)
    )
    assert_rows_equal(
        shares_df.dropna(), [(RATING, 16, 21.25, 64 / 85, 16 / 85, 4 / 85, 1 / 85)]
    )


def test_neighbourhood_quality_needs_one_scan_and_no_join(spark, small_dir, capsys):
    plan = "".join(
        get_plan_lines(queries.neighbourhood_quality(spark, small_dir), capsys)
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        3,
        0,
    )


def test_column_completeness_does_not_shuffle_titles(spark, small_dir, capsys):
    column_completeness(spark, small_dir).explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    assert not any("name#" in node for node in plan_nodes if ") Exchange" in node)


def test_lagged_correlation_aggregates_before_exploding_lags(
    spark, small_dir, capsys, monkeypatch
):
    monkeypatch.setattr(correlation, "checkpoint", lambda df: df)
    plan = get_plan_lines(queries.lagged_weather_correlation(spark, small_dir), capsys)
    plan_nodes = [line for line in plan if "Generate" in line or "Aggregate" in line]
    assert "Aggregate" in plan_nodes[-1]


def test_approx_profile_uses_object_hash_aggregate_only_for_sketches(
    spark, small_dir, capsys
):
    plan = get_plan_lines(approx_profile_listings(spark, small_dir), capsys)
    non_codegen_aggs = [line for line in plan if "ObjectHashAggregate" in line]
    assert non_codegen_aggs and not any(
        "count(" in line or "min(" in line for line in non_codegen_aggs
    )


def test_overview_counts_facts_without_weather_in_single_scan(spark, capsys):
    rows = [(1, "Bay", JUNE, 3.0), (1, "Bay", JULY, 4.0), (1, "Bay", AUGUST, 5.0)]
    rows += [(1, "Bay", None, None), (1, None, JUNE, None)]
    schema = (
        f"market_id bigint, {NEIGHBOURHOOD} string, last_scraped date, {RATING} double"
    )
    facts_df = store(spark.createDataFrame(rows, schema), "facts")
    weather_df = spark.createDataFrame(
        [(1, JUNE, 20.0), (1, JULY, 9.0)],
        "market_id bigint, weather_date date, temp_mean_c double",
    )
    overview_df = correlation.build_neighbourhood_overview(facts_df, weather_df)
    assert sum("FileScan" in line for line in get_plan_lines(overview_df, capsys)) == 1
    assert_rows_equal(
        overview_df, [(1, "Bay", 4, 2, 2, 4.0, -1.0), (1, None, 1, 0, 0, None, None)]
    )


def test_within_listing_effect_avoids_grouping_by_listing(spark, tmp_path, capsys):
    ratings = {1: (4.0, 4.5, 1.0), 2: (3.0, 3.5, None), 3: (5.0, None, 2.0)}
    rows = [
        make_listing(
            listing_id * 100 + day.month,
            listing_id,
            day,
            last_scraped=str(day),
            **{RATING: rating},
        )
        for listing_id, listing_ratings in ratings.items()
        for day, rating in zip((JUNE, JULY, AUGUST), listing_ratings, strict=True)
    ]
    readings = [weather(1, JUNE, temp_mean_c=10.0), weather(2, JULY, temp_mean_c=20.0)]
    input_dir = write_inputs(tmp_path, listings_raw=rows, weather_raw=readings)
    effects_df = queries.within_listing_weather_effect(spark, input_dir)
    assert not any(
        "Aggregate(keys=[listing_id" in line
        for line in get_plan_lines(effects_df, capsys)
    )
    assert_rows_equal(
        effects_df.filter("pairs > 0"), [("temp_mean_c", 4, 2, 1.0, 0.05)]
    )
