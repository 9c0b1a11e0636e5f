"""Test every query against its reference SQL and on empty tables."""

from datetime import date

import pytest

from lodgewind.registry import all_queries
from lodgewind.statements import has_statement, statement
from tests.builders import SNAPSHOTS, make_listing, weather, write_inputs
from tests.compare import assert_matches_sql

QUERIES = all_queries()
WITH_SQL = [
    name for name, query in QUERIES.items() if has_statement(query.package, name)
]

# Reports that return a fixed number of rows, even for empty input.
FIXED_ROW_COUNTS = {
    "build_warehouse": 6,
    "check_keys": 9,
    "correlation_bootstrap": 9,
    "lagged_weather_correlation": 54,
    "profile_listings": 40,
    "rating_weather_regression": 7,
    "score_variance_shares": 7,
    "weather_rating_correlation": 63,
    "weather_rating_rank_correlation": 9,
    "within_listing_weather_effect": 9,
    "within_market_weather_effect": 9,
}


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name, capsys):
    query = QUERIES[name]
    result_df = query.run(spark, data_dir)
    assert_matches_sql(result_df, statement(query.package, name), data_dir)

    result_df.explain()
    plan = capsys.readouterr().out
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in plan


@pytest.mark.parametrize(
    "name", ["listing_weather_asof", "new_review_weather", "trailing_weather_exposure"]
)
def test_query_handles_full_date_range(spark, tmp_path, name):
    days = [date.min, date(2025, 7, 27), date(2025, 8, 26), date.max]
    scrapes = [
        make_listing(
            n,
            1,
            snapshot,
            last_scraped=str(day),
            number_of_reviews=n,
            review_scores_rating=4,
        )
        for n, (snapshot, day) in enumerate(zip(SNAPSHOTS, days, strict=True))
    ]
    readings = [
        weather(n, day, temp_mean_c=n)
        for n, day in enumerate([*days, date(1969, 1, 1)])
    ]
    input_dir = write_inputs(tmp_path, listings_raw=scrapes, weather_raw=readings)
    assert_matches_sql(
        QUERIES[name].run(spark, input_dir), statement("reports", name), input_dir
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name].run(spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )
