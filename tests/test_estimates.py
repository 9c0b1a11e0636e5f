"""Test sketch estimates and samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, length

from lodgewind.quality.queries import approx_profile_listings
from lodgewind.reports import queries
from lodgewind.reports.supply import (
    estimate_distinct_supply,
    stratified_sample,
    supply_sketches,
)
from lodgewind.schemas import LISTING_FEED_TYPES
from lodgewind.warehouse.layers import Layers
from tests.compare import assert_rows_equal


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def layers(request, spark):
    return Layers(spark, request.getfixturevalue(request.param))


def assert_approx_quantile(value, sorted_values, quantile, relative_error):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = relative_error * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def assert_approx_distinct_count(estimate, values, relative_error):
    assert estimate == pytest.approx(
        len(set(values) - {None}), rel=relative_error, abs=2
    )


def test_approximate_profile_is_close_to_exact_profile(layers):
    rows = layers.staged.collect()
    profile = approx_profile_listings(layers.spark, layers.data_dir)
    profile_rows = profile.collect()
    assert len(profile_rows) == len(LISTING_FEED_TYPES) * len(
        {row.snapshot_date for row in rows}
    )
    for snapshot, column, null_count, distinct_count, *quantiles in profile_rows:
        values = [row[column] for row in rows if row.snapshot_date == snapshot]
        assert null_count == values.count(None)
        assert_approx_distinct_count(distinct_count, values, 0.1)
        if not dict(layers.staged.dtypes)[column].startswith(
            ("int", "decimal", "double")
        ):
            assert quantiles == [None] * 5
            continue
        sorted_values = sorted(float(value) for value in values if value is not None)
        assert (quantiles[0], quantiles[-1]) == (
            sorted_values[0],
            sorted_values[-1],
        ) and quantiles == sorted(quantiles)
        for quartile in (1, 2, 3):
            assert_approx_quantile(
                quantiles[quartile], sorted_values, quartile / 4, 0.01
            )


def test_approximate_price_quantiles_are_observed_prices_within_rank_error(layers):
    groups = defaultdict(list)
    for fact in layers.facts.filter("price IS NOT NULL").orderBy("price").collect():
        for market_id in (fact.market_id, None):
            groups[fact.snapshot_date, market_id, fact.room_type].append(fact.price)
    for row in queries.approx_price_quantiles(layers.spark, layers.data_dir).collect():
        prices = groups.pop(row[:3])
        assert row.listings == len(prices)
        for value, quantile in zip(row[4:], (0.1, 0.5, 0.9, 0.99), strict=True):
            assert_approx_quantile(value, prices, quantile, 0.005)
    assert not groups


def test_merged_sketches_count_each_listing_and_host_once(layers):
    groups = defaultdict(list)
    for row in layers.table("listings_raw").collect():
        groups["market_snapshot", row.market_id, row.snapshot_date].append(row)
        groups["market", row.market_id, None].append(row)
        groups["snapshot", None, row.snapshot_date].append(row)
        groups["total", None, None].append(row)
    for estimate in queries.approx_distinct_supply(
        layers.spark, layers.data_dir
    ).collect():
        rows = groups.pop(estimate[:3])
        assert estimate.raw_rows == len(rows)
        assert_approx_distinct_count(
            estimate.approx_listings, [row.id for row in rows], 0.05
        )
        assert_approx_distinct_count(
            estimate.approx_hosts, [row.host_id for row in rows], 0.05
        )
    assert not groups


def test_sketches_stay_small_and_accurate_for_a_large_market(spark):
    listings = spark.range(500_000).selectExpr(
        "id", "1 AS market_id", "id % 2 AS snapshot_date", "bigint(NULL) AS host_id"
    )
    sketches = supply_sketches(listings)
    total = estimate_distinct_supply(sketches).filter("level = 'total'").first()
    assert (total.approx_listings, total.approx_hosts) == (
        pytest.approx(500_000, rel=0.05),
        0,
    )
    assert sketches.agg(F.max(length("listings"))).first()[0] < 20_000


def test_sample_takes_ten_percent_of_each_stratum(layers):
    sample = queries.stratified_listing_sample(layers.spark, layers.data_dir)
    listings = layers.current.select(sample.columns[:4]).collect()
    sampled_rows = sample.collect()
    stratum_sizes, sample_sizes = (
        Counter(row[1:3] for row in rows) for rows in (listings, sampled_rows)
    )
    assert sample_sizes == {
        stratum: math.ceil(size / 10) for stratum, size in stratum_sizes.items()
    }
    assert len({row[:4] for row in sampled_rows} & set(listings)) == len(sampled_rows)
    for row in sampled_rows:
        stratum = row.market_id, row.room_type
        assert (row.stratum_size, row.weight) == (
            stratum_sizes[stratum],
            stratum_sizes[stratum] / sample_sizes[stratum],
        )


def test_sample_is_uniform_and_independent_of_row_order(spark):
    listings = spark.range(20_000).selectExpr("id AS listing_id", "id % 2 AS stratum")
    sample = stratified_sample(listings, ["stratum"])
    assert_rows_equal(
        stratified_sample(listings.orderBy(desc("listing_id")), ["stratum"]), sample
    )
    bucket_counts = Counter(row.listing_id // 5000 for row in sample.collect())
    assert all(420 < bucket_counts[bucket] < 580 for bucket in range(4))
