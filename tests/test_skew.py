"""Test queries on skewed data, where one host, market and day account for most rows."""

import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from lodgewind.operators.effects import with_group_effects
from lodgewind.registry import all_queries
from lodgewind.schemas import INPUT_TABLES
from lodgewind.sources.inputs import read_input
from lodgewind.statements import statement
from tests.builders import JULY
from tests.compare import assert_matches_sql
from tests.sessions import settings

# Simulate cluster-scale data: disable auto-broadcast and let AQE split small skewed partitions.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def copy_with_skewed_listings(spark, source, folder, **hot_values):
    """Copy a data directory, applying `hot_values` to about two thirds of the listings."""
    is_hot = pmod(xxhash64("id"), lit(3)) > 0
    skewed_cols = {
        name: when(is_hot, value).otherwise(col(name))
        for name, value in hot_values.items()
    }
    tables = {name: read_input(spark, source, name) for name in INPUT_TABLES}
    tables["listings_raw"] = tables["listings_raw"].withColumns(skewed_cols)
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def skewed_dir(spark, medium_dir, tmp_path_factory):
    """Dataset where two thirds of the listings share a host, market and scrape date."""
    hot_values = {"market_id": 1, "host_id": 7, "last_scraped": "2025-07-27"}
    return copy_with_skewed_listings(
        spark, medium_dir, tmp_path_factory.mktemp("skewed"), **hot_values
    )


@pytest.fixture(scope="module")
def crowded_dir(spark, medium_dir, tmp_path_factory):
    """Dataset where two thirds of the scrapes are distinct private rooms in one market snapshot."""
    hot_values = {"market_id": 1, "snapshot_date": JULY, "room_type": "Private room"}
    output_dir = tmp_path_factory.mktemp("crowded")
    return copy_with_skewed_listings(
        spark, medium_dir, output_dir, id=col("record_id"), **hot_values
    )


@pytest.mark.parametrize(
    ("name", "hot_joins"),
    [
        ("fact_listings", 1),
        ("listing_weather_asof", 1),
        ("trailing_weather_exposure", 1),
        ("star_view", 4),
    ],
)
def test_hot_keys_use_skew_joins_and_match_reference_sql(
    spark, skewed_dir, capsys, name, hot_joins
):
    query = all_queries()[name]
    with settings(spark, CLUSTER_LIKE_CONF):
        result_df = query.run(spark, skewed_dir)
        assert_matches_sql(result_df, statement(query.package, name), skewed_dir)
        result_df.explain()
    assert capsys.readouterr().out.count("skew=true") >= hot_joins


@pytest.mark.parametrize("name", ["top_listings", "price_outliers"])
def test_hot_snapshot_aggregate_lookup_uses_skew_join(spark, crowded_dir, capsys, name):
    with settings(spark, CLUSTER_LIKE_CONF):
        result_df = all_queries()[name].run(spark, crowded_dir)
        assert_matches_sql(result_df, statement("reports", name), crowded_dir)
        result_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_hot_group_effect_lookup_uses_skew_join(spark, capsys):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, -1, id) AS host_id", "double(id) AS residual"
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        result_df = with_group_effects(
            df, {"effect": "residual"}, [["host_id"]], prior_weight=1
        )
        rows = result_df.collect()
        result_df.explain()
    assert "skew=true" in capsys.readouterr().out
    hot_rows = [row for row in rows if row.host_id == -1]
    total = sum(row.residual for row in hot_rows)
    expected = [(total - row.residual) / len(hot_rows) for row in hot_rows]
    assert len(hot_rows) == 20_000 and [
        row.effect for row in hot_rows
    ] == pytest.approx(expected)
    assert {row.effect for row in rows if row.host_id != -1} == {0}
