"""Test generic operators against reference results and check their plans for skew handling."""

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from lodgewind.operators import columns, joins, moments
from lodgewind.operators.columns import literal_table
from lodgewind.operators.components import connected_components
from lodgewind.operators.effects import with_group_effects
from lodgewind.operators.joins import KeySet, broadcast_if_small, lookup, upsert
from lodgewind.operators.ranking import (
    exact_quantiles,
    get_latest_records,
    with_positions,
)
from lodgewind.operators.ridge import fit_two_way_ridge
from lodgewind.reports.queries import compare_snapshots
from lodgewind.sources.catalog import store
from tests.builders import JULY, JUNE
from tests.compare import assert_rows_equal
from tests.sessions import settings

MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_require_columns_is_case_sensitive(spark):
    df = spark.sql("SELECT 1 AS Price, 2 AS id, 3 AS beds")
    assert columns.require_columns(df, ["beds", "id"]).columns == ["beds", "id"]
    with pytest.raises(columns.MissingColumnsError, match="price"):
        columns.require_columns(df, ["id", "price"])


def test_renames_do_not_chain(spark):
    renamed_df = columns.rename_columns(
        spark.sql("SELECT 1 a, 2 b"), {"a": "b", "b": "c", "x": "y"}
    )
    assert renamed_df.columns == ["b", "c"]


def test_union_aligns_by_name_and_keeps_duplicates(spark):
    union_df = columns.union_by_name(
        [spark.sql("SELECT 1 a, 2 b"), spark.sql("SELECT 2 b, 1 a")]
    )
    assert_rows_equal(union_df, [(1, 2), (1, 2)])


def test_upsert_reports_change_type_per_key(spark):
    target_df = literal_table(
        spark, [(1, "a"), (2, "b"), (3, None)], "key int, value string"
    )
    source_df = literal_table(
        spark, [(2, None), (3, None), (4, None)], "key int, value string"
    )
    assert_rows_equal(
        upsert(target_df, source_df, ["key"], ["value"]),
        [
            (1, "a", "kept"),
            (2, None, "updated"),
            (3, None, "unchanged"),
            (4, None, "inserted"),
        ],
    )


def test_get_latest_records_drops_old_versions_before_shuffle(spark, capsys):
    get_latest_records(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"]
    ).explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


def test_lookup_uses_skew_join_against_aggregated_table(spark, capsys):
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "id", "if(id % 4 > 0, 0, id) AS key"
    )
    lookup_df = (
        spark.range(0, 50_000, 1, 8).groupBy((col("id") % 999).alias("key")).count()
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        },
    ):
        totals_df = (
            lookup(skewed_df, lookup_df, ["key"])
            .groupBy("key")
            .sum("id", "count")
            .filter("key < 999")
        )
        totals_df.collect()
        totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_only_small_numeric_tables_get_broadcast_hint(spark):
    numeric_df = spark.range(10)
    string_df = numeric_df.select(col("id").cast("string"))
    max_rows = joins.BROADCAST_BYTES // joins.FIELD_BYTES
    assert broadcast_if_small(numeric_df, max_rows) is not numeric_df
    assert broadcast_if_small(numeric_df, max_rows + 1) is numeric_df
    assert broadcast_if_small(string_df, 10) is string_df


@pytest.mark.parametrize(("max_bytes", "broadcast"), [(1000, True), (10, False)])
def test_key_set_matches_rows_with_or_without_broadcast(
    spark, capsys, max_bytes, broadcast
):
    schema = "day date, name string"
    expected = [(JUNE, "b"), (JUNE, None), (None, "🏠")]
    rows = [
        (day, name)
        for day in (JUNE, JULY, None)
        for name in ("a", "b", "c", "🏠", None)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        keys = KeySet(literal_table(spark, expected * 2, schema), max_bytes)
        matched_df = keys.find_in(literal_table(spark, rows, schema))
        assert_rows_equal(matched_df, expected)
        matched_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast
    assert not keys.is_empty and KeySet(literal_table(spark, [], schema)).is_empty


def test_key_set_pushes_down_min_max_filters(spark, tmp_path, capsys):
    stored_df = store(spark.range(100), str(tmp_path / "numbers"))
    KeySet(spark.range(40, 43)).find_in(stored_df).explain("formatted")
    assert (
        "And(GreaterThanOrEqual(id,40),LessThanOrEqual(id,42))"
        in capsys.readouterr().out
    )


def test_reports_use_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    compare_snapshots(spark, small_dir).explain("formatted")
    lines = capsys.readouterr().out.splitlines()
    (filters,) = [line for line in lines if line.startswith("PushedFilters")]
    (schema,) = [line for line in lines if line.startswith("ReadSchema")]
    assert "In(snapshot_date" in filters
    assert schema.count(":") == 1 + 6


def test_positions_accumulate_across_range_partitions(spark):
    rows = [(None if n % 3 else "few", n, 1 + n % 4) for n in range(900)]
    expected = []
    for key in (None, "few"):
        group_rows = [row for row in rows if row[0] == key]
        end_offsets = np.cumsum([weight for *_, weight in group_rows])
        expected += [
            (*row, end - row[2], end_offsets[-1])
            for row, end in zip(group_rows, end_offsets, strict=True)
        ]
    with settings(spark, MANY_PARTITIONS):
        df = literal_table(spark, rows, "key string, n int, weight int")
        assert_rows_equal(with_positions(df, ["key"], ["n"], "weight"), expected)


def test_quantiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        None: [rng.gauss(0, 50) for _ in range(5000)],
        "ties": [float(rng.randrange(3)) for _ in range(400)],
        "one": [4.5],
        "two": [1.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {"least": 0.0, "middle": 0.5, "high": 0.95, "greatest": 1.0}
    with settings(spark, MANY_PARTITIONS):
        df = literal_table(spark, [*rows, ("none", None)], "key string, value double")
        assert_rows_equal(
            exact_quantiles(df, ["key"], "value", probabilities),
            [
                (key, *np.quantile(values, list(probabilities.values())))
                for key, values in groups.items()
            ],
        )


def test_pooled_moments_are_numerically_stable_with_large_offsets(spark):
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(2, 300))
    rows = [(0, n % 7, 1e6 + x[n], 1e6 + x[n] + y[n]) for n in range(300)]
    constant_rows = [(1, n % 7, 0.1, y[n]) for n in range(300)]
    df = literal_table(
        spark, rows + constant_rows, "key int, part int, x double, y double"
    )
    pooled_df = moments.merge_summaries(moments.summarise(df, ["key", "part"]), ["key"])
    assert_rows_equal(
        pooled_df.select("key", moments.pearson()),
        [(0, np.corrcoef(x, x + y)[0, 1]), (1, None)],
    )


@pytest.mark.parametrize("edges_per_task", [1_000_000, 250])
def test_connected_components_handles_long_chains_and_star_graphs(
    spark, edges_per_task
):
    rng = random.Random(4)
    ids = rng.sample(range(-(2**61), 2**61), 1500)
    chain = ids[:900]
    star = ids[900:1400]
    paired_ids = ids[1400:]
    pair_edges = list(zip(paired_ids[::2], paired_ids[1::2], strict=True))
    edges = [
        *pairwise(chain),
        *[(star[0], leaf) for leaf in star],
        *pair_edges,
        *pair_edges,
        (5, 5),
    ]
    components_df = connected_components(
        literal_table(spark, edges, "a bigint, b bigint"), edges_per_task
    )
    assert_rows_equal(
        components_df,
        [(node, min(nodes)) for nodes in [chain, star, *pair_edges] for node in nodes],
    )


def test_group_effects_are_leave_one_out(spark):
    rows = [("a", 2.0), ("a", 4.0), ("a", None), ("b", 9.0), (None, 1.0), (None, 3.0)]
    df = literal_table(spark, rows, "key string, value double")
    assert_rows_equal(
        with_group_effects(df, {"effect": "value"}, [["key"]], prior_weight=1),
        [
            (*row, effect)
            for row, effect in zip(rows, [2.0, 1.0, 2.0, 0.0, 0.0, 0.0], strict=True)
        ],
    )


def test_two_way_ridge_matches_closed_form_solution(spark):
    rng = np.random.default_rng(5)
    places = rng.integers(12, size=400)
    hosts = rng.integers(60, size=400) * (rng.random(400) < 0.66)
    values = rng.normal(size=400) + places / 5
    design = np.hstack([np.eye(12)[places], np.eye(60)[hosts]])
    expected = np.linalg.solve(design.T @ design + 5 * np.eye(72), design.T @ values)
    rows = zip(places.tolist(), hosts.tolist(), values.tolist(), strict=True)
    df = literal_table(spark, rows, "place int, host bigint, value double")
    assert_rows_equal(
        fit_two_way_ridge(df, "value", ["place"], "host", 5), enumerate(expected[:12])
    )
