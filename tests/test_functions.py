"""Unit tests for column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from lodgewind.functions import geo, parsing, stats
from lodgewind.functions.keys import surrogate_key
from lodgewind.operators.columns import literal_table


def assert_maps(spark, function, expected, sql_type="string"):
    input_df = literal_table(
        spark, [(value,) for value in expected], f"value {sql_type}"
    )
    assert dict(input_df.select("value", function(col("value"))).collect()) == expected


def test_parse_date_requires_valid_iso_date(spark):
    good = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
    bad = [
        "2025-02-29",
        "2025-7-29",
        "0000-01-01",
        "2025-06-01 ",
        "2025-06-01\n",
        "2025-06-01T00",
    ]
    assert_maps(
        spark, parsing.parse_date, good | dict.fromkeys([*bad, "２０２５-06-01", None])
    )


def test_parse_price_strips_only_currency_symbols_and_commas(spark):
    good = {
        "$1,200.00": 1200,
        "$0.00": 0,
        "7.5": Decimal("7.50"),
        "9999999999": 9999999999,
    }
    bad = [
        " $780.00",
        "$-50.00",
        "$1.234",
        "$.5",
        "$5.",
        "1e3",
        "10000000000",
        "$",
        "on request",
    ]
    assert_maps(spark, parsing.parse_price, good | dict.fromkeys(bad))


def test_parse_rate_requires_percent_sign_and_rejects_values_over_100(spark):
    good = {"95%": 95, "100.00%": 100, "0%": 0, "0000000007.25%": Decimal("7.25")}
    bad = [
        "100.01%",
        "105%",
        "5000%",
        "95",
        "95 %",
        "$5%",
        "1,0%",
        "95%%",
        "-0%",
        "N/A",
    ]
    assert_maps(spark, parsing.parse_rate, good | dict.fromkeys(bad))


def test_parse_flag_accepts_only_t_or_f(spark):
    expected = {"t": True, "f": False} | dict.fromkeys(
        ["T", "true", "yes", " t", "1", ""]
    )
    assert_maps(spark, parsing.parse_flag, expected)


@pytest.mark.parametrize(
    ("sql_type", "good", "bad"),
    [
        (
            "int",
            {"2": 2, "-2.00": -2, "007": 7},
            ["2.5", "two", "4,8", "+2", "2.", "2147483648"],
        ),
        (
            "bigint",
            {"9223372036854775807.0": 2**63 - 1},
            ["9223372036854775808", "1e3", " 1"],
        ),
        (
            "double",
            {"4.85": 4.85, "-0": 0.0},
            ["Infinity", "1e3", ".5", "4d", "9" * 400],
        ),
        ("decimal(9,6)", {"-1.0000005": Decimal("-1.000001")}, ["1000", "999.9999995"]),
    ],
)
def test_parse_number_rejects_invalid_formats_and_overflow(spark, sql_type, good, bad):
    assert_maps(
        spark,
        lambda text: parsing.parse_number(text, sql_type),
        good | dict.fromkeys(bad),
    )


def test_band_lower_bound_is_inclusive(spark):
    expected = {None: -1, 0.09: 0, 0.1: 1, 5.0: 2, 99.0: 2}
    assert_maps(spark, lambda value: stats.band(value, [0.1, 5]), expected, "double")


@pytest.mark.parametrize(
    ("angles", "mean"), [([350, 10], 0), ([270, 360], 315), ([0, 180], None)]
)
def test_circular_mean_wraps_at_360_degrees(spark, angles, mean):
    angles_df = literal_table(spark, [(angle,) for angle in angles], "angle double")
    assert angles_df.agg(stats.circular_mean(col("angle"))).first()[0] == mean


def test_surrogate_keys_do_not_collide_for_similar_rows(spark):
    values = [None, "", "-", "1", "11", "1:1", "0:"]
    df = literal_table(
        spark, [(a, b) for a in values for b in values], "a string, b string"
    )
    assert (
        df.select(surrogate_key("a", "b")).dropna().distinct().count()
        == len(values) ** 2
    )


def test_distance_handles_antimeridian_crossing(spark):
    df = (
        spark.sql("SELECT 0 AS latitude, 179.5 AS longitude")
        .withColumn("a", geo.point())
        .withColumn("longitude", lit(-179.5))
        .withColumn("b", geo.point())
    )
    assert df.select(geo.distance_m("a", "b")).first()[0] == pytest.approx(111_194.9266)
