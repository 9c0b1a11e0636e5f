"""Spatial analysis of listings. Rows without valid coordinates are excluded unless noted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from lodgewind.functions import geo
from lodgewind.functions.stats import mean
from lodgewind.operators.density import density_clusters
from lodgewind.operators.joins import lookup
from lodgewind.operators.proximity import find_nearest_neighbours, with_search_radius
from lodgewind.runtime import checkpoint
from lodgewind.schemas import RATING


def _with_valid_point(df: DataFrame) -> DataFrame:
    return df.filter(geo.has_valid_coordinates()).withColumn("point", geo.point())


def build_density_grid(facts: DataFrame, zooms: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Aggregate supply, price and rating per snapshot into grid cells of 10^-zoom degrees.

    Coordinates are decimals, so a listing on a cell boundary is assigned to the correct cell.
    """
    cell_exprs = ", ".join(
        f"{zoom}, int(floor(latitude * {10**zoom})), int(floor(longitude * {10**zoom}))"
        for zoom in zooms
    )
    return (
        facts.filter(geo.has_valid_coordinates())
        .selectExpr("*", f"stack({len(zooms)}, {cell_exprs}) AS (zoom, cell_y, cell_x)")
        .groupBy("snapshot_date", "zoom", "cell_y", "cell_x")
        .agg(
            count("*").alias("listings"),
            count_distinct("host_id").alias("hosts"),
            mean("price").alias("mean_price"),
            mean(RATING).alias("mean_rating"),
        )
    )


def find_comparables(
    listings: DataFrame, k: int = 5, radius_m: float = 1000
) -> DataFrame:
    """Find each listing's `k` nearest neighbours with the same market, room type and capacity."""
    match_keys = ["market_id", "room_type", "accommodates"]
    candidates = _with_valid_point(
        listings.dropna(subset=match_keys)
    ).withColumnRenamed("listing_id", "query_id")
    points = checkpoint(
        with_search_radius(
            candidates.select("query_id", *match_keys, "point", "price", RATING),
            k,
            match_keys,
        )
    )
    queries = points.drop("price", RATING)
    targets = points.drop("reach").withColumnsRenamed(
        {"query_id": "target_id", "point": "target"}
    )
    return find_nearest_neighbours(
        queries, targets, k, radius_m, match_keys, exclude_self=True
    ).selectExpr(
        "query_id AS listing_id",
        "rank",
        "target_id AS comparable_id",
        "distance_m",
        "price AS comparable_price",
        f"{RATING} AS comparable_rating",
    )


def find_nearest_weather_points(
    listings: DataFrame,
    markets: DataFrame,
    weather: DataFrame,
    radius_m: float = 200_000,
) -> DataFrame:
    """Find each listing's nearest market point with weather data, or nulls if none is in range."""
    markets_with_weather = (
        weather.filter("date IS NOT NULL").select("market_id").distinct()
    )
    targets = _with_valid_point(
        markets.join(markets_with_weather, "market_id", "semi")
    ).selectExpr("market_id AS target_id", "point AS target")
    queries = checkpoint(
        _with_valid_point(listings).selectExpr(
            "listing_id AS query_id", "market_id", "point"
        )
    )
    nearest = find_nearest_neighbours(queries.drop("market_id"), targets, 1, radius_m)
    return queries.join(nearest, "query_id", "left").selectExpr(
        "query_id AS listing_id",
        "market_id",
        "target_id AS point_market_id",
        "distance_m",
    )


def resolve_homes(listings: DataFrame, radius_m: float = 30) -> DataFrame:
    """Group likely duplicate listings, assigning every listing a `home_id` and `home_size`.

    Listings with the same host, property type and capacity are linked if they are within
    `radius_m`. Each connected component is one home; every other listing is its own home.
    """
    match_keys = ["host_id", "property_type", "accommodates"]
    candidates = checkpoint(
        listings.select(
            col("listing_id").alias("id"), *match_keys, "latitude", "longitude"
        )
    )
    clusters = density_clusters(
        _with_valid_point(candidates.dropna(subset=match_keys)), match_keys, radius_m, 1
    )
    duplicates = checkpoint(
        clusters.filter("id != cluster").selectExpr("id", "cluster AS home_id")
    )
    home_sizes = duplicates.groupBy("home_id").agg((count("*") + 1).alias("home_size"))
    assignments = lookup(candidates, duplicates, ["id"]).selectExpr(
        "id AS listing_id", "coalesce(home_id, id) AS home_id"
    )
    return lookup(assignments, home_sizes, ["home_id"]).fillna(1, ["home_size"])


def find_hotspots(
    listings: DataFrame, radius_m: float = 100, min_neighbours: int = 5
) -> DataFrame:
    """Cluster listings by density within each market and label them as core, border or noise."""
    points = _with_valid_point(listings).withColumnRenamed("listing_id", "id")
    return density_clusters(points, ["market_id"], radius_m, min_neighbours).selectExpr(
        "id AS listing_id", "market_id", "role", "cluster AS hotspot_id"
    )
