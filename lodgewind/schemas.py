"""Input table schemas and column groups shared across jobs."""

from collections.abc import Mapping

COORDINATE_TYPE = "decimal(9,6)"

# The 40 required columns of a listing snapshot, in feed order, with their ingestion types.
# Dates, prices, rates and flags remain strings until staging.
LISTING_FEED_TYPES = {
    "id": "bigint",
    "last_scraped": "string",
    "name": "string",
    "host_id": "bigint",
    "host_name": "string",
    "host_since": "string",
    "host_location": "string",
    "host_response_time": "string",
    "host_response_rate": "string",
    "host_acceptance_rate": "string",
    "host_is_superhost": "string",
    "host_listings_count": "int",
    "neighbourhood_cleansed": "string",
    "neighbourhood_group_cleansed": "string",
    "latitude": COORDINATE_TYPE,
    "longitude": COORDINATE_TYPE,
    "property_type": "string",
    "room_type": "string",
    "accommodates": "int",
    "bathrooms_text": "string",
    "bedrooms": "int",
    "beds": "int",
    "price": "string",
    "minimum_nights": "int",
    "maximum_nights": "int",
    "has_availability": "string",
    "availability_365": "int",
    "number_of_reviews": "int",
    "number_of_reviews_ltm": "int",
    "estimated_occupancy_l365d": "int",
    "estimated_revenue_l365d": "decimal(14,2)",
    "review_scores_rating": "double",
    "review_scores_accuracy": "double",
    "review_scores_cleanliness": "double",
    "review_scores_checkin": "double",
    "review_scores_communication": "double",
    "review_scores_location": "double",
    "review_scores_value": "double",
    "instant_bookable": "string",
    "reviews_per_month": "double",
}

# Listings staging schema: lineage columns, then the feed columns with their parsed types.
STAGED_LISTING_TYPES = {
    "record_id": "bigint",
    "market_id": "bigint",
    "snapshot_date": "date",
    **LISTING_FEED_TYPES,
    "last_scraped": "date",
    "host_since": "date",
    "host_response_rate": "decimal(5,2)",
    "host_acceptance_rate": "decimal(5,2)",
    "host_is_superhost": "boolean",
    "price": "decimal(12,2)",
    "has_availability": "boolean",
    "instant_bookable": "boolean",
}

# Maps the weather API's ten daily variables to column names.
WEATHER_VARIABLES = {
    "temperature_2m_mean": "temp_mean_c",
    "temperature_2m_max": "temp_max_c",
    "temperature_2m_min": "temp_min_c",
    "daylight_duration": "daylight_duration_s",
    "sunshine_duration": "sunshine_duration_s",
    "precipitation_sum": "precipitation_sum_mm",
    "rain_sum": "rain_sum_mm",
    "precipitation_hours": "precipitation_hours",
    "windspeed_10m_max": "wind_max_speed_kmh",
    "winddirection_10m_dominant": "wind_dominant_direction_deg",
}

WEATHER_MEASURES = tuple(WEATHER_VARIABLES.values())
# Wind direction is circular, so arithmetic means and linear correlations of it are meaningless.
LINEAR_MEASURES = tuple(
    name for name in WEATHER_MEASURES if name != "wind_dominant_direction_deg"
)

RATING = "review_scores_rating"
SCORES = tuple(name for name in LISTING_FEED_TYPES if name.startswith("review_scores_"))
HOST_ATTRIBUTES = tuple(
    name
    for name in LISTING_FEED_TYPES
    if name.startswith("host_") and name != "host_id"
)
PROPERTY_ATTRIBUTES = (
    "property_type",
    "room_type",
    "accommodates",
    "bathrooms_text",
    "bedrooms",
    "beds",
)
NEIGHBOURHOOD = "neighbourhood_cleansed"
LOCATION_ATTRIBUTES = (
    NEIGHBOURHOOD,
    "neighbourhood_group_cleansed",
    "latitude",
    "longitude",
)
MARKET_SNAPSHOT_KEY = ("market_id", "snapshot_date")

_POINT_TYPES = {"latitude": COORDINATE_TYPE, "longitude": COORDINATE_TYPE}
_PERIOD_TYPES = {"start_date": "date", "end_date": "date"}
_RESPONSE_TYPES = {
    "fetched_at": "timestamp_ntz",
    "failure": "string",
    "http_status": "int",
}

INPUT_TABLES = {
    "markets": {
        "market_id": "bigint",
        "market_name": "string",
        **_POINT_TYPES,
        **_PERIOD_TYPES,
    },
    "listing_files": {
        "file_id": "bigint",
        "market_id": "bigint",
        "snapshot_date": "date",
        "url": "string",
        **_RESPONSE_TYPES,
        "body": "binary",
    },
    "weather_responses": {
        "response_id": "bigint",
        "market_id": "bigint",
        **_POINT_TYPES,
        **_PERIOD_TYPES,
        **_RESPONSE_TYPES,
        "body": "string",
    },
    "listings_raw": {
        "record_id": "bigint",
        "market_id": "bigint",
        "snapshot_date": "date",
        "landed_at": "timestamp_ntz",
        **LISTING_FEED_TYPES,
    },
    "weather_raw": {
        "record_id": "bigint",
        "market_id": "bigint",
        "landed_at": "timestamp_ntz",
        "date": "date",
        **dict.fromkeys(WEATHER_MEASURES, "double"),
        **_POINT_TYPES,
    },
    "stored_hosts": {
        name: STAGED_LISTING_TYPES[name] for name in ("host_id", *HOST_ATTRIBUTES)
    },
    "load_log": {
        "entry_id": "bigint",
        "run_id": "string",
        "market_id": "bigint",
        "snapshot_date": "date",
        "step": "string",
        "status": "string",
        "rows_written": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "message": "string",
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in column_types.items())
