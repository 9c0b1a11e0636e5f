"""Build weather API requests and parse their JSON responses."""

from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    expr,
    from_json,
    json_array_length,
    lit,
    map_values,
    posexplode_outer,
    size,
    to_json,
    transform,
    when,
)

from lodgewind.functions.parsing import finite_or_null, parse_date
from lodgewind.schemas import COORDINATE_TYPE, WEATHER_VARIABLES
from lodgewind.sources.downloads import classify_download, transfer_fault

DEFAULT_ENDPOINT = "https://weather.example/v1/archive"
WEATHER_TIMEOUT_S = 30

# The time zone, units and date format that the warehouse's weather columns assume.
REQUEST_OPTIONS = {
    "timezone": "GMT+2",
    "temperature_unit": "celsius",
    "wind_speed_unit": "kmh",
    "precipitation_unit": "mm",
    "timeformat": "iso8601",
}

# A map also captures unrequested fields, and variants distinguish 12.5 from "12.5".
_BODY_SCHEMA = "daily map<string, array<variant>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def build_weather_url(endpoint: str = DEFAULT_ENDPOINT) -> Column:
    """Build the request URL from a row's `latitude`, `longitude`, `start_date` and `end_date`."""
    row_params = [
        concat(lit(f"{name}="), col(name).cast(sql_type).cast("string"))
        for name, sql_type in {
            "latitude": COORDINATE_TYPE,
            "longitude": COORDINATE_TYPE,
            "start_date": "date",
            "end_date": "date",
        }.items()
    ]
    shared_params = urlencode({"daily": ",".join(WEATHER_VARIABLES), **REQUEST_OPTIONS})
    return concat(lit(f"{endpoint}?"), concat_ws("&", *row_params, lit(shared_params)))


def build_weather_requests(
    markets: DataFrame, endpoint: str = DEFAULT_ENDPOINT
) -> DataFrame:
    """Build the request manifest for each market's daily weather over its date range."""
    return markets.select(
        "market_id",
        build_weather_url(endpoint).alias("url"),
        lit(WEATHER_TIMEOUT_S).alias("timeout_s"),
    )


def _is_invalid_date(text: Column) -> Column:
    return text.isNotNull() & parse_date(text).isNull()


def _is_single_json_document(text: Column) -> Column:
    """Check that the text is one JSON value with no trailing content, which `from_json` ignores.

    Wrapped in an array, the text must parse as one element and must not close the array itself.
    """
    wrapped_length = json_array_length(concat(lit("["), text, lit("]")))
    length_with_sentinel = json_array_length(concat(lit("["), text, lit(",0]")))
    return wrapped_length.eqNullSafe(1) & length_with_sentinel.eqNullSafe(2)


def _get_body_error() -> Column:
    """Return the validation error for a parsed response body, or null if it is valid."""
    daily, days = col("daily"), col("days")
    has_length_mismatch = exists(
        map_values(daily), lambda arr: arr.isNull() | (size(arr) != size(days))
    )
    return (
        when(
            ~_is_single_json_document(col("body")), "the body is not one JSON document"
        )
        .when(daily.isNull(), "no daily object of arrays")
        .when(days.isNull(), "no time array")
        .when(has_length_mismatch, "the daily arrays differ in length")
        .when(exists(days, _is_invalid_date), "a day is not a real YYYY-MM-DD date")
    )


def _to_double_array(elements: Column) -> Column:
    """Convert an array of JSON values to doubles, replacing non-numeric values with null."""
    bulk_cast = from_json(to_json(elements), "array<double>", _STRICT_JSON_OPTIONS)
    elementwise_cast = transform(
        elements, lambda element: to_json(element).try_cast("double")
    )
    return coalesce(bulk_cast, elementwise_cast, array())


def decode_weather_responses(responses: DataFrame) -> DataFrame:
    """Decode weather downloads into one record per day (see `downloads`).

    The whole response is rejected unless its `daily` object contains equal-length arrays, including
    a `time` array of only valid dates and nulls. Missing measures and non-numeric JSON values
    become null. Records use the requested coordinates, not the API's grid point.
    """
    parsed = (
        responses.withColumn(
            "daily", from_json("body", _BODY_SCHEMA, _STRICT_JSON_OPTIONS)["daily"]
        )
        .withColumn("days", expr("CAST(daily['time'] AS array<string>)"))
        .withColumn("message", coalesce(transfer_fault(), _get_body_error()))
    )
    measure_arrays = [
        _to_double_array(col("daily")[variable]).alias(measure)
        for variable, measure in WEATHER_VARIABLES.items()
    ]
    message = col("message")
    zipped = parsed.withColumn(
        "days", when(message.isNull(), arrays_zip("days", *measure_arrays))
    )
    return zipped.select("*", posexplode_outer("days").alias("position", "day")).select(
        "response_id",
        "market_id",
        "fetched_at",
        classify_download(message).alias("status"),
        "message",
        "position",
        col("day.days").cast("date").alias("date"),
        *[
            finite_or_null(col("day")[name]).alias(name)
            for name in WEATHER_VARIABLES.values()
        ],
        "latitude",
        "longitude",
    )
