"""Ingest listing and weather files already in storage, for all markets in one batch.

File metadata is parsed from the path:

    listings/<snapshot_date>/<market_id>_<source_id>.csv.gz
    weather/<market_id>_<latitude>_<longitude>_<source_id>.json

Any parent directories are allowed. `source_id` must be unique within each kind of file.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    regexp_extract,
    when,
)

from lodgewind.operators.columns import literal_table
from lodgewind.plans.ingest import WEATHER_EXPORT_COLUMNS
from lodgewind.runtime import (
    SMALL_ARROW_BATCH_SETTINGS,
    default_settings,
    run_concurrently,
    store,
)
from lodgewind.schemas import COORDINATE_TYPE, LISTING_FEED_TYPES, RATING
from lodgewind.sources.catalog import Catalog
from lodgewind.sources.downloads import get_loaded_records
from lodgewind.sources.listing_files import FILE_COLUMNS, decode_listing_files
from lodgewind.sources.weather_responses import decode_weather_responses

OUTCOMES_TABLE = "file_outcomes"

_FILE_KEY = ["kind", "source_id"]
_LISTINGS_PATH_PATTERN = (
    r"/listings/([0-9]{4}-[0-9]{2}-[0-9]{2})/(-?[0-9]+)_(-?[0-9]+)\.csv\.gz$"
)
_WEATHER_PATH_PATTERN = r"/weather/(-?[0-9]+)_(-?[0-9.]+)_(-?[0-9.]+)_(-?[0-9]+)\.json$"


def _with_path_metadata(files: DataFrame) -> DataFrame:
    """Add metadata columns parsed from `path`; all are null if it does not match the layout."""

    def extract_group(pattern: str, group: int, sql_type: str = "bigint") -> Column:
        return regexp_extract("path", pattern, group).try_cast(sql_type)

    path = col("path")
    kind = when(path.rlike(_LISTINGS_PATH_PATTERN), "listings").when(
        path.rlike(_WEATHER_PATH_PATTERN), "weather"
    )
    return files.withColumns(
        {
            "kind": kind,
            "source_id": coalesce(
                extract_group(_LISTINGS_PATH_PATTERN, 3),
                extract_group(_WEATHER_PATH_PATTERN, 4),
            ),
            "market_id": coalesce(
                extract_group(_LISTINGS_PATH_PATTERN, 2),
                extract_group(_WEATHER_PATH_PATTERN, 1),
            ),
            "snapshot_date": extract_group(_LISTINGS_PATH_PATTERN, 1, "date"),
            "latitude": extract_group(_WEATHER_PATH_PATTERN, 2, COORDINATE_TYPE),
            "longitude": extract_group(_WEATHER_PATH_PATTERN, 3, COORDINATE_TYPE),
        }
    )


def _as_downloads(
    files: DataFrame, kind: str, id_column: str, body_type: str
) -> DataFrame:
    return files.filter(col("kind") == kind).withColumns(
        {
            id_column: col("source_id"),
            "fetched_at": col("modificationTime").cast("timestamp_ntz"),
            "failure": lit(None).cast("string"),
            "http_status": lit(200),
            "body": col("content").cast(body_type),
        }
    )


def _aggregate_per_file(
    df: DataFrame, kind: str, id_column: str, *aggregations: Column
) -> DataFrame:
    return df.groupBy(lit(kind).alias("kind"), df[id_column].alias("source_id")).agg(
        *aggregations
    )


def _build_file_metrics(key_column: str, value_column: str) -> list[Column]:
    return [
        count("*").alias("rows_loaded"),
        count_distinct(key_column).alias("distinct_keys"),
        avg(value_column).alias("mean_value"),
    ]


def ingest_stored_files(catalog: Catalog, input_dir: str) -> DataFrame:
    """Publish records from valid files under `input_dir` as the `listings` and `weather` tables.

    Source files are not modified, and a rerun overwrites both tables. Returns `file_outcomes`,
    which has one row per file with its size, `status`, rejection reason and load metrics.
    """
    spark = catalog.spark
    scan = spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True)
    files = _with_path_metadata(scan.withColumn("path", col("_metadata.file_path")))
    listings = decode_listing_files(
        _as_downloads(files, "listings", "file_id", "binary")
    )
    weather = decode_weather_responses(
        _as_downloads(files, "weather", "response_id", "string")
    )
    decoded_by_kind = {"listings": listings, "weather": weather}
    write_tasks = {
        kind: partial(store, df, f"decoded-{kind}")
        for kind, df in decoded_by_kind.items()
    }
    with default_settings(spark, SMALL_ARROW_BATCH_SETTINGS):
        listings, weather = run_concurrently(spark, write_tasks).values()
    drafts = catalog.write_drafts(
        listings=get_loaded_records(listings).select(
            *FILE_COLUMNS, *LISTING_FEED_TYPES
        ),
        weather=get_loaded_records(weather).select(*WEATHER_EXPORT_COLUMNS),
    )

    error_message = F.max("message").alias("message")
    file_errors = _aggregate_per_file(
        listings, "listings", "file_id", error_message
    ).union(_aggregate_per_file(weather, "weather", "response_id", error_message))
    listing_records, weather_records = (draft.read() for draft in drafts.values())
    file_metrics = _aggregate_per_file(
        listing_records, "listings", "file_id", *_build_file_metrics("id", RATING)
    ).union(
        _aggregate_per_file(
            weather_records,
            "weather",
            "response_id",
            *_build_file_metrics("date", "temp_mean_c"),
        )
    )
    # The scan skips empty files, but `inputFiles()` still lists them.
    all_files = _with_path_metadata(
        literal_table(spark, zip(scan.inputFiles()), "path string")
    )
    message = (
        when(isnull("kind"), "the path does not follow the layout")
        .when(isnull("byte_count"), "the file is empty")
        .otherwise(col("message"))
    )
    outcomes = (
        all_files.join(
            files.select(*_FILE_KEY, col("length").alias("byte_count")),
            _FILE_KEY,
            "left",
        )
        .join(file_errors, _FILE_KEY, "left")
        .withColumn("message", message)
        .withColumn("byte_count", expr("if(kind IS NULL, NULL, nvl(byte_count, 0))"))
        .withColumn("status", expr("if(message IS NULL, 'ok', 'error')"))
        .join(file_metrics, _FILE_KEY, "left")
        .fillna(0, ["rows_loaded", "distinct_keys"])
    )
    catalog.publish(drafts | catalog.write_drafts(**{OUTCOMES_TABLE: outcomes}))
    return catalog.read(OUTCOMES_TABLE)
