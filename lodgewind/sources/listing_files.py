"""Parse listing snapshots: gzipped CSV files whose columns are resolved by name per file.

Spark's CSV reader applies one header to every file of a scan, replaces invalid UTF-8 and fails
the whole job on a truncated gzip stream. Snapshots have different headers and must be loaded or
rejected individually, so they are read through `csv_blocks` instead.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_position,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    min_by,
    nullif,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lodgewind.operators.columns import cast_numerics, normalize_nulls
from lodgewind.operators.joins import lookup
from lodgewind.schemas import LISTING_FEED_TYPES, MARKET_SNAPSHOT_KEY
from lodgewind.sources import csv_blocks
from lodgewind.sources.downloads import classify_download, transfer_fault

FILE_COLUMNS = ("file_id", "market_id", "snapshot_date")
LISTINGS_TIMEOUT_S = 120

_TEXT_COLUMNS = [
    name for name, sql_type in LISTING_FEED_TYPES.items() if sql_type == "string"
]
_NUMERIC_TYPES = {
    name: sql_type
    for name, sql_type in LISTING_FEED_TYPES.items()
    if sql_type != "string"
}


def _find_missing_columns() -> Column:
    """Return the feed columns missing from `header` as a comma-separated string."""
    return array_join(array_except(lit(list(LISTING_FEED_TYPES)), "header"), ",")


def _split_into_blocks(
    files: DataFrame, keep_columns: Sequence[str], block_chars: int
) -> DataFrame:
    """Split downloads into repartitioned blocks, each with `keep_columns` and any `fault`."""
    downloads = files.select(
        *keep_columns,
        "failure",
        transfer_fault().alias("transfer_fault"),
        when(transfer_fault().isNull(), col("body")).alias("body"),
    )
    missing_columns = nullif(_find_missing_columns(), lit(""))
    error = coalesce(
        "transfer_fault", "fault", concat(lit("missing columns: "), missing_columns)
    )
    return (
        csv_blocks.decompress_to_blocks(
            downloads, partial(csv_blocks.record_blocks, block_chars=block_chars)
        )
        .withColumn("fault", error)
        .withColumn("block", when(isnull("fault"), col("block")))
        .drop("transfer_fault")
        .repartition("file_id", "block_number")
    )


def _validate_downloads(blocks: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return one row per download, with its first error in block order as `message`."""
    field_count_error = when(~col("fits"), "a record has more fields than the header")
    error = coalesce("fault", field_count_error)
    first_error = min_by(error, when(error.isNotNull(), col("block_number")))
    return (
        csv_blocks.check_field_counts(blocks)
        .groupBy(*group_columns)
        .agg(first_error.alias("message"))
    )


def decode_listing_files(
    files: DataFrame, block_chars: int = csv_blocks.BLOCK_CHARS
) -> DataFrame:
    """Decode listing downloads into records with the 40 feed columns (see `downloads`).

    The whole file is rejected if it is not complete gzipped UTF-8, is missing a feed column, has
    an unclosed quote or has a record with more fields than its header. Shorter records are padded
    with nulls. Missing-value tokens and unparseable numbers become null; other text is unchanged.
    """
    download_columns = [*FILE_COLUMNS, "fetched_at"]
    # Both uses of the blocks read the same shuffle output, so each body is decompressed once.
    blocks = _split_into_blocks(files, download_columns, block_chars)
    message = col("message")
    rejected = _validate_downloads(blocks, ["file_id"]).filter(message.isNotNull())
    validated = lookup(blocks, rejected, ["file_id"]).withColumns(
        {
            "status": classify_download(message),
            "block": when(message.isNull(), col("block")),
        }
    )
    validated = validated.filter(message.isNull() | (col("block_number") == 0))
    position = (shiftleft("block_number", 32) + col("line")).alias("position")
    raw_records = csv_blocks.split_records(validated, list(LISTING_FEED_TYPES)).select(
        *download_columns, "status", "message", position, *LISTING_FEED_TYPES
    )
    return normalize_nulls(cast_numerics(raw_records, _NUMERIC_TYPES), _TEXT_COLUMNS)


def build_retry_requests(files: DataFrame) -> DataFrame:
    """Build a retry manifest of snapshots that have never loaded, each with its latest error."""
    download_columns = [*FILE_COLUMNS, "fetched_at", "url"]
    return (
        _validate_downloads(
            _split_into_blocks(files, download_columns, csv_blocks.BLOCK_CHARS),
            [*download_columns, "failure"],
        )
        .withColumn("status", classify_download(col("message")))
        .groupBy(*MARKET_SNAPSHOT_KEY)
        .agg(
            count("*").alias("attempts"),
            bool_or(col("status") == "ok").alias("loaded"),
            F.max(struct("fetched_at", "file_id", "url", "status", "message")).alias(
                "last"
            ),
        )
        .filter("NOT loaded")
        .select(
            *MARKET_SNAPSHOT_KEY,
            "last.url",
            lit(LISTINGS_TIMEOUT_S).alias("timeout_s"),
            "attempts",
            col("last.status").alias("last_status"),
            col("last.message").alias("last_message"),
        )
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report missing, extra and reordered header columns for each readable download."""
    downloads = files.filter(transfer_fault().isNull()).select(*FILE_COLUMNS, "body")
    headers = csv_blocks.decompress_to_blocks(downloads, csv_blocks.header_only).filter(
        "fault IS NULL"
    )
    feed_columns = lit(list(LISTING_FEED_TYPES))
    extra_columns = F.filter("header", lambda name: ~array_contains(feed_columns, name))
    positions = array_remove(
        transform(feed_columns, lambda name: array_position("header", name)), 0
    )
    return headers.select(
        *FILE_COLUMNS,
        size("header").alias("column_count"),
        _find_missing_columns().alias("missing_columns"),
        array_join(extra_columns, ",").alias("extra_columns"),
        (positions != sort_array(positions)).alias("reordered"),
    )
