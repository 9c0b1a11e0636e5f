"""Shared helpers for listing and weather downloads.

Each download has `failure`, `http_status` and `body` columns. Decoding produces one row per record,
with the download's `status` and `message` and the record's `position`. A rejected or empty download
produces a placeholder row with a null `position`. A single pass therefore yields both the records
and each download's outcome. Errors are captured as data rather than raised, so one bad download
cannot fail the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, lit, when

MIN_HTTP_ERROR_STATUS = 400


def transfer_fault() -> Column:
    """Return the error message for a failed transfer or missing body, or null on success."""
    status = col("http_status")
    return (
        when(col("failure").isNotNull(), concat(lit("request failed: "), "failure"))
        .when(status.isNull(), "no HTTP status")
        .when(status >= MIN_HTTP_ERROR_STATUS, concat(lit("HTTP status "), status))
        .when(col("body").isNull(), "no body")
    )


def classify_download(error_message: Column) -> Column:
    """Classify a download as "ok" (null `error_message`), "timeout", "connection" or "error"."""
    return (
        when(error_message.isNull(), "ok")
        .when(col("failure").isin("timeout", "connection"), col("failure"))
        .otherwise("error")
    )


def get_loaded_records(decoded_df: DataFrame) -> DataFrame:
    """Return the successfully loaded records, each with its `position` within its download."""
    return decoded_df.filter(col("position").isNotNull()).drop("status", "message")


def download_outcomes(decoded_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the status, loaded row count and message per download, identified by `key_columns`."""
    return (
        decoded_df.groupBy(*key_columns, "status", "message")
        .agg(count("position").alias("rows_loaded"))
        .select(*key_columns, "status", "rows_loaded", "message")
    )
