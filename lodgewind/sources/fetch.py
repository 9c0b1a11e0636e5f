"""Fetch a manifest's sources on the executors and land the responses in shared storage.

A manifest has one row per request, with `timeout_s` and any transport-specific columns, such as
`url`. Raw response bodies are stored as rows of a Parquet table. Spark's commit protocol prevents
partially written bodies, and sharing files between responses avoids the small files problem.
"""

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgewind.runtime import register_module_by_value
from lodgewind.sources.downloads import classify_download, transfer_fault
from lodgewind.sources.listing_files import LISTINGS_TIMEOUT_S
from lodgewind.sources.weather_responses import WEATHER_TIMEOUT_S

register_module_by_value(__name__)

# Each task flushes its response buffer once it reaches this many bytes.
MAX_BUFFERED_BYTES = 16 << 20
# By default, Parquet first checks the page size after 100 rows, so large bodies would overflow it.
LANDING_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

# Takes a manifest row and returns an HTTP status and body, or raises if there is no response.
Transport = Callable[[Mapping[str, Any]], tuple[int | None, bytes | None]]

UNANSWERED = "unanswered"
_RESPONSE_SCHEMA = (
    "fetched_at timestamp_ntz, failure string, http_status int, body binary"
)


class NoRecordingError(LookupError):
    """Raised when a replayed request has no recorded response."""


def http_transport(request: Mapping[str, Any]) -> tuple[int | None, bytes | None]:
    """Send a single HTTP GET to the request's `url`."""
    if not request["url"].startswith(("http://", "https://")):
        raise ValueError("only http and https addresses are fetched")
    try:
        with urllib.request.urlopen(
            request["url"], timeout=request["timeout_s"]
        ) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as http_error:
        return http_error.code, None
    except urllib.error.URLError as error:
        error_type = (
            TimeoutError if isinstance(error.reason, TimeoutError) else ConnectionError
        )
        raise error_type(str(error.reason)) from error


def replay_transport(request: Mapping[str, Any]) -> tuple[int | None, bytes | None]:
    """Replay the request's `recorded` response or failure without network access."""
    recorded = request["recorded"]
    if recorded is None:
        raise NoRecordingError
    if recorded["failure"] is not None:
        error_types = {"timeout": TimeoutError, "connection": ConnectionError}
        raise error_types.get(recorded["failure"], RuntimeError)(recorded["failure"])
    return recorded["http_status"], recorded["body"]


def build_replay_manifest(
    listing_files: DataFrame, weather_responses: DataFrame
) -> DataFrame:
    """Build a manifest that replays previous downloads through `replay_transport`."""

    def build_requests(
        downloads_df: DataFrame, kind: str, id_column: str, timeout_s: int
    ) -> DataFrame:
        body = col("body").cast("binary").alias("body")
        return downloads_df.select(
            lit(kind).alias("kind"),
            col(id_column).alias("source_id"),
            lit(timeout_s).alias("timeout_s"),
            struct("failure", "http_status", body).alias("recorded"),
        )

    listings_df = build_requests(
        listing_files, "listings", "file_id", LISTINGS_TIMEOUT_S
    )
    weather_df = build_requests(
        weather_responses, "weather", "response_id", WEATHER_TIMEOUT_S
    )
    return listings_df.unionByName(weather_df)


def with_weather_recordings(
    requests_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Join each request to its market's latest response with an overlapping date range.

    Adds `recorded` (for `replay_transport`) and `response_id`. Both are null if there is no match.
    """
    join_keys = ["market_id", "start_date", "end_date"]
    recordings_df = responses_df.selectExpr(
        "market_id",
        "start_date AS since",
        "end_date AS until",
        "fetched_at",
        "response_id",
    )
    latest_df = (
        requests_df.join(recordings_df, "market_id")
        .where("greatest(start_date, since) <= least(end_date, until)")
        .groupBy(join_keys)
        .agg(
            F.max(struct("fetched_at", "response_id")).response_id.alias("response_id")
        )
    )
    recorded = struct(
        "failure", "http_status", col("body").cast("binary").alias("body")
    )
    payloads_df = responses_df.select("response_id", recorded.alias("recorded"))
    return requests_df.join(
        latest_df.join(payloads_df, "response_id"), join_keys, "left"
    )


def _send_request(transport: Transport, request: Mapping[str, Any]) -> dict[str, Any]:
    response = {"failure": None, "http_status": None, "body": None}
    try:
        response["http_status"], response["body"] = transport(request)
    except TimeoutError:
        response["failure"] = "timeout"
    except ConnectionError:
        response["failure"] = "connection"
    except NoRecordingError:
        response["failure"] = UNANSWERED
    except Exception as error:
        response["failure"] = repr(error)
    return {"fetched_at": datetime.now(UTC).replace(tzinfo=None), **response}


def fetch(
    manifest_df: DataFrame,
    key_columns: Sequence[str],
    transport: Transport = http_transport,
    tasks: int | None = None,
) -> DataFrame:
    """Send each request and return `key_columns`, `fetched_at`, `failure`, `http_status` and `body`.

    Requests are not retried, and failed requests have a null body. `key_columns` must uniquely
    identify each request, and `tasks` limits concurrency. Every action on the result resends the
    requests, so write it to storage before using it.
    """
    key_columns = list(key_columns)
    schema = StructType(
        [
            *manifest_df.select(*key_columns).schema,
            *StructType.fromDDL(_RESPONSE_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses, buffered_bytes = [], 0
        for batch in batches:
            for row in batch.to_struct_array():
                request = row.as_py()
                responses.append(
                    {name: request[name] for name in key_columns}
                    | _send_request(transport, request)
                )
                buffered_bytes += len(responses[-1]["body"] or b"") + 1024
                if buffered_bytes >= MAX_BUFFERED_BYTES:
                    yield pa.RecordBatch.from_pylist(responses, arrow_schema)
                    responses, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(responses, arrow_schema)

    tasks = tasks or manifest_df.sparkSession.sparkContext.defaultParallelism
    responses_df = manifest_df.repartition(tasks, *key_columns).mapInArrow(
        fetch_partition, schema
    )
    return responses_df.withColumn("body", when(transfer_fault().isNull(), col("body")))


def summarise_fetch_status(
    responses_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return each request's status with the size and SHA-256 checksum of its response body."""
    return responses_df.select(
        *key_columns,
        classify_download(transfer_fault()).alias("status"),
        octet_length("body").cast("bigint").alias("byte_count"),
        sha2("body", 256).alias("sha256"),
    )
