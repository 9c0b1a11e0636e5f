"""Builders for small test rows and tables. All names, addresses and values are synthetic."""

import csv
import gzip
import io
import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lodgewind.schemas import LISTING_FEED_TYPES, INPUT_TABLES, to_ddl

JUNE, JULY, AUGUST, SEPTEMBER = SNAPSHOTS = (
    date(2025, 6, 25),
    date(2025, 7, 27),
    date(2025, 8, 26),
    date(2025, 9, 28),
)
NOON = datetime(2025, 7, 1, 12)
POINT = {"latitude": Decimal("-20.5"), "longitude": Decimal("57.25")}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(9,6)": pa.decimal128(9, 6),
    "decimal(14,2)": pa.decimal128(14, 2),
}


def make_arrow_table(name, rows):
    types = INPUT_TABLES[name]
    schema = pa.schema(
        {column: _ARROW_TYPES[sql_type] for column, sql_type in types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(spark, name, rows):
    """Create a DataFrame for an input table from dicts. Omitted columns default to null."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(INPUT_TABLES[name])
    )


def write_inputs(folder, **tables):
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    Path(folder).mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_listing(record_id, listing_id, snapshot_date=JUNE, **overrides):
    metadata = {"record_id": record_id, "market_id": 1, "landed_at": NOON}
    return {**metadata, "snapshot_date": snapshot_date, "id": listing_id, **overrides}


def weather(record_id, day, **overrides):
    metadata = {"record_id": record_id, "market_id": 1, "landed_at": NOON}
    return {**metadata, "date": day, **POINT, **overrides}


def make_csv_text(records, header=tuple(LISTING_FEED_TYPES), line_terminator="\r\n"):
    """Serialize dicts of strings as CSV with a header row."""
    lines = []
    for fields in [
        header,
        *[[record.get(name, "") for name in header] for record in records],
    ]:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_terminator)
    return "".join(lines)


def make_listing_file(file_id, text=None, **overrides):
    return {
        "file_id": file_id,
        "market_id": 1,
        "snapshot_date": JUNE,
        "url": f"https://rentals.example/{file_id}.csv.gz",
        "fetched_at": NOON,
        "http_status": 200,
        "body": None if text is None else gzip.compress(text.encode()),
        **overrides,
    }


def make_weather_response(response_id, daily=None, **overrides):
    return {
        "response_id": response_id,
        "market_id": 1,
        **POINT,
        "start_date": JUNE,
        "end_date": SEPTEMBER,
        "fetched_at": NOON,
        "http_status": 200,
        "body": json.dumps({"latitude": 1.0, "longitude": 2.0, "daily": daily}),
        **overrides,
    }
