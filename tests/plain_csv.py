"""Reference CSV reader that parses one file at a time with Python's csv module, to verify Spark results."""

import csv
import gzip
import io
import math
import re
import zlib
from decimal import ROUND_HALF_UP, Context, Decimal
from pathlib import Path

from lodgewind.operators.columns import MISSING_VALUE_TOKENS
from lodgewind.schemas import LISTING_FEED_TYPES

csv.field_size_limit(1 << 30)

_END_SENTINEL = "the line after the last"


def decode_download(download):
    """Return the decoded body, or None if the download failed or is not valid gzipped UTF-8."""
    status = download.get("http_status")
    if download.get("failure") is not None or status is None or status >= 400:
        return None
    try:
        return gzip.decompress(download["body"] or b"?").decode("utf-8-sig")
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


def split(text):
    """Return the complete CSV records in the text and whether all quoted fields were closed."""
    *records, last = [
        row
        for row in csv.reader(io.StringIO(f"{text}\n{_END_SENTINEL}", newline=""))
        if row
    ]
    return records, last == [_END_SENTINEL]


def _cast_value(text, sql_type):
    if text in MISSING_VALUE_TOKENS:
        return None
    if sql_type == "string":
        return text
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    number = Decimal(text)
    if sql_type == "double":
        return float(number) if math.isfinite(float(number)) else None
    if sql_type in ("int", "bigint"):
        limit = 2**31 if sql_type == "int" else 2**63
        return (
            int(number) if number == int(number) and -limit <= number < limit else None
        )
    precision, scale = map(int, re.findall("[0-9]+", sql_type))
    rounded = number.quantize(Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=1000))
    return rounded if abs(rounded) < 10 ** (precision - scale) else None


def parse_records(download):
    """Parse a download into typed listing feed records, or return None if it is rejected."""
    text = decode_download(download)
    rows, quotes_closed = split(text or "")
    if not rows or not quotes_closed or not set(LISTING_FEED_TYPES) <= set(rows[0]):
        return None
    header, *records = rows
    if any(len(record) > len(header) for record in records):
        return None
    padded = [record + [""] * len(header) for record in records]
    return [
        {
            name: _cast_value(row[header.index(name)], LISTING_FEED_TYPES[name])
            for name in LISTING_FEED_TYPES
        }
        for row in padded
    ]


def read_csv_export(export_dir):
    """Read the records of a CSV export as dictionaries of strings."""
    rows = []
    for path in Path(export_dir).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows
