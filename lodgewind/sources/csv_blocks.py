"""Parse gzipped CSV bodies into rows of string columns in two stages.

Gzip is not splittable, so `decompress_to_blocks` reads each file sequentially. To minimise serial
work, it only decompresses the file once and splits it into blocks at record boundaries. The blocks
can then be distributed across the cluster, validated by `check_field_counts` and parsed by
`split_records`.
"""

import csv
import gzip
import io
import re
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import zip_longest
from typing import TextIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lodgewind.runtime import register_module_by_value

register_module_by_value(__name__)

BLOCK_CHARS = 1 << 20
# Even a small block has per-column memory overhead: about 50 kB for 40 columns.
MAX_BUFFERED_BLOCKS = 128

# A field is zero or more quoted segments (a doubled quote ends one and starts the next) followed by
# unquoted text. The pattern never backtracks.
_FIELD_PATTERN = r'(?:"[^"]*+")*+(?!")[^,\r\n]*+'
_RECORD_PATTERN = re.compile(
    rf"[\r\n]*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)[\r\n]"
)
# Matches the same records, scanning from quote to quote rather than field by field. Alternatives:
# unquoted text, quoted segments at the start of a field, or a literal quote inside a field.
_WHOLE_RECORDS = re.compile(
    r'(?:(?:[^"\r\n]++|(?<![^,\r\n])(?:"[^"]*+")++(?!")|(?<=[^,\r\n])")*+[\r\n]++)*+'
)
_READ_ERRORS = (OSError, EOFError, zlib.error, ValueError)

_BLOCK_SCHEMA = pa.schema(
    {
        "block_number": pa.int64(),
        "header": pa.list_(pa.string()),
        "block": pa.string(),
        "fault": pa.string(),
    }
)

# A file's column names and one block of its records (None for a header-only read).
Block = tuple[list[str], str | None]


def _parse_records(text: str) -> list[list[str]]:
    csv.field_size_limit(sys.maxsize)
    return [fields for fields in csv.reader(io.StringIO(text, newline="")) if fields]


def _open_gzip_text(body: bytes) -> TextIO:
    if not body:
        raise EOFError("the body is empty")
    return gzip.open(io.BytesIO(body), "rt", encoding="utf-8", newline="")


def _fill_buffer(unfinished: str, source: TextIO, block_chars: int) -> tuple[str, bool]:
    """Extend the buffer and return it with an EOF flag, appending a newline at EOF.

    The buffer for a partial record at least doubles before each rescan, keeping total time linear.
    """
    read_size = max(block_chars, len(unfinished))
    chunk = source.read(read_size)
    at_eof = len(chunk) < read_size
    return unfinished + chunk + "\n" * at_eof, at_eof


def _read_header(source: TextIO, block_chars: int) -> tuple[list[str], str, bool]:
    """Return the header fields (empty if missing), the remaining buffered text and an EOF flag."""
    text, at_eof = _fill_buffer("", source, block_chars)
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    while not (header_match := _RECORD_PATTERN.match(text)):
        if at_eof:
            return [], "", True
        text, at_eof = _fill_buffer(text, source, block_chars)
    return _parse_records(header_match[1])[0], text[header_match.end() :], at_eof


def record_blocks(body: bytes, block_chars: int = BLOCK_CHARS) -> Iterator[Block]:
    """Yield blocks of complete records while decompressing a file. Errors are raised lazily."""
    with _open_gzip_text(body) as source:
        header, text, at_eof = _read_header(source, block_chars)
        while True:
            end = _WHOLE_RECORDS.match(text).end()
            if at_eof and end < len(text):
                raise ValueError("a quoted field is never closed")
            yield header, text[:end]
            if at_eof:
                return
            text, at_eof = _fill_buffer(text[end:], source, block_chars)


def header_only(body: bytes) -> Iterable[Block]:
    """Check gzip integrity and UTF-8 encoding and return the header, without validating records."""
    with _open_gzip_text(body) as source:
        header, _, _ = _read_header(source, BLOCK_CHARS)
        while source.read(BLOCK_CHARS):
            pass
    return [(header, None)]


def fits_header(header: Sequence[str], block: str) -> bool:
    """Whether no record of a block has more fields than the header."""
    pattern = rf"(?:{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{max(len(header) - 1, 0)}}}+[\r\n]++)*+"
    return re.fullmatch(pattern, block) is not None


def read_block(header: Sequence[str], block: str, names: Sequence[str]) -> pa.Table:
    """Parse the named columns of a block as strings, padding short records with nulls.

    If the header has duplicate column names, the first occurrence is used.
    """
    # Arrow rejects short records and can miss a delimiter after a NUL character. Fall back to
    # Python's slower CSV reader in these rare cases.
    if "\0" not in block:
        # Prepend a blank line so a leading U+FEFF is not treated as a byte-order mark.
        data = pa.py_buffer(f"\n{block}".encode())
        with suppress(pa.ArrowInvalid):
            return arrow_csv.read_csv(
                data,
                arrow_csv.ReadOptions(
                    column_names=header, block_size=data.size, use_threads=False
                ),
                arrow_csv.ParseOptions(newlines_in_values=True),
                arrow_csv.ConvertOptions(
                    include_columns=names,
                    column_types=dict.fromkeys(names, pa.string()),
                ),
            )
    columns = [column[1:] for column in zip_longest(header, *_parse_records(block))]
    return pa.table(
        {name: pa.array(columns[header.index(name)], pa.string()) for name in names}
    )


def _take_and_append_columns(
    batch: pa.RecordBatch, rows: Sequence[int], new_columns: pa.Table
) -> list[pa.RecordBatch]:
    """Select the row indices `rows` from `batch` and append `new_columns` by position."""
    columns = [*batch.take(rows).columns, *new_columns.combine_chunks().columns]
    return pa.table(
        columns, schema=pa.schema([*batch.schema, *new_columns.schema])
    ).to_batches()


def decompress_to_blocks(
    files_df: DataFrame, reader: Callable[[bytes], Iterable[Block]]
) -> DataFrame:
    """Expand `body` into one row per block with `block_number`, `header`, `block` and `fault`.

    A null body produces one row with a null header. A read error produces a similar row with
    `fault` set, following any blocks already read.
    """

    def iter_block_rows(body: bytes | None) -> Iterator[dict]:
        block_number = 0
        try:
            for header, block in [(None, None)] if body is None else reader(body):
                yield {"block_number": block_number, "header": header, "block": block}
                block_number += 1
        except _READ_ERRORS as error:
            yield {
                "block_number": block_number,
                "block": None,
                "fault": str(error) or repr(error),
            }

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("body")
            row_indices = []
            buffer = []
            buffered_chars = 0
            for row_index, body in enumerate(batch["body"]):
                for block_row in iter_block_rows(body.as_py()):
                    row_indices.append(row_index)
                    buffer.append(block_row)
                    buffered_chars += len(block_row["block"] or "")
                    if (
                        buffered_chars >= BLOCK_CHARS
                        or len(buffer) >= MAX_BUFFERED_BLOCKS
                    ):
                        yield from _take_and_append_columns(
                            passthrough,
                            row_indices,
                            pa.Table.from_pylist(buffer, _BLOCK_SCHEMA),
                        )
                        row_indices, buffer, buffered_chars = [], [], 0
            if buffer:
                yield from _take_and_append_columns(
                    passthrough,
                    row_indices,
                    pa.Table.from_pylist(buffer, _BLOCK_SCHEMA),
                )

    schema = StructType(
        [*files_df.drop("body").schema, *from_arrow_schema(_BLOCK_SCHEMA)]
    )
    return files_df.mapInArrow(decompress_batches, schema)


def check_field_counts(blocks_df: DataFrame) -> DataFrame:
    """Replace `header` and `block` with `fits`, true if no record has more fields than the header."""

    def check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["header"], batch["block"], strict=True)
            valid_flags = [
                not text.is_valid or fits_header(names, text.as_py())
                for names, text in pairs
            ]
            yield batch.drop_columns(["header", "block"]).append_column(
                "fits", pa.array(valid_flags)
            )

    schema = StructType([*blocks_df.drop("header", "block").schema]).add(
        "fits", "boolean"
    )
    return blocks_df.mapInArrow(check_batches, schema)


def _rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches whenever a slice reaches `MAX_BUFFERED_BLOCKS` blocks or `BLOCK_CHARS` bytes."""
    for batch in batches:
        start, buffered_bytes = 0, 0
        for end, size in enumerate(
            pc.binary_length(batch["block"]).to_pylist(), start=1
        ):
            buffered_bytes += size or 0
            if (
                buffered_bytes >= BLOCK_CHARS
                or end - start >= MAX_BUFFERED_BLOCKS
                or end == len(batch)
            ):
                yield batch[start:end]
                start, buffered_bytes = end, 0


def split_records(blocks_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Expand `header` and `block` into one row per record with the named string columns and `line`.

    `line` is a zero-based index within each block. A null or blank block produces one row with a
    null `line`.
    """
    record_schema = pa.schema({**dict.fromkeys(names, pa.string()), "line": pa.int64()})

    def parse_with_line_numbers(header: list[str], block: str | None) -> pa.Table:
        if not block or not block.lstrip("\r\n"):
            return pa.Table.from_pylist([{}], record_schema)
        records = read_block(header, block, names)
        return records.append_column("line", pa.array(np.arange(len(records))))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches):
            tables = [
                parse_with_line_numbers(header.as_py(), block.as_py())
                for header, block in zip(batch["header"], batch["block"], strict=True)
            ]
            row_indices = np.repeat(
                np.arange(len(tables)), [len(table) for table in tables]
            )
            passthrough = batch.drop_columns(["header", "block"])
            yield from _take_and_append_columns(
                passthrough, row_indices, pa.concat_tables(tables)
            )

    schema = StructType(
        [*blocks_df.drop("header", "block").schema, *from_arrow_schema(record_schema)]
    )
    return blocks_df.mapInArrow(parse_batches, schema)
