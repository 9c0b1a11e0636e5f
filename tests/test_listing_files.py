"""Tests for decoding listing downloads. The malformed files are synthetic."""

import gzip
from collections import defaultdict
from unittest.mock import Mock, patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgewind.plans import queries
from lodgewind.schemas import LISTING_FEED_TYPES
from lodgewind.sources import csv_blocks
from lodgewind.sources.downloads import download_outcomes, get_loaded_records
from lodgewind.sources.listing_files import decode_listing_files, detect_header_drift
from lodgewind.sources.queries import listing_header_drift, listing_retry_requests
from tests import plain_csv
from tests.builders import (
    JUNE,
    NOON,
    make_csv_text,
    make_input_df,
    make_listing_file,
    read_rows,
    write_inputs,
)
from tests.compare import assert_rows_equal

HEADER = ",".join(LISTING_FEED_TYPES)


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.text('aé,,""\n\r\\ ', max_size=25), st.integers(1, 30))
def test_record_blocks_matches_csv_module(text, block_chars):
    (header, *records), quotes_closed = plain_csv.split(f"a,b,c\n{text}")
    body = gzip.compress(f"a,b,c\n{text}".encode())
    if quotes_closed:
        blocks = list(csv_blocks.record_blocks(body, block_chars))
        assert [
            row for _, block in blocks for row in plain_csv.split(block)[0]
        ] == records
        all_fit_header = all(len(record) <= len(header) for record in records)
        assert all(csv_blocks.fits_header(*block) for block in blocks) == all_fit_header
    else:
        with pytest.raises(ValueError):
            list(csv_blocks.record_blocks(body, block_chars))


def test_unclosed_quote_is_scanned_in_linear_time(monkeypatch):
    pattern = Mock(wraps=csv_blocks._WHOLE_RECORDS)
    monkeypatch.setattr(csv_blocks, "_WHOLE_RECORDS", pattern)
    with pytest.raises(ValueError, match="never closed"):
        list(
            csv_blocks.record_blocks(
                gzip.compress(b'a\n"' + b"x" * 10**6), block_chars=100
            )
        )
    assert sum(len(call.args[0]) for call in pattern.match.call_args_list) < 3 * 10**6


def test_each_body_is_decompressed_once(spark, capsys):
    files = make_input_df(
        spark,
        "listing_files",
        [make_listing_file(1, HEADER), make_listing_file(2, "id")],
    )
    decoded_df = decode_listing_files(files)
    decoded_df.collect()
    decoded_df.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("unpack_batches") == 1


UNQUOTED_FIELDS = st.from_regex(r'([a\0\ufeff][a\0" \\]{0,40})?', fullmatch=True)
QUOTED_FIELDS = st.from_regex(r'"(a{9}|[\0,\r\n\\]|""){0,12}"(a"?)?', fullmatch=True)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(*[UNQUOTED_FIELDS | QUOTED_FIELDS] * 3)),
    st.booleans(),
    st.booleans(),
)
def test_read_block_matches_csv_module(records, with_nul, with_short_record):
    block = "".join(",".join(record) + "\r\n" for record in records) * 300
    block = (
        block if with_nul else block.replace("\0", "b")
    ) + "short\n" * with_short_record
    expected = [
        {"b": (*row, None)[1], "a": row[0]} for row in plain_csv.split(block)[0]
    ]
    assert (
        csv_blocks.read_block(["a", "b", "a"], block, ["b", "a"]).to_pylist()
        == expected
    )


def test_ingested_listings_match_reference_parser(spark, data_dir):
    expected = [
        (file["file_id"], file["market_id"], file["snapshot_date"], *record.values())
        for file in read_rows(data_dir, "listing_files")
        for record in plain_csv.parse_records(file) or []
    ]
    assert_rows_equal(queries.ingest_listings(spark, data_dir), expected)


@pytest.mark.parametrize("block_chars", [csv_blocks.BLOCK_CHARS, 1000])
def test_csv_dialect_parsing_is_independent_of_block_size(spark, block_chars):
    long_text = '"", \n' * 40_000
    text = (
        f"\N{BYTE ORDER MARK}\r\n{HEADER},name\r\n"
        '1,,"a, ""b""\r\nc\\"\r\n\r\n'
        '2,,5" tall \n'
        '3,"N/A",none\n'
        f'4,,"{long_text}"\n'
        f"5,,first{',' * 38}second\n"
        '""\n'
        "9223372036854775807.0"
    ).encode()
    multi_member_gzip = gzip.compress(text[:2]) + gzip.compress(text[2:])
    files = make_input_df(
        spark, "listing_files", [make_listing_file(1, body=multi_member_gzip)]
    )
    records = get_loaded_records(decode_listing_files(files, block_chars)).orderBy(
        "position"
    )
    assert [
        tuple(row) for row in records.select("id", "last_scraped", "name").collect()
    ] == [
        (1, None, 'a, "b"\r\nc\\'),
        (2, None, '5" tall '),
        (3, None, "none"),
        (4, None, long_text.replace('""', '"')),
        (5, None, "first"),
        (None, None, None),
        (2**63 - 1, None, None),
    ]


def test_malformed_last_block_rejects_entire_file(spark):
    valid_csv = make_csv_text([{"id": str(n)} for n in range(3000)])
    texts = [
        valid_csv,
        valid_csv + "," * 40,
        valid_csv + '"open',
        HEADER,
        HEADER.replace("price", "Price"),
    ]
    files = make_input_df(
        spark,
        "listing_files",
        [make_listing_file(n, text) for n, text in enumerate(texts)],
    )
    assert_rows_equal(
        download_outcomes(decode_listing_files(files, block_chars=1000), ["file_id"]),
        [
            (0, "ok", 3000, None),
            (1, "error", 0, "a record has more fields than the header"),
            (2, "error", 0, "a quoted field is never closed"),
            (3, "ok", 0, None),
            (4, "error", 0, "missing columns: price"),
        ],
    )


def reference_schema_drift(files):
    for file in files:
        if (text := plain_csv.decode_download(file)) is not None:
            header = (plain_csv.split(text)[0] or [[]])[0]
            positions = [
                header.index(name) for name in LISTING_FEED_TYPES if name in header
            ]
            yield (
                *(
                    file["file_id"],
                    file["market_id"],
                    file["snapshot_date"],
                    len(header),
                ),
                ",".join(name for name in LISTING_FEED_TYPES if name not in header),
                ",".join(name for name in header if name not in LISTING_FEED_TYPES),
                positions != sorted(positions),
            )


def test_header_drift_matches_reference_implementation(spark, data_dir):
    expected = reference_schema_drift(read_rows(data_dir, "listing_files"))
    assert_rows_equal(listing_header_drift(spark, data_dir), expected)


def test_header_drift_handles_edge_cases(spark):
    texts = [
        "",
        "\n\n",
        '"never closed',
        '""',
        'name,"id",x,,x,name,"a,b"\n"open',
        f"{HEADER},id",
    ]
    files = [make_listing_file(n, text) for n, text in enumerate(texts)]
    assert_rows_equal(
        detect_header_drift(make_input_df(spark, "listing_files", files)),
        reference_schema_drift(files),
    )


def test_retries_only_snapshots_without_successful_download(spark, data_dir):
    attempts_by_snapshot = defaultdict(list)
    for file in read_rows(data_dir, "listing_files"):
        attempts_by_snapshot[file["market_id"], file["snapshot_date"]].append(file)
    expected = [
        (
            *key,
            max(attempts, key=lambda file: (file["fetched_at"], file["file_id"]))[
                "url"
            ],
            len(attempts),
        )
        for key, attempts in attempts_by_snapshot.items()
        if all(plain_csv.parse_records(file) is None for file in attempts)
    ]
    requests = listing_retry_requests(spark, data_dir)
    assert_rows_equal(
        requests.select("market_id", "snapshot_date", "url", "attempts"), expected
    )


def test_retry_request_reports_latest_failure(spark, tmp_path):
    files = [
        make_listing_file(1, failure="timeout", fetched_at=NOON.replace(day=2)),
        make_listing_file(2, "id,name"),
        make_listing_file(3, HEADER, market_id=2),
        make_listing_file(4, failure="timeout", market_id=2),
    ]
    assert_rows_equal(
        listing_retry_requests(spark, write_inputs(tmp_path, listing_files=files)),
        [(1, JUNE, files[0]["url"], 120, 2, "timeout", "request failed: timeout")],
    )


@pytest.mark.parametrize(("count", "chars", "most"), [(1000, 5, 128), (20, 300_000, 4)])
def test_split_records_limits_blocks_per_batch(spark, count, chars, most):
    fields = [str(n).zfill(chars) for n in range(count)]
    table = pa.table(
        {"header": [["a"]] * count, "block": [f"{field}\n" for field in fields]}
    )
    blocks = spark.createDataFrame(
        [], "file_id bigint, header array<string>, block string"
    )
    with patch.object(type(blocks), "mapInArrow") as mock_map_in_arrow:
        csv_blocks.split_records(blocks, ["a"])
    map_fn = mock_map_in_arrow.call_args.args[0]
    batches = list(
        map_fn(table.add_column(0, "file_id", pa.array(range(count))).to_batches())
    )
    assert max(map(len, batches)) == most
    assert pa.Table.from_batches(batches).to_pylist() == [
        {"file_id": n, "a": field, "line": 0} for n, field in enumerate(fields)
    ]
