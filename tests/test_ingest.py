"""Tests for jobs that ingest downloads. The failed downloads are synthetic."""

from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError

from lodgewind.plans import deliver, ingest, queries
from lodgewind.plans.stored_files import ingest_stored_files
from lodgewind.schemas import LISTING_FEED_TYPES, RATING
from lodgewind.sources.batches import BatchTable
from lodgewind.sources.inputs import read_input
from lodgewind.statements import statement, prepend_shared_ctes
from lodgewind.warehouse.queries import star_view
from tests import plain_csv
from tests.builders import (
    JUNE,
    NOON,
    make_csv_text,
    make_input_df,
    make_listing_file,
    read_rows,
    make_weather_response,
    write_inputs,
)
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.plain_csv import read_csv_export


def test_ingest_stored_files_processes_each_file_independently(catalog, tmp_path):
    records = [{"id": "5", RATING: "4"}, {"id": "5", RATING: "5"}]
    reordered_csv = make_csv_text(records[:1], [*LISTING_FEED_TYPES][::-1])
    files = {
        f"listings/{JUNE}/3_1.csv.gz": make_listing_file(1, make_csv_text(records))[
            "body"
        ],
        f"listings/{JUNE}/-4_2.csv.gz": make_listing_file(2, reordered_csv)["body"],
        f"listings/{JUNE}/3_3.csv.gz": b"",
        f"listings/{JUNE}/3_4.csv.gz": b"<html>",
        "weather/3_-1.5_2_1.json": make_weather_response(1, {"time": ["2025-06-01"]})[
            "body"
        ].encode(),
        "notes.txt": b"no data",
    }
    for name, body in files.items():
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_bytes(body)
    for _ in range(2):
        outcomes = ingest_stored_files(catalog, str(tmp_path / "in box"))

    columns = [
        "kind",
        "source_id",
        "market_id",
        "status",
        "rows_loaded",
        "distinct_keys",
    ]
    assert_rows_equal(
        outcomes.selectExpr(
            *columns, "mean_value", "byte_count > 0", "message IS NULL"
        ),
        [
            ("listings", 1, 3, "ok", 2, 1, 4.5, True, True),
            ("listings", 2, -4, "ok", 1, 1, 4.0, True, True),
            ("listings", 3, 3, "error", 0, 0, None, False, False),
            ("listings", 4, 3, "error", 0, 0, None, True, False),
            ("weather", 1, 3, "ok", 1, 1, None, True, True),
            (None, None, None, "error", 0, 0, None, None, False),
        ],
    )
    assert_rows_equal(
        catalog.read("listings").select("snapshot_date", "id"), [(JUNE, 5)] * 3
    )
    weather_df = catalog.read("weather").select("date", "latitude")
    assert_rows_equal(weather_df, [(date(2025, 6, 1), Decimal("-1.5"))])


def test_outcomes_reconcile_with_downloads_and_exported_rows(spark, data_dir, tmp_path):
    files = read_rows(data_dir, "listing_files")
    responses = read_rows(data_dir, "weather_responses")
    outcomes = ingest.ingest(
        make_input_df(spark, "weather_responses", responses),
        make_input_df(spark, "listing_files", files),
        str(tmp_path),
    )
    assert_rows_equal(queries.ingest_run(spark, data_dir), outcomes)
    outcomes_by_source = {(row.kind, row.source_id): row for row in outcomes.collect()}
    assert outcomes.count() == len(outcomes_by_source) == len(files) + len(responses)
    assert all(
        (row.status == "ok") == (not row.message) for row in outcomes_by_source.values()
    )
    for file in files:
        records, row = (
            plain_csv.parse_records(file),
            outcomes_by_source["listings", file["file_id"]],
        )
        error_status = (
            file["failure"] if file["failure"] in ("timeout", "connection") else "error"
        )
        expected = (error_status, 0) if records is None else ("ok", len(records))
        assert (row.status, row.rows_loaded) == expected
    for kind in ("listings", "weather"):
        row_count = sum(
            row.rows_loaded for row in outcomes_by_source.values() if row.kind == kind
        )
        assert len(read_csv_export(tmp_path / f"{kind}_csv")) == row_count
    assert list(read_csv_export(tmp_path / "listings_csv")[0]) == list(
        LISTING_FEED_TYPES
    )


def test_empty_run_preserves_weather_export_and_truncates_listings_export(
    spark, tmp_path
):
    def run_ingest(**overrides):
        response = make_weather_response(1, {"time": ["2025-06-01"]}, **overrides)
        file = make_listing_file(1, make_csv_text([{"id": "5"}]), **overrides)
        ingest.ingest(
            make_input_df(spark, "weather_responses", [response]),
            make_input_df(spark, "listing_files", [file]),
            str(tmp_path),
        )

    run_ingest()
    run_ingest(failure="timeout")
    (weather_row,) = read_csv_export(tmp_path / "weather_csv")
    assert (weather_row["date"], weather_row["temp_mean_c"]) == ("2025-06-01", "")
    assert read_csv_export(tmp_path / "listings_csv") == []


def test_ingest_raises_on_write_failure(spark, tmp_path):
    (tmp_path / "occupied").write_text("a file where the output folder should be")
    with pytest.raises(Py4JJavaError):
        ingest.ingest_listings(
            make_input_df(spark, "listing_files", []), str(tmp_path / "occupied")
        )


@pytest.fixture
def raw_dir(data_dir, tmp_path):
    """Return a directory of raw tables built from the downloads by the reference parsers."""
    files = sorted(
        read_rows(data_dir, "listing_files"), key=lambda file: file["file_id"]
    )
    listings = [
        file | record
        for file in files
        for record in plain_csv.parse_records(file) or []
    ]
    columns, weather_rows = run_sql(
        prepend_shared_ctes("FROM downloaded_weather")
        + " ORDER BY response_id, position",
        data_dir,
    )
    weather = [dict(zip(columns, row, strict=True)) for row in weather_rows]

    def add_metadata(rows):
        return [row | {"record_id": n, "landed_at": NOON} for n, row in enumerate(rows)]

    return write_inputs(
        tmp_path, listings_raw=add_metadata(listings), weather_raw=add_metadata(weather)
    )


def test_star_schema_is_independent_of_delivery_order(
    spark, data_dir, raw_dir, tmp_path
):
    responses = read_input(spark, data_dir, "weather_responses")
    files = read_input(spark, data_dir, "listing_files")
    output_dir = str(tmp_path / "delivered")

    def deliver_hash_buckets(count):
        subsets = (
            df.filter(f"pmod(hash({df.columns[0]}), 3) < {count}") for df in downloads
        )
        return deliver.deliver(*subsets, output_dir).collect()

    downloads = responses, files
    runs = [deliver_hash_buckets(1)]
    with patch.object(BatchTable, "append", side_effect=OSError), pytest.raises(
        OSError
    ):
        deliver_hash_buckets(2)
    runs.append(deliver_hash_buckets(3))
    stored_df = spark.read.parquet(f"{output_dir}/listings_raw.parquet")
    assert_rows_equal(
        stored_df.select(*LISTING_FEED_TYPES),
        read_input(spark, raw_dir, "listings_raw").select(*LISTING_FEED_TYPES),
    )
    assert deliver.deliver(responses, files, output_dir).isEmpty()
    assert_rows_equal(runs[0] + runs[1], queries.deliver_downloads(spark, data_dir))
    assert_matches_sql(
        star_view(spark, output_dir), statement("warehouse", "star_view"), raw_dir
    )


def test_downloads_to_correlation_matches_reference_sql(spark, data_dir, raw_dir):
    report = queries.downloads_to_correlation(spark, data_dir)
    correlation_sql = statement("reports", "neighbourhood_temperature_correlation")
    supply_sql = statement("plans", "neighbourhood_supply")
    assert_matches_sql(report.drop("listings", "mean_rating"), correlation_sql, raw_dir)
    assert_matches_sql(report.drop("pairs", "dates", "r"), supply_sql, raw_dir)
