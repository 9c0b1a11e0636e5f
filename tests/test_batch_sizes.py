"""Test that jobs sending whole files to Python use small Arrow batches and restore the session config."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from lodgewind.plans.deliver import deliver
from lodgewind.plans.gaps import backfill_weather_gaps
from lodgewind.plans.ingest import ingest_listings
from lodgewind.plans.load import Load
from lodgewind.plans.stored_files import ingest_stored_files
from lodgewind.warehouse import staging, star
from tests.builders import make_csv_text, make_input_df, make_listing_file

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
LISTING_FILE = make_listing_file(1, make_csv_text([{"id": "7"}]))


def assert_starts_with_small_batches(spark, job):
    """Abort the job at its first write, which sends file bodies through Python, and check the batch limit."""

    def abort_write(*_):
        raise InterruptedError(spark.conf.get(MAX_BATCH_BYTES_KEY, None))

    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    with patch.object(DataFrameWriter, "parquet", abort_write), pytest.raises(
        InterruptedError
    ) as exc_info:
        job()
    assert exc_info.value.args == ("4m",)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None


def test_listings_are_ingested_in_small_batches(spark, tmp_path):
    files = make_input_df(spark, "listing_files", [LISTING_FILE])
    assert_starts_with_small_batches(
        spark, lambda: ingest_listings(files, str(tmp_path))
    )


def test_stored_files_are_ingested_in_small_batches(spark, catalog, tmp_path):
    input_dir = tmp_path / "listings" / "2025-06-28"
    input_dir.mkdir(parents=True)
    (input_dir / "1_1.csv.gz").write_bytes(LISTING_FILE["body"])
    assert_starts_with_small_batches(
        spark, lambda: ingest_stored_files(catalog, str(input_dir))
    )


def test_downloads_are_delivered_in_small_batches(spark, tmp_path):
    downloads = make_input_df(spark, "weather_responses", []), make_input_df(
        spark, "listing_files", [LISTING_FILE]
    )
    assert_starts_with_small_batches(spark, lambda: deliver(*downloads, str(tmp_path)))


def test_recorded_weather_is_replayed_in_small_batches(spark, catalog):
    table_names = ("listings_raw", "weather_raw", "markets", "weather_responses")
    listings, weather, markets, recordings = (
        make_input_df(spark, name, []) for name in table_names
    )
    catalog.replace(**star.build_star_tables(staging.stage_listings(listings), weather))
    assert_starts_with_small_batches(
        spark,
        lambda: backfill_weather_gaps(Load(catalog), markets, recordings=recordings),
    )
