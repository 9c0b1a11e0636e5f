"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from lodgewind.cli import STREAMS
from lodgewind.operators.columns import literal_table
from lodgewind.operators.joins import KeySet
from lodgewind.sources import batches
from lodgewind.sources.batches import BatchTable, KeyedTable
from lodgewind.sources.inputs import stream_input
from lodgewind.statements import statement
from lodgewind.streaming.corrections import neighbourhood_ratings
from tests import plain_csv
from tests.builders import JUNE, make_arrow_table, make_listing, read_rows
from tests.compare import assert_matches_sql, assert_rows_equal

STATEMENTS = {
    "stage_records": "stream_stage_listings",
    "current_listings": "stream_current_listings",
    "scrape_progress": "stream_scrape_progress",
    "monthly_weather": "stream_monthly_weather",
    "neighbourhood_ratings": "stream_neighbourhood_ratings",
    "price_alerts": "stream_price_alerts",
    "listing_weather": "stream_listing_weather",
}
NUM_DELIVERIES = 3


def run_incrementally_with_failures(spark, name, data_dir, work_dir, monkeypatch):
    """Stream randomly ordered rows over several runs, failing once per table after writing batch 1."""
    build_job, tables = STREAMS[name]
    original_append = BatchTable.append
    failed_paths = set()

    def append_then_fail(table, df, batch_id):
        stored_df = original_append(table, df, batch_id)
        if batch_id == 1 and table.folder.path not in failed_paths:
            failed_paths.add(table.folder.path)
            raise OSError("made-up failure")
        return stored_df

    def run_with_restarts():
        streams = [
            stream_input(spark, str(work_dir), table, files_per_batch=1)
            for table in tables
        ]
        try:
            return build_job(*streams, str(work_dir / "job")).catch_up()
        except StreamingQueryException as error:
            if "made-up failure" not in str(error):
                raise
            return run_with_restarts()

    monkeypatch.setattr(BatchTable, "append", append_then_fail)
    for delivery in range(NUM_DELIVERIES):
        for table in tables:
            rows = read_rows(data_dir, table)
            random.Random(6).shuffle(rows)
            (work_dir / f"{table}.parquet").mkdir(exist_ok=True)
            chunk = make_arrow_table(table, rows[delivery::NUM_DELIVERIES])
            pq.write_table(chunk, work_dir / f"{table}.parquet" / f"{delivery}.parquet")
        if delivery == 0:
            run_with_restarts()
    return run_with_restarts()


@pytest.mark.parametrize("name", STATEMENTS)
def test_incremental_stream_matches_reference_sql(
    spark, name, awkward_dir, tmp_path, monkeypatch
):
    result_df = run_incrementally_with_failures(
        spark, name, awkward_dir, tmp_path, monkeypatch
    )
    assert_matches_sql(result_df, statement("streaming", STATEMENTS[name]), awkward_dir)


def test_incremental_download_ingestion_matches_reference_parser(
    spark, awkward_dir, tmp_path, monkeypatch
):
    sources = defaultdict(list)
    for file in read_rows(awkward_dir, "listing_files"):
        sources[file["market_id"], file["snapshot_date"]].append(
            plain_csv.parse_records(file)
        )
    expected = []
    for source, files in sources.items():
        ids = [record["id"] for records in files for record in records or []]
        num_rejected = files.count(None)
        distinct_ids = set(ids) - {None}
        expected.append(
            (
                *source,
                len(files) - num_rejected,
                num_rejected,
                len(ids),
                len(distinct_ids),
            )
        )
    result_df = run_incrementally_with_failures(
        spark, "ingest_downloads", awkward_dir, tmp_path, monkeypatch
    )
    assert_rows_equal(result_df, expected)


def test_keyed_table_applies_upserts_and_deletes_across_compaction(spark, tmp_path):
    schema, rng, expected = "key int, value int", random.Random(7), {}
    table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(schema), ["key"], compact_every=3
    )
    keys = [None, *range(9)]
    for batch_id in range(8):
        upserts, deletes = (
            {rng.choice(keys): batch_id for _ in range(4)} for _ in range(2)
        )
        prev_expected = expected
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        upserts_df, deletes_df = (
            literal_table(spark, changes.items(), schema)
            for changes in (upserts, deletes)
        )
        for _ in range(2):
            table.upsert(upserts_df, batch_id, deletes_df)
        assert_rows_equal(table.read(), expected.items())

    assert not any("batch=5" in path for path in table.read().inputFiles())
    batch_six_df = table.matching(
        KeySet(literal_table(spark, [(6,)], "value int")), as_of=6
    )
    assert_rows_equal(
        batch_six_df, [item for item in prev_expected.items() if item[1] == 6]
    )


def test_small_late_batch_reads_only_affected_buckets(spark, tmp_path, monkeypatch):
    def ingest_batch(file_name, rows):
        (tmp_path / "listings_raw.parquet").mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table("listings_raw", rows),
            tmp_path / "listings_raw.parquet" / file_name,
        )
        stream = stream_input(spark, str(tmp_path), "listings_raw")
        return neighbourhood_ratings(stream, str(tmp_path / "job")).catch_up()

    monkeypatch.setattr(batches, "BUCKET_ROWS", 100)
    ingest_batch(
        "backlog", [make_listing(n, n, market_id=n % 200) for n in range(3000)]
    )
    # Corrupt files containing neither the moved listing nor its two markets, so reading them fails.
    state_files = list((tmp_path / "job").glob("facts*/batch=0/try=*/*/*.parquet"))
    num_corrupted = 0
    for file in state_files:
        column, values = (
            ("market_id", {7, 8}) if "scope" in str(file) else ("listing_id", {7})
        )
        if values.isdisjoint(pq.ParquetFile(file).read()[column].to_pylist()):
            file.write_bytes(bytes(file.stat().st_size))
            num_corrupted += 1
    assert len(state_files) >= 60 and len(state_files) - num_corrupted <= 3

    result_df = ingest_batch("late", [make_listing(5000, 7, market_id=8)])
    counts_df = result_df.filter("listings != 15").select(
        "market_id", "snapshot_date", "listings"
    )
    assert_rows_equal(counts_df, [(7, JUNE, 14), (8, JUNE, 16)])
