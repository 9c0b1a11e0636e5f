"""Tests that published tables stay correct when loads fail, are rerun or receive invalid data."""

from datetime import date
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, month, raise_error

from lodgewind.plans import merges, queries, warehouse
from lodgewind.plans.advance import update_warehouse_incrementally
from lodgewind.plans.archive import ListingArchive
from lodgewind.plans.gaps import backfill_weather_gaps
from lodgewind.plans.load import Load, read_log, read_market_log
from lodgewind.quality import rules
from lodgewind.quality.keys import KeyConstraintError, audit_star_schema
from lodgewind.quality.loads import LOAD_STEPS
from lodgewind.reports import correlation, neighbourhoods, supply
from lodgewind.sources.batches import BatchTable
from lodgewind.sources.fetch import replay_transport
from lodgewind.sources.inputs import read_input
from lodgewind.statements import statement
from lodgewind.warehouse import dimensions, staging, star
from lodgewind.warehouse.layers import Layers
from tests.builders import (
    JULY,
    JUNE,
    NOON,
    POINT,
    SEPTEMBER,
    make_csv_text,
    make_input_df,
    make_listing,
    make_listing_file,
    make_weather_response,
)
from tests.builders import weather as weather_row
from tests.compare import assert_matches_sql, assert_rows_equal


@pytest.fixture
def raw(spark, small_dir):
    return [
        read_input(spark, small_dir, name) for name in ("listings_raw", "weather_raw")
    ]


def failing(df, column):
    """Return `df` with `column` raising on evaluation, simulating e.g. a mid-job disk failure."""
    return df.withColumn(
        column, raise_error("made-up failure").cast(df.schema[column].dataType)
    )


def assert_star_schema_matches_sql(spark, data_dir):
    for name in (*star.DIMENSION_LINKS, star.FACT_TABLE, star.STAR_VIEW):
        assert_matches_sql(spark.table(name), statement("warehouse", name), data_dir)


def test_restarted_build_skips_completed_steps_and_matches_full_build(
    catalog, raw, small_dir
):
    listings, weather = raw
    failing_weather = failing(weather, "rain_sum_mm")
    with pytest.raises(PySparkException):
        warehouse.build_warehouse(Load(catalog, "nightly"), listings, failing_weather)
    assert catalog.tables() == {}

    warehouse.build_warehouse(
        Load(catalog, "nightly"), failing(listings, "name"), weather
    )
    assert_star_schema_matches_sql(catalog.spark, small_dir)
    log = {(row.attempt, row.step): row for row in read_log(catalog).collect()}
    assert log[1, "stage_listings"].rows_written == listings.count()
    assert "made-up failure" in log.pop((1, "ingest_weather")).message
    assert log.pop((2, "stage_listings")).status == "skipped"
    assert log.pop((2, "ingest_listings")).status == "skipped"
    assert all(
        row.status == "ok" and row.started_at <= row.ended_at for row in log.values()
    )
    assert sorted(step for _, step in log) == sorted(LOAD_STEPS)


def test_retried_step_preserves_earlier_files_without_counting_their_rows(
    spark, catalog
):
    def run_attempt(row_count, callback):
        load = Load(catalog, "nightly")
        df = make_input_df(
            spark, "listings_raw", [make_listing(n, n) for n in range(row_count)]
        )
        load.cover(df)
        return load.write("rows", df, then=partial(callback, load, "rows"))

    def record_counts_and_fail(load, step, df):
        load.tally(step, df)
        raise OSError("made-up failure")

    with pytest.raises(OSError):
        run_attempt(3, record_counts_and_fail)
    orphan_files = list(Path(catalog.root).rglob("*.parquet"))
    assert run_attempt(2, Load.tally).count() == run_attempt(5, Load.tally).count() == 2
    assert orphan_files and all(path.exists() for path in orphan_files)
    log = read_market_log(catalog).select("status", "rows_written")
    assert_rows_equal(log, [("failed", None), ("ok", 2)])


def test_batch_table_reads_one_committed_attempt_and_preserves_uncommitted_files(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), spark.range(0).schema)
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(9).write.options(**no_success_marker).parquet(
        str(tmp_path / "batch=0" / "try=0")
    )
    uncommitted_files = list(tmp_path.rglob("*.parquet"))
    assert table.numbers() == []

    table.append(spark.range(2), 0)
    spark.range(2).write.parquet(str(tmp_path / "batch=0" / "try=straggler"))
    assert_rows_equal(table.read(), [(0, 0), (1, 0)])
    assert uncommitted_files and all(path.exists() for path in uncommitted_files)


def test_key_violation_blocks_publishing(catalog, raw, monkeypatch):
    original_dim_host = dimensions.dim_host
    monkeypatch.setattr(
        dimensions, "dim_host", lambda staged: original_dim_host(staged).limit(3)
    )
    with pytest.raises(KeyConstraintError, match="dim_host: [0-9]+ orphans"):
        warehouse.build_warehouse(Load(catalog), *raw)
    assert catalog.tables() == {}
    assert_rows_equal(
        read_log(catalog).filter("status != 'ok'").select("step"), [("check_keys",)]
    )


def test_audit_counts_null_duplicate_and_orphan_keys(spark):
    rows = [
        make_listing(1, 1, host_id=7, last_scraped="2025-06-25"),
        make_listing(2, 2, host_id=8),
    ]
    staged = staging.stage_listings(make_input_df(spark, "listings_raw", rows))
    tables = star.build_star_tables(staged, make_input_df(spark, "weather_raw", []))
    tables["dim_host"] = tables["dim_host"].replace(8, None, "host_id")
    tables["dim_date"] = tables["dim_date"].union(tables["dim_date"])
    audit = audit_star_schema(tables).select(
        "table_name", "null_keys", "repeated_keys", "orphans"
    )
    assert_rows_equal(
        audit.filter("null_keys + repeated_keys + orphans > 0"),
        [("dim_host", 1, 0, 1), ("dim_date", 0, 1, 0)],
    )


def test_audit_detects_null_in_either_composite_fact_key_column(spark):
    staged = staging.stage_listings(
        make_input_df(spark, "listings_raw", [make_listing(1, 1), make_listing(2, 2)])
    )
    tables = star.build_star_tables(staged, make_input_df(spark, "weather_raw", []))
    facts = tables[star.FACT_TABLE]
    null_date_df = facts.withColumn("snapshot_date", lit(None).cast("date"))
    tables[star.FACT_TABLE] = facts.union(null_date_df).union(
        facts.replace(2, None, "listing_id")
    )
    audit = audit_star_schema(tables).filter(col("table_name") == star.FACT_TABLE)
    assert_rows_equal(
        audit.select("row_count", "null_keys", "repeated_keys"), [(6, 3, 1)]
    )


def test_snapshot_reload_is_atomic_and_matches_full_build(
    catalog, raw, small_dir, monkeypatch
):
    listings, weather = raw
    is_late = (col("snapshot_date") == SEPTEMBER) & (month("landed_at") == 10)
    assert not listings.filter(is_late).isEmpty()
    initial_tables = warehouse.build_warehouse(
        Load(catalog), listings.filter(~is_late), weather
    )
    published = catalog.tables()
    initial_facts = initial_tables[star.FACT_TABLE].collect()
    file_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(catalog.root).rglob("*.parquet")
    }

    original_step, failed_steps = Load.step, []

    def fail_each_step_once(load, name, step_fn):
        if name not in failed_steps:
            failed_steps.append(name)
            raise OSError("made-up failure")
        original_step(load, name, step_fn)

    monkeypatch.setattr(Load, "step", fail_each_step_once)
    while "publish" not in failed_steps:
        with pytest.raises(OSError):
            warehouse.reload_snapshot(Load(catalog, "reload"), listings, SEPTEMBER)
        assert catalog.tables() == published
    for run_id in ("reload", "again"):
        warehouse.reload_snapshot(Load(catalog, run_id), listings, SEPTEMBER)

    assert len(failed_steps) == 5
    assert_star_schema_matches_sql(catalog.spark, small_dir)
    assert {path: path.stat().st_mtime_ns for path in file_mtimes} == file_mtimes
    assert_rows_equal(initial_tables[star.FACT_TABLE].select("*"), initial_facts)
    rewritten_partitions = Path(catalog.table(star.FACT_TABLE).path).glob(
        "snapshot_date=*"
    )
    assert [partition.name for partition in rewritten_partitions] == [
        f"snapshot_date={SEPTEMBER}"
    ]


def test_out_of_order_incremental_loads_match_full_build(spark, catalog, awkward_dir):
    raw_dfs = [
        read_input(spark, awkward_dir, name) for name in ("listings_raw", "weather_raw")
    ]
    keys = {name: [link.primary_key] for name, link in star.DIMENSION_LINKS.items()}
    keys[star.FACT_TABLE] = staging.FACT_KEY

    def collect_rows_by_key(name):
        return {
            tuple(row[key] for key in keys[name]): row
            for row in catalog.read(name).collect()
        }

    update_warehouse_incrementally(
        Load(catalog), *[df.filter("hash(record_id) % 2 = 0") for df in raw_dfs]
    )
    published = catalog.tables()
    initial_rows = {name: collect_rows_by_key(name) for name in keys}
    with patch.object(Load, "publish", side_effect=OSError), pytest.raises(OSError):
        update_warehouse_incrementally(Load(catalog, "second"), *raw_dfs)
    assert catalog.tables() == published

    changes = update_warehouse_incrementally(
        Load(catalog, "second"), *raw_dfs
    ).collect()
    assert_star_schema_matches_sql(spark, awkward_dir)
    for name, row_count, inserted, updated in changes:
        old_rows, new_rows = initial_rows[name], collect_rows_by_key(name)
        assert (row_count, inserted) == (len(new_rows), len(new_rows) - len(old_rows))
        assert updated == sum(new_rows[key] != row for key, row in old_rows.items())
    assert_rows_equal(
        update_warehouse_incrementally(Load(catalog), *raw_dfs),
        [(*row[:2], 0, 0) for row in changes],
    )


def test_weather_backfill_links_unmatched_facts_and_preserves_existing_days(
    spark, catalog
):
    days = [date(2025, 6, n) for n in range(1, 7)]
    period = {"start_date": days[0], "end_date": days[5]}
    markets = make_input_df(
        spark, "markets", [{"market_id": n, **POINT, **period} for n in (1, 2)]
    )
    listings = [
        make_listing(n, n, [JUNE, JULY][n % 2], last_scraped=str(day))
        for n, day in enumerate(days)
    ]
    existing_weather = make_input_df(
        spark, "weather_raw", [weather_row(1, days[3], temp_mean_c=9.0)]
    )
    warehouse.build_warehouse(
        Load(catalog), make_input_df(spark, "listings_raw", listings), existing_weather
    )

    payload = {
        "time": [str(days[n]) for n in (0, 1, 1, 3)],
        "temperature_2m_mean": [1, 7, 2, 0],
    }
    responses = [
        make_weather_response(1, payload, start_date=days[0], end_date=days[3]),
        make_weather_response(2, payload, market_id=2, **period),
        make_weather_response(3, market_id=2, failure="timeout", **period),
    ]
    recordings = make_input_df(spark, "weather_responses", responses)
    replay_kwargs = {"transport": replay_transport, "recordings": recordings}
    assert_rows_equal(
        backfill_weather_gaps(Load(catalog), markets, **replay_kwargs),
        [
            (1, days[0], days[2], 1, "ok", 2, 1, 2, 1, 1.5),
            (1, days[4], days[5], None, "unanswered", 0, 2, 0, 2, None),
            (2, days[0], days[5], 3, "timeout", 0, 6, 0, 0, None),
        ],
    )
    first_run = {
        name: catalog.read(name)
        for name in (star.FACT_TABLE, "dim_weather", "dim_date")
    }
    assert_rows_equal(
        first_run["dim_weather"].select("temp_mean_c"), [(1.0,), (2.0,), (9.0,)]
    )
    backfill_weather_gaps(Load(catalog), markets, **replay_kwargs)
    for name, df in first_run.items():
        assert_rows_equal(catalog.read(name), df)


def test_reload_facts_applies_late_rows_for_one_snapshot_only(spark, catalog):
    initial_rows = [
        make_listing(1, 1, JUNE, price="$1"),
        make_listing(2, 1, JULY, price="$2"),
    ]
    late_rows = [
        make_listing(3, 1, JUNE, price="$3"),
        make_listing(4, 1, JULY, price="$4"),
        make_listing(5, 2, JULY),
    ]
    all_listings = make_input_df(spark, "listings_raw", initial_rows + late_rows)
    warehouse.publish_facts(
        Load(catalog), make_input_df(spark, "listings_raw", initial_rows), ["price"]
    )

    warehouse.reload_facts(Load(catalog), all_listings)
    assert_rows_equal(
        spark.table(star.FACT_TABLE), [(1, JUNE, 1), (1, JULY, 4), (2, JULY, None)]
    )
    warehouse.reload_facts(Load(catalog), all_listings, JUNE)
    assert_rows_equal(
        spark.table(star.FACT_TABLE), [(1, JUNE, 3), (1, JULY, 4), (2, JULY, None)]
    )
    assert_rows_equal(read_log(catalog).select("rows_written"), [(2,), (2,), (1,)])


def test_staging_rerun_overwrites_tables(catalog, raw, tmp_path):
    (listings, weather), export_dir = raw, str(tmp_path / "csv")
    for _ in range(2):
        staged = warehouse.load_staged_listings(catalog, listings)
        warehouse.load_staged_weather(catalog, weather, export_dir)
    after_empty_run = warehouse.load_staged_weather(
        catalog, weather.limit(0), export_dir
    )
    assert (staged.count(), after_empty_run.count()) == (
        listings.count(),
        weather.count(),
    )


def test_staging_raises_on_missing_feed_column(spark, raw, tmp_path):
    raw[0].drop("beds").write.parquet(str(tmp_path / "listings_raw.parquet"))
    with pytest.raises(ValueError, match="beds"):
        queries.stage_listings(spark, str(tmp_path))


def test_host_merge_is_atomic_and_idempotent(spark, catalog, small_dir):
    layers = Layers(spark, small_dir)
    catalog.replace(dim_host=layers.table("stored_hosts"))
    with pytest.raises(PySparkException):
        merges.merge_hosts(catalog, failing(layers.staged, "host_name"))
    assert_rows_equal(catalog.read("dim_host"), layers.table("stored_hosts"))

    first_run, second_run = (
        merges.merge_hosts(catalog, layers.staged) for _ in range(2)
    )
    assert_rows_equal(second_run.drop("action"), first_run.drop("action"))
    assert_rows_equal(
        second_run.select("action").distinct(), [("kept",), ("unchanged",)]
    )
    assert catalog.read("dim_host").columns == layers.table("stored_hosts").columns


def test_weather_merge_preserves_keys_and_reports_rejections(
    spark, catalog, awkward_dir
):
    layers = Layers(spark, awkward_dir)
    existing_df = dimensions.dim_weather(layers.weather_days)
    catalog.replace(dim_weather=existing_df)
    responses = layers.table("weather_responses")
    first_run, second_run = (merges.merge_weather(catalog, responses) for _ in range(2))
    keys = ["weather_id", *staging.WEATHER_DAY_KEY]
    assert existing_df.select(keys).subtract(first_run.select(keys)).isEmpty()
    assert_rows_equal(second_run.drop("action"), first_run.drop("action"))
    assert catalog.read("dim_weather").columns == existing_df.columns
    rejected_df = catalog.read("rejected_responses")
    assert_rows_equal(rejected_df.select("response_id"), [(n,) for n in range(1, 6)])


def test_each_record_is_either_accepted_or_quarantined_unchanged(
    spark, catalog, awkward_dir
):
    records = read_input(spark, awkward_dir, "listings_raw")
    rejected_df = rules.quarantine(
        catalog, "listings", records, rules.get_listing_rules()
    )
    assert_rows_equal(
        catalog.read("listings_accepted").union(rejected_df.drop("rules")),
        records.distinct(),
    )


def test_dashboard_refresh_exposes_reports_to_sql(spark, small_dir):
    queries.dashboard_refresh(spark, small_dir)
    for name in (
        "neighbourhood_distribution",
        "neighbourhood_quality",
        "monthly_weather",
        "weather_rating_correlation",
    ):
        assert_matches_sql(spark.table(name), statement("reports", name), small_dir)


def test_reports_on_published_star_schema_match_reference_sql(catalog, raw, small_dir):
    tables = warehouse.build_warehouse(Load(catalog), *raw)
    star_df = tables[star.STAR_VIEW]
    weather_df = tables["dim_weather"]
    reports = {
        "neighbourhood_distribution": neighbourhoods.distribution(star_df),
        "segment_summary": supply.segment_summary(star_df),
        "weather_rating_correlation": correlation.weather_rating_correlation(
            star_df, weather_df
        ),
        "within_listing_weather_effect": correlation.compute_within_listing_effect(
            star_df, weather_df
        ),
    }
    for name, report in reports.items():
        assert_matches_sql(report, statement("reports", name), small_dir)


def test_archive_resumes_and_uses_latest_successful_download(
    spark, tmp_path, monkeypatch
):
    def make_download(file_id, day, ids, **overrides):
        text = make_csv_text([{"id": str(n)} for n in ids])
        return make_listing_file(
            file_id, text, fetched_at=NOON.replace(day=day), **overrides
        )

    initial_files = [
        make_download(5, 1, [1, 2]),
        make_download(6, 1, [3], snapshot_date=JULY),
    ]
    late_files = [
        make_download(1, 2, [4, 4]),
        make_download(2, 3, [5], http_status=500),
        make_download(3, 2, [], snapshot_date=JULY),
    ]
    all_files = make_input_df(spark, "listing_files", initial_files + late_files)
    archive = ListingArchive(spark, str(tmp_path))
    archive.add_unseen(make_input_df(spark, "listing_files", initial_files))

    original_append = BatchTable.append

    def fail_on_ledger_append(table, df, batch_number):
        is_ledger = "rows_loaded" in df.columns
        return original_append(
            table, failing(df, "status") if is_ledger else df, batch_number
        )

    with monkeypatch.context() as patcher, pytest.raises(PySparkException):
        patcher.setattr(BatchTable, "append", fail_on_ledger_append)
        archive.add_unseen(all_files)
    assert_rows_equal(archive.current_records().select("id"), [(1,), (2,), (3,)])

    assert archive.add_unseen(all_files) is not None
    assert archive.add_unseen(all_files) is None
    assert_rows_equal(archive.current_records().select("id"), [(4,), (4,)])
    assert_rows_equal(archive.current_files().select("file_id"), [(1,), (3,)])
    assert archive.ledger().count() == 5


def test_late_arriving_stale_rows_do_not_rewrite_facts(spark, catalog):
    def run_incremental_load(*record_ids):
        common_fields = {"host_id": 1, "last_scraped": str(JUNE)}
        listings = [
            make_listing(n, 1, host_name=str(n), price=f"${n}", **common_fields)
            for n in record_ids
        ]
        weather = [weather_row(n, JUNE, temp_mean_c=float(n)) for n in record_ids]
        raw_dfs = make_input_df(spark, "listings_raw", listings), make_input_df(
            spark, "weather_raw", weather
        )
        return update_warehouse_incrementally(Load(catalog), *raw_dfs)

    run_incremental_load(5)
    files = catalog.read(star.FACT_TABLE).inputFiles()
    assert_rows_equal(
        run_incremental_load(5, 3),
        [(name, 1, 0, 0) for name in (*star.DIMENSION_LINKS, star.FACT_TABLE)],
    )
    assert catalog.read(star.FACT_TABLE).inputFiles() == files
