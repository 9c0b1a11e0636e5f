"""End-to-end CLI tests, from argument parsing to stored results."""

import pytest
from pyspark.errors import AnalysisException

from lodgewind.cli import main
from lodgewind.registry import all_queries
from lodgewind.statements import statement
from tests.builders import JUNE, POINT, make_input_df
from tests.compare import assert_matches_sql, assert_rows_equal


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_dashboard_and_sql_commands_read_built_warehouse(
    spark, small_dir, tmp_path, capsys
):
    warehouse = str(tmp_path / "warehouse")
    output = str(tmp_path / "headlines")
    main(["build", small_dir, warehouse])
    main(["dashboard", small_dir, warehouse])
    main(["sql", warehouse, "SELECT * FROM market_headlines", "--output", output])
    headlines = spark.read.parquet(output)
    assert_matches_sql(headlines, statement("plans", "dashboard_refresh"), small_dir)
    main(["sql", warehouse, "SELECT step FROM load_log"])
    assert "check_keys" in capsys.readouterr().out


def test_merge_and_reload_keep_warehouse_consistent(spark, small_dir, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    output = str(tmp_path / "actions")
    main(["build", small_dir, warehouse])
    main(["merge", "hosts", small_dir, warehouse, "--output", output])
    assert_rows_equal(spark.read.parquet(output).select("action"), [("unchanged",)])
    main(["merge", "weather", small_dir, warehouse])
    main(["reload", small_dir, warehouse, str(JUNE)])
    weather_df = spark.table("dim_weather").drop("weather_id")
    expected_sql = f"SELECT * EXCLUDE (response_id, action) FROM ({statement('plans', 'merge_weather')})"
    assert_matches_sql(weather_df, expected_sql, small_dir)


def test_archive_is_idempotent(spark, small_dir, tmp_path):
    outputs = [str(tmp_path / name) for name in ("first", "second")]
    for output in outputs:
        main(["archive", small_dir, str(tmp_path / "archive"), "--output", output])
    first, second = map(spark.read.parquet, outputs)
    assert not first.isEmpty()
    assert_rows_equal(second, first)


def test_gather_reports_fetch_errors(spark, tmp_path):
    data_dir, exports, output = (
        str(tmp_path / name) for name in ("data", "exports", "outcomes")
    )
    market = {"market_id": 4, **POINT, "start_date": JUNE, "end_date": JUNE}
    make_input_df(spark, "markets", [market]).write.parquet(
        f"{data_dir}/markets.parquet"
    )
    # The URLs are placeholders, and their scheme is rejected before any connection is attempted.
    snapshots = tmp_path / "snapshots.csv"
    snapshots.write_bytes(
        b"market_id,snapshot_date,url\r\n4,2025-06-25,ftp://rentals.example\r\n"
    )
    main(
        [
            "gather",
            data_dir,
            exports,
            str(snapshots),
            "ftp://weather.example",
            "--output",
            output,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output).select("kind", "market_id", "status", "rows_loaded"),
        [("weather", 4, "error", 0), ("listings", 4, "error", 0)],
    )


def test_query_does_not_overwrite_existing_output_directory(spark, small_dir, tmp_path):
    command = [
        "query",
        "dim_date",
        small_dir,
        "--format",
        "csv",
        "--output",
        str(tmp_path / "out"),
    ]
    main(command)
    assert list((tmp_path / "out").glob("*.csv"))
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)


def test_stream_processes_available_data_and_stops(spark, small_dir, tmp_path, capsys):
    main(["stream", "price_alerts", small_dir, str(tmp_path)])
    assert "change_ratio" in capsys.readouterr().out
    assert not spark.streams.active
