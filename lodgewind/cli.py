"""Download, load and analyse short-term rental listings and daily weather."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lodgewind.functions.dates import SEASONS
from lodgewind.operators.columns import union_by_name
from lodgewind.plans import (
    dashboard,
    deliver,
    download,
    ingest,
    merges,
    study,
    warehouse,
)
from lodgewind.plans.advance import update_warehouse_incrementally
from lodgewind.plans.archive import ListingArchive
from lodgewind.plans.audit import audit_loads
from lodgewind.plans.gaps import backfill_weather_gaps
from lodgewind.plans.load import Load, read_log
from lodgewind.plans.stored_files import ingest_stored_files
from lodgewind.registry import all_queries
from lodgewind.session import build_session
from lodgewind.sources.catalog import Catalog
from lodgewind.sources.csv_files import write_csv
from lodgewind.sources.fetch import summarise_fetch_status
from lodgewind.sources.inputs import read_checked_input, stream_input
from lodgewind.streaming import aggregates, corrections, feeds
from lodgewind.warehouse import staging, star

# Maps each streaming job's name to its builder and source tables.
STREAMS = {
    "ingest_downloads": (feeds.ingest_downloads, ["listing_files"]),
    "stage_records": (feeds.stage_records, ["listings_raw"]),
    "current_listings": (aggregates.current_listings, ["listings_raw"]),
    "scrape_progress": (aggregates.scrape_progress, ["listings_raw"]),
    "monthly_weather": (aggregates.monthly_weather, ["weather_raw"]),
    "neighbourhood_ratings": (corrections.neighbourhood_ratings, ["listings_raw"]),
    "price_alerts": (corrections.price_alerts, ["listings_raw"]),
    "listing_weather": (corrections.listing_weather, ["listings_raw", "weather_raw"]),
}

_DIRECTORY_ARGS = {
    "data_dir": "the folder of input tables",
    "files_dir": "the folder of stored listing and weather files",
    "warehouse": "the warehouse's folder",
    "out_dir": "the folder to write to",
}


def _read_inputs(
    spark: SparkSession, args: Namespace, *table_names: str
) -> list[DataFrame]:
    return [read_checked_input(spark, args.data_dir, name) for name in table_names]


def _create_load(spark: SparkSession, args: Namespace) -> Load:
    load = Load(Catalog(spark, args.warehouse), args.run_id)
    print(f"run {load.run_id}, attempt {load.attempt}")
    return load


def _read_sources(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    markets = read_checked_input(spark, args.data_dir, "markets")
    return markets, download.read_snapshot_list(spark, args.snapshots)


def _run_download(spark: SparkSession, args: Namespace) -> DataFrame:
    """Download each market's weather and the listed snapshots to the input directory."""
    markets, snapshots = _read_sources(spark, args)
    weather = download.download_weather(
        markets, args.endpoint, args.data_dir, tasks=args.tasks
    )
    listings = download.download_listings(snapshots, args.data_dir, tasks=args.tasks)
    return union_by_name(
        summarise_fetch_status(
            downloads.withColumn("kind", lit(kind)), ["kind", "market_id"]
        )
        for kind, downloads in {"weather": weather, "listings": listings}.items()
    )


def _run_download_and_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Download and ingest in one run, then export the weather and listings CSVs."""
    return download.download_and_ingest(
        *_read_sources(spark, args),
        args.endpoint,
        args.data_dir,
        args.out_dir,
        tasks=args.tasks,
    )


def _run_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the downloads into one weather CSV and one combined listings CSV."""
    return ingest.ingest(
        *_read_inputs(spark, args, "weather_responses", "listing_files"), args.out_dir
    )


def _run_ingest_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest a directory of stored files into one listings table and one weather table."""
    return ingest_stored_files(Catalog(spark, args.out_dir), args.files_dir)


def _run_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive new listing downloads. Each snapshot's latest valid file is its current version."""
    archive = ListingArchive(spark, args.out_dir)
    archive.add_unseen(*_read_inputs(spark, args, "listing_files"))
    return archive.current_summary()


def _run_raw_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append records from new downloads to the raw tables in the same directory."""
    downloads = _read_inputs(spark, args, "weather_responses", "listing_files")
    return deliver.deliver(*downloads, args.data_dir)


def _run_build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build, validate and publish the star schema from the raw tables."""
    raw = _read_inputs(spark, args, "listings_raw", "weather_raw")
    return warehouse.build_warehouse(_create_load(spark, args), *raw, args.hemisphere)[
        warehouse.KEY_AUDIT
    ]


def _run_incremental_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally load new raw rows into the star schema and report change counts."""
    raw = _read_inputs(spark, args, "listings_raw", "weather_raw")
    return update_warehouse_incrementally(
        _create_load(spark, args), *raw, args.hemisphere
    )


def _run_weather_backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the warehouse's missing weather days and link unmatched facts to them."""
    (markets,) = _read_inputs(spark, args, "markets")
    load = _create_load(spark, args)
    return backfill_weather_gaps(
        load, markets, args.endpoint, hemisphere=args.hemisphere
    )


def _run_audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the audit reports on the warehouse's load log."""
    return audit_loads(
        Catalog(spark, args.warehouse), *_read_inputs(spark, args, "listings_raw")
    )


def _run_reload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reload one snapshot into an existing warehouse."""
    (listings,) = _read_inputs(spark, args, "listings_raw")
    load = _create_load(spark, args)
    tables = warehouse.reload_snapshot(
        load, listings, args.snapshot_date, args.hemisphere
    )
    return tables[warehouse.KEY_AUDIT]


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge updates into an existing host or weather dimension and report row counts by action."""
    catalog = Catalog(spark, args.warehouse)
    if args.name == "hosts":
        staged = staging.stage_listings(*_read_inputs(spark, args, "listings_raw"))
        merged = merges.merge_hosts(catalog, staged)
    else:
        merged = merges.merge_weather(
            catalog, *_read_inputs(spark, args, "weather_responses")
        )
    return merged.groupBy("action").count()


def _run_study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the warehouse from the downloads and analyse ratings against temperature."""
    downloads = _read_inputs(spark, args, "listing_files", "weather_responses")
    return study.run_study(_create_load(spark, args), *downloads, args.hemisphere)


def _run_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the dashboard's report tables and publish them to the warehouse."""
    catalog = Catalog(spark, args.warehouse)
    facts = staging.build_wide_facts(catalog.read(warehouse.STAGED_LISTINGS))
    weather = catalog.read("dim_weather")
    reports = dashboard.refresh_dashboard(
        catalog, facts, weather, *_read_inputs(spark, args, "markets")
    )
    return reports[dashboard.HEADLINES_TABLE]


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement against the warehouse's tables, star_view and load_log."""
    catalog = Catalog(spark, args.warehouse)
    if catalog.create_views().keys() >= {star.FACT_TABLE, *star.DIMENSION_LINKS}:
        warehouse.create_views(catalog)
    read_log(catalog).createOrReplaceTempView("load_log")
    return spark.sql(args.statement)


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job, resuming from any saved state in its output directory."""
    build_job, tables = STREAMS[args.name]
    job = build_job(
        *[stream_input(spark, args.data_dir, table) for table in tables], args.out_dir
    )
    if args.every is None:
        return job.catch_up()
    job.start(args.every).awaitTermination()
    return job.result()


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the registered queries shown by `list`."""
    return all_queries()[args.name].run(spark, args.data_dir)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lodgewind", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Show the ready-made queries.").set_defaults(
        run=None
    )

    def add_command(
        name: str, handler: Callable, *dir_args: str, choices: Sequence[str] = ()
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        if choices:
            command.add_argument(
                "name", choices=choices, metavar="name", help=", ".join(choices)
            )
        for dir_arg in dir_args:
            command.add_argument(dir_arg, help=_DIRECTORY_ARGS[dir_arg])
        command.add_argument(
            "--output", help="write the result here instead of showing its top"
        )
        command.add_argument("--format", choices=["parquet", "csv"], default="parquet")
        return command

    def add_download_command(name: str, handler: Callable, *dir_args: str) -> None:
        command = add_command(name, handler, "data_dir", *dir_args)
        command.add_argument(
            "snapshots", help="a CSV of market_id, snapshot_date and url"
        )
        command.add_argument("endpoint", help="the address of the weather archive")
        command.add_argument(
            "--tasks", type=int, help="the most requests under way at a time"
        )

    def add_load_command(name: str, handler: Callable) -> ArgumentParser:
        command = add_command(name, handler, "data_dir", "warehouse")
        command.add_argument(
            "--run-id", help="take up this failed run where it stopped"
        )
        command.add_argument(
            "--hemisphere", choices=SEASONS, default="south", help="for seasons"
        )
        return command

    add_download_command("download", _run_download)
    add_command("ingest", _run_ingest, "data_dir", "out_dir")
    add_download_command("gather", _run_download_and_ingest, "out_dir")
    add_command("ingest-files", _run_ingest_files, "files_dir", "out_dir")
    add_command("archive", _run_archive, "data_dir", "out_dir")
    add_command("deliver", _run_raw_load, "data_dir")
    add_load_command("build", _run_build)
    add_load_command("advance", _run_incremental_load)
    add_load_command("close-gaps", _run_weather_backfill).add_argument(
        "endpoint", help="the weather archive"
    )
    add_command("audit", _run_audit, "data_dir", "warehouse")
    add_load_command("reload", _run_reload).add_argument(
        "snapshot_date", type=date.fromisoformat
    )
    add_command("merge", _merge, "data_dir", "warehouse", choices=["hosts", "weather"])
    add_load_command("study", _run_study)
    add_command("dashboard", _run_dashboard, "data_dir", "warehouse")
    add_command("sql", _run_sql, "warehouse").add_argument("statement")
    stream_command = add_command(
        "stream", _run_stream, "data_dir", "out_dir", choices=list(STREAMS)
    )
    stream_command.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )
    add_command("query", _run_query, "data_dir", choices=list(all_queries()))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. `argv` defaults to the process's command-line arguments."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in all_queries().items():
            print(f"{name:40}{query.run.__doc__}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("lodgewind").setLevel(logging.INFO)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if args.output is None:
        result.show(truncate=60)
    elif args.format == "csv":
        write_csv(result, args.output, overwrite=False)
    else:
        result.write.parquet(args.output)
