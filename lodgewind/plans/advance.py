"""Scheduled incremental load: apply newly landed records to the published star schema.

The staging tables track what has been loaded. They are published atomically with the star schema,
so an interrupted run leaves both unchanged and the next run reprocesses the same rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_if, expr, isnull, struct

from lodgewind.operators.columns import union_by_name
from lodgewind.operators.joins import KeySet, upsert
from lodgewind.operators.ranking import get_latest_records
from lodgewind.plans.load import Load
from lodgewind.plans.warehouse import (
    KEY_AUDIT,
    STAGED_LISTINGS,
    STAGED_WEATHER,
    check_and_publish,
)
from lodgewind.runtime import checkpoint_with_metrics
from lodgewind.sources.catalog import StoredTable
from lodgewind.warehouse import dimensions, staging, star
from lodgewind.warehouse.star import FACT_TABLE, DIMENSION_LINKS


def _merged(existing: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    return upsert(
        existing, changes, keys, [name for name in existing.columns if name not in keys]
    )


def extend_calendar(
    calendar: DataFrame, dates: DataFrame, hemisphere: str
) -> DataFrame:
    """Build a date dimension covering the existing `calendar` and the single-column `dates`."""
    existing_dates = calendar.select(col("full_date").alias("last_scraped"))
    return dimensions.dim_date(existing_dates, dates.toDF("date"), hemisphere)


def apply_changes(
    load: Load,
    existing: Mapping[str, DataFrame],
    dimension_rows: Mapping[str, DataFrame],
    wide_facts: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Upsert dimension and fact rows into the `existing` star schema, then validate and publish it.

    Backfills `weather_id` on existing facts whose weather has just arrived. Only affected snapshots
    are rewritten. Returns the written DataFrames by table name, with each row's `action`.
    """
    merged_dimensions = {
        name: _merged(existing[name], df, [DIMENSION_LINKS[name].primary_key])
        for name, df in dimension_rows.items()
    }
    written = load.write_together("load_dimensions", merged_dimensions)
    dim_weather = written["dim_weather"]

    missing_weather = existing[FACT_TABLE].filter("weather_id IS NULL")
    with_weather = star.attach_weather(
        missing_weather, dim_weather.filter("action = 'inserted'"), "weather_id"
    )
    facts = with_weather.filter("weather_id IS NOT NULL")
    if wide_facts is not None:
        backfill_only = facts.join(wide_facts, list(staging.FACT_KEY), "anti")
        facts = star.fact_listings(wide_facts, dim_weather).unionByName(backfill_only)
    facts, metrics = checkpoint_with_metrics(
        facts, days=collect_set(expr("string(snapshot_date)"))
    )
    affected_snapshots = existing[FACT_TABLE].filter(
        col("snapshot_date").isin(metrics["days"])
    )
    merged_facts = _merged(affected_snapshots, facts, list(staging.FACT_KEY))
    written[FACT_TABLE] = load.write(FACT_TABLE, merged_facts, "load_fact")

    updated_tables = {
        name: load.revise(name, StoredTable.laid_over, ["action"]) for name in written
    }
    check_and_publish(load, {**existing, **updated_tables})
    return written


def _filter_stale_rows(
    incoming: DataFrame,
    existing: DataFrame,
    keys: list[str],
    version_cols: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Return the latest `incoming` row for each key, unless `existing` has a newer version.

    Reads only the key and version columns of `existing`, which soon outgrows `incoming`.
    """
    versions = get_latest_records(existing, keys, version_cols).select(
        *keys, struct(*version_cols).alias("_known")
    )
    return (
        get_latest_records(incoming, keys, version_cols)
        .join(versions, keys, "left")
        .filter(isnull("_known") | (struct(*version_cols) >= col("_known")))
        .select(incoming.columns)
    )


def _apply_new_rows(
    load: Load,
    existing: Mapping[str, DataFrame],
    new_rows: Mapping[str, DataFrame],
    hemisphere: str,
) -> dict[str, DataFrame]:
    listings, weather = load.write_together("stage_new_rows", new_rows).values()
    for name in new_rows:
        load.revise(name, StoredTable.added_to)

    # A late-arriving row may be older than the stored version of its host, fact or weather day.
    staged_listings = existing[STAGED_LISTINGS]
    hosts = _filter_stale_rows(
        listings, staged_listings, ["host_id"], dimensions.HOST_VERSION_COLUMNS
    )
    scrapes = _filter_stale_rows(listings, staged_listings, ["id", "snapshot_date"])
    readings = _filter_stale_rows(
        weather, existing[STAGED_WEATHER], ["market_id", "date"]
    )

    dates = listings.select("last_scraped").union(weather.select("date"))
    dimension_rows = {
        "dim_host": dimensions.dim_host(hosts),
        "dim_property": dimensions.dim_property(listings),
        "dim_location": dimensions.dim_location(listings),
        "dim_date": extend_calendar(existing["dim_date"], dates, hemisphere),
        "dim_weather": dimensions.dim_weather(staging.weather_days(readings)),
    }
    return apply_changes(
        load, existing, dimension_rows, staging.build_wide_facts(scrapes)
    )


def update_warehouse_incrementally(
    load: Load,
    listings_raw: DataFrame,
    weather_raw: DataFrame,
    hemisphere: str = "south",
) -> DataFrame:
    """Incrementally update a possibly empty warehouse to match a full rebuild from the raw tables.

    Returns each star schema table's `row_count` and the number of rows this run `inserted` and
    `updated`. A run without new rows writes only its log entry.
    """
    staged = {
        STAGED_LISTINGS: staging.stage_listings(listings_raw),
        STAGED_WEATHER: staging.stage_weather(weather_raw),
    }
    existing = {name: table.read() for name, table in load.catalog.tables().items()}
    if FACT_TABLE in existing:
        new_ids = {
            name: KeySet(
                df.select("record_id").join(existing[name], "record_id", "anti")
            )
            for name, df in staged.items()
        }
        if all(ids.is_empty for ids in new_ids.values()):
            load.step("stage_new_rows", lambda: 0)
            row_counts = existing[KEY_AUDIT].select("table_name", "row_count")
            return row_counts.selectExpr("*", "0L AS inserted", "0L AS updated")
        new_rows = {name: new_ids[name].find_in(df) for name, df in staged.items()}
    else:
        existing = {name: df.limit(0) for name, df in staged.items()}
        existing |= star.build_star_tables(*existing.values())
        new_rows = staged

    written = _apply_new_rows(load, existing, new_rows, hemisphere)
    action_counts = (
        union_by_name(
            df.selectExpr(f"'{name}' AS table_name", "action")
            for name, df in written.items()
        )
        .groupBy("table_name")
        .agg(
            *[
                count_if(col("action") == action).alias(action)
                for action in ("inserted", "updated")
            ]
        )
    )
    row_counts = load.catalog.read(KEY_AUDIT).select("table_name", "row_count")
    return row_counts.join(action_counts, "table_name", "left").fillna(0)
