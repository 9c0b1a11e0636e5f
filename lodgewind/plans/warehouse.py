"""Warehouse loads: staging, full builds and single-snapshot reloads."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lodgewind.plans.load import Load
from lodgewind.quality.keys import audit_star_schema, require_sound_keys
from lodgewind.runtime import run_concurrently
from lodgewind.schemas import RATING, STAGED_LISTING_TYPES, to_ddl
from lodgewind.sources.catalog import Catalog, StoredTable
from lodgewind.sources.csv_files import read_csv, write_if_nonempty
from lodgewind.warehouse import dimensions, staging, star
from lodgewind.warehouse.star import FACT_TABLE

STAGED_LISTINGS = "staged_listings"
STAGED_WEATHER = "staged_weather"
KEY_AUDIT = "key_audit"

# Default non-key columns for a standalone fact table (one without dimensions).
CORE_FACT_COLUMNS = ("record_id", "market_id", "host_id", "price", RATING)


def load_staged_listings(catalog: Catalog, listings_raw: DataFrame) -> DataFrame:
    """Overwrite the listings staging table with the typed raw rows and return it."""
    schema = StructType.fromDDL(to_ddl(STAGED_LISTING_TYPES))
    catalog.replace(
        **{STAGED_LISTINGS: staging.stage_listings(listings_raw).to(schema)}
    )
    return catalog.read(STAGED_LISTINGS)


def load_staged_weather(
    catalog: Catalog, weather_raw: DataFrame, csv_path: str
) -> DataFrame:
    """Export raw weather as CSV, overwrite the staging table from it and return the table.

    If the input is empty, nothing is written and the table is unchanged.
    """
    weather = staging.stage_weather(weather_raw)
    if write_if_nonempty(weather, csv_path):
        catalog.replace(
            **{STAGED_WEATHER: read_csv(catalog.spark, csv_path, weather.schema)}
        )
    table = catalog.tables().get(STAGED_WEATHER)
    return table.read() if table else weather


def create_views(catalog: Catalog) -> dict[str, DataFrame]:
    """Register the warehouse tables and star view as temp views and return them by name."""
    tables = catalog.create_views()
    tables[star.STAR_VIEW] = star.star_view(tables)
    tables[star.STAR_VIEW].createOrReplaceTempView(star.STAR_VIEW)
    return tables


def check_and_publish(
    load: Load, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish the load's drafts if `tables` pass key validation; see `create_views`."""
    load.write(
        KEY_AUDIT, audit_star_schema(tables), "check_keys", then=require_sound_keys
    )
    load.step("publish", load.publish)
    return create_views(load.catalog)


def build_warehouse(
    load: Load,
    listings_raw: DataFrame,
    weather_raw: DataFrame,
    hemisphere: str = "south",
) -> dict[str, DataFrame]:
    """Stage the raw tables, build the star schema and publish it if key validation passes.

    Returns the published tables and star view by name, and registers temp views with those names.
    These include `key_audit`, which holds row counts and fact reference counts for each table.
    Steps use the names that the log reports expect and are logged per market and snapshot.
    """

    def write_with_row_counts(table: str, df: DataFrame, step: str) -> DataFrame:
        return load.write(table, df, step, then=partial(load.tally, step))

    load.cover(listings_raw)
    count_listings = partial(load.tally, "ingest_listings", listings_raw)
    weather = staging.stage_weather(weather_raw)
    listings = staging.stage_listings(listings_raw)
    staging_tasks = {
        "weather": partial(load.write, STAGED_WEATHER, weather, "ingest_weather"),
        "count": partial(load.step, "ingest_listings", count_listings),
        "listings": partial(
            write_with_row_counts, STAGED_LISTINGS, listings, "stage_listings"
        ),
    }
    weather, _, listings = run_concurrently(load.catalog.spark, staging_tasks).values()
    dimension_tables = star.build_all_dimensions(listings, weather, hemisphere)
    tables = load.write_together("load_dimensions", dimension_tables)
    facts = star.fact_listings(
        staging.build_wide_facts(listings), tables["dim_weather"]
    )
    tables[FACT_TABLE] = write_with_row_counts(FACT_TABLE, facts, "load_fact")
    return check_and_publish(load, tables)


def load_facts(load: Load, listings_raw: DataFrame, weather_raw: DataFrame) -> None:
    """Run a minimal sequential load: staged listings, hosts, weather, then facts."""
    staged = load.write(
        STAGED_LISTINGS, staging.stage_listings(listings_raw), "stage_listings"
    )
    load.write("dim_host", dimensions.dim_host(staged))
    weather = load.write(
        "dim_weather", dimensions.dim_weather(staging.weather_days(weather_raw))
    )
    load.write(
        FACT_TABLE, star.fact_listings(staging.build_wide_facts(staged), weather)
    )
    load.publish()


def replace_snapshots(load: Load, table: str, df: DataFrame) -> DataFrame:
    """Return a draft of `table` in which `df` replaces the matching snapshot partitions.

    Published files are not modified, so readers see the change only once the load is published.
    """
    load.write(table, df, f"reload_{table}")
    return load.revise(table, StoredTable.laid_over)


def _build_standalone_facts(
    listings_raw: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return staging.build_wide_facts(staging.stage_listings(listings_raw)).select(
        *columns
    )


def publish_facts(
    load: Load, listings_raw: DataFrame, columns: Sequence[str] = CORE_FACT_COLUMNS
) -> DataFrame:
    """Publish a fact table without dimensions, register it as a temp view and return it."""
    stored = load.write(
        FACT_TABLE, _build_standalone_facts(listings_raw, [*staging.FACT_KEY, *columns])
    )
    load.publish()
    stored.createOrReplaceTempView(FACT_TABLE)
    return stored


def reload_facts(
    load: Load, listings_raw: DataFrame, snapshot_date: date | None = None
) -> DataFrame:
    """Reload one snapshot (default: latest) of the `publish_facts` table and return the table."""
    snapshot_date = snapshot_date or listings_raw.agg(F.max("snapshot_date")).first()[0]
    facts = _build_standalone_facts(
        listings_raw, load.catalog.table(FACT_TABLE).schema.names
    )
    stored = replace_snapshots(
        load, FACT_TABLE, facts.filter(col("snapshot_date") == snapshot_date)
    )
    load.publish()
    stored.createOrReplaceTempView(FACT_TABLE)
    return stored


def reload_snapshot(
    load: Load, listings_raw: DataFrame, snapshot_date: date, hemisphere: str = "south"
) -> dict[str, DataFrame]:
    """Reload one snapshot of an existing warehouse, for example to include late-arriving rows.

    The listing dimensions depend on all snapshots and are rebuilt. In the staging and fact tables,
    only this snapshot's partition is rewritten. All changes are published atomically, and only if
    key validation passes.
    """
    incoming = staging.stage_listings(
        listings_raw.filter(col("snapshot_date") == snapshot_date)
    )
    if incoming.isEmpty():
        raise ValueError(f"there are no raw rows for the snapshot of {snapshot_date}")

    staged = replace_snapshots(load, STAGED_LISTINGS, incoming)
    weather = load.catalog.read("dim_weather")
    dimension_tables = star.build_listing_dimensions(staged, weather, hemisphere)
    tables = load.write_together("load_dimensions", dimension_tables)
    snapshot_facts = staging.build_wide_facts(
        staged.filter(col("snapshot_date") == snapshot_date)
    )
    facts = replace_snapshots(
        load, FACT_TABLE, star.fact_listings(snapshot_facts, weather)
    )
    return check_and_publish(
        load, {**tables, "dim_weather": weather, FACT_TABLE: facts}
    )
