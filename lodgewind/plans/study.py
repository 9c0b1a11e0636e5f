"""End-to-end pipeline from downloads to the rating-temperature correlation by neighbourhood."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from lodgewind.operators.joins import lookup
from lodgewind.plans.ingest import get_source_outcomes
from lodgewind.plans.load import Load
from lodgewind.plans.warehouse import build_warehouse
from lodgewind.reports.correlation import build_neighbourhood_overview
from lodgewind.sources.downloads import get_loaded_records
from lodgewind.sources.listing_files import decode_listing_files
from lodgewind.sources.weather_responses import decode_weather_responses
from lodgewind.warehouse.star import FACT_TABLE

REPORT_TABLE = "neighbourhood_correlation"
OUTCOMES_TABLE = "download_outcomes"


def _to_raw_records(decoded: DataFrame, id_column: str) -> DataFrame:
    """Return the loaded records with a `record_id` that orders them for deduplication.

    The highest download ID takes precedence, then the last position within that download.
    """
    return get_loaded_records(decoded).withColumn(
        "record_id", struct(id_column, "position")
    )


def _build_report(warehouse: dict[str, DataFrame]) -> DataFrame:
    facts = lookup(warehouse[FACT_TABLE], warehouse["dim_location"], ["location_id"])
    return build_neighbourhood_overview(facts, warehouse["dim_weather"])


def run_study(
    load: Load,
    listing_files: DataFrame,
    weather_responses: DataFrame,
    hemisphere: str = "south",
) -> DataFrame:
    """Decode the downloads, build and validate the warehouse, and publish the report.

    Every layer is stored and every step is logged. Invalid downloads are skipped and recorded in
    `download_outcomes` with the reason.
    """
    decoded = load.write_together(
        "decode_downloads",
        {
            "decoded_listings": decode_listing_files(listing_files),
            "decoded_weather": decode_weather_responses(weather_responses),
        },
    )
    listings = decoded["decoded_listings"]
    weather = decoded["decoded_weather"]
    raw_tables = _to_raw_records(listings, "file_id"), _to_raw_records(
        weather, "response_id"
    )
    warehouse = build_warehouse(load, *raw_tables, hemisphere)
    outcomes = get_source_outcomes(listings, "listings", "file_id").unionByName(
        get_source_outcomes(weather, "weather", "response_id")
    )
    results = load.write_together(
        "report", {REPORT_TABLE: _build_report(warehouse), OUTCOMES_TABLE: outcomes}
    )
    load.step("publish_report", load.publish)
    return results[REPORT_TABLE]
