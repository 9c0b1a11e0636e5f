"""Audit reports built from the warehouse's own load log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr

from lodgewind.plans.load import read_market_log
from lodgewind.quality import loads
from lodgewind.runtime import store
from lodgewind.schemas import MARKET_SNAPSHOT_KEY
from lodgewind.sources.catalog import Catalog


def _rows_written_by_step(step: str) -> Column:
    return expr(f"max(rows_written) FILTER (WHERE step = '{step}' AND status = 'ok')")


def audit_loads(catalog: Catalog, listings_raw: DataFrame) -> DataFrame:
    """Write step health, restart plan and reconciliation reports to the `log_reports` sub-catalog.

    Returns one row per run, market and snapshot, with step counts by status, the step to restart
    from (if any), and the logged staging and fact row counts.
    """
    log = store(read_market_log(catalog), "load-log")
    report_catalog = Catalog(catalog.spark, f"{catalog.root}/log_reports")
    report_catalog.replace(
        load_step_health=loads.summarise_step_health(log),
        load_restart_plan=loads.build_restart_plan(log),
        load_reconciliation=loads.reconcile_row_counts(listings_raw, log),
    )
    run_keys = ["run_id", *MARKET_SNAPSHOT_KEY]
    status = col("status")
    status_cols = {"succeeded": "ok", "failed": "failed", "unfinished": "running"}
    row_count_cols = {"logged_staged": "stage_listings", "logged_facts": "load_fact"}
    return (
        log.groupBy(run_keys)
        .agg(
            *[
                count_if(status == value).alias(name)
                for name, value in status_cols.items()
            ],
            *[
                _rows_written_by_step(step).alias(name)
                for name, step in row_count_cols.items()
            ],
        )
        .join(report_catalog.read("load_restart_plan"), run_keys, "left")
        .select(*run_keys, *status_cols, "restart_step", "last_status", *row_count_cols)
    )
