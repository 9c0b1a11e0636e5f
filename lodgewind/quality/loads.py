"""Load log reports: step health, restart plans and row count reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    expr,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from lodgewind.functions.dates import seconds_between
from lodgewind.operators.joins import lookup
from lodgewind.operators.ranking import exact_quantiles, deduplicate
from lodgewind.schemas import MARKET_SNAPSHOT_KEY
from lodgewind.warehouse.staging import deduplicate_listings

# The steps of a market's load, in execution order.
LOAD_STEPS = (
    "ingest_weather",
    "ingest_listings",
    "stage_listings",
    "load_dimensions",
    "load_fact",
    "check_keys",
    "publish",
)


def reconcile_row_counts(listings_raw: DataFrame, load_log: DataFrame) -> DataFrame:
    """Reconcile raw row counts with the logged fact counts for each market and snapshot.

    Every raw row is a duplicate, has no id, is superseded by a later record, or becomes a fact.
    """
    record_counts = listings_raw.groupBy(
        "record_id", "id", *MARKET_SNAPSHOT_KEY
    ).count()
    raw_counts = record_counts.groupBy(*MARKET_SNAPSHOT_KEY).agg(
        F.sum("count").alias("raw_rows"),
        count("*").alias("records"),
        count("id").alias("identified"),
    )
    fact_counts = (
        deduplicate_listings(listings_raw)
        .groupBy(*MARKET_SNAPSHOT_KEY)
        .agg(count("*").alias("facts"))
    )
    successful_fact_load = when(
        expr("step = 'load_fact' AND status = 'ok'"),
        struct("started_at", "entry_id", "rows_written"),
    )
    logged_counts = load_log.groupBy(*MARKET_SNAPSHOT_KEY).agg(
        F.max(successful_fact_load)["rows_written"].alias("logged_facts")
    )
    return (
        raw_counts.join(fact_counts, list(MARKET_SNAPSHOT_KEY), "left")
        .join(logged_counts, list(MARKET_SNAPSHOT_KEY), "full")
        .fillna(0, ["raw_rows", "records", "identified", "facts"])
        .selectExpr(
            *MARKET_SNAPSHOT_KEY,
            "raw_rows",
            "raw_rows - records AS copies",
            "records - identified AS no_id",
            "identified - facts AS superseded",
            "facts",
            "logged_facts",
            "facts - logged_facts AS difference",
        )
    )


def summarise_step_health(load_log: DataFrame) -> DataFrame:
    """Summarise outcomes, retries, and successful attempts' rows and times by snapshot and step."""
    keys = ["snapshot_date", "step"]
    entries = deduplicate(load_log, "entry_id")
    status = col("status")
    outcomes = entries.groupBy(*keys).agg(
        count("*").alias("attempts"),
        count_if(status == "ok").alias("succeeded"),
        count_if(status == "failed").alias("failed"),
        count_if(~status.isin("ok", "failed")).alias("unfinished"),
        (count("*") - count_distinct("run_id")).alias("retries"),
        F.sum(when(status == "ok", col("rows_written"))).alias("rows_written"),
    )
    durations = entries.filter("status = 'ok' AND ended_at >= started_at").withColumn(
        "seconds", seconds_between(col("started_at"), col("ended_at"))
    )
    quantiles = {"median_seconds": 0.5, "p95_seconds": 0.95}
    return lookup(
        outcomes, exact_quantiles(durations, keys, "seconds", quantiles), keys
    )


def build_restart_plan(
    load_log: DataFrame, steps: Sequence[str] = LOAD_STEPS
) -> DataFrame:
    """Return each incomplete run with the first of `steps` lacking a successful latest attempt."""
    run_keys = ["run_id", "market_id", "snapshot_date"]
    ordered_steps = lit(list(steps))
    # All unknown steps map to number 0, which bounds the rows collected per run.
    step_number = array_position(ordered_steps, col("step")).cast("int")
    step_attempts = (
        deduplicate(load_log, "entry_id")
        .groupBy(*run_keys, step_number.alias("number"))
        .agg(
            count("*").alias("attempts"),
            F.max(struct("started_at", "entry_id", "status", "message")).alias("last"),
        )
    )
    entry = struct("number", struct("attempts", "last.status", "last.message"))
    runs = step_attempts.groupBy(*run_keys).agg(
        map_from_entries(collect_list(entry)).alias("tried")
    )
    step_states = col("tried")
    pending_steps = F.filter(
        sequence(lit(1), lit(len(steps))),
        lambda n: ~step_states[n]["status"].eqNullSafe("ok"),
    )
    first_pending = col("first_undone")
    return (
        runs.withColumn("first_undone", array_min(pending_steps))
        .filter(first_pending.isNotNull())
        .select(
            *run_keys,
            element_at(ordered_steps, first_pending).alias("restart_step"),
            (len(steps) + 1 - first_pending).alias("steps_left"),
            coalesce(step_states[first_pending]["attempts"], lit(0)).alias("attempts"),
            step_states[first_pending]["status"].alias("last_status"),
            step_states[first_pending]["message"].alias("last_message"),
        )
    )
