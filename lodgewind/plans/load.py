"""Resumable loads with per-step logging.

Each step writes a small JSON file before it starts and another when it ends. Logging needs no
executor, so cluster failures are also recorded, and a step whose application was killed remains
marked as running. Each attempt writes to its own directories, so it never deletes an earlier
attempt's files and is unaffected by that attempt's zombie tasks.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, struct, when, xxhash64

from lodgewind.operators.columns import literal_table
from lodgewind.operators.ranking import get_latest_records
from lodgewind.runtime import run_concurrently
from lodgewind.schemas import INPUT_TABLES, MARKET_SNAPSHOT_KEY
from lodgewind.sources.catalog import Catalog, StoredTable, new_run_id
from lodgewind.sources.folders import Folder

LOG_SCHEMA = """
    run_id string, attempt int, step string, status string, rows_written bigint,
    started_at timestamp_ntz, ended_at timestamp_ntz, message string, try_id string
"""
_ROW_COUNTS_SCHEMA = """
    run_id string, attempt int, step string, market_id bigint, snapshot_date date, count bigint
"""
# Pseudo-step whose row counts record the markets and snapshots that a run covers.
_SCOPE = "scope"

# Merges a draft into the published table: `StoredTable.added_to` or `StoredTable.laid_over`.
TableMergeFn = Callable[[StoredTable, StoredTable], StoredTable]


def _get_log_folder(catalog: Catalog) -> Folder:
    return Folder(catalog.spark, f"{catalog.root}/load_log")


def _get_row_counts_folder(catalog: Catalog) -> Folder:
    return Folder(catalog.spark, f"{catalog.root}/load_tallies")


def _read_folder(
    catalog: Catalog, folder: Folder, file_format: str, schema: str
) -> DataFrame:
    if not folder.holds("."):
        return literal_table(catalog.spark, [], schema)
    options = {"mode": "FAILFAST", "recursiveFileLookup": "true"}
    return catalog.spark.read.load(folder.path, file_format, schema, **options)


def read_log(catalog: Catalog) -> DataFrame:
    """Return one row per step execution across all loads into the catalog. Times are in UTC."""
    events = _read_folder(catalog, _get_log_folder(catalog), "json", LOG_SCHEMA)
    return get_latest_records(events, ["try_id"], ["ended_at"])


def read_market_log(catalog: Catalog) -> DataFrame:
    """Return the log in the `load_log` schema: one row per step execution, market and snapshot."""
    row_counts = _read_folder(
        catalog, _get_row_counts_folder(catalog), "parquet", _ROW_COUNTS_SCHEMA
    )
    run_scopes = (
        row_counts.filter(col("step") == _SCOPE)
        .select("run_id", *MARKET_SNAPSHOT_KEY)
        .distinct()
    )
    has_row_count = (col("status") == "ok") & col("rows_written").isNotNull()
    counted_steps = row_counts.select(
        "run_id", "step", lit(0).alias("otherwise")
    ).distinct()
    return (
        read_log(catalog)
        .filter("status != 'skipped'")
        .join(counted_steps, ["run_id", "step"], "left")
        .join(run_scopes, "run_id")
        .join(row_counts, ["run_id", "attempt", "step", *MARKET_SNAPSHOT_KEY], "left")
        .withColumn("entry_id", xxhash64("try_id", *MARKET_SNAPSHOT_KEY))
        .withColumn("count", expr("if(rows_written = 0, 0, nvl(count, otherwise))"))
        .withColumn("rows_written", when(has_row_count, col("count")))
        .select(*INPUT_TABLES["load_log"])
    )


def _utc_now_iso() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="milliseconds")


class Load:
    """A single load attempt. Its tables remain drafts until `publish` is called.

    Pass the `run_id` of an earlier attempt to resume it, skipping steps logged as successful.
    """

    def __init__(self, catalog: Catalog, run_id: str | None = None):
        self.catalog = catalog
        self.run_id = run_id or new_run_id()
        self.attempt = 1
        self._done_in: dict[str, int] = {}
        self._drafts: dict[str, StoredTable] = {}
        if run_id:
            entries = read_log(catalog).filter(col("run_id") == run_id)
            completed_step = when(col("status") == "ok", struct("step", "attempt"))
            last_attempt, completed_steps = entries.agg(
                F.max("attempt"), collect_set(completed_step)
            ).first()
            self.attempt = (last_attempt or 0) + 1
            self._done_in = dict(completed_steps)

    def cover(self, df: DataFrame) -> None:
        """Log the markets and snapshots in `df` as the run's scope, unless already recorded."""
        if not _get_row_counts_folder(self.catalog).parents_of(
            f"run-{self.run_id}/{_SCOPE}/*/_SUCCESS"
        ):
            self.tally(_SCOPE, df)

    def tally(self, step: str, df: DataFrame) -> int:
        """Log a step's row counts per market and snapshot, and return the total."""
        count_metrics = Observation()
        counts_dir = _get_row_counts_folder(self.catalog).path
        labels = {"run_id": self.run_id, "attempt": self.attempt, "step": step}
        (
            df.groupBy(*MARKET_SNAPSHOT_KEY)
            .count()
            .withColumns({name: lit(value) for name, value in labels.items()})
            .observe(count_metrics, F.sum("count").alias("rows"))
            .write.parquet(f"{counts_dir}/run-{self.run_id}/{step}/{uuid.uuid4().hex}")
        )
        return count_metrics.get["rows"] or 0

    def step(self, name: str, step_fn: Callable[[], int | None]) -> None:
        """Run and log a step, which may return its row count. Errors are logged and re-raised."""
        log = partial(
            self._log, step=name, started_at=_utc_now_iso(), try_id=uuid.uuid4().hex
        )
        if name in self._done_in:
            log(status="skipped", ended_at=_utc_now_iso())
            return
        log(status="running")
        try:
            row_count = step_fn()
        except Exception as error:
            log(
                status="failed",
                ended_at=_utc_now_iso(),
                message=f"{type(error).__name__}: {error}",
            )
            raise
        log(status="ok", ended_at=_utc_now_iso(), rows_written=row_count)

    def write(
        self,
        table: str,
        df: DataFrame,
        step: str | None = None,
        then: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Write a table as a logged step and return the stored rows.

        `then` is a post-write callback that runs within the step to count or validate those rows.
        Tables with a `snapshot_date` column are partitioned by it, so each snapshot can be read or
        replaced independently.
        """
        draft = self._draft(table, df, step or table)

        def write_draft() -> int:
            row_count = draft.write(df)
            if then:
                then(draft.read())
            return row_count

        self.step(step or table, write_draft)
        return draft.read()

    def write_together(
        self, step: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently as one logged step and return the stored tables."""
        drafts = {name: self._draft(name, df, step) for name, df in tables.items()}
        write_tasks = {
            name: partial(drafts[name].write, df) for name, df in tables.items()
        }
        self.step(
            step,
            lambda: sum(run_concurrently(self.catalog.spark, write_tasks).values()),
        )
        return {name: draft.read() for name, draft in drafts.items()}

    def revise(
        self, table: str, merge_fn: TableMergeFn, hidden_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Merge the draft of `table` with its published version, if any, and return the result.

        `hidden_columns` remain in the data files but are excluded from the table schema.
        """
        draft = self._drafts[table].without(*hidden_columns)
        published = self.catalog.tables().get(table)
        self._drafts[table] = merge_fn(draft, published) if published else draft
        return self._drafts[table].read()

    def publish(self) -> None:
        """Atomically publish all tables written by this load."""
        self.catalog.publish(self._drafts)

    def _draft(self, table: str, df: DataFrame, step: str) -> StoredTable:
        """Register a draft under the attempt that completed `step`, or else the current attempt."""
        version = f"{self.run_id}-{self._done_in.get(step, self.attempt)}"
        partition_by = ["snapshot_date"] if "snapshot_date" in df.columns else []
        self._drafts[table] = self.catalog.draft(
            table, df.schema, version, partition_by
        )
        return self._drafts[table]

    def _log(self, **entry: str | int | None) -> None:
        entry |= {"run_id": self.run_id, "attempt": self.attempt}
        _get_log_folder(self.catalog).create_text(
            f"{uuid.uuid4().hex}.json", json.dumps(entry)
        )
