"""Spark runtime utilities: shared scratch storage, checkpointing and concurrent actions."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from lodgewind.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Free disk space by deleting shuffle files, which are no longer needed once a table is written.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Keep Arrow batches small: each is held off-heap by the JVM and again by a Python worker, which
# outlives its stage and retains much of the memory it allocated.
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch directory that is shared by all executors and survives executor loss.

    Clusters must configure it with `spark.checkpoint.dir`. Only local mode falls back to a
    temporary directory when none is configured.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="lodgewind-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_shared_folder(spark)}/lodgewind/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and evaluate the named aggregates over it in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(df.observe(observation, *metric_exprs)), observation.get


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and count its rows in the same pass."""
    checkpointed, metrics = checkpoint_with_metrics(df, rows=count("*"))
    return checkpointed, metrics["rows"]


def store(df: DataFrame, label: str, **writer_options: str) -> DataFrame:
    """Materialise `df` as a new Parquet table in shared storage, kept until the session ends.

    Like a checkpoint, the table survives executor loss. It is also compressed, supports column
    pruning, and gives Spark size statistics for join planning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with default_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        df.write.options(compression="zstd", **writer_options).parquet(path)
    Folder(spark, path).discard_at_exit()
    return spark.read.schema(df.schema).parquet(path)


def materialise_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise `df` as Parquet and evaluate the named aggregates over it in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return store(df.observe(observation, *metric_exprs), label), observation.get


def materialise_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialise `df` as Parquet and count its rows in the same pass."""
    materialised, metrics = materialise_with_metrics(df, label, rows=count("*"))
    return materialised, metrics["rows"]


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently and return their results by name.

    Waits for all actions to finish before raising the first exception.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply any `settings` not already set on the session and return the applied keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session, unsetting them on exit."""
    applied_keys = apply_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def register_module_by_value(module_name: str) -> None:
    """Register a small helper module for pickling by value, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
