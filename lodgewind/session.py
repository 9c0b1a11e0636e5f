"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from lodgewind.runtime import apply_defaults

# Static configuration that must be set before the session starts.
STARTUP_SETTINGS = {
    # Compress checkpoints and clean them up once no DataFrame references them.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs share much of their generated code, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every expression slows query planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
SQL_DEFAULTS = {
    # Let AQE split skewed join partitions, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when the build side fits in memory, to avoid sorting wide fact tables.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Each task writes only a few snapshot partitions, so use concurrent writers to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession with the recommended config, extended or overridden by `settings`."""
    builder = SparkSession.builder.appName("lodgewind")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_defaults(spark, SQL_DEFAULTS)
    return spark
