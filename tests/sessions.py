"""Temporary config overrides for the shared test SparkSession."""

from contextlib import contextmanager


@contextmanager
def settings(spark, overrides):
    original_values = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
