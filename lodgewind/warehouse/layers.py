"""Base DataFrames for analysis, derived on demand from a directory of input tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lodgewind.sources.inputs import read_input
from lodgewind.warehouse import staging


@dataclass
class Layers:
    """Lazy DataFrames over the input tables. Each query reads only the columns it needs."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def staged(self) -> DataFrame:
        """All ingested listing rows, parsed into typed columns."""
        return staging.stage_listings(self.table("listings_raw"))

    @cached_property
    def facts(self) -> DataFrame:
        """Wide facts, with one row per listing and snapshot."""
        return staging.build_wide_facts(self.staged)

    @cached_property
    def current(self) -> DataFrame:
        """The latest record for each listing."""
        return staging.current_listings(self.staged)

    @cached_property
    def weather_days(self) -> DataFrame:
        """The latest weather record for each market and day."""
        return staging.weather_days(self.table("weather_raw"))
