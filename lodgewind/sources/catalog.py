"""A catalog of Parquet tables with atomic multi-table publishing.

Each run writes its tables to separate directories, `<root>/<table>/<run>`. Publishing then adds a
small versioned manifest under `<root>/_published` with the location of every table. Readers use the
latest manifest, so they still see the previous tables if a run fails partway. Published files are
immutable: a partial update retains unchanged data by referencing earlier directories.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from lodgewind.operators.columns import union_by_name
from lodgewind.runtime import run_concurrently
from lodgewind.sources.folders import Folder


@dataclass(frozen=True)
class StoredTable:
    """A Parquet directory with an explicit schema and at most one partition column.

    `earlier` maps directories from previous runs that still belong to the table to their active
    partition values.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    earlier: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the table with its columns in schema order."""
        reader = self.spark.read.schema(self.schema)
        if not self.partition_by:
            return reader.parquet(self.path, *self.earlier)
        retained_dfs = [
            reader.parquet(path).filter(col(*self.partition_by).isin(*values))
            for path, values in self.earlier.items()
        ]
        return union_by_name([reader.parquet(self.path), *retained_dfs]).select(
            *self.schema.names
        )

    def write(self, df: DataFrame) -> int:
        """Write `df` to the table's path, which must not exist, and return the row count."""
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write
        writer.partitionBy(*self.partition_by).parquet(self.path)
        return observation.get["rows"]

    def added_to(
        self, base_table: "StoredTable", excluded: Sequence[str] = ()
    ) -> "StoredTable":
        """Return a table combining this directory with `base_table` minus its `excluded` partitions."""
        partitions_by_path = {
            **base_table.earlier,
            base_table.path: base_table._partitions(),
        }
        retained = {
            path: [v for v in values if v not in excluded]
            for path, values in partitions_by_path.items()
        }
        retained = {
            path: values
            for path, values in retained.items()
            if values or not self.partition_by
        }
        # A resumed run may have already published its own directory.
        retained.pop(self.path, None)
        return replace(self, earlier=retained)

    def laid_over(self, base_table: "StoredTable") -> "StoredTable":
        """Logically overwrite the matching partitions of `base_table`, or all of it if unpartitioned."""
        return (
            self.added_to(base_table, self._partitions()) if self.partition_by else self
        )

    def without(self, *columns: str) -> "StoredTable":
        """Return a table over the same files with `columns` dropped from its schema."""
        return replace(
            self, schema=StructType([f for f in self.schema if f.name not in columns])
        )

    def partition(self, value: str, schema: StructType) -> "StoredTable":
        """Return the partition with the given value as a standalone table."""
        (partition_column,) = self.partition_by
        folder = Folder(self.spark, f"{self.path}/{partition_column}={value}")
        folder.create()
        return StoredTable(self.spark, folder.path, schema)

    def _partitions(self) -> list[str]:
        return [
            name.split("=")[1]
            for name in Folder(self.spark, self.path).names()
            if "=" in name
        ]


def store(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write `df` to a new Parquet directory with the given writer options and read it back."""
    df.write.options(**options).parquet(path)
    return StoredTable(df.sparkSession, path, df.schema).read()


def new_run_id() -> str:
    """Generate a unique run ID."""
    return uuid.uuid4().hex


class Catalog:
    """A catalog of published tables under a root directory. Only one job may publish at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._published = Folder(spark, f"{self.root}/_published")

    def draft(
        self,
        name: str,
        schema: StructType,
        run_id: str,
        partition_by: Sequence[str] = (),
    ) -> StoredTable:
        """Return a run's draft of a table, which is not visible to readers until published."""
        return StoredTable(
            self.spark, f"{self.root}/{name}/run-{run_id}", schema, partition_by
        )

    def publish(self, tables: Mapping[str, StoredTable]) -> None:
        """Publish the given drafts atomically, leaving other tables unchanged."""
        version, manifest = self._current()
        for name, table in tables.items():
            manifest[name] = {
                "folder": self._relative(table.path),
                "schema": table.schema.jsonValue(),
                "partition_by": list(table.partition_by),
                "earlier": {
                    self._relative(path): partitions
                    for path, partitions in table.earlier.items()
                },
            }
        self._published.create_text(f"{version + 1:010d}.json", json.dumps(manifest))

    def write_drafts(self, **dataframes: DataFrame) -> dict[str, StoredTable]:
        """Write the named tables concurrently without publishing them."""
        run_id = new_run_id()
        drafts = {
            name: self.draft(name, df.schema, run_id) for name, df in dataframes.items()
        }
        run_concurrently(
            self.spark,
            {name: partial(drafts[name].write, df) for name, df in dataframes.items()},
        )
        return drafts

    def replace(self, **dataframes: DataFrame) -> None:
        """Write the named tables concurrently and publish them atomically."""
        self.publish(self.write_drafts(**dataframes))

    def tables(self) -> dict[str, StoredTable]:
        """Return all published tables, keyed by name."""
        return {
            name: StoredTable(
                self.spark,
                f"{self.root}/{entry['folder']}",
                StructType.fromJson(entry["schema"]),
                entry["partition_by"],
                {
                    f"{self.root}/{path}": partitions
                    for path, partitions in entry.get("earlier", {}).items()
                },
            )
            for name, entry in self._current()[1].items()
        }

    def table(self, name: str) -> StoredTable:
        """Look up a published table by name."""
        tables = self.tables()
        if name not in tables:
            raise LookupError(f"no table {name!r} is published under {self.root}")
        return tables[name]

    def read(self, name: str) -> DataFrame:
        """Read a published table as a DataFrame."""
        return self.table(name).read()

    def create_views(self) -> dict[str, DataFrame]:
        """Register each published table as a temporary view and return the DataFrames by name."""
        dataframes = {name: table.read() for name, table in self.tables().items()}
        for name, df in dataframes.items():
            df.createOrReplaceTempView(name)
        return dataframes

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.root}/")

    def _current(self) -> tuple[int, dict]:
        manifest_files = [
            name for name in self._published.names() if name.endswith(".json")
        ]
        if not manifest_files:
            return 0, {}
        latest_file = manifest_files[-1]
        return int(latest_file.removesuffix(".json")), json.loads(
            self._published.read_text(latest_file)
        )
