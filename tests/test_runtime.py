"""Test runtime support for shared clusters and task retries."""

import time
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from lodgewind import runtime
from lodgewind.operators.ranking import with_positions
from lodgewind.plans.load import Load, read_log
from tests.compare import assert_rows_equal


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it emits its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    return df.mapInArrow(yield_then_fail, df.schema)


def cluster_session(checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(cluster_session(None))

    spark = cluster_session("hdfs:///scratch")
    assert runtime.new_scratch_path(spark, "job").startswith(
        "hdfs:///scratch/lodgewind/job-"
    )
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_checkpoint_writes_to_shared_dir(spark):
    runtime.get_shared_folder(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    checkpointed_df = runtime.checkpoint(spark.range(3))
    assert (
        set(checkpoint_dir.iterdir()) - existing_paths and checkpointed_df.count() == 3
    )


def test_task_retries_do_not_drop_or_duplicate_rows(spark, catalog):
    df = fail_first_task_attempt(
        spark.range(0, 30_000, 1, 2).withColumn("key", lit("hot"))
    )
    assert runtime.checkpoint_with_count(df)[1] == 30_000
    assert Load(catalog).write("numbers", df).count() == 30_000
    assert_rows_equal(read_log(catalog).select("rows_written"), [(30_000,)])
    assert with_positions(df, ["key"], ["id"]).filter("position = id").count() == 30_000


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def slow_action():
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, {"failing": lambda: 1 / 0, "slow": slow_action})
    assert completed == ["slow"]


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.pivotMaxValues"
    with runtime.default_settings(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
