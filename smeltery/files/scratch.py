"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from smeltery.files.location import Location
from smeltery.session import is_local


def get_shared_dir(spark: SparkSession) -> Location:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="smeltery-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir) / "smeltery"


def work_folder(spark: SparkSession, root: str | None) -> Location:
    """Return a job's table directory: `root` to resume from earlier runs, else a new directory."""
    return Location(spark, root) if root else get_shared_dir(spark).new_child("run")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back. Files are deleted on application exit.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics, so it broadcasts the result only if it really is small.
    """
    temp_dir = get_shared_dir(rows.sparkSession).new_child("step")
    rows.write.parquet(temp_dir.path)
    temp_dir.discard_on_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(temp_dir.pattern)
