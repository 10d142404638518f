"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast choice,
# partition coalescing, skew-join splitting) and a fixed session time zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cohortspark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs cut long lineages by writing tables under this folder, so a lost
    executor only costs the stage that was running. A session on one machine
    that names none gets a temporary folder.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.fullmatch(r"local(\[.*\])?", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cohortspark-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path for an intermediate table or folder, which all executors share."""
    return os.path.join(checkpoint_root(spark), "cohortspark", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, name: str, rows_in_group: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Used where one intermediate (for example the merged evidence table) feeds
    several later jobs: the written table survives executor loss and cuts the
    lineage, unlike an in-memory cache. Readers take up to 4,096 rows of a row
    group at once, so tables with rows of many megabytes need ``rows_in_group``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    writer = df.write.mode("errorifexists")
    (writer.option("parquet.block.row.count.limit", rows_in_group) if rows_in_group else writer).parquet(path)
    return spark.read.parquet(path)


def ship_by_value(*modules) -> None:
    """Serialise functions of ``modules`` by value into the tasks that use them.

    Python code that runs on executors (Arrow-batch scans, group transposes)
    is then self-contained, whether or not the executors have this package
    installed.
    """
    for module in modules:
        cloudpickle.register_pickle_by_value(module)
