"""Session settings and shared storage locations."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on.

    Time labels (hour keys, days, minutes) are defined in UTC, and JSON payloads may repeat
    a key, which the JSON standard allows (the last value wins).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``, the context's checkpoint folder or else the
    warehouse. On a cluster a warehouse on the local disk is refused, since executors on
    other hosts would not see it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and re.match("file:|/", root):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
    return re.sub("^file:/(?!/)", "file:///", root).rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one job's output."""
    return f"{shared_root(spark)}/tagtrends/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it with a short lineage.

    Iterative jobs call this every round so plans stay small and a lost executor only costs
    the current round. The folder is the session's ``spark.checkpoint.dir``.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(df.sparkSession)}/rdd-checkpoints")
    return df.checkpoint(eager=True)
