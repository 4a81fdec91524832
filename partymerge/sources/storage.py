"""Where jobs keep intermediate and published data.

Intermediate tables and streaming state go under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session may fall
back to a private temporary folder; a cluster must configure one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkAttributeError
from pyspark.sql import Column, DataFrame, Observation, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a temporary one only in local mode.

    Works with classic sessions and with Spark Connect (which has no
    SparkContext; there the folder must be configured).
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except PySparkAttributeError:
        sc = None
    if sc is None:
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        return configured
    current = sc.getCheckpointDir() or configured
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="partymerge-ckpt-"))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder for one run's output."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Cuts the lineage like ``checkpoint()`` but computes the plan only once and
    stores it columnar.  Use it where later steps must all see exactly the
    same rows (for example ids drawn from one sampling of a range
    partitioner), also after an executor is lost.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_measured(df: DataFrame, label: str, *metrics: Column) -> tuple[DataFrame, dict]:
    """:func:`materialize`, with aggregates over the rows taken while they are written."""
    seen = Observation()
    return materialize(df.observe(seen, *metrics), label), seen.get
