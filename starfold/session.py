"""Session-level helpers: the shared checkpoint folder and tables written under it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Folders of intermediate tables that this process wrote and has not released.
_STAGES: list[str] = []


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session setting ``spark.checkpoint.dir``.

    Intermediate tables must be visible to every executor, so there is no local default: jobs that
    write one need the setting, which is given when the session is created.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; create the session with a folder that "
                           "the driver and every executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint folder for a job's intermediate tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes ``df`` once (a reliable RDD
    checkpoint computes it twice) and stores columnar files instead of serialized rows. The
    files sit on shared storage, so a lost executor does not lose them. They stay until
    ``release_stages`` is called.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    _STAGES.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_stages(spark: SparkSession) -> int:
    """Delete the tables that ``materialize`` wrote in this process; returns how many.

    Call it once the results built on them have been written: they cannot be read afterwards.
    """
    released = 0
    while _STAGES:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_STAGES.pop())
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        released += bool(files.delete(path, True))
    return released
