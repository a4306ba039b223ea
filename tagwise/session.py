"""Session settings the library relies on, and where it keeps its own files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Day, hour and month buckets and the text forms of times are all defined in
    UTC, and Spark evaluates them in the session zone.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that need scratch tables or stream checkpoints put them here, so that
    every executor can reach them and they survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder in it")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tagwise/{name}-{uuid.uuid4().hex}"


def streaming_session(spark: SparkSession, state_partitions: int) -> SparkSession:
    """A child session (same cluster, own SQL settings) for starting a streaming job.

    A stream's state is split into ``spark.sql.shuffle.partitions`` parts, fixed
    by its first checkpoint, so the job picks that number here, for the load that
    the stream will have, instead of inheriting the calling session's.
    """
    child = spark.newSession()
    use_utc(child)
    child.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return child
