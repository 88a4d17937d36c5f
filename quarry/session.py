"""Session helpers: shared output folders and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. AQE re-plans joins and shuffle partition counts at run
# time from real sizes (a side is broadcast only when its measured size is below the
# threshold) and splits skewed join partitions, since one payer can hold a large share of
# all payments. Scan splits and shuffle partitions target a few hundred MB per task, so a
# 100 TB scan gives a few hundred thousand tasks whose partitions fit executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
}


def with_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """``builder`` with :data:`RECOMMENDED_CONF` applied (later ``config`` calls override)."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must persist intermediate or published data write below it, so executors on
    any host can read what others wrote. A session without the setting is rejected rather
    than silently falling back to a machine-local folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that store results need a shared folder"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the shared folder for one job run."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
