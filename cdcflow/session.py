"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

FEW_SPLITS = 16


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: every time in the change log is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage that every executor and the driver can
    reach (HDFS, S3, ...), and it is an error not to name it. A local session
    may leave it out: a folder under the SQL warehouse directory is then used
    and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if sc.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = f"{warehouse.rstrip('/')}/cdcflow-work"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared work root for one run of a job."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work (JSON decoding).

    Only for a small input, of fewer than ``FEW_SPLITS`` splits and fewer than
    the session has cores, e.g. one file with a single row group: a round-robin
    shuffle of its raw rows costs far less than decoding them in a few tasks.
    A larger input is never shuffled here, however many cores there are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= min(cores, FEW_SPLITS):
        return df
    return df.repartition(cores)
