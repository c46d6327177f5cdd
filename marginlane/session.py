"""Spark session settings the jobs are tuned for, and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime
# sizes (a side only becomes a broadcast when its measured size is below the
# threshold), splits skewed shuffle partitions (one SKU may carry a large share
# of all rows) and coalesces small ones; the session clock is UTC because the
# feeds carry zone-less timestamps. Call-site capture for error messages is
# off: it costs several JVM round trips per column expression while plans
# are built, which dominates the build time of a deep plan.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "marginlane",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``master`` is only set when given, so a cluster submission keeps the
    master its launcher chose.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in SESSION_DEFAULTS.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set."""
    d = checkpoint_dir(spark)
    if d:
        return d
    os.makedirs(fallback, exist_ok=True)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder that the driver and all executors can reach.

    It lies in the folder named by ``spark.checkpoint.dir``, or in the
    warehouse folder where that is unset; no session setting is changed.
    """
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_staging"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_and_reread(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder as Parquet and return the stored table.

    Later steps then read files instead of recomputing what lies before them,
    also after an executor is lost.
    """
    spark = df.sparkSession
    folder = new_shared_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
