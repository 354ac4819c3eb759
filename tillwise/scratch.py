"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared directory set in `spark.checkpoint.dir`. They are read back
lazily, so the library never deletes them: configure a retention policy on that directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import filled_in

SHARED_DIR_SETTING = "spark.checkpoint.dir"
# Shuffle files are not needed once a write completes. Waiting for garbage collection would let
# them accumulate across the steps of a job and fill the executors' disks.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tillwise-{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`, preserving its partitioning and the row order within each partition."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet so later plans get accurate size estimates and column pruning."""
    path = generate_scratch_path(df.sparkSession, label)
    with filled_in(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
