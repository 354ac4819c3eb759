"""SparkSession setup with defaults tuned for these jobs.

All library functions also work with an externally created session. Results do not depend on the
session time zone or ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Use a shuffled hash join, which avoids a sort, when every build-side partition fits this limit.
HASH_JOIN_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

# Applied only to keys that neither the cluster nor the caller has set.
DEFAULT_SQL_SETTINGS = {
    # Joins rely on adaptive query execution to broadcast small tables and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows are narrow, so the 256m default would leave tens of millions of them in a single task.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    **HASH_JOIN_SETTINGS,
}

# These must be set before Spark starts, so only the caller's `settings` can override them.
STARTUP_SETTINGS = {
    "spark.checkpoint.compress": "true",
    # Capturing the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tillwise")
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_default_settings(spark, DEFAULT_SQL_SETTINGS)
    return spark


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply `defaults` to unset config keys and return the keys that were applied."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def filled_in(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply `defaults` to unset config keys for the duration of a `with` block."""
    applied_keys = apply_default_settings(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
