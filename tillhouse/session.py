"""Spark session setup and default tuning settings for the jobs.

Results do not depend on any of these settings, nor on the session's time zone or ANSI mode.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The schema in which the staging models are published as views.
    "spark.sql.globalTempDatabase": "staging",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression dominates the planning time of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds jars to its session, and a class loader per session slows down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
}

_SQL_DEFAULTS = {
    # Split skewed join partitions at a lower threshold, even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, this encoding has min/max statistics, so timestamp filters can skip entire files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Python workers hold several copies of each batch outside Spark-managed memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4MB",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the tuning defaults to a session without overriding explicitly configured settings."""
    defaults = dict(_SQL_DEFAULTS)
    if is_local_mode(spark):
        defaults |= _local_mode_defaults(spark.sparkContext.defaultParallelism)
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run inside the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _local_mode_defaults(cores: int) -> dict[str, str]:
    """Return single-machine settings. Cluster-sized defaults would leave cores idle and never trigger skew handling."""
    return {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8MB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8MB",
    }


@contextmanager
def scoped_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply ``defaults`` to any unset config keys for the duration of the block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return the results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
