"""Spark session setup and helpers for running jobs on an existing session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Billing data has many small files and date partitions, which Spark's defaults are not tuned for.
SMALL_FILE_SETTINGS = {
    # Pack up to 2,000 files into a task instead of 32, so small input files do not produce small output files.
    "spark.sql.files.openCostInBytes": "64k",
    # Write date partitions in parallel, even for small tables.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # When each row holds a whole file, the default 10,000-row Arrow batch would exhaust Python worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Jobs have more stages than the default codegen cache holds, so each batch or rerun would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column takes longer than running some queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def cluster_session(app_name: str = "costloom") -> SparkSession:
    """A session that takes its master, memory and ``spark.checkpoint.dir`` from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session sized for development data."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # Listing local files on the driver is faster than launching a parallel listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    }
    return (
        SparkSession.builder.appName("costloom")
        .config(map=SETTINGS | local_settings)
        .getOrCreate()
    )


@contextmanager
def tuned_for_small_files(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply the small-file settings and any ``overrides``, skipping keys already set on the session.

    These settings affect only performance and file sizes, never results.
    """
    # By default, parallel listing launches one task per file or directory just to get its size.
    settings = SMALL_FILE_SETTINGS | {
        LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism),
        **(overrides or {}),
    }
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently to use otherwise idle cores, and return their results by name."""
    # Apply the settings outside the pool so the session config stays the same until every thread finishes.
    with tuned_for_small_files(spark), ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
