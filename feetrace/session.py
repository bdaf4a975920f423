"""Helpers for creating a Spark session and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

Result = TypeVar("Result")

# Collected lists of folder, shard or column names are small. Exceeding this indicates bad data.
MAX_COLLECT_ROWS = 10_000

# None of these settings affect results.
RECOMMENDED_CONFIG = {
    # Use adaptive query execution to pick broadcast joins by size and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keep streaming state on disk in RocksDB, and checkpoint only the changelog per micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs and batches repeat the same stages, so let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("feetrace")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONFIG, **(config or {})}).getOrCreate()


def collect_bounded(df: DataFrame, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a table's distinct countries or dates, to the driver.

    Raises `ValueError` if it has more than `MAX_COLLECT_ROWS` rows.
    """
    rows = df.take(MAX_COLLECT_ROWS + 1)
    if len(rows) > MAX_COLLECT_ROWS:
        raise ValueError(f"there are over {MAX_COLLECT_ROWS} {description}")
    return rows


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave executors idle.

    Results are returned in the order of `jobs`. A failure is raised only after all jobs finish.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_job_group(job)) for job in jobs]
    return [future.result() for future in futures]
