"""Spark session configuration, shared scratch space and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    # The default INT96 has no column statistics, which prevents date filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets AQE coalesce a small cached batch into a few output files instead of one per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The analyser needs a few iterations per level of nested arrays, and hits the default limit at about 40 levels.
    "spark.sql.analyzer.maxIterations": "4000",
    # Use the JVM's Unicode case mappings, since building the ICU tables takes seconds on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Caps the Arrow batch size to bound Python worker memory, even with large rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Listing ten years of monthly partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

# Child tables are mostly hex IDs and decimal strings, which compress poorly with Spark's default codec, Snappy.
PARQUET_OPTIONS = {"compression": "zstd"}


def session_builder(app_name: str = "docfolio") -> SparkSession.Builder:
    """Return a session builder with the time zone set to UTC. The master and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``DEFAULT_SPARK_CONF`` without overriding values already set on the session."""
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A session in local mode that names none gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="docfolio-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/docfolio-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, so its rows and partitioning survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the ``with`` block. Lost partitions are recomputed.

    The cache is materialized eagerly, because concurrent jobs would otherwise each compute the same partitions.
    """
    rows.persist()
    try:
        rows.select().write.save(format="noop", mode="append")
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame that is too large to cache in a Parquet staging directory, which is deleted on exit."""
    spark = rows.sparkSession
    staging_dir = new_scratch_path(rows.sparkSession)
    rows.write.options(**PARQUET_OPTIONS).parquet(staging_dir)
    try:
        yield spark.read.schema(rows.schema).parquet(staging_dir)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    Waits for all steps to finish before raising the first failure.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=min(len(steps), 16)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
