"""Shared scratch storage and helpers for running multiple Spark jobs efficiently.

Intermediate results are stored under ``spark.checkpoint.dir``, which every executor can access, so
executor failure never causes unrecoverable data loss.
"""

import atexit
import gc
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyforge.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8
SMALL_BYTES_PER_CORE = 128 * 2**20

K = TypeVar("K")
T = TypeVar("T")
R = TypeVar("R")

_folder_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_local_dir(spark))
    return configured_dir or sc.getCheckpointDir()


def _get_local_dir(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyforge-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but write compressed Parquet so downstream reads benefit from column pruning."""
    path = new_scratch_dir(df.sparkSession, prefix)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Force garbage collection so Spark deletes unused shuffle files, which can otherwise take 30 minutes."""
    gc.collect()
    spark._jvm.System.gc()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work, unless it has enough partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # Counting partitions executes the plan's shuffles, so leave plans with a large size estimate unchanged.
    is_small = (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        < num_cores * SMALL_BYTES_PER_CORE
    )
    return (
        df.repartition(num_cores)
        if is_small and df.rdd.getNumPartitions() < num_cores
        else df
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to each item as concurrent Spark jobs and return the results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def map_values_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Mapping[K, T]
) -> dict[K, R]:
    """Apply :func:`map_concurrently` to the values of a mapping, preserving its keys."""
    return dict(zip(items, map_concurrently(spark, func, items.values())))
