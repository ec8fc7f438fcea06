"""Spark session setup, shared scratch storage and concurrent submission of independent jobs."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CONCURRENT_JOBS = 8
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Let AQE split a skewed join key even if a later aggregation on that key then needs an extra shuffle.
SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

SESSION_DEFAULTS = SKEW_JOIN_CONF | {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, tasks are cheap and directory listings are local, so let small stages use all
# cores and list date partitions without launching a Spark job.
LOCAL_MODE_DEFAULTS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

_shared_folder_lock = threading.Lock()
_process_scratch_name = f"wattshed-{uuid.uuid4().hex}"


def build_session(
    app_name: str = "wattshed", master: str | None = None, conf: dict | None = None
) -> SparkSession:
    """Start a Spark session with the library's defaults. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=SESSION_DEFAULTS | (conf or {})).getOrCreate()
    if _is_local_mode(spark):
        cores = spark.sparkContext.defaultParallelism
        set_defaults(spark, LOCAL_MODE_DEFAULTS | {SHUFFLE_PARTITIONS: str(cores)})
    return spark


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the configured shuffle partition count, for work that is compute-heavy for its input size.

    The explicit count prevents AQE from coalescing the partitions by size.
    """
    return df.repartition(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)), *keys)


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for the config keys that the user has not set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder
    that lasts as long as the process.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        if (
            checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
            or sc.getCheckpointDir()
        ):
            return checkpoint_dir.rstrip("/")
        if not _is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="wattshed-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory if unset, so ``checkpoint()`` and MLlib's iterative fits can truncate lineage."""
    shared_dir = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this process's scratch directory on shared storage."""
    return f"{shared_folder(spark)}/{_process_scratch_name}/{prefix}-{uuid.uuid4().hex[:12]}"


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete only this process's scratch directory. Call this after all results have been consumed."""
    sc = spark.sparkContext
    scratch_dir = sc._jvm.org.apache.hadoop.fs.Path(
        shared_folder(spark), _process_scratch_name
    )
    scratch_dir.getFileSystem(sc._jsc.hadoopConfiguration()).delete(scratch_dir, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also helps with skewed
    joins: Spark knows the table's actual size and broadcasts it only if it is small, and
    otherwise splits the skewed key, which it cannot do when joining an aggregate directly.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps in a thread pool so that their Spark jobs share the cluster.

    Returns the results in input order. Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, keys: Iterable[Hashable], func: Callable[[Any], Any]
) -> dict:
    """Compute ``{key: func(key)}`` concurrently for a small number of keys."""
    keys = list(keys)
    return dict(
        zip(keys, run_concurrently(spark, *(partial(func, key) for key in keys)))
    )


class ResultCache:
    """A thread-safe cache that computes each key's result only once across concurrent steps."""

    def __init__(self) -> None:
        self._locks: dict[Hashable, threading.Lock] = {}
        self._results: dict[Hashable, Any] = {}

    def __call__(self, key: Hashable, compute: Callable[[], Any]) -> Any:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]
