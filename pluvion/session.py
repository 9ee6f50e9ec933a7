"""Spark session configuration, the shared checkpoint directory and helpers for materializing intermediate results."""

from __future__ import annotations

import gc
import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from pluvion.functions.sql import alias_exprs

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MIN_TASK_ROWS_SETTING = "spark.pluvion.minTaskRows"
DEFAULT_MIN_TASK_ROWS = 16_384

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, so wider projections run faster when split.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Workers free and reallocate the same large arrays on every pass; retaining that memory avoids page faults.
WORKER_ENVIRONMENT = {
    "MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(128 << 20),
}

_CHECKPOINT_DIR_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. All jobs also work with an externally created session."""
    builder = SparkSession.builder.appName("pluvion").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Configure and return the checkpoint directory, which must be accessible to all executors.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local session without that
    setting falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    with _CHECKPOINT_DIR_LOCK:
        current_dir = sc.getCheckpointDir()
        if configured_dir and urlparse(configured_dir).path.strip("./") not in (
            current_dir or ""
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None and (configured_dir or sc.master.startswith("local")):
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="pluvion-"))
        elif current_dir is None:
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return (
        str(out_dir)
        if out_dir
        else f"{ensure_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that the result survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, *agg_exprs: str) -> tuple:
    """Return the checkpointed DataFrame followed by aggregates observed in the same pass (default: row count)."""
    named_exprs = {
        f"measure{index}": expr for index, expr in enumerate(agg_exprs or ["count(*)"])
    }
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *alias_exprs(**named_exprs)))
    metrics = observation.get
    return materialized_df, *(metrics[name] for name in named_exprs)


def get_min_task_rows(spark: SparkSession) -> int:
    """Return the row count threshold below which splitting work across tasks is not worthwhile."""
    return int(spark.conf.get(MIN_TASK_ROWS_SETTING, str(DEFAULT_MIN_TASK_ROWS)))


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions for expensive downstream work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def configure_worker_environment() -> None:
    """Set environment variables for Python workers started after this call.

    This lets workers import the library from a source checkout. On a cluster, install it or use ``--py-files``.
    """
    environment = SparkSession.active().sparkContext.environment
    for name, value in WORKER_ENVIRONMENT.items():
        environment.setdefault(name, value)
    root = str(Path(__file__).resolve().parent.parent)
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


@cache
def settle_worker() -> None:
    """Exclude a Python worker's existing objects from garbage collection. Only the first call has any effect.

    Workers run garbage collection after every task, and scanning all imported modules delays the next short task.
    """
    gc.collect()
    gc.freeze()
