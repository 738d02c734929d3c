"""Spark session setup, the shared working directory and checkpoints that survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even when that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One daily refresh compiles several hundred stages; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression multiplies planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config, extended or overridden by ``conf``."""
    builder = SparkSession.builder.appName("loanloom")
    builder = builder.config(map={**RECOMMENDED_CONF, **(conf or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder the cluster shares"
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="loanloom-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for shuffles that must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a size-valued Spark setting, such as '10m', into bytes."""
    size_match = re.fullmatch(r"\s*(-?\d+)([kmgtp]?)b?\s*", spark.conf.get(key).lower())
    return int(size_match[1]) * 1024 ** ["", *"kmgtp"].index(size_match[2])


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that repeated reads do not recompute them."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Like ``materialize``, but also return ``aggregates``, computed in the same pass."""
    observation = Observation()
    names = [f"figure{n}" for n in range(len(aggregates))]
    metric_cols = (aggregate.alias(name) for aggregate, name in zip(aggregates, names))
    rows = materialize(rows.observe(observation, *metric_cols))
    metrics = observation.get
    return rows, [metrics[name] for name in names]


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps in a thread pool and return their results in submission order.

    Waits for every step to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
