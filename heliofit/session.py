"""Spark session setup, checkpointing and concurrent job submission."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
METHOD_SIZE_SETTING = "spark.sql.codegen.hugeMethodLimit"
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_METHOD_BYTES = 8000
# Roughly the size of one block of binned rows.
ARROW_BATCH_BYTES = 2 * 1024 * 1024

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lets Spark clean up unreferenced checkpoints, which long-running streams rely on.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A training run reuses several hundred generated classes; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    METHOD_SIZE_SETTING: str(JIT_METHOD_BYTES),
}

_folder_lock = threading.Lock()


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for this library. Any other session also works."""
    options = {**_DEFAULT_SETTINGS, **(config or {})}
    return SparkSession.builder.appName("heliofit").config(map=options).getOrCreate()


def limit_generated_methods(spark: SparkSession) -> None:
    """Limit whole-stage codegen methods to a size that the JVM can JIT-compile.

    Parsing or scaling dozens of columns in one stage generates an oversized method, which runs
    about eight times slower than when it is split. An existing session limit is not overridden.
    """
    if spark.conf.get(METHOD_SIZE_SETTING, None) is None:
        spark.conf.set(METHOD_SIZE_SETTING, JIT_METHOD_BYTES)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batch size so binned rows reach Python block by block, not 64 MB at a time.

    This lets reading overlap with aggregation. An existing session limit is not overridden.
    """
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, ARROW_BATCH_BYTES)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder that lasts as long as
    the process. A cluster without it is refused, since its executors share no local folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or active_dir
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_SETTING} to a folder on shared storage"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="heliofit-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if not active_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, for a run with no output path."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/run-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_totals(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Run :func:`checkpoint` on ``rows`` and compute ``aggregates`` in the same pass."""
    observation = Observation()
    metric_exprs = (
        aggregate.alias(str(index)) for index, aggregate in enumerate(aggregates)
    )
    checkpointed_df = checkpoint(rows.observe(observation, *metric_exprs))
    metrics = observation.get
    return checkpointed_df, [metrics[str(index)] for index in range(len(aggregates))]


def run_concurrently(
    spark: SparkSession,
    tasks: Sequence[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Submit independent Spark jobs concurrently and return their results in order."""
    with_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers or max(len(tasks), 1)) as pool:
        return list(pool.map(lambda task: task(), map(with_job_properties, tasks)))
