"""Utilities for materializing intermediate tables and managing parallelism.

All data is stored under ``spark.checkpoint.dir``, which all executors share, so completed steps
survive executor loss.
"""

import json
import tempfile
import threading
import uuid
import warnings
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strandloom.errors import InputError
from strandloom.storage import Storage, literal_path

SCAN_SPLIT_BYTES = 128 << 20
TEXT_BATCH_BYTES = 1 << 20

# Repeats and read pileups cause skewed join keys. Split skewed partitions even if it adds a shuffle.
SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Write options for sequence and position tables, which are at least twice as large with the default codec.
COMPRESSION_OPTIONS = {"compression": "zstd"}

# Scratch tables are only read by the job that wrote them, so they need no _SUCCESS marker.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_settings_lock = threading.Lock()
_settings_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_scoped_paths: ContextVar[list[str] | None] = ContextVar("scoped_paths", default=None)


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply runtime config defaults without overriding values already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise InputError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strandloom-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, job: str, out_dir: str | None = None
) -> str:
    """Return ``out_dir`` if given, otherwise a unique output path for the job on shared storage."""
    return (
        str(out_dir)
        if out_dir
        else f"{get_checkpoint_root(spark)}/strandloom/{job}-{uuid.uuid4().hex[:12]}"
    )


@cache
def _get_scratch_folder(spark: SparkSession, root: str) -> str:
    storage = Storage(spark)
    if storage.qualified(root).startswith(
        "file:"
    ) and not spark.sparkContext.master.startswith("local"):
        warnings.warn(
            f"spark.checkpoint.dir is the local path {root}; every machine has to mount it",
            stacklevel=2,
        )
    apply_default_settings(spark, SKEW_SETTINGS)
    return storage.scratch_folder(f"{root}/strandloom")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage for temporary data that need not outlive the application."""
    path = (
        f"{_get_scratch_folder(spark, get_checkpoint_root(spark))}/{uuid.uuid4().hex}"
    )
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track scratch tables created in this context and delete them on exit.

    Any data needed afterwards must be written elsewhere before the context exits.
    """
    paths: list[str] = []
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        Storage(spark).discard_scratch(paths)


@contextmanager
def _scoped_default_setting(
    spark: SparkSession, key: str, value: str
) -> Iterator[None]:
    """Set a runtime config value until the last context using it exits, unless the user has already set it."""
    with _settings_lock:
        is_managed = (
            _settings_ref_counts[spark, key] > 0 or spark.conf.get(key, None) is None
        )
        if is_managed:
            _settings_ref_counts[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            _settings_ref_counts[spark, key] -= is_managed
            if is_managed and not _settings_ref_counts[spark, key]:
                spark.conf.unset(key)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each job ends instead of waiting for garbage collection.

    Useful for a chain of large jobs that each materialize their result. User settings take precedence.
    """
    return _scoped_default_setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about ``TEXT_BATCH_BYTES``. User settings take precedence.

    Large text rows fill Spark's much larger default batches, and each worker holds several copies of a batch.
    """
    return _scoped_default_setting(spark, _ARROW_BATCH_BYTES_KEY, str(TEXT_BATCH_BYTES))


def write_table(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write rows to a new Parquet table and return a DataFrame that reads from it."""
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize rows to a shared scratch table, kept until its ``scratch_scope`` or the application ends.

    This truncates the lineage and gives the optimizer the actual table size, rather than an
    estimate, for choosing a join strategy. Otherwise Spark would shuffle a large table before
    discovering that the aggregate on the other side of the join has only a few rows.
    """
    return write_table(
        rows,
        new_scratch_path(rows.sparkSession),
        {**_NO_SUCCESS_MARKER_OPTIONS, **(options or {})},
    )


def write_with_metrics(
    rows: DataFrame, *agg_exprs: str, write: Callable[[DataFrame], Any] = materialize
) -> tuple:
    """Return the result of ``write``, followed by the SQL aggregates observed during the write.

    This avoids a second job to query the written table. Metric values are deserialized from JSON.
    """
    observation = Observation()
    metrics_json = F.to_json(
        F.struct(
            *(F.expr(agg_expr).alias(str(i)) for i, agg_expr in enumerate(agg_exprs))
        )
    )
    result = write(rows.observe(observation, metrics_json.alias("figures")))
    metrics = json.loads(observation.get["figures"])
    return result, *(metrics.get(str(i)) for i in range(len(agg_exprs)))


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return write_table(compute(), path)


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance a DataFrame that was just grouped by the join key, so skew join optimization can apply.

    Spark only splits a skewed join if each side reads directly from its own shuffle. Without the hint,
    the existing partitioning would be reused and all rows with a hot key would go to one task.
    """
    return df.hint("rebalance")


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition ahead of expensive processing if the input has too few splits to use all cores.

    Large inputs already have enough splits and are not shuffled.
    """
    spark = rows.sparkSession
    parallelism = get_parallelism(spark)
    files = rows.inputFiles()
    if len(files) >= parallelism:
        return rows
    storage = Storage(spark)
    if (
        sum(storage.size(unquote(file)) for file in files)
        >= parallelism * SCAN_SPLIT_BYTES
    ):
        return rows
    return rows.repartition(parallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
