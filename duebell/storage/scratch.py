"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from duebell.storage.location import StorageCleaner, Location, PathLike

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleaner = StorageCleaner()
_roots: dict[tuple[str, str], Location] = {}
_roots_lock = threading.Lock()
_materialized_locations: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="duebell-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory."""
    checkpoint_dir = get_checkpoint_folder(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _roots_lock:
        if key not in _roots:
            _roots[key] = _cleaner.create(
                Location(spark, checkpoint_dir) / f"duebell-{uuid.uuid4().hex}"
            )
        return (_roots[key] / f"{prefix}-{uuid.uuid4().hex}").uri


def new_scratch_path(spark: SparkSession, output: PathLike | None) -> str:
    """Return ``output``, or a new scratch path for a trial run with no output directory."""
    return scratch_path(spark, "output") if output is None else os.fspath(output)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch data, invalidating any DataFrames that read from it."""
    with _roots_lock:
        for key in [
            key for key in _roots if key[0] == spark.sparkContext.applicationId
        ]:
            _cleaner.release(_roots.pop(key))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, truncating the lineage.

    Unlike a checkpoint, a Parquet table has a known size and supports column pruning, so
    downstream joins are planned with accurate statistics.
    """
    location = Location(rows.sparkSession, scratch_path(rows.sparkSession, "rows"))
    materialized_df = _write_and_reload(rows, location.uri)
    _materialized_locations[materialized_df] = location
    return materialized_df


def free_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``, ignoring any others.

    Freed DataFrames must not be read afterwards.
    """
    for df in dfs:
        if df in _materialized_locations:
            _cleaner.release(_materialized_locations.pop(df))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files on exit. Intended for streaming micro-batches."""
    path = scratch_path(rows.sparkSession, "rows")
    try:
        yield _write_and_reload(rows, path)
    finally:
        _cleaner.release(Location(rows.sparkSession, path))


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each action in the block completes.

    Otherwise shuffle files remain until garbage collection and accumulate across loop iterations.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
