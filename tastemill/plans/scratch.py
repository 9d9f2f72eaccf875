"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a reused result as Parquet truncates its lineage, protects it from executor loss and gives
the optimizer accurate size statistics.
"""

import atexit
import contextlib
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tastemill.session import FORCE_SKEW_JOIN
from tastemill.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _create_temp_dir()


@functools.cache
def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tastemill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_path(spark: SparkSession, label: str = "table") -> str:
    """Return a unique path in the active scratch scope, or else in this application's directory."""
    app_dir = f"{shared_folder(spark).rstrip('/')}/tastemill-{spark.sparkContext.applicationId}"
    return f"{_scratch_scope.get() or app_dir}/{label}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a new directory that is deleted on exit.

    Results that are still lazy cannot be read after the block; write them inside it.
    """
    scope_dir = f"{shared_folder(spark).rstrip('/')}/tastemill-{uuid.uuid4().hex}"
    token = _scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        filesystem.remove(spark, scope_dir)


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to a scratch Parquet table and return a DataFrame that reads it back."""
    path = scratch_path(frame.sparkSession)
    _enable_skew_join_optimization(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete the intermediate tables it created."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        frame = build()
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization, even if it adds a shuffle, unless the config is already set.

    The config is never reset, so that it does not change while jobs run on other threads.
    """
    if spark.conf.get(FORCE_SKEW_JOIN, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN, "true")


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `frame` and compute global aggregates in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(frame.observe(observation, *metric_cols)), observation.get


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `frame` and count its rows in the same pass."""
    materialized, metrics = materialize_with_metrics(frame, n_rows=count("*"))
    return materialized, metrics["n_rows"]
