"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, and gives the planner accurate size
statistics, so a later join broadcasts it only if it really is small.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymill.session import settings
from tallymill.sources.files import ManagedFolder
from tallymill.sources.sinks import write_table

_SCOPE_SETTING = "tallymill.scratch.scope"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, made ready for checkpoints.

    Only a local session that names none falls back to a temporary folder, which ends with it.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallymill-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _create_scratch_dir(spark: SparkSession, label: str) -> ManagedFolder:
    return ManagedFolder(
        spark,
        spark.conf.get(_SCOPE_SETTING, None) or ensure_checkpoint_dir(spark),
        label,
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the `with` block when it exits.

    DataFrames read these tables lazily, so run their actions inside the block. Scratch tables
    created outside any scope remain in the shared directory.
    """
    scope_dir = _create_scratch_dir(spark, "run")
    try:
        with settings(spark, {_SCOPE_SETTING: scope_dir.path}):
            yield
    finally:
        scope_dir.remove()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared directory."""
    return _create_scratch_dir(spark, label).path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table and return it, so it can be reused without recomputation."""
    return write_table(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def batch_table(batch: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize a micro-batch in a new `scratch_scope` and yield it in the session `spark`.

    A stateful micro-batch must be evaluated only once, and its own session has adaptive query
    execution disabled.
    """
    with scratch_scope(spark):
        path = new_scratch_path(spark, "batch")
        batch.write.parquet(path)
        yield spark.read.schema(batch.schema).parquet(path)


def write_with_metric(
    df: DataFrame, path: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Write `df` to `path` and return the table with `metric`, observed during the write."""
    observation = Observation()
    written_df = write_table(df.observe(observation, metric.alias("measure")), path)
    return written_df, observation.get["measure"]


def materialize_with_metric(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize `df` and return it with `metric`, observed during the write."""
    return write_with_metric(df, new_scratch_path(df.sparkSession, label), metric)


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count."""
    return materialize_with_metric(df, label, F.count("*"))


class IterationState:
    """Materialized state of an iterative algorithm. Each save replaces the previous one."""

    def __init__(self, label: str):
        self._label = label
        self._folder: ManagedFolder | None = None

    def save(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Write the next state and return it with the value of the aggregate `metric`.

        The previous state is deleted, so plans that read it must not be executed again.
        """
        scratch_dir = _create_scratch_dir(df.sparkSession, self._label)
        result = write_with_metric(df, scratch_dir.path, metric)
        if self._folder is not None:
            self._folder.remove()
        self._folder = scratch_dir
        return result
