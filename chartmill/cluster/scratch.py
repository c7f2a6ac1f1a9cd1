"""Materialize intermediate results in the cluster's shared checkpoint directory.

Staging a table truncates lineage, survives executor loss, and gives the planner accurate sizes for join selection.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chartmill.cluster.storage import HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(2 * 2**20),
    "parquet.enable.dictionary": "false",
}
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_app_scratch_dirs: dict[tuple[str, str], str] = {}


@dataclass(frozen=True)
class MaterializedResult:
    """A DataFrame read back from storage, with the metrics observed during the write."""

    frame: DataFrame
    totals: dict[str, int]

    @property
    def count(self) -> int:
        return self.totals["count"]


def observe_metrics(rows: DataFrame, **totals: Column) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation that holds its ``count`` and the ``totals`` once it is written."""
    observation = Observation()
    metrics = [
        agg_expr.alias(name)
        for name, agg_expr in {"count": F.count(F.lit(1)), **totals}.items()
    ]
    return rows.observe(observation, *metrics), observation


def write_rows(
    rows: DataFrame,
    path: str,
    options: Mapping[str, str] | None = None,
    /,
    **totals: Column,
) -> MaterializedResult:
    """Write Parquet to a path that must not exist yet, collecting the row count and ``totals`` during the write."""
    observed_df, observation = observe_metrics(rows, **totals)
    observed_df.write.options(**options or {}).mode("errorifexists").parquet(
        path, compression="zstd"
    )
    return MaterializedResult(
        rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get
    )


def stage(rows: DataFrame, name: str, **totals: Column) -> MaterializedResult:
    """Eagerly materialize ``rows`` in scratch space."""
    return write_rows(rows, new_scratch_path(rows.sparkSession, name), **totals)


def stage_balanced(rows: DataFrame, name: str, **totals: Column) -> MaterializedResult:
    """Like :func:`stage`, but with small row groups, so reads split evenly however few tasks wrote the data.

    Use before expensive per-row work. Scans are split by bytes, but each row group (128 MB by default) is read by a
    single task.
    """
    return write_rows(
        rows,
        new_scratch_path(rows.sparkSession, name),
        _SMALL_ROW_GROUP_OPTIONS,
        **totals,
    )


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path, deleted when the enclosing scope exits or, without one, at application exit."""
    return f"{_current_scope.get() or _get_app_scratch_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def new_app_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path that outlives any scope and is deleted at application exit."""
    return f"{_get_app_scratch_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so that long-running jobs don't accumulate scratch files."""
    scope_dir = HadoopPath(spark, _get_scratch_root(spark)).new_folder("chartmill")
    token = _current_scope.set(scope_dir.path)
    try:
        yield
    finally:
        _current_scope.reset(token)
        scope_dir.remove()


def _get_app_scratch_dir(spark: SparkSession) -> str:
    root = _get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _app_scratch_dirs:
        _app_scratch_dirs[key] = HadoopPath(spark, root).new_folder("chartmill").path
    return _app_scratch_dirs[key]


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return f"file:{tempfile.gettempdir()}"
