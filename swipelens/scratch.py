"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written as Parquet. This truncates lineage, tolerates executor loss, and
allows column pruning in later passes.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from swipelens.paths import hadoop_path, rename

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[dict[DataFrame, str] | None] = ContextVar(
    "tables_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        # Spark ML uses the SparkContext's checkpoint directory to truncate lineage as it iterates.
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="swipelens-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/swipelens-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that scans the written files."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return _register_in_scope(
        spark.read.schema(df.schema).parquet(path), path, _scope.get()
    )


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and observe aggregate metrics during the write, avoiding an extra job."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    materialized_df = materialize(df.observe(observation, *metric_exprs))
    return materialized_df, dict.fromkeys(aggregates) | observation.get


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that deletes the tables written by ``materialize`` on exit.

    Yields a function that excludes a table from this cleanup by moving it to the parent scope.
    """
    parent_scope, scope = _scope.get(), {}
    token = _scope.set(scope)
    try:
        yield lambda df: _register_in_scope(df, scope.pop(df), parent_scope)
    finally:
        _scope.reset(token)
        for path in scope.values():
            fs, fs_path = hadoop_path(spark, path)
            fs.delete(fs_path, True)


def move_table(df: DataFrame, path: str) -> bool:
    """Move a table from the current ``temporary_tables`` scope to an unused, permanent ``path``.

    Returns whether the move succeeded. After a move, the data must be read from ``path``.
    """
    scope = _scope.get() or {}
    if df not in scope or not rename(df.sparkSession, scope[df], path):
        return False
    del scope[df]
    return True


def _register_in_scope(
    df: DataFrame, path: str, scope: dict[DataFrame, str] | None
) -> DataFrame:
    if scope is not None:
        scope[df] = path
    return df
