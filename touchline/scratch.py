"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache, partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from touchline.concurrency import run_concurrently
from touchline.sources.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Zstandard compresses hex digests to half their size. Small row groups allow finer input splits.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 * 2**20}

# Stored as a Spark local property, so only threads started inside the scope inherit it.
_SCOPE_PROPERTY = "touchline.scratch.scope"

_paths_by_scope: dict[str, list[str]] = {}
_paths_by_scan: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's directory in the cluster's shared folder.

    The shared folder may be unset only in local mode. In that case a temporary folder is used and
    removed when the process exits.
    """
    base_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        base_dir = _create_temp_folder()
    app_id = spark.sparkContext.applicationId
    path = f"{base_dir.rstrip('/')}/touchline-{app_id}/{purpose}-{uuid.uuid4().hex}"
    _paths_in_scope(spark).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created inside the block on exit.

    Yields a function that exempts a ``materialize`` result from this cleanup by moving it to the
    enclosing scope, and returns that DataFrame.
    """
    sc = spark.sparkContext
    outer_paths = _paths_in_scope(spark)
    outer_scope_id = sc.getLocalProperty(_SCOPE_PROPERTY)
    scope_id = uuid.uuid4().hex
    paths = _paths_by_scope[scope_id] = []

    def retain(df: DataFrame) -> DataFrame:
        paths.remove(_paths_by_scan[df])
        outer_paths.append(_paths_by_scan[df])
        return df

    sc.setLocalProperty(_SCOPE_PROPERTY, scope_id)
    try:
        yield retain
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_id)
        for path in _paths_by_scope.pop(scope_id):
            Folder(spark, path).remove()


def release(df: DataFrame) -> None:
    """Delete the scratch table backing a ``materialize`` result. Do not read ``df`` afterwards."""
    Folder(df.sparkSession, _paths_by_scan.pop(df)).remove()


def materialize(
    rows: DataFrame, options: Mapping[str, Any] = PARQUET_OPTIONS
) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage like a checkpoint. It also gives the planner the actual size of the
    result, so a later join broadcasts it only if it really is small.
    """
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.options(**options).parquet(path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _paths_by_scan[materialized] = path
    return materialized


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def materialize_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def _paths_in_scope(spark: SparkSession) -> list[str]:
    return _paths_by_scope.get(spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY), [])


@cache
def _create_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="touchline-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"
