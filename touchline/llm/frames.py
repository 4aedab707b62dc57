"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, xxhash64

from touchline.operators.layout import repartition_small_input
from touchline.scratch import PARQUET_OPTIONS, materialize, materialize_and_measure

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BYTES_PER_TASK = 2**19
_BYTES_PER_COALESCED_TASK = 2**27
_FAST_COMPRESSION_OPTIONS = PARQUET_OPTIONS | {
    "parquet.compression.codec.zstd.level": 1
}


def read_table(spark: SparkSession, input_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_root.rstrip('/')}/{name}.parquet")


def select_id_and_text(
    docs: DataFrame, id_column: str, text_column: str, **extra_columns: Column
) -> DataFrame:
    """Select a long ``id``, ``text`` and extra columns, repartitioning small inputs."""
    selected_df = docs.select(
        col(id_column).cast("long").alias("id"),
        col(text_column).cast("string").alias("text"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )
    return repartition_small_input(selected_df, _BYTES_PER_TASK)


def coalesce_small_splits(df: DataFrame) -> DataFrame:
    """Coalesce small input splits, for stages that stream rows and have a high task startup cost.

    This does not shuffle, and never reduces the partition count below the number of cores.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    tasks_per_core = max(
        1, math.ceil(size_bytes / (num_cores * _BYTES_PER_COALESCED_TASK))
    )
    return df.coalesce(min(num_cores * tasks_per_core, 2**31 - 1))


def with_row_hash(df: DataFrame) -> DataFrame:
    """Add a ``row_hash`` column computed from ``id`` and ``text``."""
    return df.withColumn("row_hash", xxhash64("id", "text"))


def identity(id_column: str, text_column: str) -> Column:
    """Return the document id, falling back to a hash of the text when the id is null."""
    return coalesce(col(id_column).cast("long"), xxhash64(text_column))


def without(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Drop the rows whose key appears in the single-column DataFrame ``excluded_keys``.

    The keys are materialized before the anti join, so Spark knows their size and broadcasts them
    only if they are small enough.
    """
    keyed_df = docs.select(key.alias("key"), struct("*").alias("row"))
    return keyed_df.join(
        store(excluded_keys.toDF("key").distinct()), "key", "left_anti"
    ).select("row.*")


def collect_bounded_sample(df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect distinct rows for model fitting, in hash order, within the row and byte limits.

    ``max_bytes`` limits the total size of ``text``. The sample does not depend on partitioning.
    """
    ranked_df = df.withColumn("rank", xxhash64(*df.columns))
    sizes_df = ranked_df.select(
        "rank", coalesce(octet_length("text"), lit(0)).alias("bytes")
    )
    candidates_df = (
        sizes_df.filter(col("bytes") <= max_bytes)
        .distinct()
        .orderBy("rank")
        .limit(max_rows)
    )
    candidates = candidates_df.toArrow()
    ranks = candidates["rank"].to_numpy()[
        np.cumsum(candidates["bytes"].to_numpy()) <= max_bytes
    ]
    is_sampled = col("rank") <= int(ranks[-1]) if len(ranks) else lit(False)
    return (
        ranked_df.filter(is_sampled)
        .distinct()
        .toArrow()
        .sort_by("rank")
        .drop_columns("rank")
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` on shared storage and immediately clean up its upstream shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def store_with_fast_compression(df: DataFrame) -> DataFrame:
    """Like ``store``, but trade slightly larger files for faster writes and reads."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, _FAST_COMPRESSION_OPTIONS)


def store_with_metrics(
    df: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``store``, but also compute ``aggregates`` over all rows in the same pass."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_and_measure(df, **aggregates)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
