"""Partition and cluster rows to control task sizes and output file layout."""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    lit,
    nvl2,
    percentile_approx,
    struct,
    when,
)

from touchline.operators.sets import union_all

# Below this input size per core, a scan may have fewer row groups than the cluster has cores.
_SMALL_INPUT_BYTES = 16 * 2**20
# Number of rows that a task can sort in memory with ample headroom.
_ROWS_PER_TASK = 1_000_000
# Limits for ranges read directly from files: minimum rows per range, maximum ranges per query
# plan, and maximum read amplification.
_MIN_RANGE_ROWS = 100_000
_MAX_RANGES = 500
_MAX_READS = 3


def strip_derived_values(df: DataFrame, derived: Mapping[str, Column]) -> DataFrame:
    """Null out values that their ``derived`` expression can recompute, to reduce shuffle size.

    All other values, including nulls, are wrapped in a struct. A missing column is treated as
    derived for every row.
    """
    for name, derived_expr in derived.items():
        if name in df.columns:
            override = when(~derived_expr.eqNullSafe(col(name)), struct(name))
        else:
            override = when(lit(False), struct(derived_expr.alias(name)))
        df = df.withColumn(name, override)
    return df


def restore_derived_values(df: DataFrame, derived: Mapping[str, Column]) -> DataFrame:
    """Restore the values removed by ``strip_derived_values``."""
    for name, derived_expr in derived.items():
        df = df.withColumn(name, nvl2(name, col(name)[name], derived_expr))
    return df


def cluster_by_columns(
    df: DataFrame,
    columns: Sequence[str],
    num_files: int | None = None,
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Cluster rows so that a filter on any of the columns can skip most files by min/max statistics.

    A single column is range-partitioned into ``num_files`` disjoint ranges, or as many as adaptive
    query execution chooses. With several columns, all but the last are split into quantile buckets
    and rows are sorted by the last within each bucket (Leutenegger et al., "STR: A Simple and
    Efficient Algorithm for R-Tree Packing", 1997). With ``n`` files and two columns, a value of
    either column falls in about ``sqrt(n)`` files. This serves the same purpose as Z-ordering, but
    avoids the wide min/max ranges at the curve's discontinuities.

    Values that match their ``derived`` expression are recomputed after the shuffle.
    """
    if derived:
        return restore_derived_values(
            cluster_by_columns(strip_derived_values(df, derived), columns, num_files),
            derived,
        )
    *leading_cols, last_col = columns
    if not leading_cols:
        partitioned_df = (
            df.repartitionByRange(num_files, last_col)
            if num_files
            else df.repartitionByRange(last_col)
        )
        return partitioned_df.sortWithinPartitions(last_col)
    if not num_files:
        raise ValueError("clustering on several columns needs the number of files")

    num_buckets = max(2, round(num_files ** (1 / len(columns))))
    quantiles = [index / num_buckets for index in range(1, num_buckets)]
    bounds_per_col = df.agg(
        *(percentile_approx(name, quantiles) for name in leading_cols)
    ).first()
    bucket_ids = [
        sum(((col(name) > bound).cast("int") for bound in bounds or ()), lit(0))
        for name, bounds in zip(leading_cols, bounds_per_col, strict=True)
    ]
    return (
        df.withColumn("_slab", struct(*bucket_ids))
        .repartitionByRange(num_files, "_slab", last_col, *leading_cols)
        .sortWithinPartitions("_slab", last_col, *leading_cols)
        .drop("_slab")
    )


def recluster(
    scan_df: DataFrame,
    column: str,
    derived: Mapping[str, Column] | None = None,
    task_rows: int = _ROWS_PER_TASK,
) -> DataFrame:
    """Cluster a file scan by one id column, avoiding a shuffle if the file layout allows.

    When most files already cover a narrow id range, each task reads only the files that overlap its
    own range. Falls back to ``cluster_by_columns`` if that would read too much data. Write the
    result inside ``small_splits``, which keeps each range in a separate task.
    """
    path = col("_metadata.file_path")
    key = col(column)
    key_stats = [
        F.min(key).alias("low"),
        F.max(key).alias("high"),
        count(key).alias("ids"),
    ]
    files = (
        scan_df.groupBy(path.alias("path"))
        .agg(*key_stats, count("*").alias("rows"))
        .collect()
    )
    total_rows = sum(file.rows for file in files)
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    rows_per_range = min(task_rows, max(total_rows // cores, _MIN_RANGE_ROWS))
    bounds, gap_bounds, pending_rows, max_id = [], [], 0, None
    for file in sorted((file for file in files if file.ids), key=lambda file: file.low):
        if pending_rows >= rows_per_range and file.low not in bounds[-1:]:
            bounds, pending_rows = [*bounds, file.low], 0
        if max_id is not None and file.low > max_id:
            gap_bounds.append(file.low)
        pending_rows += file.rows
        max_id = file.high if max_id is None else max(max_id, file.high)
    # A table too small to split by row count keeps its existing file ranges.
    bounds = bounds or gap_bounds

    # Range n starts at bounds[n - 1]. Null ids go to the first range.
    files_per_range = [[] for _ in range(len(bounds) + 1)]
    for file in files:
        first_range = bisect_right(bounds, file.low) if file.ids == file.rows else 0
        last_range = bisect_right(bounds, file.high) if file.ids else 0
        for range_files in files_per_range[first_range : last_range + 1]:
            range_files.append(file)
    rows_read = [
        sum(file.rows for file in range_files) for range_files in files_per_range
    ]
    exceeds_read_limit = (
        max(rows_read) > _MAX_READS * task_rows
        or sum(rows_read) > _MAX_READS * total_rows
    )
    if exceeds_read_limit or len(files_per_range) > _MAX_RANGES:
        return cluster_by_columns(scan_df, [column], derived=derived)

    bound_predicates = [
        lit(True),
        *(coalesce(key >= bound, lit(False)) for bound in bounds),
        lit(False),
    ]
    range_dfs = (
        scan_df.filter(
            path.isin([file.path for file in range_files]) & gte_lower & ~gte_upper
        ).coalesce(1)
        for range_files, (gte_lower, gte_upper) in zip(
            files_per_range, pairwise(bound_predicates), strict=True
        )
    )
    return union_all(range_dfs).sortWithinPartitions(column)


def with_file_numbers(scan_df: DataFrame, order_by: str) -> DataFrame:
    """Add a zero-based ``file_no`` to a file scan, ordering files by their minimum ``order_by``.

    Collects only one row per file; the driver already holds the file listing to plan the scan.
    """
    with_file_df = scan_df.withColumn("_file", col("_metadata.file_name"))
    files = with_file_df.groupBy("_file").agg(F.min(order_by).alias("least")).collect()
    files.sort(key=lambda file: (file.least is None, file.least, file["_file"]))
    file_names = lit([file["_file"] for file in files]).cast("array<string>")
    file_number = array_position(file_names, col("_file")) - 1
    return with_file_df.withColumn("file_no", file_number.cast("int")).drop("_file")


def colocate_by_keys(
    df: DataFrame, keys: Sequence[str], task_rows: int = _ROWS_PER_TASK
) -> DataFrame:
    """Hash-partition by the keys, targeting at most about ``task_rows`` rows per partition.

    Downstream aggregations and windows that include the keys then need no shuffle of their own.
    Rows are counted per key first. If any single key exceeds ``task_rows``, the input is returned
    unchanged, leaving the downstream steps to shuffle on their finer-grained keys.
    """
    total_rows, max_key_rows = (
        df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    if not total_rows or max_key_rows > task_rows:
        return df
    return repartition_by_row_count(df, keys, total_rows, task_rows)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], total_rows: int, task_rows: int
) -> DataFrame:
    """Repartition like ``colocate_by_keys`` when the row count is known and no key is skewed."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        cores * max(1, math.ceil(total_rows / (cores * task_rows))), *keys
    )


def repartition_small_input(scan_df: DataFrame, bytes_per_task: int) -> DataFrame:
    """Repartition a small input to increase parallelism before compute-heavy work.

    An input that is large or has many files already has enough parallelism and is not shuffled.
    """
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if size_bytes >= cores * _SMALL_INPUT_BYTES:
        return scan_df
    num_tasks = min(cores, size_bytes // bytes_per_task)
    return (
        scan_df.repartition(num_tasks)
        if num_tasks >= 2 * max(1, len(scan_df.inputFiles()))
        else scan_df
    )
