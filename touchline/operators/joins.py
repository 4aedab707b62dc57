"""Equi-joins that stay parallel when the join keys are skewed.

These joins never force a broadcast. Spark broadcasts a side if it is small enough, and shuffles
otherwise.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from touchline.operators.sets import union_all
from touchline.scratch import materialize_and_measure

# Minimum rows that justify an extra task, and maximum rows that one task should process.
_MIN_TASK_ROWS = 50_000
_MAX_TASK_ROWS = 5_000_000


def lookup_join(
    df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join to a dimension table that has one or a few rows per key.

    Adaptive query execution (AQE) splits a hot key of ``df`` across tasks, but only if both sides
    come directly from a shuffle. A dimension just aggregated on the key would skip its shuffle and
    leave the hot key in one task. Joining on a computed copy of the key prevents that.
    """
    key_copies = [
        when(isnotnull(key), col(key)).alias(f"_lookup_{key}") for key in keys
    ]
    lookup_df = dimension_df.select(
        *key_copies, *(name for name in dimension_df.columns if name not in keys)
    )
    keys_match = reduce(and_, (col(key) == col(f"_lookup_{key}") for key in keys))
    joined_df = df.join(
        lookup_df, keys_match if condition is None else keys_match & condition, how
    )
    return joined_df.drop(*(f"_lookup_{key}" for key in keys))


def fan_out_join(
    sides: Sequence[DataFrame],
    keys: Sequence[str],
    cell_rows: int = 250_000,
    size_column: str | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, salting the hot keys.

    The output of such a join is far larger than its input, but Spark sizes tasks by input. Rows are
    therefore counted per key first, and a key that produces more than about ``cell_rows`` is split
    into a grid with one salt column per side. Each row is hashed to a bucket of its own side's salt
    and replicated across all buckets of the others (Afrati and Ullman, "Optimizing Joins in a
    Map-Reduce Environment", 2010).

    Every side is read twice, so pass stored or materialized DataFrames. Identical rows hash to the
    same bucket; add a distinguishing column if there can be many duplicates.

    Args:
        size_column: If set, adds a column of this name with the output row count for the row's key.
    """
    sides = [side_df.dropna(subset=list(keys)) for side_df in sides]
    key_stats_df, total_work = _compute_key_stats(sides, keys, cell_rows)
    hot_keys_df = key_stats_df.filter(col("_work") > cell_rows).select(*keys, "_slices")
    if size_column:
        sides[0] = sides[0].join(
            key_stats_df.select(*keys, col("_rows").alias(size_column)), list(keys)
        )
    num_tasks = _choose_task_count(
        total_work, cores=key_stats_df.sparkSession.sparkContext.defaultParallelism
    )
    salt_cols = [f"_axis_{index}" for index in range(len(sides))]

    salted_dfs = []
    for side_index, side_df in enumerate(sides):
        row_hash = xxhash64(*side_df.columns)
        # A hot key missing from any side produces no output, so drop it before the shuffle.
        side_df = side_df.join(hot_keys_df, list(keys), "left").filter(
            "array_contains(_slices, 0) IS NOT TRUE"
        )
        for index, salt_col in enumerate(salt_cols):
            num_buckets = f"greatest(_slices[{index}], 1)"
            all_buckets = expr(f"explode(sequence(0, {num_buckets} - 1))")
            hash_bucket = pmod(row_hash, expr(num_buckets))
            side_df = side_df.withColumn(
                salt_col, hash_bucket if index == side_index else all_buckets
            )
        salted_dfs.append(
            side_df.drop("_slices").repartition(num_tasks, *keys, *salt_cols)
        )
    return reduce(
        lambda left, right: left.join(right, [*keys, *salt_cols]), salted_dfs
    ).drop(*salt_cols)


def _compute_key_stats(
    sides: Sequence[DataFrame], keys: Sequence[str], cell_rows: int
) -> tuple[DataFrame, float]:
    """Return per-key output rows, work (input + output rows) and bucket counts, plus total work."""
    rows_per_bucket = math.ceil(cell_rows ** (1 / len(sides)))
    tagged_dfs = [
        side_df.select(*keys, lit(index).alias("_side"))
        for index, side_df in enumerate(sides)
    ]
    side_counts = [count_if(col("_side") == index) for index in range(len(sides))]
    output_rows = reduce(mul, (count.cast("double") for count in side_counts))
    key_stats_df = (
        union_all(tagged_dfs)
        .groupBy(*keys)
        .agg(
            output_rows.alias("_rows"),
            (output_rows + F.count("*")).alias("_work"),
            array(*(ceil(count / rows_per_bucket) for count in side_counts)).alias(
                "_slices"
            ),
        )
    )
    key_stats_df, metrics = materialize_and_measure(key_stats_df, work=F.sum("_work"))
    return key_stats_df, metrics["work"] or 0


def _choose_task_count(total_work: float, cores: int) -> int:
    """Return fewer tasks than cores for small workloads, and a multiple of ``cores`` otherwise."""
    num_waves = math.ceil(total_work / (cores * _MAX_TASK_ROWS))
    return max(1, min(num_waves * cores, int(total_work // _MIN_TASK_ROWS)))
