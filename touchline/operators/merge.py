"""MERGE operations implemented as joins. Each returns the new table state for a sink to write.

Conditions and assignments refer to the two sides by the aliases ``target`` and ``source``. Null
keys never match.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import StructType

from touchline.functions.records import any_differs
from touchline.operators.dedupe import require_unique


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns by name to match the schema, filling missing columns with null."""
    input_cols = set(df.columns)
    if unknown_cols := sorted(input_cols - set(schema.names)):
        raise ValueError(f"the table has no column {', '.join(unknown_cols)}")
    values = {
        name: col(name) if name in input_cols else lit(None) for name in schema.names
    }
    return df.select(
        [values[name].cast(schema[name].dataType).alias(name) for name in values]
    )


def get_changed_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the target rows whose matching source row differs in any tracked column."""
    join_condition = _match_condition(
        keys, any_differs("target", "source", tracked_cols)
    )
    return target_df.alias("target").join(
        source_df.alias("source"), join_condition, "left_semi"
    )


def get_unmatched_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Return the source rows that match no target row on the keys and the condition."""
    join_condition = _match_condition(keys, condition)
    return source_df.alias("source").join(
        target_df.alias("target"), join_condition, "left_anti"
    )


def update_matched(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
    condition: Column | None = None,
) -> DataFrame:
    """Apply the assignments to matched target rows. Duplicate source keys fail the query."""
    values = {name: col(f"target.{name}") for name in target_df.columns}
    for name, value in assignments.items():
        new_value = value.cast(target_df.schema[name].dataType)
        values[name] = when(col("_in_source"), new_value).otherwise(values[name])
    joined_df = _join_target_source(target_df, source_df, keys, "left", condition)
    return joined_df.select([value.alias(name) for name, value in values.items()])


def insert_unmatched(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Append the source rows that match no target row, aligning columns by name."""
    unmatched_df = get_unmatched_rows(target_df, source_df, keys, condition)
    return target_df.unionByName(conform_to_schema(unmatched_df, target_df.schema))


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Update matched rows and insert unmatched ones (an SCD Type 1 merge).

    Source nulls also overwrite target values. Columns in ``insert_only``, such as a creation
    timestamp, are set on insert and never updated. Duplicate source keys fail the query.
    """
    joined_df = _join_target_source(
        target_df, conform_to_schema(source_df, target_df.schema), keys, "full"
    )
    is_insert = isnull("_in_target")
    in_source = col("_in_source")
    values = [
        when(is_insert if name in insert_only else in_source, col(f"source.{name}"))
        .otherwise(col(f"target.{name}"))
        .alias(name)
        for name in target_df.columns
    ]
    return joined_df.select(values)


def _join_target_source(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    flagged_target_df = target_df.withColumn("_in_target", lit(True)).alias("target")
    flagged_source_df = (
        require_unique(source_df, keys)
        .withColumn("_in_source", lit(True))
        .alias("source")
    )
    return flagged_target_df.join(
        flagged_source_df, _match_condition(keys, condition), how
    )


def _match_condition(keys: Sequence[str], condition: Column | None) -> Column:
    keys_match = reduce(
        and_, (col(f"target.{key}") == col(f"source.{key}") for key in keys)
    )
    return keys_match if condition is None else keys_match & condition
