"""Surrogate key generation without a global sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id, shiftright

from touchline.scratch import materialize_and_measure

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
_ROW_INDEX_BITS = 33


def assign_surrogate_keys(df: DataFrame, key_col: str, after: int = 0) -> DataFrame:
    """Assign a unique key greater than ``after`` to every row where ``key_col`` is null or absent.

    Each partition numbers its rows within a block sized to the largest partition, so keys can have
    gaps. Row IDs are materialized before use, so keys are stable across task retries and repeated
    actions.
    """
    row_index = col("_slot").bitwiseAND(2**_ROW_INDEX_BITS - 1)
    indexed_df, metrics = materialize_and_measure(
        df.withColumn("_slot", monotonically_increasing_id()),
        last_place=F.max(row_index),
    )
    block_size = (metrics["last_place"] or 0) + 1
    new_key = (
        shiftright("_slot", _ROW_INDEX_BITS) * block_size + row_index + (after + 1)
    )
    if key_col in df.columns:
        return indexed_df.withColumn(key_col, coalesce(key_col, new_key)).drop("_slot")
    return indexed_df.select(new_key.alias(key_col), *df.columns)


def highest_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum key in use, or 0 if there is none."""
    return df.agg(F.max(key_col)).first()[0] or 0
