"""``UNION ALL`` over any number of DataFrames."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, using a balanced tree to keep the query plan shallow."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    if not dfs:
        raise ValueError("there is nothing to unite")
    midpoint = len(dfs) // 2
    return union_all(dfs[:midpoint]).unionByName(union_all(dfs[midpoint:]))
