"""Column expressions for record hashing and change detection."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    equal_null,
    lit,
    sha2,
    struct,
    when,
)


def concat_record_values(columns: Sequence[str]) -> Column:
    """Concatenate the columns with a ``||`` separator, skipping nulls."""
    return concat_ws("||", *columns)


def record_hash(columns: Sequence[str]) -> Column:
    """Return the SHA-256 hex digest of the concatenated columns.

    Nulls are skipped, so moving a value into an adjacent null column does not change the hash. Use
    the hash to label a record, and ``any_differs`` for change detection.
    """
    return sha2(concat_record_values(columns), 256)


def any_differs(left: str, right: str, columns: Sequence[str]) -> Column:
    """Check whether two records differ in any of the columns, using null-safe equality.

    ``left`` and ``right`` are struct column names or the aliases of the two sides of a join.
    """
    return reduce(or_, (_column_differs(left, right, column) for column in columns))


def column_differences(left: str, right: str, columns: Sequence[str]) -> Column:
    """Return a struct of ``name``, ``left`` and ``right`` strings per changed column, in order."""
    diffs = [
        when(
            _column_differs(left, right, column),
            struct(
                lit(column).alias("name"),
                col(f"{left}.{column}").cast("string").alias("left"),
                col(f"{right}.{column}").cast("string").alias("right"),
            ),
        )
        for column in columns
    ]
    return array_compact(array(*diffs))


def _column_differs(left: str, right: str, column: str) -> Column:
    return ~equal_null(f"{left}.{column}", f"{right}.{column}")
