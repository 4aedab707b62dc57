"""Arithmetic helpers for counters that may be null, zero or invalid."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(col(denominator) > 0, try_divide(numerator, denominator))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
