"""Date and timestamp helpers that are independent of the session time zone.

Outside DataFrames, timestamps are represented as integer microseconds since the Unix epoch.
"""

from collections.abc import Collection, Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    raise_error,
    rlike,
    timestamp_micros,
    try_to_date,
    unix_micros,
    when,
)

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_FIRST_MONDAY = 4 * DAY
_DATE_PATTERN = r"(?s)\A *(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[T ].*)?)?)? *\z"


def parse_date(text: Column | str, strict: bool = False) -> Column:
    """Parse ``yyyy``, ``yyyy-m`` or ``yyyy-m-d`` as a date.

    A full date may be followed by ``T`` or a space and any suffix. Leading and trailing spaces are
    ignored, and a missing month or day defaults to 1. Malformed text and invalid dates return null,
    or fail the query if ``strict`` is set.
    """
    date = when(rlike(text, lit(_DATE_PATTERN)), try_to_date(text))
    if not strict:
        return date
    parse_error = raise_error(concat(lit("not a date: "), text))
    return when(isnotnull(text), coalesce(date, parse_error))


def period_start(timestamp: Column | str, duration: int, origin: int = 0) -> Column:
    """Truncate a timestamp to the start of its tumbling window of ``duration`` microseconds."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros - origin, lit(duration)))


def week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to Monday 00:00 UTC of its week."""
    return period_start(timestamp, WEEK, _FIRST_MONDAY)


def floor_to_units(micros: Column, unit: int) -> Column:
    """Convert microseconds to whole units using exact floor division (toward negative infinity)."""
    return call_function("div", micros - pmod(micros, lit(unit)), lit(unit))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor_to_units(unix_micros(timestamp), DAY).cast("int"))


def timestamp_literal(micros: int | None) -> Column:
    """Return a timestamp literal."""
    return timestamp_micros(lit(micros).cast("bigint"))


def timestamp_array_literal(micros: Iterable[int]) -> Column:
    """Return a literal array of timestamps."""
    return expr(f"cast(array({_timestamp_literals_sql(micros)}) as array<timestamp>)")


def is_in_timestamps(column: str, micros: Collection[int]) -> Column:
    """Build an ``IN`` filter on a timestamp column that supports predicate pushdown."""
    return (
        expr(f"{column} IN ({_timestamp_literals_sql(micros)})")
        if micros
        else lit(False)
    )


def to_micros(timestamp: datetime | str) -> int:
    """Convert a datetime or ISO 8601 string to epoch microseconds, treating naive values as UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    if timestamp.tzinfo is None:
        timestamp = timestamp.replace(tzinfo=UTC)
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def to_datetime(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)


def is_valid_at(
    column: str, start: str = "valid_from", end: str = "valid_to"
) -> Column:
    """Check ``start <= column < end``, treating a null ``end`` as open-ended."""
    timestamp = col(column)
    return (col(start) <= timestamp) & (isnull(end) | (timestamp < col(end)))


def _timestamp_literals_sql(micros: Iterable[int]) -> str:
    return ", ".join(f"timestamp_micros({value:d})" for value in micros)
