"""Deduplicate rows by key.

These operators use aggregations rather than windows to handle skew: with map-side partial
aggregation, even a hot key shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    assert_true,
    bool_or,
    col,
    concat,
    count,
    first,
    get,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from touchline.functions.times import timestamp_literal

# Maximum number of timestamps whose aggregates are pivoted into a single row.
MAX_PIVOT_TIMESTAMPS = 16


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the full row that sorts last by ``order`` for each key, including null keys.

    ``totals`` are aggregates over all rows of the key. Each adds a column, or replaces an existing
    column of the same name. Ties in ``order`` are broken by the remaining columns.
    """
    payload_cols = [
        name for name in rows.columns if name not in keys and name not in totals
    ]
    last_row = F.max(struct(*dict.fromkeys([*order, *payload_cols]))).alias("_last")
    agg_exprs = [agg_expr.alias(name) for name, agg_expr in totals.items()]
    output_cols = dict.fromkeys([*rows.columns, *totals])
    return (
        rows.groupBy(*keys)
        .agg(last_row, *agg_exprs)
        .select(
            *(f"_last.{name}" if name in payload_cols else name for name in output_cols)
        )
    )


def aggregate_by_timestamp(
    rows: DataFrame,
    keys: Sequence[str],
    at: str,
    moments: Sequence[int],
    compare_by: Callable[[Column], Column] | None = None,
    **totals: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Group by the keys and timestamp column ``at``, applying each (function, input) in ``totals``.

    ``moments`` must list every distinct value of ``at`` exactly once, or be empty if unknown. With
    up to ``MAX_PIVOT_TIMESTAMPS`` values, each key is shuffled as one pivoted row with a struct per
    timestamp. Repeated values then compress well, and a later window over the key needs no extra
    shuffle. On this path only, ``compare_by`` drops consecutive duplicates: it maps each struct to
    a value, and a timestamp is omitted if its value equals the previous one.
    """
    if not 0 < len(moments) <= MAX_PIVOT_TIMESTAMPS:
        agg_exprs = (
            agg_func(value).alias(name) for name, (agg_func, value) in totals.items()
        )
        return rows.groupBy(*keys, at).agg(*agg_exprs)

    def build_slot(timestamp: Column) -> Column:
        at_timestamp = col(at).eqNullSafe(timestamp)
        agg_exprs = (
            agg_func(when(at_timestamp, value)).alias(name)
            for name, (agg_func, value) in totals.items()
        )
        return when(bool_or(at_timestamp), struct(timestamp.alias(at), *agg_exprs))

    slots = array_compact(
        array(*(build_slot(timestamp_literal(timestamp)) for timestamp in moments))
    )
    if not compare_by:
        return rows.groupBy(*keys).agg(inline(slots))

    def differs_from_previous(slot: Column, index: Column) -> Column:
        return (index == 0) | ~compare_by(slot).eqNullSafe(
            compare_by(get("_slots", index - 1))
        )

    pivoted_df = rows.groupBy(*keys).agg(slots.alias("_slots"))
    return pivoted_df.select(*keys, inline(F.filter("_slots", differs_from_previous)))


def keep_last_by_timestamp(
    rows: DataFrame,
    keys: Sequence[str],
    at: str,
    moments: Sequence[int],
    order: Sequence[str],
    tracked_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the row that sorts last by ``order`` for each key and timestamp.

    A row may be dropped if it matches the key's previous row in all ``tracked_cols``. See
    ``aggregate_by_timestamp`` for ``moments``.
    """

    def get_tracked_values(slot: Column) -> Column:
        return struct(*(slot["_last"][name].alias(name) for name in tracked_cols))

    payload_cols = [name for name in rows.columns if name not in (*keys, at)]
    row_struct = struct(*dict.fromkeys([*order, *payload_cols]))
    deduped_df = aggregate_by_timestamp(
        rows,
        keys,
        at,
        moments,
        get_tracked_values if tracked_cols else None,
        _last=(F.max, row_struct),
    )
    return deduped_df.select(
        *(f"_last.{name}" if name in payload_cols else name for name in rows.columns)
    )


def require_unique(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows unchanged, failing the query at execution time on a duplicate key."""
    message = concat(lit("several source rows for key "), to_json(struct(*keys)))
    return (
        rows.groupBy(*keys)
        .agg(first(struct(*rows.columns)).alias("_row"), count("*").alias("_copies"))
        .filter(isnull(assert_true(col("_copies") == 1, message)))
        .select(*(name if name in keys else f"_row.{name}" for name in rows.columns))
    )
