"""Slowly changing dimension (SCD) Type 2 history, with rows valid over ``[valid_from, valid_to)``.

An *observation* records a key's attributes at one timestamp. All timestamps are versioned in a
single pass, so backfilling many loads takes no more steps than processing one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    row_number,
    struct,
    when,
)

from touchline.functions.records import any_differs
from touchline.functions.times import HOUR, period_start
from touchline.operators.merge import (
    conform_to_schema,
    get_unmatched_rows,
    update_matched,
)
from touchline.operators.surrogate_keys import assign_surrogate_keys, highest_key
from touchline.scratch import materialize


def build_versions(
    observations_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    at: str,
) -> DataFrame:
    """Open a version at a key's first observation and whenever a tracked column changes.

    There must be at most one observation per key and timestamp. Each key's observations are sorted
    in a single task, which suits timestamps shared by all keys, such as load times. If the number
    of timestamps per key is unbounded, use ``build_versions_by_period``.
    """
    window = Window.partitionBy(*keys).orderBy("valid_from")
    return (
        observations_df.withColumnRenamed(at, "valid_from")
        .withColumn("_opens", _differs_from_previous(tracked_cols, window))
        .filter("_opens")
        .drop("_opens")
        .withColumn("valid_to", lead("valid_from").over(window))
        .withColumn("is_current", isnull("valid_to"))
    )


def build_versions_by_period(
    observations_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    at: str,
    period: int = HOUR,
) -> DataFrame:
    """Return the same result as ``build_versions``, partitioning each key's history by period.

    Each period is versioned independently. Only its first version can continue an earlier one, and
    only its last is open-ended, so only these two are reconciled with the key's other periods.
    """
    period_keys = [*keys, "_period"]
    period_versions_df = build_versions(
        observations_df.withColumn("_period", period_start(at, period)),
        period_keys,
        tracked_cols,
        at,
    ).withColumn("_first", _is_first_version(period_keys))

    # A period's interior versions are final. Each gets its own window partition and is unchanged.
    interior_key = when(~col("_first") & ~col("is_current"), col("valid_from"))
    boundary_window = Window.partitionBy(*keys, "_inside").orderBy("valid_from")
    next_change = when(col("_opens"), col("valid_from")).otherwise(col("valid_to"))
    return (
        period_versions_df.withColumn("_inside", interior_key)
        .withColumn(
            "_opens",
            ~col("_first") | _differs_from_previous(tracked_cols, boundary_window),
        )
        .withColumn("_change", next_change)
        .filter(isnotnull("_change"))
        .withColumn(
            "valid_to", coalesce("valid_to", lead("_change").over(boundary_window))
        )
        .filter("_opens")
        .withColumn("is_current", isnull("valid_to"))
        .drop("_period", "_first", "_inside", "_opens", "_change")
    )


def merge_versions(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    surrogate_key: str,
    stamped_on_close: Sequence[str] = (),
    last_key: int | None = None,
) -> DataFrame:
    """Merge versions built from later observations into an existing SCD Type 2 history.

    A current row that differs from its key's first source version is closed at that version's
    ``valid_from``. If they are equal, the current row is used in place of that version and keeps
    its own surrogate key and ``valid_from``. All other source versions get new surrogate keys.
    Closed rows are excluded from the joins.

    Args:
        stamped_on_close: Audit columns set to the closing timestamp along with ``valid_to``.
        last_key: The highest surrogate key ever assigned, if ``target_df`` might not contain it.
    """
    source_df = materialize(source_df.withColumn("_first", _is_first_version(keys)))
    current_df = target_df.filter("is_current")
    closed_df = target_df.filter("is_current IS NOT TRUE")
    has_changed = any_differs("target", "source", tracked_cols)

    superseded_at = when(has_changed, col("source.valid_from")).otherwise(
        col("source.valid_to")
    )
    # A manually inserted row can be newer than the load that supersedes it, so clamp valid_to to
    # be no earlier than valid_from.
    end_ts = when(
        superseded_at.isNotNull(), greatest(superseded_at, "target.valid_from")
    )
    close_updates = {
        name: coalesce(end_ts, f"target.{name}")
        for name in ("valid_to", *stamped_on_close)
    }
    updated_df = update_matched(
        current_df,
        source_df.filter("_first"),
        keys,
        {**close_updates, "is_current": end_ts.isNull()},
    )

    inserts_df = get_unmatched_rows(
        current_df, source_df, keys, col("_first") & ~has_changed
    ).drop("_first")
    keyed_df = assign_surrogate_keys(
        inserts_df,
        surrogate_key,
        after=last_key or highest_key(target_df, surrogate_key),
    )
    return closed_df.unionByName(updated_df).unionByName(
        conform_to_schema(keyed_df, target_df.schema)
    )


def resolve_overlaps(versions_df: DataFrame, key: str, tie_breaker: str) -> DataFrame:
    """Trim overlapping versions so a key has at most one valid at a time. Null keys are dropped.

    The version with the latest start takes precedence, then the one with the greatest
    ``tie_breaker``. If it ends first, the earlier version with the latest end resumes from that
    point as an additional row. A history without overlaps is returned unchanged.
    """
    window = Window.partitionBy(key).orderBy("valid_from", tie_breaker)
    has_duration = expr("valid_to IS NULL OR valid_from < valid_to")
    end_sort_key = struct(
        isnull("valid_to"),
        "valid_to",
        "valid_from",
        tie_breaker,
        struct("*").alias("row"),
    )
    windowed_df = versions_df.filter(isnotnull(key) & has_duration).select(
        struct("*").alias("own"),
        F.max(end_sort_key).over(window)["row"].alias("lasting"),
        lead("valid_from").over(window).alias("next"),
    )
    resumed_version = col("lasting").withField("valid_from", col("own.valid_to"))
    return (
        windowed_df.select(inline(array("own", resumed_version)), "next")
        .withColumn("valid_to", least("valid_to", "next"))
        .filter(isnotnull("valid_from") & has_duration)
        .withColumn("is_current", isnull("valid_to"))
        .drop("next")
    )


def merge_adjacent_periods(
    periods_df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Merge each key's contiguous periods (gaps and islands). Periods must not overlap.

    The last period of each island takes the start of the first, so a task sorts its rows once and
    needs no hash aggregation. Duplicate periods count as one.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    follows_gap = ~equal_null(lag(end_col).over(window), start_col)
    is_duplicate = equal_null(lag(start_col).over(window), start_col)
    island_cols = {
        "_start": F.max(when(col("_opens"), col(start_col))).over(window),
        "_closes": lead("_opens", default=True).over(window),
    }
    return (
        periods_df.withColumn("_opens", follows_gap & ~is_duplicate)
        .withColumns(island_cols)
        .filter("_closes")
        .select(*keys, col("_start").alias(start_col), end_col)
    )


def _differs_from_previous(tracked_cols: Sequence[str], window: WindowSpec) -> Column:
    values = struct(*tracked_cols)
    return ~values.eqNullSafe(lag(values).over(window))


def _is_first_version(keys: Sequence[str]) -> Column:
    return row_number().over(Window.partitionBy(*keys).orderBy("valid_from")) == 1
