"""Dimension history and referential integrity checks on the warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_first,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from touchline.functions.records import record_hash
from touchline.operators.sets import union_all
from touchline.plans import silver
from touchline.plans.dimensions import MANAGERS, PLAYERS, get_club_names
from touchline.plans.stewardship import build_manual_versions
from touchline.sources.feeds import Feeds, read_side_input
from touchline.sources.warehouse import Warehouse


def audit_history(versions: DataFrame, entity: silver.PersonEntity) -> DataFrame:
    """Count each person's rows that have a null key, a bad hash, or a conflict with another row.

    Non-empty intervals with the same ``valid_to`` always overlap, so they are pre-aggregated into
    one span. The window functions then scan one span per end timestamp, regardless of row count.
    """
    key = entity.key
    has_bad_hash = ~record_hash(entity.hashed).eqNullSafe(col("record_hash"))
    has_length = coalesce(col("valid_from") < col("valid_to"), lit(True))
    spans = versions.groupBy(key, "valid_to", has_length.alias("has_length")).agg(
        _summarize_matching_rows(lit(True)).alias("all"),
        _summarize_matching_rows(col("is_current")).alias("current"),
        _summarize_matching_rows(has_bad_hash).alias("bad_hash"),
    )

    key_window = Window.partitionBy(key)
    end_asc_window = key_window.orderBy(asc_nulls_last("valid_to"))
    end_desc_window = key_window.orderBy(desc_nulls_first("valid_to"))
    preceding_frame = (Window.unboundedPreceding, -1)
    start, end = (
        when(col("has_length"), col(name)) for name in ("all.first", "valid_to")
    )
    has_overlap = col("has_length") & (
        (col("all.rows") > 1)
        | (F.max(end).over(end_asc_window.rowsBetween(*preceding_frame)) > start)
        | (F.min(start).over(end_desc_window.rowsBetween(*preceding_frame)) < end)
    )
    has_key = isnotnull(key)
    has_multiple_current = F.sum("current.rows").over(key_window) > 1
    problems = {
        "null_key": when(~has_key, col("all")),
        "several_current": when(has_key & has_multiple_current, col("current")),
        "overlap": when(has_key & has_overlap, col("all")),
        "bad_hash": when(has_key, col("bad_hash")),
    }
    return (
        spans.select(
            key, *(summary.alias(problem) for problem, summary in problems.items())
        )
        .unpivot(key, list(problems), "problem", "found")
        .filter("found.rows > 0")
        .groupBy(key, "problem")
        .agg(
            F.sum("found.rows").alias("row_count"),
            F.min("found.first").alias("first_valid_from"),
        )
    )


def dim_history_audit(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Check the player history for null keys, multiple current rows, overlaps and hash mismatches.

    Without a warehouse, checks the history as it would be after inserting the manual entries. Only
    the players referenced by those entries can then be affected.
    """
    feeds = Feeds(spark, input_root)
    if warehouse_root:
        versions = Warehouse(spark, warehouse_root).catalog(PLAYERS.name).read()
    else:
        manual_versions = build_manual_versions(
            read_side_input(spark, input_root, "manual_players")
        )
        versions = PLAYERS.rows_of(feeds, None, manual_versions).unionByName(
            manual_versions
        )
    return audit_history(versions, silver.PLAYERS)


def fact_orphans(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Find player and club ids in the silver facts that are missing from a dimension.

    The gold joins drop these rows or leave dangling references. Facts are aggregated by id first,
    and all five checks share one anti join.
    """
    feeds = Feeds(spark, input_root)
    scorer_ids = _unpivot_ids(
        silver.build_scorer_facts(feeds.entries(silver.SCORER_ENTRIES), "load_ts"),
        [("players", "player_id"), ("clubs", "club_id")],
        lit("top_scorers").alias("fact"),
        col("load_ts"),
    )
    standing_ids = _unpivot_ids(
        feeds.entries(silver.STANDING_ENTRIES.only("id")).withColumnRenamed(
            "id", "club_id"
        ),
        [("managers", "club_id"), ("players", "club_id"), ("clubs", "club_id")],
        lit("league_standing").alias("fact"),
        col("load_ts"),
    )
    players = PLAYERS.sightings(feeds, warehouse_root, "club_id")
    dimension_ids = [
        _unpivot_ids(players, [("players", "player_id"), ("players", "club_id")]),
        _unpivot_ids(
            MANAGERS.sightings(feeds, warehouse_root, "club_id"),
            [("managers", "club_id")],
        ),
        _unpivot_ids(get_club_names(feeds, warehouse_root), [("clubs", "club_id")]),
    ]
    return (
        scorer_ids.unionByName(standing_ids)
        .groupBy("fact", "dimension", "column", "id")
        .agg(
            count("*").alias("row_count"),
            F.min("load_ts").alias("first_load_ts"),
            F.max("load_ts").alias("last_load_ts"),
        )
        .join(
            union_all(dimension_ids).distinct(),
            ["id", "dimension", "column"],
            "left_anti",
        )
        .withColumnRenamed("id", "missing_id")
        .select(
            "fact",
            "dimension",
            "missing_id",
            "row_count",
            "first_load_ts",
            "last_load_ts",
        )
    )


def _summarize_matching_rows(condition: Column) -> Column:
    first_valid_from = F.min(when(condition, col("valid_from")))
    return struct(count_if(condition).alias("rows"), first_valid_from.alias("first"))


def _unpivot_ids(
    df: DataFrame, checks: list[tuple[str, str]], *passthrough_columns: Column
) -> DataFrame:
    """Unpivot each row into one row per (dimension, id column) pair, with the value in ``id``."""
    stack_args = ", ".join(
        f"'{dimension}', '{column}', {column}" for dimension, column in checks
    )
    return df.select(
        *passthrough_columns,
        expr(f"stack({len(checks)}, {stack_args}) AS (dimension, column, id)"),
    )
