"""Manual inserts and corrections to the dimensions, and a dry run of the next load's merge."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    nvl2,
    size,
    struct,
    when,
)

from touchline.functions.records import column_differences, record_hash
from touchline.functions.times import HOUR, timestamp_literal
from touchline.operators.dedupe import keep_last
from touchline.operators.joins import lookup_join
from touchline.operators.layout import with_file_numbers
from touchline.operators.merge import conform_to_schema, update_matched
from touchline.operators.surrogate_keys import assign_surrogate_keys
from touchline.plans import silver
from touchline.plans.dimensions import CLUBS, PLAYERS, Scd2Dimension, get_club_names
from touchline.plans.maintenance import compact
from touchline.plans.run import PipelineRun
from touchline.scratch import materialize_and_measure
from touchline.sources.feeds import LOAD_ORDER, Feeds, read_side_input
from touchline.sources.warehouse import CatalogTable

# The columns that data stewards may correct.
CORRECTABLE_PLAYER_FIELDS = ("player_name", "position", "player_nationality")
CORRECTABLE_CLUB_FIELDS = ("venue", "football_club", "club_website")

# Corrections take effect this long after the latest load. If another load arrives sooner, its
# changes to a corrected player take effect at the correction's timestamp.
CORRECTION_DELAY_HOURS = 24


def insert_rows(dimension: Scd2Dimension, table: CatalogTable, df: DataFrame) -> None:
    """Append rows as is, matching columns by name and generating the surrogate key."""
    keyed_df = assign_surrogate_keys(
        df, dimension.surrogate_key, after=dimension.last_key(table)
    )
    table.replace(conform_to_schema(keyed_df, dimension.schema), keep=table.folders())


def build_manual_versions(entries_df: DataFrame) -> DataFrame:
    """Convert manually entered players to current versions valid from ``entered_at``."""
    versions_df = entries_df.withColumns(
        {
            "valid_from": col("entered_at"),
            "valid_to": lit(None).cast("timestamp"),
            "is_current": lit(True),
            "ingestion_ts": col("entered_at"),
        }
    )
    return versions_df.drop("entry_id", "entered_at")


def resolve_corrections(
    corrections: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return one row per corrected record, with each field's latest correction as ``fix_<field>``.

    The new value is wrapped in a struct to distinguish setting a field to null from not
    correcting it.
    """
    correction_struct = struct("entered_at", "correction_id", "new_value")
    latest_fixes = [
        F.max(when(col("field_name") == name, correction_struct)).alias(f"fix_{name}")
        for name in fields
    ]
    valid_df = corrections.filter(isnotnull(key) & col("field_name").isin(*fields))
    return valid_df.groupBy(key).agg(*latest_fixes)


def corrected_values(fields: Sequence[str]) -> dict[str, Column]:
    """Return expressions that override each field with its joined ``fix_<field>``, if any."""
    return {name: nvl2(f"fix_{name}", f"fix_{name}.new_value", name) for name in fields}


def correct_players(table: CatalogTable, corrections: DataFrame, at: int) -> None:
    """Open a corrected version at ``at`` for every player whose values the corrections change."""
    fields = CORRECTABLE_PLAYER_FIELDS
    fixes_df = resolve_corrections(corrections, "player_id", fields)
    order_by = ["valid_from", "player_sk"]
    current_df = (
        table.read().filter("is_current").select(*silver.PLAYERS.hashed, *order_by)
    )
    matched_df = lookup_join(current_df, fixes_df, ["player_id"], "inner")
    # Manual inserts can leave a player with several current versions. Correct only the latest.
    latest_df = keep_last(matched_df, ["player_id"], order_by)
    corrected_df = latest_df.withColumn("before", struct(*fields)).withColumns(
        corrected_values(fields)
    )
    changed_df, metrics = materialize_and_measure(
        corrected_df.filter(col("before") != struct(*fields)).select(
            "player_id",
            *silver.PLAYERS.attributes,
            timestamp_literal(at).alias("load_ts"),
        ),
        players=count("*"),
    )
    if metrics["players"]:
        PLAYERS.absorb(table, PLAYERS.versions(changed_df), at)


def correct_clubs(table: CatalogTable, corrections: DataFrame, at: int) -> None:
    """Overwrite the corrected fields in place and set those clubs' ``updated_at`` to ``at``."""
    fields = CORRECTABLE_CLUB_FIELDS
    keyed_df = corrections.withColumn("club_id", col("club_id").cast("string"))
    fixes_df = resolve_corrections(keyed_df, "club_id", fields)
    assignments = corrected_values(fields) | {"updated_at": timestamp_literal(at)}
    matched_df = table.read().join(fixes_df, "club_id")
    if not matched_df.filter(
        struct(*assignments) != struct(*assignments.values())
    ).isEmpty():
        table.replace(update_matched(table.read(), fixes_df, ["club_id"], assignments))


def dim_players_manual_insert(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Insert the manually entered players into the player dimension as is, and publish it.

    This is a plain insert: it validates nothing, closes no versions and is not idempotent.
    ``dim_history_audit`` reports the effect on the history.
    """
    run = PipelineRun.of_all_loads(spark, input_root, warehouse_root)
    table = PLAYERS.merge(run)
    _insert_manual_players(run, table)
    PLAYERS.publish(run.warehouse)
    return table.read()


def player_corrections_merge(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    delay_hours: float = CORRECTION_DELAY_HOURS,
) -> DataFrame:
    """Merge data stewards' corrections into the player history, effective after the latest load.

    The result is published. Reapplying the same corrections is a no-op.
    """
    run = PipelineRun.of_all_loads(spark, input_root, warehouse_root)
    table = PLAYERS.merge(run)
    _apply_corrections(run, table, correct_players, delay_hours)
    PLAYERS.publish(run.warehouse)
    return table.read()


def dim_players_release(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    max_files: int | None = 16,
    delay_hours: float = CORRECTION_DELAY_HOURS,
) -> DataFrame:
    """Apply corrections and manual inserts to the player dimension, then compact and publish it.

    Returns the published rows from the gold folder, each with its file number.
    """
    run = PipelineRun.of_all_loads(spark, input_root, warehouse_root)
    table = PLAYERS.merge(run)
    _apply_corrections(run, table, correct_players, delay_hours)
    _insert_manual_players(run, table)
    compact(table, [PLAYERS.key], max_files, PLAYERS.derived)
    PLAYERS.publish(run.warehouse)
    return with_file_numbers(PLAYERS.read(run.warehouse), PLAYERS.key)


def club_corrections_merge(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    delay_hours: float = CORRECTION_DELAY_HOURS,
) -> DataFrame:
    """Overwrite club attributes with data stewards' corrections, dated after the latest load.

    The result is published. Reapplying the same corrections is a no-op.
    """
    run = PipelineRun.of_all_loads(spark, input_root, warehouse_root)
    table = CLUBS.merge(run)
    _apply_corrections(run, table, correct_clubs, delay_hours)
    CLUBS.publish(run.warehouse)
    return table.read()


def corrections_triage(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Report the merge outcome of each correction, so that none is silently ignored.

    The ``outcome`` is the first match among ``not_correctable`` (unsupported field), ``no_record``
    (null id for the field's entity), ``unknown_record``, ``superseded`` and ``applied``.
    """
    feeds = Feeds(spark, input_root)
    field = col("field_name")
    is_player_field = field.isin(*CORRECTABLE_PLAYER_FIELDS)
    is_club_field = field.isin(*CORRECTABLE_CLUB_FIELDS)
    corrections = read_side_input(spark, input_root, "corrections").withColumns(
        {
            "entity": when(is_player_field, "player").when(is_club_field, "club"),
            "record_id": when(is_player_field, col("player_id")).when(
                is_club_field, col("club_id")
            ),
        }
    )
    players_df = PLAYERS.current(feeds, warehouse_root).selectExpr(
        "'player'", "player_id"
    )
    clubs_df = get_club_names(feeds, warehouse_root).selectExpr("'club'", "club_id")
    record_keys = ["entity", "record_id"]
    latest_df = (
        corrections.groupBy(*record_keys, "field_name")
        .agg(
            max_by("correction_id", struct("entered_at", "correction_id")).alias(
                "winner"
            )
        )
        .join(players_df.union(clubs_df).toDF(*record_keys), record_keys, "left_semi")
    )
    outcome = (
        when(isnull("entity"), "not_correctable")
        .when(isnull("record_id"), "no_record")
        .when(isnull("winner"), "unknown_record")
        .when(col("winner") != col("correction_id"), "superseded")
        .otherwise("applied")
    )
    joined_df = lookup_join(corrections, latest_df, [*record_keys, "field_name"])
    return joined_df.select(
        "correction_id", *record_keys, "field_name", outcome.alias("outcome")
    )


def player_merge_preview(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the action that merging the latest load would take for each player, without writing.

    The action is ``insert``, ``change``, ``keep``, or ``absent`` for a player missing from the
    load. A current version holds the values of the player's latest entry, so no history is built:
    a single pass finds the last entry before the latest load and the last entry within it.
    """
    feeds = Feeds(spark, input_root)
    entity = silver.PLAYERS
    is_latest_load = col("load_ts") == timestamp_literal(
        feeds.newest_load(PLAYERS.feed)
    )
    entries_df = feeds.entries(entity.entries).withColumn("arriving", is_latest_load)
    deduped_df = keep_last(
        entries_df.dropna(subset="player_id"), ["player_id", "arriving"], LOAD_ORDER
    )
    state = struct(*entity.attributes, record_hash(entity.hashed).alias("hash"))
    comparison_df = (
        entity.clean(deduped_df)
        .select("player_id", "arriving", state.alias("state"))
        .groupBy("player_id")
        .agg(
            F.max(when(~col("arriving"), col("state"))).alias("old"),
            F.max(when(col("arriving"), col("state"))).alias("new"),
        )
    )
    changed_columns = column_differences("old", "new", entity.attributes)["name"]
    action = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "absent")
        .when(size(changed_columns) > 0, "change")
        .otherwise("keep")
    )
    return comparison_df.withColumn("action", action).select(
        "player_id",
        "action",
        when(col("action") == "change", changed_columns)
        .otherwise(array())
        .alias("changed_columns"),
        col("old.hash").alias("old_hash"),
        col("new.hash").alias("new_hash"),
    )


def _apply_corrections(
    run: PipelineRun,
    table: CatalogTable,
    apply_fn: Callable[[CatalogTable, DataFrame, int], None],
    delay_hours: float,
) -> None:
    if loads := table.notes().get("loads"):
        corrections = read_side_input(run.spark, run.feeds.root, "corrections")
        apply_fn(table, corrections, max(loads) + int(delay_hours * HOUR))


def _insert_manual_players(run: PipelineRun, table: CatalogTable) -> None:
    entries_df = read_side_input(run.spark, run.feeds.root, "manual_players")
    insert_rows(PLAYERS, table, build_manual_versions(entries_df))
