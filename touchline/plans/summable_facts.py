"""Fact tables with additive measures, since rows are not duplicated per dimension version."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.concurrency import run_concurrently
from touchline.functions.times import is_valid_at
from touchline.operators.joins import fan_out_join, lookup_join
from touchline.plans import silver
from touchline.plans.dimensions import MANAGERS, PLAYERS
from touchline.plans.results import get_latest_standings
from touchline.plans.run import PipelineRun
from touchline.plans.timelines import spells
from touchline.scratch import materialize_all
from touchline.sources.feeds import LOAD_ORDER


def fact_top_scorers_as_of(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Write each scorer fact once, with its season and the player version valid at load time.

    Facts with no matching player version at that time are kept, with null version columns.
    """
    run = PipelineRun.of_all_loads(spark, input_root, warehouse_root)
    PLAYERS.merge(run)
    versions_df = PLAYERS.rows(run.feeds, run.warehouse.root).select(
        "player_id",
        "player_sk",
        col("club_id").alias("registered_club_id"),
        col("valid_from").alias("player_valid_from"),
        "valid_to",
    )
    entries_df = run.feeds.entries(silver.SCORER_ENTRIES.plus(season_id="season.id"))
    facts_df = silver.build_scorer_facts(entries_df, "season_id")
    is_valid_at_load = is_valid_at("ingestion_ts", "player_valid_from")
    result_df = lookup_join(
        facts_df, versions_df, ["player_id"], condition=is_valid_at_load
    ).select(
        "player_sk",
        "player_id",
        "season_id",
        "club_id",
        *silver.SCORER_COUNTERS,
        "ingestion_ts",
        "player_valid_from",
        "registered_club_id",
    )
    return _write_table(run, "fact_top_scorers_as_of", result_df)


def fact_league_standing_as_of(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Write one standing per load, season and club, with the club's manager as of that load."""
    run = PipelineRun.of_all_loads(spark, input_root, warehouse_root)
    measures = ("position", *silver.STANDING_COUNTERS)
    standings_df = get_latest_standings(
        run.feeds, *measures, per=("club_id", "season_id", "load_ts")
    )
    is_within_spell = is_valid_at("load_ts", "spell_start", "spell_end")
    with_manager_df = lookup_join(
        standings_df, spells(run.feeds), ["club_id"], condition=is_within_spell
    )
    if warehouse_root:
        MANAGERS.merge(run)
    versions_df = MANAGERS.rows(run.feeds, warehouse_root)
    names_df = versions_df.select(
        "manager_id", "manager_name", "valid_from", "valid_to"
    )
    result_df = lookup_join(
        with_manager_df, names_df, ["manager_id"], condition=is_valid_at("load_ts")
    ).select("load_ts", "season_id", "club_id", *measures, "manager_id", "manager_name")
    return _write_table(run, "fact_league_standing_as_of", result_df)


def fact_league_standing_current(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Join each club's latest standing to its current managers and players, with row weights.

    A club's weights sum to 1, so a weighted sum counts its standing once.
    """
    run = PipelineRun.of_all_loads(spark, input_root, warehouse_root)
    measures = ("total_games_played", "goal_difference", "points")
    dimensions = (MANAGERS, PLAYERS)
    if warehouse_root:
        run_concurrently(spark, [partial(dim.merge, run) for dim in dimensions])
    staff_dfs = [
        dim.current(run.feeds, warehouse_root, "club_id") for dim in dimensions
    ]
    standings_df = get_latest_standings(run.feeds, *measures, per=["club_id"]).drop(
        *LOAD_ORDER
    )
    materialized_dfs = materialize_all(standings_df, *staff_dfs)
    weight = (1 / col("club_rows")).alias("weight")
    result_df = fan_out_join(
        materialized_dfs, ["club_id"], size_column="club_rows"
    ).select("club_id", "manager_id", "player_id", "season_id", *measures, weight)
    return _write_table(run, "fact_league_standing_current", result_df)


def _write_table(run: PipelineRun, name: str, df: DataFrame) -> DataFrame:
    table = run.warehouse.published(name)
    table.replace(df)
    return table.read()
