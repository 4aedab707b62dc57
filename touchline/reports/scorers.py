"""Goalscorer rankings, aggregates and similarity reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    grouping_id,
    isnotnull,
    rank,
)

from touchline.functions.numbers import safe_divide
from touchline.operators.dedupe import keep_last
from touchline.operators.joins import lookup_join
from touchline.operators.neighbours import find_nearest_neighbours
from touchline.plans.dimensions import PLAYERS, get_club_names
from touchline.plans.results import get_latest_scorers
from touchline.plans.silver import SCORER_ENTRIES, clean_scorers
from touchline.scratch import materialize
from touchline.sources.feeds import LOAD_ORDER, Feeds

_CONTRIBUTION_COLUMNS = ("goals", "assists", "penalties")


def scorer_leaderboard(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    places: int = 10,
) -> DataFrame:
    """List each season's top scorers by goals, then assists. Tied players share a rank."""
    feeds = Feeds(spark, input_root)
    entries = get_latest_scorers(
        feeds, "club_id", "playedMatches", "assists", "penalties"
    )
    # Filtering on the rank lets each task drop rows outside its local top N before the shuffle
    # by season.
    rank_window = Window.partitionBy("season_id").orderBy(
        desc("goals"), desc("assists")
    )
    ranked = clean_scorers(entries).withColumn("scorer_rank", rank().over(rank_window))
    leaders = materialize(ranked.filter(col("scorer_rank") <= places).drop(*LOAD_ORDER))
    players = PLAYERS.current(
        feeds, warehouse_root, "player_name", "position", wanted=leaders
    )
    with_players = lookup_join(leaders, players, ["player_id"])
    return lookup_join(
        with_players, get_club_names(feeds, warehouse_root), ["club_id"]
    ).select(
        "season_id",
        col("scorer_rank").cast("bigint"),
        "player_id",
        "player_name",
        "position",
        "club_id",
        "football_club",
        *_CONTRIBUTION_COLUMNS,
        safe_divide("goals", "total_matches_played").alias("goals_per_match"),
    )


def goals_cube(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Sum goals, assists and penalties over a cube of competition, position and nationality.

    ``grouping_level`` is a bitmask of the rolled-up columns, with values 4, 2 and 1 respectively.
    """
    feeds = Feeds(spark, input_root)
    scorers = clean_scorers(
        get_latest_scorers(feeds, "competition_id", "assists", "penalties")
    )
    players = PLAYERS.current(feeds, warehouse_root, "position", "player_nationality")
    group_cols = ("competition_id", "position", "player_nationality")
    return (
        lookup_join(scorers, players, ["player_id"])
        .cube(*group_cols)
        .agg(
            grouping_id().cast("int").alias("grouping_level"),
            count_distinct("player_id").alias("players"),
            *(F.sum(name).alias(name) for name in _CONTRIBUTION_COLUMNS),
        )
        .select("grouping_level", *group_cols, "players", *_CONTRIBUTION_COLUMNS)
    )


def similar_scorers(
    spark: SparkSession, input_root: str, neighbours: int = 5, min_matches: int = 5
) -> DataFrame:
    """Find each scorer's exact nearest neighbours by goals, assists and penalties per match."""
    entries = Feeds(spark, input_root).entries(SCORER_ENTRIES.without("club_id"))
    latest = clean_scorers(
        keep_last(entries.dropna(subset="player_id"), ["player_id"], LOAD_ORDER)
    )
    eligible = latest.filter(
        isnotnull("goals") & (col("total_matches_played") >= min_matches)
    )
    per_match = [
        safe_divide(name, "total_matches_played").alias(name)
        for name in _CONTRIBUTION_COLUMNS
    ]
    features = materialize(eligible.select("player_id", *per_match).dropna())
    return find_nearest_neighbours(
        features, "player_id", _CONTRIBUTION_COLUMNS, neighbours
    )
