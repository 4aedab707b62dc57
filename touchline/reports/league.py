"""League table and club performance reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from touchline.functions.numbers import safe_divide
from touchline.functions.times import parse_date
from touchline.operators.dedupe import keep_last
from touchline.operators.joins import lookup_join
from touchline.operators.ranking import rank_descending
from touchline.plans.dimensions import SEASONS, get_club_names
from touchline.plans.results import (
    get_latest_scorers,
    get_latest_standings,
    get_table_entries,
)
from touchline.plans.silver import STANDING_COUNTERS
from touchline.scratch import materialize
from touchline.sources.feeds import FETCH_ORDER, LIST_POSITION, LOAD_ORDER, Feeds

# League table sort columns, in order of precedence.
TABLE_ORDER = ("points", "goal_difference", "total_goals_scored")

# Maps each delta column to the cumulative column it is computed from.
_DELTA_COLUMNS = {
    "games": "games_played",
    "points_gained": "points",
    "goals_scored": "total_goals_scored",
    "goals_conceded": "total_goals_conceded",
}


def get_standing_snapshots(feeds: Feeds) -> DataFrame:
    """Return the latest complete standing per club, season and number of games played."""
    totals = ["points", "total_goals_scored", "total_goals_conceded"]
    entries = get_table_entries(feeds, "total_games_played", *totals).drop("type")
    complete = entries.withColumnRenamed("total_games_played", "games_played").dropna(
        subset=totals
    )
    keys = ["club_id", "season_id", "games_played"]
    return keep_last(complete.filter("games_played > 0"), keys, FETCH_ORDER).drop(
        *FETCH_ORDER
    )


def form(feeds: Feeds) -> DataFrame:
    """Return each snapshot with its deltas from the club's previous snapshot in the season."""
    season_window = Window.partitionBy("season_id", "club_id").orderBy("games_played")
    deltas = [
        (col(total_col) - lag(total_col, default=0).over(season_window)).alias(
            delta_col
        )
        for delta_col, total_col in _DELTA_COLUMNS.items()
    ]
    return (
        get_standing_snapshots(feeds)
        .select("season_id", "club_id", "games_played", "load_ts", "points", *deltas)
        .withColumn("points_per_game", safe_divide("points_gained", "games"))
    )


def league_table_latest(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Rank each season's clubs by their latest standing. Tied clubs share a rank."""
    feeds = Feeds(spark, input_root)
    standings = get_latest_standings(feeds, "position", *STANDING_COUNTERS).drop(
        *LOAD_ORDER
    )
    standings = materialize(standings)
    ranked = rank_descending(standings, ["season_id"], TABLE_ORDER, "table_rank")
    seasons = SEASONS.rows(feeds, warehouse_root).select("season_id", "season_name")
    with_clubs = lookup_join(ranked, get_club_names(feeds, warehouse_root), ["club_id"])
    return lookup_join(with_clubs, seasons, ["season_id"]).select(
        "season_id",
        "season_name",
        "club_id",
        "football_club",
        "table_rank",
        col("position").alias("reported_position"),
        *STANDING_COUNTERS,
    )


def club_form(spark: SparkSession, input_root: str) -> DataFrame:
    """Convert season-to-date standings into per-club deltas between consecutive snapshots."""
    return form(Feeds(spark, input_root))


def club_competition_moves(spark: SparkSession, input_root: str) -> DataFrame:
    """List the competitions that each club ``joined`` or ``left`` from one year to the next.

    A season is assigned to its start year. A year in which a club has no standings is treated as
    missing data, not as a move.
    """
    entries = get_table_entries(
        Feeds(spark, input_root), "competition_id", "season_start"
    )
    year = F.year(parse_date("season_start")).alias("year")
    played = materialize(
        entries.select("club_id", "competition_id", year).dropna().distinct()
    )
    club_years = played.select("club_id", "year").distinct()
    next_year = {"year": col("year") + 1}
    expected = played.withColumns(next_year)
    joined = played.exceptAll(expected).withColumn("move", lit("joined"))
    left = expected.exceptAll(played).withColumn("move", lit("left"))
    comparable_years = club_years.intersect(club_years.withColumns(next_year))
    return lookup_join(
        joined.union(left), comparable_years, ["club_id", "year"], "left_semi"
    )


def home_away_split(spark: SparkSession, input_root: str) -> DataFrame:
    """Compare each club's home and away record, using the latest document that has both."""
    measures = {
        "games": "total_games_played",
        "points": "points",
        "goals": "total_goals_scored",
    }
    sides = ("home", "away")
    entries = get_table_entries(
        Feeds(spark, input_root), *measures.values(), types=("HOME", "AWAY")
    )
    entry = struct(*LIST_POSITION, *measures.values())
    per_document = entries.groupBy("club_id", "season_id", "fetched_at", "doc_id").agg(
        *(F.max(when(col("type") == side.upper(), entry)).alias(side) for side in sides)
    )
    complete = per_document.filter("home IS NOT NULL AND away IS NOT NULL")
    latest = keep_last(complete, ["club_id", "season_id"], ["fetched_at", "doc_id"])
    columns = [
        col(f"{side}.{source_col}").alias(f"{side}_{name}")
        for side in sides
        for name, source_col in measures.items()
    ]
    advantage = safe_divide("home_points", "home_games") - safe_divide(
        "away_points", "away_games"
    )
    return latest.select("season_id", "club_id", *columns).withColumn(
        "home_advantage", advantage
    )


def club_goal_dependence(spark: SparkSession, input_root: str) -> DataFrame:
    """Compute the share of each club's goals in a season scored by its top listed scorer."""
    feeds = Feeds(spark, input_root)
    clubs = get_latest_standings(feeds, "total_goals_scored").select(
        "season_id", "club_id", col("total_goals_scored").alias("club_goals")
    )
    most_goals_then_smallest_id = struct("goals", bitwise_not("player_id"))
    scorers = (
        get_latest_scorers(feeds, "club_id")
        .groupBy("season_id", "club_id")
        .agg(
            count("*").alias("listed_scorers"),
            F.sum("goals").alias("listed_goals"),
            max_by("player_id", most_goals_then_smallest_id).alias("top_player_id"),
            F.max("goals").alias("top_goals"),
        )
    )
    return (
        clubs.join(scorers, ["season_id", "club_id"], "left")
        .fillna(0, ["listed_scorers", "listed_goals"])
        .withColumn("top_share", safe_divide("top_goals", "club_goals"))
    )
