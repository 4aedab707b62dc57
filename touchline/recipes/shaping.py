"""Recipes for selecting columns, filtering rows, and flattening and collecting arrays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, row_number

from touchline.operators.dedupe import keep_last
from touchline.operators.nested import collect_children, flatten
from touchline.plans import silver
from touchline.plans.dimensions import MANAGERS
from touchline.plans.timelines import get_club_listings
from touchline.sources.feeds import LOAD_ORDER, Feeds, read_side_input
from touchline.sources.schemas import CLUB_INFO, STANDINGS


def correction_log(spark: SparkSession, input_root: str) -> DataFrame:
    """Select each correction's timestamp, id, field and new value, using column pruning."""
    corrections = read_side_input(spark, input_root, "corrections")
    return corrections.select("entered_at", "correction_id", "field_name", "new_value")


def corrections_of_field(
    spark: SparkSession, input_root: str, field: str = "venue"
) -> DataFrame:
    """Filter corrections to one field, using predicate pushdown."""
    return read_side_input(spark, input_root, "corrections").filter(
        col("field_name") == field
    )


def anonymous_manual_entries(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the manual player entries without their personally identifying columns."""
    entries = read_side_input(spark, input_root, "manual_players")
    return entries.drop("player_id", "player_name", "date_of_birth", "record_hash")


def standings_seasons(spark: SparkSession, input_root: str) -> DataFrame:
    """Extract the season and matchday from each standings document."""
    fields = {"season_id": "season.id", "matchday": "season.currentMatchday"}
    documents = Feeds(spark, input_root).documents(STANDINGS, fields.values())
    return flatten(documents, "", fields, keep=["doc_id", "competition_id"])


def renamed_standings(spark: SparkSession, input_root: str) -> DataFrame:
    """Rename the provider's standings columns to the warehouse column names."""
    entries = (
        Feeds(spark, input_root).entries(silver.STANDING_ENTRIES).drop(*LOAD_ORDER)
    )
    return entries.withColumnsRenamed({"id": "club_id"} | silver.COUNTER_NAMES)


def scorer_involvements(spark: SparkSession, input_root: str) -> DataFrame:
    """Add open-play goals and goal involvements (goals plus assists) to each scorer entry."""
    entries = Feeds(spark, input_root).entries(silver.SCORER_ENTRIES).drop(*LOAD_ORDER)
    return silver.clean_scorers(entries).withColumns(
        {
            "open_play_goals": col("goals") - col("penalties"),
            "involvements": col("goals") + col("assists"),
        }
    )


def documented_clubs(spark: SparkSession, input_root: str) -> DataFrame:
    """Explode each master data document into one row per club, with its array position."""
    fields = {"club_id": "teams[].id"}
    documents = Feeds(spark, input_root).documents(CLUB_INFO, fields.values())
    return flatten(documents, "teams[]", fields, keep=["doc_id"], positions=["place"])


def club_competitions(spark: SparkSession, input_root: str) -> DataFrame:
    """Explode each club into one row per competition. Empty arrays yield one row with nulls."""
    grain = "teams[].runningCompetitions[]"
    fields = {"club_id": "teams[].id", "competition": f"{grain}.name"}
    documents = Feeds(spark, input_root).documents(CLUB_INFO, fields.values())
    return flatten(documents, grain, fields, keep=["doc_id"], outer=True)


def managers_named_by_clubs(spark: SparkSession, input_root: str) -> DataFrame:
    """Collect each club's manager ids into an array, with one element per load that lists them."""
    manager_ids = collect_children(array("manager_id")).alias("manager_ids")
    return (
        get_club_listings(Feeds(spark, input_root)).groupBy("club_id").agg(manager_ids)
    )


def positions_of_players(spark: SparkSession, input_root: str) -> DataFrame:
    """Collect each player's distinct positions across all loads."""
    player_entity = silver.PLAYERS.only("position")
    observations = player_entity.observations(
        Feeds(spark, input_root).entries(player_entity.entries)
    )
    positions = collect_children(array("position"), distinct=True).alias("positions")
    return observations.groupBy("player_id").agg(positions)


def latest_corrections(spark: SparkSession, input_root: str) -> DataFrame:
    """Deduplicate corrections, keeping the latest for each record and field."""
    corrections = read_side_input(spark, input_root, "corrections")
    dedupe_keys = ["player_id", "club_id", "field_name"]
    return keep_last(corrections, dedupe_keys, ["entered_at", "correction_id"])


def manager_careers(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each manager's versions, sorted and numbered in chronological order."""
    version_no = row_number().over(
        Window.partitionBy("manager_id").orderBy("valid_from")
    )
    versions = MANAGERS.rows(Feeds(spark, input_root)).withColumn(
        "version_no", version_no
    )
    careers = versions.select(
        "manager_id", "version_no", "club_id", "valid_from", "valid_to"
    )
    return careers.orderBy("manager_id", "version_no")
