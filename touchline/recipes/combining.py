"""Recipes for joins, merges and surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.functions.records import any_differs
from touchline.operators import merge
from touchline.operators.dedupe import keep_last
from touchline.operators.joins import fan_out_join, lookup_join
from touchline.operators.surrogate_keys import assign_surrogate_keys
from touchline.plans import silver
from touchline.plans.dimensions import MANAGERS, PLAYERS, get_club_names
from touchline.plans.results import get_latest_standings
from touchline.plans.run import PipelineRun
from touchline.scratch import materialize_all
from touchline.sources.feeds import Feeds, read_side_input
from touchline.sources.warehouse import Warehouse

_POSTING_COLUMNS = ("club_id", "contract_end_date")


def corrections_with_club_names(spark: SparkSession, input_root: str) -> DataFrame:
    """Inner join corrections to clubs, returning the club name and then all correction columns."""
    corrections = read_side_input(spark, input_root, "corrections").alias("correction")
    clubs = get_club_names(Feeds(spark, input_root))
    return lookup_join(corrections, clubs, ["club_id"], "inner").select(
        "football_club", "correction.*"
    )


def manual_entries_compared(spark: SparkSession, input_root: str) -> DataFrame:
    """Flag whether each manual entry for an existing player differs from the latest feed record."""
    attributes = PLAYERS.people.attributes
    manual_entries = read_side_input(spark, input_root, "manual_players").alias("typed")
    current_players = PLAYERS.current(
        Feeds(spark, input_root), None, *attributes
    ).alias("known")
    differs = any_differs("typed", "known", attributes).alias("differs")
    return lookup_join(manual_entries, current_players, ["player_id"], "inner").select(
        "entry_id", "player_id", differs
    )


def scorers_with_current_keys(spark: SparkSession, input_root: str) -> DataFrame:
    """Join each scorer fact to the surrogate key of its player's current version only."""
    run = PipelineRun.of_all_loads(spark, input_root)
    current_keys = (
        PLAYERS.merge(run).read().filter("is_current").select("player_id", "player_sk")
    )
    facts = silver.build_scorer_facts(run.feeds.entries(silver.SCORER_ENTRIES))
    return lookup_join(facts, current_keys, ["player_id"], "inner")


def club_seasons_with_all_staff(spark: SparkSession, input_root: str) -> DataFrame:
    """Join each club season to every combination of the club's past and present managers and players."""
    feeds = Feeds(spark, input_root)
    seasons = get_latest_standings(feeds, "points").select(
        "club_id", "season_id", "points"
    )
    staff_dfs = [
        dimension.sightings(feeds, None, "club_id").drop("load_ts").distinct()
        for dimension in (MANAGERS, PLAYERS)
    ]
    return fan_out_join(materialize_all(seasons, *staff_dfs), ["club_id"])


def postings_changed_by_newest_load(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the previous rows of managers whose club or contract changes in the latest load."""
    return merge.get_changed_rows(
        *_split_manager_postings(spark, input_root), ["manager_id"], _POSTING_COLUMNS
    )


def postings_new_in_newest_load(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the managers who first appear in the latest load."""
    return merge.get_unmatched_rows(
        *_split_manager_postings(spark, input_root), ["manager_id"]
    )


def postings_after_newest_load(spark: SparkSession, input_root: str) -> DataFrame:
    """Upsert the latest load's managers into those of the earlier loads (SCD Type 1)."""
    return merge.upsert(*_split_manager_postings(spark, input_root), ["manager_id"])


def players_moved_by_hand(spark: SparkSession, input_root: str) -> DataFrame:
    """Update existing players with the ``club_id`` of their latest manual entry, if not null."""
    manual_club_id = col("source.club_id")
    return merge.update_matched(
        *_get_feed_and_manual_clubs(spark, input_root),
        ["player_id"],
        {"club_id": manual_club_id},
        condition=manual_club_id.isNotNull(),
    )


def players_completed_by_hand(spark: SparkSession, input_root: str) -> DataFrame:
    """Insert manually entered players missing from the feed, leaving existing players unchanged."""
    return merge.insert_unmatched(
        *_get_feed_and_manual_clubs(spark, input_root), ["player_id"]
    )


def manager_history_in_two_merges(spark: SparkSession, input_root: str) -> DataFrame:
    """Merge the earlier loads into the manager history, then merge the latest load incrementally."""
    warehouse = Warehouse(spark)
    for feeds in Feeds(spark, input_root).split_at():
        MANAGERS.merge(PipelineRun(feeds, warehouse))
    return MANAGERS.table(warehouse).read()


def numbered_clubs(spark: SparkSession, input_root: str) -> DataFrame:
    """Assign a unique surrogate key to each club."""
    return assign_surrogate_keys(get_club_names(Feeds(spark, input_root)), "club_sk")


def _split_manager_postings(spark: SparkSession, input_root: str) -> list[DataFrame]:
    """Return each manager's club and contract from the earlier loads and from the latest load."""
    feed_splits = Feeds(spark, input_root).split_at()
    return [MANAGERS.current(feeds, None, *_POSTING_COLUMNS) for feeds in feed_splits]


def _get_feed_and_manual_clubs(
    spark: SparkSession, input_root: str
) -> tuple[DataFrame, DataFrame]:
    """Return each player's club from the feed and from their latest manual entry."""
    manual_entries = read_side_input(spark, input_root, "manual_players").dropna(
        subset="player_id"
    )
    latest_manual_entries = keep_last(
        manual_entries, ["player_id"], ["entered_at", "entry_id"]
    )
    current_players = PLAYERS.current(Feeds(spark, input_root), None, "club_id")
    return current_players, latest_manual_entries.select(*current_players.columns)
