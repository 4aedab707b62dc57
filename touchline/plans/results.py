"""Standings and scorers with their season, which the bronze and silver facts omit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.operators.dedupe import keep_last
from touchline.plans.silver import COUNTER_NAMES, SCORER_ENTRIES
from touchline.sources.feeds import FETCH_ORDER, EntryView, Feeds
from touchline.sources.schemas import STANDINGS

_TABLE_ENTRIES = EntryView(
    STANDINGS,
    "standings[].table[]",
    {
        "competition_id": "competition_id",
        "season_id": "season.id",
        "season_start": "season.startDate",
        "winner": "season.winner",
        "type": "standings[].type",
        "club_id": "standings[].table[].team.id",
        "position": "standings[].table[].position",
    }
    | {
        target: f"standings[].table[].{source}"
        for source, target in COUNTER_NAMES.items()
    },
)

SEASON_SCORERS = SCORER_ENTRIES.plus(
    season_id="season.id",
    matchday="season.currentMatchday",
    winner="season.winner",
    competition_id="competition_id",
)


def build_standings_view(*columns: str) -> EntryView:
    """Return a standings view of ``season_id``, ``club_id``, ``type`` and the given columns."""
    return _TABLE_ENTRIES.only("season_id", "club_id", "type", *columns)


def filter_valid_entries(
    entries_df: DataFrame, types: Sequence[str] = ("TOTAL",)
) -> DataFrame:
    """Keep entries of the given standings types that have non-null season and club ids."""
    return entries_df.filter(col("type").isin(*types)).dropna(
        subset=["season_id", "club_id"]
    )


def get_table_entries(
    feeds: Feeds, *columns: str, types: Sequence[str] = ("TOTAL",)
) -> DataFrame:
    return filter_valid_entries(feeds.entries(build_standings_view(*columns)), types)


def get_latest_standings(
    feeds: Feeds, *columns: str, per: Sequence[str] = ("season_id", "club_id")
) -> DataFrame:
    """Return the most recently fetched standing for each ``per`` key, regardless of load time."""
    return keep_last(get_table_entries(feeds, *columns).drop("type"), per, FETCH_ORDER)


def get_latest_scorers(feeds: Feeds, *columns: str) -> DataFrame:
    """Return the most recently fetched entry per season and player, unless its goals are null."""
    keys = ["player_id", "season_id"]
    entries_df = feeds.entries(SEASON_SCORERS.only(*keys, "goals", *columns)).dropna(
        subset=keys
    )
    return keep_last(entries_df, keys, FETCH_ORDER).dropna(subset="goals")
