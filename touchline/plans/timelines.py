"""Alternative history tables to the gold dimensions, built directly from the feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    row_number,
    size,
    struct,
    try_element_at,
    when,
)

from touchline.functions.times import timestamp_array_literal
from touchline.operators.dedupe import MAX_PIVOT_TIMESTAMPS, keep_last
from touchline.operators.joins import lookup_join
from touchline.operators.layout import colocate_by_keys, repartition_by_row_count
from touchline.operators.versions import (
    merge_adjacent_periods,
    build_versions,
    build_versions_by_period,
)
from touchline.plans.run import SOURCE_LABEL
from touchline.plans.silver import (
    CLUB_ENTRIES,
    MANAGERS,
    PLAYERS,
    PersonEntity,
    clean_club_entries,
)
from touchline.scratch import materialize
from touchline.session import small_splits
from touchline.sources.feeds import FETCH_ORDER, LOAD_ORDER, EntryView, Feeds
from touchline.sources.schemas import PLAYER_DETAILS, TEAMS

_CLUB_TRACKED_COLUMNS = ("football_club", "club_abbreviation", "venue", "club_website")
_SQUAD_ENTRIES = EntryView(
    PLAYER_DETAILS, "teams[]", {"club_id": "teams[].id", "squad": "teams[].squad[].id"}
)
# Maximum number of loads for which each listing finds its next load by a linear array search.
_MAX_SEARCHED_LOADS = 1000
# Target stints per task when building versions. Each yields an arrival and at most one departure.
_TASK_STINTS = 500_000


def build_squad_memberships(feeds: Feeds, players: PersonEntity = PLAYERS) -> DataFrame:
    """Build player versions that also close when the club lists a squad without the player.

    ``players`` can be restricted to a subset of attributes, which must include ``club_id``.
    """
    next_club_load_ts = lead("load_ts").over(
        Window.partitionBy("club_id").orderBy("load_ts")
    )
    squad_snapshots = (
        feeds.entries(_SQUAD_ENTRIES)
        .filter(isnotnull("club_id") & (size("squad") > 0))
        .select("club_id", "load_ts")
        .distinct()
        .withColumn("next_roll_call", next_club_load_ts)
    )
    # With few loads, collect a club's snapshot timestamps into one map and join on club_id only.
    loads = feeds.loads(PLAYER_DETAILS)
    join_keys = (
        ["club_id"] if len(loads) <= MAX_PIVOT_TIMESTAMPS else ["club_id", "load_ts"]
    )
    next_snapshot_map = map_from_entries(
        collect_list(struct("load_ts", "next_roll_call"))
    )
    snapshot_lookup = (
        squad_snapshots.dropna()
        .groupBy(*join_keys)
        .agg(next_snapshot_map.alias("following"))
    )
    with small_splits(feeds.spark, feeds.size(PLAYER_DETAILS)):
        stints = materialize(_merge_consecutive_listings(feeds, players, loads))

    # Model a departure as an extra observation at the club's next snapshot, which omits the player.
    stint_ends = stints.filter("absent_next").select(
        "player_id", "club_id", "load_ts", "next_listing"
    )
    departures = (
        lookup_join(stint_ends, snapshot_lookup, join_keys, "inner")
        .withColumn("moment", try_element_at("following", "load_ts"))
        .filter(coalesce(col("moment") < col("next_listing"), isnotnull("moment")))
        .select("player_id", "moment", lit(1).alias("gone"))
    )
    arrivals = stints.select(
        "player_id", *players.attributes, "moment", lit(0).alias("gone")
    )
    observations = arrivals.unionByName(departures, allowMissingColumns=True)
    observations = repartition_by_row_count(
        observations, ["player_id"], stints.count(), _TASK_STINTS
    )
    versions = build_versions(
        observations, ["player_id"], [*players.attributes, "gone"], at="moment"
    )
    next_departure_flag = lead("gone").over(
        Window.partitionBy("player_id").orderBy("valid_from")
    )
    close_reason = when(next_departure_flag == 1, "departed").when(
        next_departure_flag == 0, "changed"
    )
    return (
        versions.withColumn("close_reason", close_reason)
        .filter("gone = 0")
        .drop("gone")
    )


def _merge_consecutive_listings(
    feeds: Feeds, players: PersonEntity, loads: list[int]
) -> DataFrame:
    """Merge a player's identical listings in consecutive loads into stints.

    No departure can fall between consecutive loads. A stint runs from the listing at ``moment`` to
    the one at ``load_ts``. ``absent_next`` flags that the player may be missing from the next load.
    With more than ``_MAX_SEARCHED_LOADS`` loads, listings are not merged.
    """
    listings = players.observations(feeds.entries(players.entries), moments=loads)
    player_window = Window.partitionBy("player_id").orderBy("load_ts")
    unbounded_window = player_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_listing = lead("load_ts").over(player_window)
    absent_next = lit(True)
    if len(loads) <= _MAX_SEARCHED_LOADS:
        load_position = array_position(
            timestamp_array_literal(loads), col("load_ts")
        ).cast("int")
        absent_next = ~next_listing.eqNullSafe(
            get(timestamp_array_literal(loads), load_position)
        )
    attribute_struct = struct(*players.attributes)
    flagged_listings = listings.dropna(subset="load_ts").withColumns(
        {
            "first_listing": F.min("load_ts").over(unbounded_window),
            "next_listing": next_listing,
            "absent_next": absent_next,
            "changes_next": ~attribute_struct.eqNullSafe(
                lead(attribute_struct).over(player_window)
            ),
        }
    )
    stint_start = coalesce(
        lag("next_listing").over(player_window), "first_listing"
    ).alias("moment")
    return flagged_listings.filter("absent_next OR changes_next").select(
        "player_id",
        *players.attributes,
        stint_start,
        "load_ts",
        "next_listing",
        "absent_next",
    )


def get_club_listings(feeds: Feeds, *extra_columns: str) -> DataFrame:
    """Return each club's ``manager_id``, possibly null, for every load that lists the club."""
    view = MANAGERS.entries.only("club_id", "manager_id", *extra_columns)
    entries = feeds.entries(view).dropna(subset="club_id")
    return keep_last(entries, ["club_id", "load_ts"], FETCH_ORDER).drop(*FETCH_ORDER)


def spells(feeds: Feeds) -> DataFrame:
    """Return one row per run of consecutive listings in which a club has the same manager."""
    club_window = Window.partitionBy("club_id")
    remaining_listings = row_number().over(club_window.orderBy(desc("load_ts")))
    listings = get_club_listings(feeds).withColumn("to_come", remaining_listings)
    versions = build_versions(listings, ["club_id"], ["manager_id"], at="load_ts")
    load_count = col("to_come") - lead("to_come", default=0).over(
        club_window.orderBy("valid_from")
    )
    return versions.select(
        "club_id",
        "manager_id",
        col("valid_from").alias("spell_start"),
        col("valid_to").alias("spell_end"),
        load_count.cast("bigint").alias("loads"),
    ).dropna(subset="manager_id")


def dim_players_by_fetch_time(spark: SparkSession, input_root: str) -> DataFrame:
    """Build player history by fetch time, so late-arriving documents do not override newer data."""
    entries = (
        Feeds(spark, input_root).entries(PLAYERS.entries).dropna(subset="player_id")
    )
    observations = PLAYERS.observations(
        colocate_by_keys(entries, ["player_id"]), at="fetched_at"
    )
    return build_versions_by_period(
        observations, ["player_id"], PLAYERS.attributes, at="fetched_at"
    )


def dim_players_with_departures(spark: SparkSession, input_root: str) -> DataFrame:
    """Build a player history with a ``close_reason`` of ``changed`` or ``departed``.

    A player has departed when a load includes their club's squad but does not list them in any
    squad. A load that omits the club does not count as a departure.
    """
    return build_squad_memberships(Feeds(spark, input_root))


def club_history(spark: SparkSession, input_root: str) -> DataFrame:
    """Build SCD Type 2 history of the names, venues and websites the club dimension overwrites."""
    clubs = clean_club_entries(
        Feeds(spark, input_root).entries(CLUB_ENTRIES), SOURCE_LABEL
    )
    listings = clubs.dropna(subset="club_id").select(
        "club_id", *_CLUB_TRACKED_COLUMNS, *LOAD_ORDER
    )
    observations = keep_last(listings, ["club_id", "load_ts"], FETCH_ORDER).drop(
        *FETCH_ORDER
    )
    versions = build_versions(
        observations, ["club_id"], _CLUB_TRACKED_COLUMNS, at="load_ts"
    )
    return versions.select(
        "club_id", *_CLUB_TRACKED_COLUMNS, "valid_from", "valid_to", "is_current"
    )


def manager_spells(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each club's manager spells, which end when it lists a different or null manager."""
    return spells(Feeds(spark, input_root))


def player_manager_overlap(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the maximal continuous periods each player spent at a club under one manager."""
    feeds = Feeds(spark, input_root)
    memberships = build_squad_memberships(feeds, PLAYERS.only("club_id"))
    club_periods = memberships.select("player_id", "club_id", "valid_from", "valid_to")
    start = greatest("valid_from", "spell_start")
    end = least("valid_to", "spell_end")
    overlaps = lookup_join(
        club_periods, spells(feeds), ["club_id"], "inner", end.isNull() | (start < end)
    )
    keys = ["player_id", "manager_id", "club_id"]
    periods = overlaps.select(
        *keys, start.alias("together_from"), end.alias("together_to")
    )
    with small_splits(spark, feeds.size(PLAYER_DETAILS, TEAMS)):
        return materialize(
            merge_adjacent_periods(periods, keys, "together_from", "together_to")
        )
