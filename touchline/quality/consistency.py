"""Consistency checks within and across the provider's feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from touchline.functions.text import normalize
from touchline.operators.dedupe import keep_last
from touchline.operators.nested import flatten, flag_duplicates
from touchline.operators.sets import union_all
from touchline.plans import silver
from touchline.sources.feeds import FETCH_ORDER, EntryView, Feeds
from touchline.sources.schemas import (
    CLUB_INFO,
    PROVIDER_COUNTERS,
    SCORERS,
    STANDINGS,
    TEAMS,
    Feed,
)
from touchline.sources.warehouse import Warehouse

# The club fields that each feed has in common with the master data.
_SHARED_CLUB_FIELDS = {
    TEAMS: ("name", "shortName", "tla", "crest", "venue", "address", "website"),
    STANDINGS: ("name", "shortName", "tla", "crest"),
}


def standings_validation(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Validate league table entries for internal consistency and return one row per violation.

    Invalid entries are quarantined with their values. Every rule is evaluated within a single
    document, so only invalid entries are shuffled, to deduplicate those from repeated documents.
    """
    fields = {"club_id": "team.id"} | {name: name for name in PROVIDER_COUNTERS}
    grain = "standings[].table[]"
    documents = Feeds(spark, input_root).documents(
        STANDINGS, _prefix_paths(grain, fields).values()
    )
    flagged_standings = transform(
        "standings",
        lambda group: struct(
            flag_duplicates(group.table, group.table.team.id).alias("table")
        ),
    )
    entries = flatten(
        documents.withColumn("standings", flagged_standings),
        grain,
        _prefix_paths(f"{grain}.entry", fields) | {"repeated": f"{grain}.repeated"},
        keep=["doc_id", "load_ts"],
        positions=["group_no", "entry_no"],
    )
    invalid_entries = (
        entries.withColumn("rules", _violated_rules(_standing_rules()))
        .filter(size("rules") > 0)
        .drop("repeated")
        .distinct()
    )
    quarantine = Warehouse(spark, warehouse_root).snapshot(
        "quarantine", "league_standing"
    )
    quarantine.replace(invalid_entries)
    return quarantine.read().select(
        "doc_id", "group_no", "entry_no", "club_id", explode("rules").alias("rule")
    )


def scorers_validation(spark: SparkSession, input_root: str) -> DataFrame:
    """Validate scorer entries for internal consistency and return one row per violation.

    Duplicate documents are reported once. Null assists and penalties mean 0 and are valid.
    """
    counters = ("playedMatches", "goals", "assists", "penalties")
    fields = {"player_id": "player.id", "club_id": "team.id"} | {
        name: name for name in counters
    }
    documents = Feeds(spark, input_root).documents(
        SCORERS, _prefix_paths("scorers[]", fields).values()
    )
    entries = flatten(
        documents.withColumn(
            "scorers", flag_duplicates(col("scorers"), col("scorers.player.id"))
        ),
        "scorers[]",
        _prefix_paths("scorers[].entry", fields) | {"repeated": "scorers[].repeated"},
        keep=["doc_id"],
        positions=["entry_no"],
    )
    rules = {
        "missing": greatest(
            *map(isnull, ("player_id", "club_id", "playedMatches", "goals"))
        ),
        "negative": least(*counters) < 0,
        "more_penalties_than_goals": col("penalties") > col("goals"),
        "goals_without_matches": (col("goals") > 0) & (col("playedMatches") == 0),
        "repeated_player": col("repeated"),
    }
    violated_rule = explode(_violated_rules(rules)).alias("rule")
    return entries.select("doc_id", "entry_no", "player_id", violated_rule).distinct()


def key_conflicts(spark: SparkSession, input_root: str) -> DataFrame:
    """Find players and managers with conflicting records in one load, even after cleaning.

    Silver keeps only the last record, so these are the cases where deduplication loses data.
    """
    feeds = Feeds(spark, input_root)
    variants = [
        entity.clean(feeds.entries(entity.entries).dropna(subset=entity.key))
        .groupBy(col(entity.key).alias("entity_id"), "load_ts", *entity.attributes)
        .count()
        .select(
            lit(entity_name).alias("entity"), "load_ts", "entity_id", "club_id", "count"
        )
        for entity_name, entity in (
            ("player", silver.PLAYERS),
            ("manager", silver.MANAGERS),
        )
    ]
    return (
        union_all(variants)
        .groupBy("entity_id", "load_ts", "entity")
        .agg(
            F.sum("count").alias("entries"),
            count("*").alias("variants"),
            sort_array(collect_set("club_id")).alias("club_ids"),
        )
        .filter("variants > 1")
        .select("entity", "load_ts", "entity_id", "entries", "variants", "club_ids")
    )


def club_feed_mismatches(spark: SparkSession, input_root: str) -> DataFrame:
    """List the fields where a club's latest record in each feed differs from its master data.

    The comparison ignores case and leading or trailing spaces. Raw values are reported.
    """
    feeds = Feeds(spark, input_root)
    master_clubs = _get_latest_clubs(
        feeds, CLUB_INFO, _SHARED_CLUB_FIELDS[TEAMS], "master"
    )
    feed_clubs = union_all(
        _get_latest_clubs(feeds, feed, fields, "other").withColumn(
            "feed", lit(feed.name)
        )
        for feed, fields in _SHARED_CLUB_FIELDS.items()
    )
    return (
        feed_clubs.join(master_clubs, "club_id")
        .select("*", explode("other").alias("field_name", "feed_value"))
        .withColumn("master_value", col("master")[col("field_name")])
        .filter(~normalize("master_value").eqNullSafe(normalize("feed_value")))
        .select("club_id", "feed", "field_name", "master_value", "feed_value")
    )


def _standing_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. A comparison with null is not a violation."""
    # Cast to decimal so that extreme counter values cannot overflow the checks.
    counters = {name: col(name).cast("decimal(20, 0)") for name in PROVIDER_COUNTERS}
    required_columns = ("club_id", *PROVIDER_COUNTERS)
    non_negative_columns = [
        name for name in PROVIDER_COUNTERS if name != "goalDifference"
    ]
    return {
        "missing": greatest(*map(isnull, required_columns)),
        "negative": least(*non_negative_columns) < 0,
        "games": counters["won"] + counters["draw"] + counters["lost"]
        != counters["playedGames"],
        "points": 3 * counters["won"] + counters["draw"] != counters["points"],
        "goal_difference": counters["goalsFor"] - counters["goalsAgainst"]
        != counters["goalDifference"],
        "repeated_club": col("repeated"),
    }


def _prefix_paths(prefix: str, fields: dict[str, str]) -> dict[str, str]:
    return {column: f"{prefix}.{path}" for column, path in fields.items()}


def _violated_rules(rules: dict[str, Column]) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )


def _get_latest_clubs(
    feeds: Feeds, feed: Feed, fields: tuple[str, ...], output_column: str
) -> DataFrame:
    """Return each club's most recently fetched fields as a map in ``output_column``."""
    club_prefix = feed.club_path.removesuffix(".id")
    view = EntryView.of_clubs(feed).plus(
        **{field: f"{club_prefix}.{field}" for field in fields}
    )
    latest_clubs = keep_last(
        feeds.entries(view).dropna(subset="club_id"), ["club_id"], FETCH_ORDER
    )
    field_map = map_from_arrays(lit(list(fields)), array(*fields))
    return latest_clubs.select("club_id", field_map.alias(output_column))
