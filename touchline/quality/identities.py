"""Entity resolution for players registered under more than one id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, length

from touchline.operators.edit_distance import find_similar_pairs
from touchline.operators.graph import connected_components
from touchline.operators.joins import fan_out_join, lookup_join
from touchline.plans.silver import PLAYERS
from touchline.scratch import materialize
from touchline.sources.feeds import Feeds

# Shorter names produce too many false matches at an edit distance of 2.
MIN_NAME_LENGTH = 6

_MATCH_COLUMNS = ["date_of_birth", "player_name"]
_PLAYER_IDENTITIES = PLAYERS.only(*_MATCH_COLUMNS)


def player_near_duplicates(spark: SparkSession, input_root: str) -> DataFrame:
    """Find pairs of players with the same birth date and names within an edit distance of 2.

    Fuzzy matching runs once per distinct name, and the matches are then joined back to player ids.
    """
    entries = Feeds(spark, input_root).entries(_PLAYER_IDENTITIES.entries)
    latest_entries = _PLAYER_IDENTITIES.last_entries(entries).select(
        *_MATCH_COLUMNS, "player_id"
    )
    players = materialize(
        latest_entries.dropna().filter(length("player_name") >= MIN_NAME_LENGTH)
    )
    name_counts = materialize(players.groupBy(*_MATCH_COLUMNS).count())
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "date_of_birth", "player_name AS text_a", "player_name AS text_b", "0 AS edits"
    )
    matches = materialize(
        find_similar_pairs(name_counts, ["date_of_birth"], "player_name").union(
            exact_matches
        )
    )

    def join_player_ids(side: str) -> DataFrame:
        join_keys = ["date_of_birth", f"text_{side}"]
        return matches.join(players.toDF(*join_keys, f"id_{side}"), join_keys)

    player_a, player_b = (
        expr(f"struct(id_{side} AS id, text_{side} AS name)") for side in "ab"
    )
    first = least(player_a, player_b)
    second = greatest(player_a, player_b)
    return (
        fan_out_join([join_player_ids("a"), join_player_ids("b")], matches.columns)
        .filter("edits > 0 OR id_a < id_b")
        .select(
            first["id"].alias("player_id_a"),
            second["id"].alias("player_id_b"),
            "date_of_birth",
            first["name"].alias("name_a"),
            second["name"].alias("name_b"),
            "edits",
        )
    )


def player_identity_groups(spark: SparkSession, input_root: str) -> DataFrame:
    """Assign one person id to all player ids transitively linked by equal name and birth date.

    All historical names of an id are matched, so a person is tracked across name changes. Edges
    link each id to the smallest id with the same name and birth date, rather than pairwise.
    """
    entries = (
        Feeds(spark, input_root)
        .entries(_PLAYER_IDENTITIES.entries)
        .dropna(subset="player_id")
    )
    identities = materialize(
        _PLAYER_IDENTITIES.clean(
            entries.select("player_id", *_MATCH_COLUMNS).distinct()
        )
    )
    complete_identities = identities.dropna().filter("player_name != ''")
    anchors = (
        complete_identities.groupBy(*_MATCH_COLUMNS)
        .agg(F.min("player_id").alias("anchor"), F.max("player_id").alias("last"))
        .filter("anchor < last")
    )
    edges = lookup_join(complete_identities, anchors, _MATCH_COLUMNS, "inner").select(
        "player_id", "anchor"
    )
    components = connected_components(identities.select("player_id").distinct(), edges)
    return components.toDF("player_id", "person_id", "person_ids")
