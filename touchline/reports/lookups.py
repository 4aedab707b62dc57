"""Batch lookups against the player dimension's version history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    equal_null,
    explode,
    isnotnull,
    lag,
    nvl2,
    row_number,
    struct,
)

from touchline.functions.records import column_differences
from touchline.functions.text import normalize
from touchline.functions.times import is_valid_at
from touchline.operators.joins import fan_out_join, lookup_join
from touchline.plans.dimensions import PLAYERS
from touchline.scratch import materialize
from touchline.sources.feeds import Feeds, read_side_input

_ATTRIBUTES = PLAYERS.people.attributes
_VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")


def player_version_history(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """List all versions of each player requested by ID, numbered from the oldest."""
    version_no = row_number().over(
        Window.partitionBy("player_id").orderBy("valid_from")
    )
    requests = _read_lookup_requests(spark, input_root).select("lookup_id", "player_id")
    versions = PLAYERS.rows_of(
        Feeds(spark, input_root), warehouse_root, requests
    ).select(
        "player_id",
        version_no.cast("bigint").alias("version_no"),
        "player_name",
        *_VALIDITY_COLUMNS,
    )
    return lookup_join(requests, versions, ["player_id"], "inner").select(
        "lookup_id", "version_no", "player_id", "player_name", *_VALIDITY_COLUMNS
    )


def player_name_lookup(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Find every version matching a requested name, ignoring case and surrounding spaces."""
    requests = (
        _read_lookup_requests(spark, input_root)
        .select("lookup_id", normalize("player_name").alias("player_name"))
        .filter("player_name != ''")
    )

    def filter_by_name(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, requests.select("player_name").distinct(), ["player_name"], "left_semi"
        )

    feeds = Feeds(spark, input_root)
    if warehouse_root:
        versions = PLAYERS.rows(feeds, warehouse_root)
    else:
        # Build history only for players who were ever listed under a requested name.
        names = PLAYERS.people.only("player_name")
        player_ids = filter_by_name(names.clean(feeds.entries(names.entries))).select(
            "player_id"
        )
        versions = PLAYERS.rows_of(feeds, None, materialize(player_ids.distinct()))
    candidates = materialize(
        filter_by_name(versions).select("player_id", *_ATTRIBUTES, *_VALIDITY_COLUMNS)
    )
    # The join is many-to-many: a common name can have many requests and many players.
    matches = fan_out_join([requests, candidates], ["player_name"])
    return matches.select("lookup_id", "player_id", *_ATTRIBUTES, *_VALIDITY_COLUMNS)


def player_as_of_lookup(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Return each requested player's version at ``as_of``, defaulting to the current version."""
    requests = (
        _read_lookup_requests(spark, input_root)
        .drop("player_name")
        .dropna(subset="player_id")
    )
    versions = PLAYERS.rows_of(Feeds(spark, input_root), warehouse_root, requests)
    as_of_condition = nvl2("as_of", is_valid_at("as_of"), "is_current")
    return lookup_join(
        requests, versions, ["player_id"], condition=as_of_condition
    ).select(
        "lookup_id",
        "player_id",
        "as_of",
        isnotnull("valid_from").alias("found"),
        *_ATTRIBUTES,
        "valid_from",
    )


def player_change_log(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Return one row per player attribute change, with the old and new values as strings.

    ``hash_changed`` is false for changes that comparing ``record_hash`` alone would have missed.
    """
    player_window = Window.partitionBy("player_id").orderBy("valid_from")
    return (
        PLAYERS.rows(Feeds(spark, input_root), warehouse_root)
        .select(
            "player_id", "valid_from", struct(*_ATTRIBUTES, "record_hash").alias("new")
        )
        .withColumn("old", lag("new").over(player_window))
        .filter(isnotnull("old"))
        .withColumn("change", explode(column_differences("old", "new", _ATTRIBUTES)))
        .select(
            "player_id",
            col("valid_from").alias("changed_at"),
            col("change.name").alias("column_name"),
            col("change.left").alias("old_value"),
            col("change.right").alias("new_value"),
            (~equal_null("old.record_hash", "new.record_hash")).alias("hash_changed"),
        )
    )


def _read_lookup_requests(spark: SparkSession, input_root: str) -> DataFrame:
    return read_side_input(spark, input_root, "player_lookups")
