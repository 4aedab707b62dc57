"""Manager performance and contract reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lag,
    lit,
    max_by,
)

from touchline.functions.numbers import safe_divide
from touchline.functions.times import timestamp_literal, utc_date, is_valid_at
from touchline.operators.joins import lookup_join
from touchline.plans.dimensions import MANAGERS, get_club_names
from touchline.plans.timelines import get_club_listings, spells
from touchline.reports.league import form
from touchline.sources.feeds import Feeds


def aggregate_spell_results(feeds: Feeds) -> DataFrame:
    """Sum the ``games`` and ``points`` loaded during each manager's spell at a club."""
    per_load = (
        form(feeds)
        .groupBy("club_id", "load_ts")
        .agg(F.sum("games").alias("games"), F.sum("points_gained").alias("points"))
    )
    within_spell = is_valid_at("load_ts", "spell_start", "spell_end")
    return (
        lookup_join(spells(feeds), per_load, ["club_id"], condition=within_spell)
        .groupBy("club_id", "manager_id", "spell_start")
        .agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in ("games", "points"))
        )
    )


def manager_records(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Sum each manager's games and points across clubs, attributing results by load time."""
    feeds = Feeds(spark, input_root)
    records = (
        aggregate_spell_results(feeds)
        .groupBy("manager_id")
        .agg(
            count("*").alias("spells"),
            count_distinct("club_id").alias("clubs"),
            F.sum("games").alias("games"),
            F.sum("points").alias("points"),
        )
    )
    names = MANAGERS.current(feeds, warehouse_root, "manager_name")
    return records.join(names, "manager_id", "left").select(
        "manager_id",
        "manager_name",
        *records.columns[1:],
        safe_divide("points", "games").alias("points_per_game"),
    )


def manager_change_effect(spark: SparkSession, input_root: str) -> DataFrame:
    """Compare each new manager's points per game with those of the club's previous manager."""
    club_window = Window.partitionBy("club_id").orderBy("spell_start")
    points_per_game = safe_divide("points", "games")
    changes = aggregate_spell_results(Feeds(spark, input_root)).select(
        "club_id",
        col("spell_start").alias("changed_at"),
        lag("manager_id").over(club_window).alias("old_manager_id"),
        col("manager_id").alias("new_manager_id"),
        lag("games").over(club_window).alias("games_before"),
        col("games").alias("games_after"),
        (points_per_game - lag(points_per_game).over(club_window)).alias(
            "points_per_game_gained"
        ),
    )
    return changes.filter("old_manager_id != new_manager_id")


def manager_contracts_expiring(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    within_days: int = 365,
) -> DataFrame:
    """List clubs whose current manager's contract has expired or ends within ``within_days`` days.

    Days are counted from the date of the latest load.
    """
    feeds = Feeds(spark, input_root)
    as_of_date = utc_date(timestamp_literal(feeds.newest_load(MANAGERS.feed)))
    expiring = (
        MANAGERS.current(feeds, warehouse_root, "manager_name", "contract_end_date")
        .withColumn(
            "days_left", datediff("contract_end_date", as_of_date).cast("bigint")
        )
        .filter(col("days_left") <= within_days)
    )
    current_managers = (
        get_club_listings(feeds)
        .groupBy("club_id")
        .agg(max_by("manager_id", "load_ts").alias("manager_id"))
        .join(get_club_names(feeds, warehouse_root), "club_id", "left")
    )
    return lookup_join(current_managers, expiring, ["manager_id"], "inner").select(
        "club_id",
        "football_club",
        "manager_id",
        "manager_name",
        "contract_end_date",
        "days_left",
    )
