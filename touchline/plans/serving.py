"""Publish the star schema to consumers under stable table names."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_set,
    count,
    explode_outer,
    isnotnull,
    struct,
    when,
)

from touchline.concurrency import run_concurrently
from touchline.operators.joins import lookup_join
from touchline.plans import loading
from touchline.plans.dimensions import DIMENSIONS
from touchline.plans.facts import FACTS
from touchline.session import small_splits
from touchline.sources.feeds import Feeds
from touchline.sources.warehouse import Warehouse


def publish(warehouse: Warehouse) -> None:
    """Copy each dimension to its gold folder, skipping those that are up to date."""
    with small_splits(warehouse.spark):
        run_concurrently(
            warehouse.spark, [partial(table.publish, warehouse) for table in DIMENSIONS]
        )


def register_gold_tables(warehouse: Warehouse, database: str) -> None:
    """Register the six gold folders in a database. The tables also reflect later publishes."""
    folders = {table.name: table.folder for table in DIMENSIONS} | {
        f.name: f.name for f in FACTS
    }
    for name, folder in folders.items():
        gold_table = warehouse.published(folder)
        warehouse.expose(database, name, gold_table.path, gold_table.schema())


def club_overview(spark: SparkSession, database: str) -> DataFrame:
    """Summarize each club's staff, standings and top scorer using only the registered gold tables.

    The top scorer comes from the fact row with the most goals. Ties are broken by the smallest
    player id, then by the latest version of the player.
    """

    def read_table(name: str) -> DataFrame:
        return spark.table(f"`{database}`.{name}")

    def count_current_staff(name: str) -> DataFrame:
        current_df = read_table(f"dim_{name}").filter("is_current")
        return current_df.groupBy("club_id").agg(count("*").alias(name))

    standings_df = (
        read_table("fact_league_standing")
        .groupBy("club_id")
        .agg(count("*").alias("standing_rows"), F.max("points").alias("best_points"))
    )
    # Look up names only for each club's top scorer. Breaking ties between players first leaves
    # just a few versions of one player to join.
    goals_by_version = collect_set(
        when(isnotnull("goals"), struct("goals", "player_sk"))
    )
    player_goals_df = (
        read_table("fact_top_scorers")
        .groupBy("club_id", "player_id")
        .agg(F.max("goals").alias("goals"), goals_by_version.alias("tallies"))
    )
    max_goal_sks = F.filter("tallies", lambda x: x.goals == col("goals"))["player_sk"]
    player_sort_key = struct(
        "goals", bitwise_not("player_id"), "player_id", max_goal_sks.alias("keys")
    )
    top_scorers_df = (
        player_goals_df.groupBy("club_id")
        .agg(
            count("player_id").alias("scorers"),
            F.max(when(isnotnull("goals"), player_sort_key)).alias("lead"),
        )
        .withColumn("player_sk", explode_outer("lead.keys"))
        .select("club_id", "scorers", "lead.goals", "lead.player_id", "player_sk")
    )
    versions_df = read_table("dim_players").select(
        "player_sk", "valid_from", "player_name"
    )
    version_sort_key = struct("goals", "valid_from", "player_id", "player_name")
    scorers_df = (
        lookup_join(top_scorers_df, versions_df, ["player_sk"])
        .groupBy("club_id")
        .agg(
            F.max("scorers").alias("scorers"),
            F.max(when(isnotnull("goals"), version_sort_key)).alias("top"),
        )
    )
    clubs_df = read_table("dim_clubs").select(
        col("club_id").cast("bigint"), "football_club"
    )
    for stats_df in (
        count_current_staff("players"),
        count_current_staff("managers"),
        standings_df,
        scorers_df,
    ):
        clubs_df = clubs_df.join(stats_df, "club_id", "left")
    top_columns = {
        f"top_{name}": col("top")[name]
        for name in ("player_id", "player_name", "goals")
    }
    count_columns = ["players", "managers", "standing_rows", "scorers"]
    return clubs_df.fillna(0, count_columns).withColumns(top_columns).drop("top")


def gold_club_overview(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the warehouse, register its gold tables and build the club overview from them.

    The database defaults to ``football``, or to a dedicated database for a scratch warehouse.
    """
    warehouse = Warehouse(spark, warehouse_root)
    database = database or (
        "football" if warehouse_root else f"{warehouse.database}_gold"
    )
    loading.load(Feeds(spark, input_root), warehouse)
    register_gold_tables(warehouse, database)
    return club_overview(spark, database)
