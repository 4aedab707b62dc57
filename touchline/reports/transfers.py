"""Reports on player transfers and the transfer graph between clubs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lag,
    min_by,
    row_number,
    struct,
    when,
)

from touchline.functions.times import utc_date
from touchline.operators.graph import connected_components, page_rank
from touchline.operators.versions import build_versions
from touchline.plans.dimensions import PLAYERS, get_club_names
from touchline.scratch import materialize
from touchline.sources.feeds import Feeds


def get_player_stays(feeds: Feeds, warehouse_root: str | None) -> DataFrame:
    """Return each player's continuous stays at a club, with the previous stay's club and start.

    Observations with a null club are ignored, so they neither end nor start a stay.
    """
    observations = PLAYERS.sightings(feeds, warehouse_root, "club_id").dropna()
    player_window = Window.partitionBy("player_id").orderBy("valid_from")
    return build_versions(
        observations, ["player_id"], ["club_id"], at="load_ts"
    ).select(
        "player_id",
        col("valid_from").alias("moved_at"),
        lag("club_id").over(player_window).alias("from_club_id"),
        col("club_id").alias("to_club_id"),
        lag("valid_from").over(player_window).alias("joined_old_club_at"),
    )


def player_transfers(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """List every transfer, with days at the old club and a flag for returns to a former club."""
    stay_no = row_number().over(
        Window.partitionBy("player_id", "to_club_id").orderBy("moved_at")
    )
    days = datediff(utc_date("moved_at"), utc_date("joined_old_club_at"))
    return (
        get_player_stays(Feeds(spark, input_root), warehouse_root)
        .withColumns(
            {"days_at_old_club": days.cast("bigint"), "is_return": stay_no > 1}
        )
        .dropna(subset="from_club_id")
        .drop("joined_old_club_at")
    )


def club_transfer_balance(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Count each club's arrivals, departures and trading partners, and find its top supplier."""
    feeds = Feeds(spark, input_root)
    unpivoted = _get_transfers(get_player_stays(feeds, warehouse_root)).selectExpr(
        "stack(2, to_club_id, from_club_id, true, from_club_id, to_club_id, false)"
        " AS (club_id, partner_id, arrived)"
    )
    per_partner = unpivoted.groupBy("club_id", "partner_id").agg(
        count_if("arrived").alias("came"), count_if(~col("arrived")).alias("went")
    )
    supplier_sort_key = when(col("came") > 0, struct(-col("came"), "partner_id"))
    balance = per_partner.groupBy("club_id").agg(
        F.sum("came").alias("arrivals"),
        F.sum("went").alias("departures"),
        (F.sum("came") - F.sum("went")).alias("net"),
        count("*").alias("partners"),
        min_by("partner_id", supplier_sort_key).alias("top_supplier_id"),
    )
    with_names = balance.join(get_club_names(feeds, warehouse_root), "club_id", "left")
    return with_names.select("club_id", "football_club", *balance.columns[1:])


def transfer_markets(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Group clubs into markets, defined as the connected components of the transfer graph."""
    markets = connected_components(
        *_build_transfer_graph(Feeds(spark, input_root), warehouse_root)
    )
    return markets.toDF("club_id", "market_id", "market_clubs")


def club_transfer_rank(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score clubs by PageRank, where signing players from high-ranked clubs raises the score."""
    clubs, transfers = _build_transfer_graph(Feeds(spark, input_root), warehouse_root)
    return page_rank(clubs, transfers, iterations, damping).toDF("club_id", "score")


def _get_transfers(stays: DataFrame) -> DataFrame:
    return stays.select("from_club_id", "to_club_id").dropna()


def _build_transfer_graph(
    feeds: Feeds, warehouse_root: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the vertices (all clubs that ever had a player) and edges (one per transfer)."""
    stays = materialize(
        get_player_stays(feeds, warehouse_root).select("from_club_id", "to_club_id")
    )
    return stays.select("to_club_id").distinct(), _get_transfers(stays)
