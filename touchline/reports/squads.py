"""Squad composition and teammate network reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    equal_null,
    explode,
    lag,
    lit,
    median,
    size,
    when,
)

from touchline.functions.times import timestamp_array_literal, utc_date
from touchline.operators.graph import find_nearest_sources
from touchline.operators.layout import colocate_by_keys
from touchline.plans.silver import PLAYERS, SCORER_ENTRIES
from touchline.plans.timelines import build_squad_memberships
from touchline.scratch import materialize, materialize_all
from touchline.session import small_splits
from touchline.sources.feeds import Feeds

DAYS_PER_YEAR = 365.25

# Maximum member rows (across all loads) a task should sort, and minimum versions to justify a task.
_TASK_MEMBERS = 4_000_000
_MIN_TASK_VERSIONS = 1000


def squad_profile(spark: SparkSession, input_root: str) -> DataFrame:
    """Summarize each club's squad as of each load: size, nationalities, newcomers and ages.

    The median is computed on age in whole days. Spark buffers one count per distinct value, so
    memory use is bounded by the range of ages regardless of squad size.
    """
    feeds = Feeds(spark, input_root)
    load_timestamps = feeds.loads(PLAYERS.entries.feed)
    load_array = timestamp_array_literal(load_timestamps)
    start_pos = array_position(load_array, col("valid_from"))
    end_pos = coalesce(
        array_position(load_array, col("valid_to")), lit(len(load_timestamps) + 1)
    )

    player_window = Window.partitionBy("player_id").orderBy("valid_from")
    is_continuation = equal_null(
        lag("valid_to").over(player_window), "valid_from"
    ) & equal_null(lag("club_id").over(player_window), "club_id")
    versions = build_squad_memberships(feeds).select(
        "club_id",
        "player_nationality",
        "date_of_birth",
        "valid_from",
        "valid_to",
        (col("position") == "goalkeeper").alias("keeper"),
        when(~is_continuation, col("valid_from")).alias("joined_at"),
    )
    with small_splits(spark, feeds.size(PLAYERS.entries.feed)):
        versions = materialize(versions.dropna(subset="club_id"))
    # Co-locate versions by club before exploding them per load to avoid shuffling exploded rows.
    versions_per_task = _TASK_MEMBERS // max(1, len(load_timestamps))
    members = colocate_by_keys(
        versions, ["club_id"], max(versions_per_task, _MIN_TASK_VERSIONS)
    ).withColumn(
        "load_ts", explode(F.slice(load_array, start_pos, end_pos - start_pos))
    )
    age_days = datediff(utc_date("load_ts"), "date_of_birth")
    return members.groupBy("load_ts", "club_id").agg(
        count("*").alias("players"),
        count_if("keeper").alias("goalkeepers"),
        size(collect_set("player_nationality")).cast("bigint").alias("nationalities"),
        count_if(col("joined_at") == col("load_ts")).alias("newcomers"),
        (avg(age_days) / DAYS_PER_YEAR).alias("mean_age"),
        (median(age_days) / DAYS_PER_YEAR).alias("median_age"),
    )


def teammate_distance(
    spark: SparkSession, input_root: str, star_goals: int = 15
) -> DataFrame:
    """Compute each player's distance to the nearest star scorer in the teammate graph.

    Teammates are players listed by the same club in the same load. A star is a player ever
    reported with at least ``star_goals`` goals. Players with no path to a star get nulls.
    """
    feeds = Feeds(spark, input_root)
    entries = feeds.entries(PLAYERS.entries.only("player_id", "club_id")).dropna(
        subset="player_id"
    )
    scorers = feeds.entries(SCORER_ENTRIES.only("player_id", "goals"))
    rosters, high_scorers = materialize_all(
        entries.select("player_id", "club_id", "load_ts").distinct(),
        scorers.filter(col("goals") >= star_goals).select("player_id").distinct(),
    )
    players = rosters.select("player_id").distinct()
    stars = players.join(high_scorers, "player_id", "left_semi")
    distances = find_nearest_sources(
        rosters.dropna(), "player_id", ["club_id", "load_ts"], stars
    )
    return players.join(distances, "player_id", "left").select(
        "player_id", "distance", col("source").alias("nearest_star_id")
    )
