"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from touchline.functions.times import utc_date
from touchline.operators.sets import union_all
from touchline.plans.silver import PLAYERS
from touchline.sources.feeds import EntryView, Feeds
from touchline.sources.schemas import FEEDS

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# With this many counters, the frequency error is below 0.05% of all mentions.
FREQUENCY_COUNTERS = 6000
_FREQUENCY_ERROR = 0.0005
# Pre-merge the per-task sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def approx_distinct_players(spark: SparkSession, input_root: str) -> DataFrame:
    """Estimate the distinct player count by nationality, per load and cumulatively."""
    players = PLAYERS.only("player_nationality")
    sketches = (
        players.clean(Feeds(spark, input_root).entries(players.entries))
        .dropna(subset="player_id")
        .groupBy("load_ts", "player_nationality")
        .agg(hll_sketch_agg("player_id", HLL_PRECISION).alias("players"))
    )
    window = Window.partitionBy("player_nationality").orderBy("load_ts")
    return sketches.select(
        "load_ts",
        "player_nationality",
        hll_sketch_estimate("players").alias("players_in_load"),
        hll_sketch_estimate(hll_union_agg("players").over(window)).alias(
            "players_so_far"
        ),
    )


def approx_age_quantiles(spark: SparkSession, input_root: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile of age in days, by load and position."""
    age_days = datediff(utc_date("load_ts"), "date_of_birth").cast("bigint")
    percentiles = (10, 50, 90)
    quantiles = percentile_approx(
        age_days, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    players = PLAYERS.only("position", "date_of_birth")
    return (
        players.observations(Feeds(spark, input_root).entries(players.entries))
        .dropna(subset="date_of_birth")
        .groupBy("load_ts", "position")
        .agg(
            count("*").alias("players"),
            *(
                quantiles[index].alias(f"p{p}_days")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def approx_frequent_clubs(
    spark: SparkSession, input_root: str, share: float = 0.005
) -> DataFrame:
    """Find the clubs with at least ``share`` of all club mentions in the five feeds, in one pass.

    There are no false negatives. Clubs below the threshold by less than 0.1% of all mentions may
    appear as false positives.
    """
    feeds = Feeds(spark, input_root)
    mentions = union_all(
        view.of(feeds.documents(view.feed, view.paths)).select("club_id")
        for view in map(EntryView.of_clubs, FEEDS)
    )
    k = FREQUENCY_COUNTERS
    sketches = (
        mentions.dropna()
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(club_id, {k}) AS sketch"),
            count("*").alias("n"),
        )
    )
    # Group by a constant so that empty input, which has no sketch to estimate from, yields no row.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {k}), {k}) AS top"),
        F.sum("n").alias("total_mentions"),
    )
    return merged.select(
        inline("top").alias("club_id", "mentions"), "total_mentions"
    ).filter(col("mentions") >= (share - _FREQUENCY_ERROR) * col("total_mentions"))
