"""Detect documents that are outliers within their feed and competition."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    percentile_approx,
    struct,
    when,
)

from touchline.functions.times import timestamp_array_literal
from touchline.operators.joins import lookup_join
from touchline.operators.nested import extract_path_values
from touchline.operators.sets import union_all
from touchline.scratch import materialize
from touchline.sources.feeds import Feeds
from touchline.sources.schemas import (
    CLUB_INFO,
    PLAYER_DETAILS,
    SCORERS,
    STANDINGS,
    TEAMS,
    Feed,
)


class AnomalyMetric(NamedTuple):
    least_spread: float
    """Lower bound on the standard deviation, for competitions whose documents barely vary."""
    low_is_odd: bool = False


ANOMALY_METRICS = {
    "size": AnomalyMetric(0.35, low_is_odd=True),
    "missing_ids": AnomalyMetric(0.05),
    "repeated_ids": AnomalyMetric(0.05),
    "missing_names": AnomalyMetric(0.05),
    "loads_missed": AnomalyMetric(0.2),
}

# Path to the primary entity of each feed. All of these have an id and a name.
_ENTITY_PATHS = {
    PLAYER_DETAILS: "teams[].squad[]",
    TEAMS: "teams[]",
    CLUB_INFO: "teams[]",
    STANDINGS: "standings[].table[].team",
    SCORERS: "scorers[].player",
}
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349


def feed_anomaly_scores(
    spark: SparkSession,
    input_root: str,
    threshold: float = 4.0,
    feed_weight: float = 3.0,
) -> DataFrame:
    """Score each document by its deviation from the baseline for its feed and competition.

    The metrics are size, the rates of missing ids, duplicate ids and missing names, and the number
    of loads missed between fetch and ingestion. The baseline uses the median and quartiles, which
    are robust to outliers. ``score`` is the largest deviation in standard deviations, ``reason``
    names the corresponding metric, and ``suspicious`` is true above the threshold.

    A competition's quartiles are shrunk towards those of the whole feed, which are weighted as
    ``feed_weight`` documents. ``own_share`` is the competition's weight in the resulting average.
    """
    feeds = Feeds(spark, input_root)
    load_timestamps = timestamp_array_literal(feeds.loads())
    metrics_df = union_all(
        _compute_feed_metrics(feeds, feed, load_timestamps) for feed in _ENTITY_PATHS
    )
    documents_df = materialize(metrics_df.distinct())

    quartiles = [0.25, 0.5, 0.75]
    baseline = struct(
        *(
            percentile_approx(name, quartiles, 1000).alias(name)
            for name in ANOMALY_METRICS
        )
    )
    competition_stats_df = documents_df.groupBy("feed", "competition_id").agg(
        baseline.alias("own"),
        (count("*") / (count("*") + feed_weight)).alias("own_share"),
    )
    feed_stats_df = documents_df.groupBy("feed").agg(baseline.alias("overall"))
    joined_df = lookup_join(
        lookup_join(documents_df, competition_stats_df, ["feed", "competition_id"]),
        feed_stats_df,
        ["feed"],
    )

    max_deviation = greatest(
        *(_deviation_score(name, metric) for name, metric in ANOMALY_METRICS.items())
    )
    return joined_df.withColumn("worst", max_deviation).select(
        "feed",
        "doc_id",
        "competition_id",
        "load_ts",
        "entries",
        "worst.score",
        when(col("worst.score") > 0, col("worst.reason")).alias("reason"),
        (col("worst.score") > threshold).alias("suspicious"),
        "own_share",
    )


def _compute_feed_metrics(
    feeds: Feeds, feed: Feed, load_timestamps: Column
) -> DataFrame:
    paths = {"ids": f"{_ENTITY_PATHS[feed]}.id", "names": f"{_ENTITY_PATHS[feed]}.name"}
    array_columns = {
        name: coalesce(extract_path_values(path), array())
        for name, path in paths.items()
    }
    documents_df = feeds.documents(feed, paths.values()).withColumns(
        array_columns | {"loads": load_timestamps}
    )
    return documents_df.selectExpr(
        f"'{feed.name}' AS feed",
        "doc_id",
        "competition_id",
        "load_ts",
        "bigint(size(ids)) AS entries",
        "log1p(entries) AS size",
        "(entries - size(array_compact(ids))) / greatest(entries, 1) AS missing_ids",
        """(size(array_compact(ids)) - size(array_distinct(array_compact(ids))))
            / greatest(entries, 1) AS repeated_ids""",
        "size(filter(names, n -> nvl(trim(n), '') = '')) / greatest(entries, 1) AS missing_names",
        "double(size(filter(loads, l -> fetched_at < l AND l < load_ts))) AS loads_missed",
    )


def _deviation_score(name: str, metric: AnomalyMetric) -> Column:
    q1, median, q3 = (
        expr(
            f"own_share * own.{name}[{index}] + (1 - own_share) * overall.{name}[{index}]"
        )
        for index in range(3)
    )
    sigma = greatest((q3 - q1) / _IQR_PER_SIGMA, lit(metric.least_spread))
    z_score = (col(name) - median) / sigma
    score = F.abs(z_score) if metric.low_is_odd else greatest(z_score, lit(0.0))
    return struct(score.alias("score"), lit(name).alias("reason"))
