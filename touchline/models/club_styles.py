"""Cluster clubs by playing style."""

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.numbers import safe_divide
from touchline.models.k_means import fit_k_means
from touchline.plans.results import get_latest_standings
from touchline.scratch import materialize
from touchline.sources.feeds import Feeds

_RATE_COLUMNS = {
    "scored_per_game": "total_goals_scored",
    "conceded_per_game": "total_goals_conceded",
}


def club_style_clusters(
    spark: SparkSession, input_root: str, styles: int = 5, min_games: int = 5
) -> DataFrame:
    """Cluster club seasons into styles with k-means on goals scored and conceded per game."""
    standings_df = get_latest_standings(
        Feeds(spark, input_root), "total_games_played", *_RATE_COLUMNS.values()
    )
    rates = [
        safe_divide(goals, "total_games_played").alias(name)
        for name, goals in _RATE_COLUMNS.items()
    ]
    eligible_df = standings_df.filter(standings_df.total_games_played >= min_games)
    features_df = materialize(
        eligible_df.select("season_id", "club_id", *rates).dropna()
    )
    return features_df.withColumn(
        "style", fit_k_means(features_df, list(_RATE_COLUMNS), styles)
    )
