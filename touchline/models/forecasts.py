"""Forecast end-of-season totals from a season in progress.

Extrapolating the current per-game rate gives too much weight to a few games. Both models instead
predict the remaining total as a learned linear combination of rates smoothed with pseudo-counts.

To limit the effect of data entry errors, the feature and target rates are clipped to within
``max_pace`` per game. The counters in the output are never modified.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, struct, when

from touchline.functions.numbers import clip
from touchline.models.linear import fit_linear, held_out
from touchline.operators.dedupe import keep_last
from touchline.operators.joins import lookup_join
from touchline.plans.results import SEASON_SCORERS
from touchline.reports.league import get_standing_snapshots
from touchline.scratch import materialize
from touchline.sources.feeds import FETCH_ORDER, EntryView, Feeds
from touchline.sources.schemas import STANDINGS

_PRIOR_GAME_COUNTS = (3, 12)
# Upper bound on any realistic rate of points or goals per game.
MAX_PACE = 5.0

_SEASON_WINNERS = EntryView(
    STANDINGS, "", {"season_id": "season.id", "winner": "season.winner"}
)


def final_points_forecast(
    spark: SparkSession, input_root: str, max_pace: float = MAX_PACE
) -> DataFrame:
    """Predict each club's final points from every earlier standings snapshot of a finished season.

    Features are the points and goals to date and the season length. Seasons marked ``held_out``
    are excluded from training.
    """
    feeds = Feeds(spark, input_root)
    finished_seasons_df = (
        feeds.entries(_SEASON_WINNERS)
        .dropna(subset="winner")
        .select("season_id")
        .distinct()
    )
    club_season_window = Window.partitionBy("season_id", "club_id")
    examples_df = (
        lookup_join(
            get_standing_snapshots(feeds),
            finished_seasons_df,
            ["season_id"],
            "left_semi",
        )
        .withColumn("final_games", F.max("games_played").over(club_season_window))
        .withColumn(
            "final_points", max_by("points", "games_played").over(club_season_window)
        )
        .filter("games_played < final_games")
    )
    return _forecast(
        examples_df,
        subject="club_id",
        progress=("games_played", "final_games"),
        total="points",
        evidence=("total_goals_scored", "total_goals_conceded"),
        max_pace=max_pace,
    )


def scorer_goals_forecast(
    spark: SparkSession, input_root: str, max_pace: float = MAX_PACE
) -> DataFrame:
    """Predict each scorer's final goals from every earlier matchday of a finished season.

    Features are the player's counters to date and the season length. Seasons marked ``held_out``
    are excluded from training.
    """
    scorer_keys = ["player_id", "season_id"]
    feature_columns = ("assists", "penalties", "playedMatches")
    view = SEASON_SCORERS.only(
        *scorer_keys, "matchday", "winner", "goals", *feature_columns
    )
    entries_df = (
        Feeds(spark, input_root)
        .entries(view)
        .dropna(subset=[*scorer_keys, "goals"])
        .filter("matchday > 0")
        .withColumn("finished", isnotnull("winner"))
    )
    finished_snapshot = when(col("finished"), struct(*FETCH_ORDER, "matchday", "goals"))
    final_snapshot = F.max(finished_snapshot).over(Window.partitionBy(*scorer_keys))
    examples_df = (
        keep_last(entries_df, [*scorer_keys, "matchday", "finished"], FETCH_ORDER)
        .withColumns(
            {
                "final_matchday": final_snapshot["matchday"],
                "final_goals": final_snapshot["goals"],
            }
        )
        .filter("NOT finished AND matchday < final_matchday")
    )
    progress = ("matchday", "final_matchday")
    return _forecast(
        examples_df, "player_id", progress, "goals", feature_columns, max_pace
    )


def _forecast(
    examples_df: DataFrame,
    subject: str,
    progress: tuple[str, str],
    total: str,
    evidence: Sequence[str],
    max_pace: float,
) -> DataFrame:
    """Add ``predicted_<total>`` to examples labelled with ``final_<total>``.

    Args:
        progress: Names of the columns holding games played to date and total games in the season.
        evidence: Additional running-total columns used as features for the subject's strength.
    """
    label = f"final_{total}"
    columns = ["season_id", subject, progress[0], total, progress[1], label, "held_out"]
    examples_df = examples_df.withColumn("held_out", held_out("season_id"))
    examples_df = materialize(examples_df.select(*columns, *evidence))

    games_played, season_games = (col(name).cast("double") for name in progress)
    current_total = col(total).cast("double")
    games_remaining = season_games - games_played
    smoothed_rates = [
        clip(coalesce(name, lit(0)) / (games_played + prior_games), -max_pace, max_pace)
        for name in (total, *evidence, progress[0])
        for prior_games in _PRIOR_GAME_COUNTS
    ]
    target_gain = games_remaining * clip(
        (col(label) - current_total) / games_remaining, -max_pace, max_pace
    )
    features = [games_remaining, *(games_remaining * rate for rate in smoothed_rates)]
    predicted_gain = fit_linear(
        examples_df.filter("NOT held_out"), target_gain, features
    )
    if predicted_gain is None:
        predicted_gain = games_remaining * current_total / games_played
    return examples_df.select(
        *columns, (current_total + predicted_gain).alias(f"predicted_{total}")
    )
