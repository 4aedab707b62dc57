"""Predict which clubs are about to change their manager."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    log,
    struct,
)

from touchline.functions.numbers import clip, safe_divide
from touchline.functions.times import is_valid_at
from touchline.models.linear import fit_logistic, held_out
from touchline.operators.dedupe import keep_last
from touchline.operators.joins import lookup_join
from touchline.operators.versions import build_versions
from touchline.plans.results import get_table_entries
from touchline.plans.timelines import get_club_listings
from touchline.scratch import materialize
from touchline.sources.feeds import FETCH_ORDER, Feeds

# Typical league average, imputed for clubs with no known standing.
_TYPICAL_POINTS_PER_GAME = 1.4

_STANDING_COLUMNS = (
    "total_games_played",
    "points",
    "goal_difference",
    "position",
    "winner",
)


def manager_change_risk(
    spark: SparkSession, input_root: str, max_pace: float = 3.0
) -> DataFrame:
    """Score the probability that a club's next listing has a different manager, or none.

    Features are point-in-time correct to avoid leakage: the club's latest standing as of the load
    and whether its manager is new. Clubs marked ``held_out`` are excluded from training, and
    ``changed`` is null where there is no next listing yet. Points and goal difference per game are
    capped at ``max_pace`` in magnitude, so that data entry errors cannot distort the model.
    """
    feeds = Feeds(spark, input_root)
    club_window = Window.partitionBy("club_id").orderBy("load_ts")
    manager = struct("manager_id")
    listings_df = get_club_listings(feeds).select(
        "club_id",
        "load_ts",
        "manager_id",
        (lead(manager).over(club_window) != manager).alias("changed"),
        held_out("club_id").alias("held_out"),
        (lag(manager).over(club_window) != manager).alias("is_new"),
    )

    entries_df = get_table_entries(feeds, *_STANDING_COLUMNS).filter(
        "total_games_played > 0"
    )
    deduped_df = keep_last(entries_df, ["club_id", "load_ts"], FETCH_ORDER)
    standings_df = build_versions(
        deduped_df.select("club_id", "load_ts", *_STANDING_COLUMNS),
        ["club_id"],
        _STANDING_COLUMNS,
        at="load_ts",
    )
    with_manager_df = listings_df.dropna(subset="manager_id")
    examples_df = materialize(
        lookup_join(
            with_manager_df, standings_df, ["club_id"], condition=is_valid_at("load_ts")
        )
    )

    train_df = examples_df.filter("NOT held_out AND changed IS NOT NULL")
    risk = fit_logistic(train_df, col("changed"), _build_features(max_pace)).alias(
        "risk"
    )
    return examples_df.select(
        "club_id", "load_ts", "manager_id", "changed", "held_out", risk
    )


def _build_features(max_pace: float) -> list[Column]:
    observed_points_per_game = clip(
        safe_divide("points", "total_games_played"), 0, max_pace
    )
    points_per_game = coalesce(observed_points_per_game, lit(_TYPICAL_POINTS_PER_GAME))
    goal_diff_per_game = clip(
        safe_divide("goal_difference", "total_games_played"), -max_pace, max_pace
    )
    return [
        points_per_game,
        points_per_game < 1,
        coalesce(goal_diff_per_game, lit(0)),
        log(greatest("position", lit(1))),
        log(greatest("total_games_played", lit(1))),
        isnotnull("winner"),
        coalesce("is_new", lit(False)),
    ]
