"""Check that physical query plans scale to large inputs."""

import re

import pytest

from touchline import scratch
from touchline.jobs import all_jobs
from touchline.operators.merge import upsert
from touchline.plans import bronze
from touchline.reports import league, scorers
from touchline.reports.transfers import player_transfers
from touchline.sources.feeds import Feeds
from touchline.sources.tables import empty_dataframe

# Jobs that build a single lazy plan from the feeds to the result.
LAZY_JOBS = (
    "dim_players_by_fetch_time",
    "player_manager_overlap",
    "player_as_of_lookup",
    "league_table_latest",
    "scorer_leaderboard",
    "manager_records",
    "squad_profile",
    "goals_cube",
    "feed_delivery_report",
    "dim_history_audit",
    "fact_orphans",
)


def get_executed_plan(df, settings) -> str:
    settings({"spark.sql.maxMetadataStringLength": 2000})
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_broadcast_cartesian_single_partition_or_python_udf(
    spark, awkward_root, settings, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_executed_plan(all_jobs()[name](spark, awkward_root), settings)
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


@pytest.mark.parametrize(
    "module, name, feed",
    [
        (league, "league_table_latest", "raw_standings"),
        (scorers, "scorer_leaderboard", "raw_scorers"),
    ],
)
def test_ranking_job_scans_feed_once(
    spark, awkward_root, settings, monkeypatch, module, name, feed
):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_executed_plan(df, settings))
        return scratch.materialize(df)

    monkeypatch.setattr(module, "materialize", record_plan_and_materialize)
    record_plan_and_materialize(all_jobs()[name](spark, awkward_root))
    assert "".join(plans).count(f"{feed}.parquet") == 1


def test_upsert_into_empty_table_has_no_join(spark, settings):
    df = spark.range(5)
    assert "Join" not in get_executed_plan(
        upsert(empty_dataframe(spark, df.schema), df, ["id"]), settings
    )


def test_unused_nested_columns_are_pruned(spark, awkward_root, settings):
    plan = get_executed_plan(player_transfers(spark, awkward_root), settings)
    assert "teams:array<struct<id:bigint,squad:array<struct<id:bigint>>>>" in plan
    assert "partial_max(" in plan


def test_flattening_one_load_pushes_down_filter_and_avoids_shuffle(
    spark, awkward_root, settings
):
    _, latest_feeds = Feeds(spark, awkward_root).split_at()
    plan = get_executed_plan(
        latest_feeds.entries(bronze.PLAYERS_DETAILS.entries), settings
    )
    assert "GreaterThanOrEqual(load_ts" in plan and "Exchange" not in plan
