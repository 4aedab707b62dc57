"""Check that shuffle partitions scale with input size and unchanged entries are dropped early."""

import re

import pytest

from tests.compare import assert_same_rows
from tests.inputs import make_document, player, squad, write_inputs
from touchline import session
from touchline.plans.dimensions import PLAYERS
from touchline.sources.feeds import Feeds

INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SEVEN_PARTITIONS_BYTES = 7 * 6 * 2**20


def test_only_outermost_context_increases_partition_count(spark):
    with session.small_splits(spark, 1):
        assert spark.conf.get(INITIAL_PARTITION_NUM_KEY, None) is None
    with session.small_splits(spark, SEVEN_PARTITIONS_BYTES):
        with session.small_splits(spark, 2 * SEVEN_PARTITIONS_BYTES):
            assert spark.conf.get(INITIAL_PARTITION_NUM_KEY) == "7"
        assert spark.conf.get(INITIAL_PARTITION_NUM_KEY) == "7"
    assert spark.conf.get(INITIAL_PARTITION_NUM_KEY, None) is None


def test_dropping_unchanged_entries_before_cleaning_preserves_versions(spark, tmp_path):
    club_ids = [None, None, 1, 1, 1, 2, 1, 1]
    documents = [
        make_document(n, n, teams=[squad(club_id, player(1))])
        for n, club_id in enumerate(club_ids)
    ]
    feeds = Feeds(spark, write_inputs(tmp_path, raw_player_details=documents))
    people, loads = PLAYERS.people, feeds.loads()
    entries_df = feeds.entries(people.entries)
    changes_df = people.news(entries_df, loads).orderBy("load_ts")
    assert [row.club_id for row in changes_df.collect()] == [None, 1, 2, 1]
    assert_same_rows(
        PLAYERS.derive(entries_df, loads),
        PLAYERS.versions(people.observations(entries_df)),
    )
