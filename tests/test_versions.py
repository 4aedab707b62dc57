import random

import pytest
from pyspark.sql.functions import isnull

from tests.compare import sort_rows, rows_of
from tests.inputs import day
from touchline.functions.times import DAY
from touchline.operators.surrogate_keys import assign_surrogate_keys
from touchline.operators.versions import (
    merge_adjacent_periods,
    merge_versions,
    build_versions,
    build_versions_by_period,
    resolve_overlaps,
)

OBSERVATION_SCHEMA = "league int, id int, value string, at timestamp"
KEYS = ["league", "id"]
VERSION_COLUMNS = (*KEYS, "value", "valid_from", "valid_to", "is_current")


def random_observations() -> list[tuple]:
    rng = random.Random(5)
    return [
        (league, person_id, rng.choice(["a", "a", "a", "b", None]), day(day_offset))
        for day_offset in range(24)
        for league in range(2)
        for person_id in range(15)
        if rng.random() < 0.7
    ]


def replay_observations(observations: list[tuple]) -> list[tuple]:
    """Build the expected SCD Type 2 history by applying observations sequentially in time order."""
    current, closed = {}, []
    for league, person_id, value, observed_at in observations:
        key = (league, person_id)
        if key in current and current[key][0] != value:
            closed.append((*key, *current.pop(key), observed_at, False))
        current.setdefault(key, (value, observed_at))
    return sort_rows(
        closed
        + [(*key, *open_version, None, True) for key, open_version in current.items()]
    )


def test_versions_match_sequential_replay(frame):
    observations = random_observations()
    versions_df = build_versions(
        frame(OBSERVATION_SCHEMA, observations), KEYS, ["value"], "at"
    )
    assert rows_of(versions_df, *VERSION_COLUMNS) == replay_observations(observations)


@pytest.mark.parametrize("days", [1, 3, 7, 1000])
def test_versions_are_independent_of_period_length(frame, days):
    observations = random_observations()
    df = frame(OBSERVATION_SCHEMA, observations)
    versions_df = build_versions_by_period(df, KEYS, ["value"], "at", days * DAY)
    assert rows_of(versions_df, *VERSION_COLUMNS) == replay_observations(observations)


def test_incremental_merge_matches_replay_and_preserves_surrogate_keys(frame):
    observations = random_observations()

    def build_versions_between(start: int, end: int):
        df = frame(
            OBSERVATION_SCHEMA,
            [row for row in observations if day(start) <= row[3] < day(end)],
        )
        return build_versions(df, KEYS, ["value"], "at")

    history_df = assign_surrogate_keys(build_versions_between(0, 2), "sk")
    for start, end in [(2, 3), (3, 3), (3, 24)]:
        existing_keys = set(rows_of(history_df, "sk", *KEYS, "valid_from"))
        history_df = merge_versions(
            history_df, build_versions_between(start, end), KEYS, ["value"], "sk"
        ).checkpoint()
        assert existing_keys <= set(rows_of(history_df, "sk", *KEYS, "valid_from"))
    assert rows_of(history_df, *VERSION_COLUMNS) == replay_observations(observations)
    assert history_df.select("sk").dropna().distinct().count() == history_df.count()


def test_merge_handles_keys_with_zero_or_multiple_current_versions(frame):
    schema = "sk bigint, id int, value string, valid_from timestamp, valid_to timestamp"
    closed_version = (1, 1, "a", day(0), day(1))
    open_versions = [
        (2, 2, "a", day(0), None),
        (3, 2, "b", day(1), None),
        (4, 2, "c", day(9), None),
    ]
    target_df = frame(schema, [closed_version, *open_versions]).withColumn(
        "is_current", isnull("valid_to")
    )
    observations_df = frame(
        "id int, value string, at timestamp", [(1, "a", day(5)), (2, "a", day(5))]
    )
    source_df = build_versions(observations_df, ["id"], ["value"], "at")

    merged_df = merge_versions(target_df, source_df, ["id"], ["value"], "sk")
    assert rows_of(merged_df, "id", "valid_from", "valid_to", "is_current") == [
        (1, day(0), day(1), False),
        (1, day(5), None, True),
        (2, day(0), None, True),
        (2, day(1), day(5), False),
        (2, day(9), day(9), False),
    ]


def test_overlaps_resolve_to_latest_version(frame):
    periods = [
        (1, 1, 0, None),
        (2, 1, 2, 4),
        (3, 1, 6, None),
        (4, 1, 6, None),
        (5, 1, 9, 9),
    ]
    periods += [(6, 2, 0, 1), (7, 2, 3, 5), (8, None, 0, None)]
    rows = [
        (sk, key, day(start), end and day(end), end is None)
        for sk, key, start, end in periods
    ]
    versions_df = frame(
        "sk int, id int, valid_from timestamp, valid_to timestamp, is_current boolean",
        rows,
    )
    assert rows_of(resolve_overlaps(versions_df, "id", "sk").drop("id")) == [
        (1, day(0), day(2), False),
        (1, day(4), day(6), False),
        (2, day(2), day(4), False),
        (4, day(6), None, True),
        (6, day(0), day(1), False),
        (7, day(3), day(5), False),
    ]


def test_only_adjacent_periods_are_merged(frame):
    periods_df = frame(
        "id int, start int, end int", [(1, 1, 2), (1, 2, 4), (1, 5, 6), (1, 6, None)]
    )
    assert rows_of(merge_adjacent_periods(periods_df, ["id"], "start", "end")) == [
        (1, 1, 4),
        (1, 5, None),
    ]


def test_periods_are_merged_with_one_sort_and_no_aggregation(frame):
    unit_periods = [(1, start, start + 1) for start in (0, 1, 2, 3, 6, 7)]
    edge_cases = [(2, 1, 2), (2, 1, 2), (3, 4, None), (None, 1, 2), (None, 2, None)]
    periods_df = frame("id int, start int, end int", unit_periods + edge_cases)
    merged_df = merge_adjacent_periods(periods_df, ["id"], "start", "end")
    plan = merged_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan
    expected = [(None, 1, None), (1, 0, 4), (1, 6, 8), (2, 1, 2), (3, 4, None)]
    assert merged_df.orderBy("id", "start").collect() == expected
