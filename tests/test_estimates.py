from collections import Counter, defaultdict

import pytest

from tests.compare import run_reference_sql, rows_of
from tests.inputs import append_parquet_file, make_document, write_inputs
from touchline.reports import estimates
from touchline.sources.feeds import EntryView, Feeds
from touchline.sources.schemas import FEEDS


@pytest.fixture(params=["awkward", "sample"])
def root(request, awkward_root, sample_root):
    return awkward_root if request.param == "awkward" else sample_root("sf0.01")


def test_approx_distinct_players_are_within_five_percent(spark, root):
    players_by_group = defaultdict(set)
    entries = run_reference_sql("cleaned_players", root)
    for load_ts, nationality, player_id in rows_of(
        entries, "load_ts", "player_nationality", "player_id"
    ):
        players_by_group[load_ts, nationality].add(player_id)
    rows = rows_of(estimates.approx_distinct_players(spark, root))
    assert {row[:2] for row in rows} == set(players_by_group)
    for load_ts, nationality, load_count, cumulative_count in rows:
        id_sets_to_date = [
            ids
            for (group_ts, group_nationality), ids in players_by_group.items()
            if group_nationality == nationality and group_ts <= load_ts
        ]
        assert load_count == pytest.approx(
            len(players_by_group[load_ts, nationality]), rel=0.05, abs=2
        )
        assert cumulative_count == pytest.approx(
            len(set().union(*id_sets_to_date)), rel=0.05, abs=2
        )


def test_approx_age_quantiles_are_within_one_percent_rank_error(spark, root):
    ages_by_group = defaultdict(list)
    player_rows = rows_of(
        run_reference_sql("players_per_load", root),
        "load_ts",
        "position",
        "date_of_birth",
    )
    for load_ts, position, date_of_birth in player_rows:
        if date_of_birth:
            ages_by_group[load_ts, position].append(
                (load_ts.date() - date_of_birth).days
            )
    rows = rows_of(estimates.approx_age_quantiles(spark, root))
    assert {row[:3] for row in rows} == {
        (*group, len(ages_in_days)) for group, ages_in_days in ages_by_group.items()
    }
    for load_ts, position, player_count, *quantiles in rows:
        ages_in_days = ages_by_group[load_ts, position]
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert estimate in ages_in_days
            assert (
                sum(age < estimate for age in ages_in_days) / player_count
                <= probability + 0.01
            )
            assert (
                sum(age <= estimate for age in ages_in_days) / player_count
                >= probability - 0.01
            )


def assert_frequent_clubs(spark, root: str) -> None:
    feeds = Feeds(spark, root)
    exact_counts = Counter(
        club_id
        for feed in FEEDS
        for (club_id,) in rows_of(feeds.entries(EntryView.of_clubs(feed)), "club_id")
        if club_id is not None
    )
    total = exact_counts.total()
    rows = rows_of(estimates.approx_frequent_clubs(spark, root))
    assert {club_id for club_id, n in exact_counts.items() if n >= 0.005 * total} <= {
        row[0] for row in rows
    }
    for club_id, estimate, reported_total in rows:
        assert reported_total == total and exact_counts[club_id] >= 0.004 * total
        assert abs(estimate - exact_counts[club_id]) <= 0.001 * total


def test_approx_frequent_clubs_are_within_error_bounds(spark, root):
    assert_frequent_clubs(spark, root)


def test_approx_frequent_clubs_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    root = write_inputs(tmp_path)
    for start in range(0, 60_000, 15_000):
        club_ids = [
            *range(start + 10, start + 15_000),
            *[1] * 80,
            *[2] * 55,
            *[3] * 500,
        ]
        append_parquet_file(
            root,
            "raw_teams",
            [make_document(start, 1, teams=[{"id": club_id} for club_id in club_ids])],
        )
    assert_frequent_clubs(spark, root)
