import random
from itertools import pairwise

import pytest

from tests import brute_force
from tests.compare import run_reference_sql, rows_of
from touchline.operators.graph import (
    connected_components,
    find_nearest_sources,
    page_rank,
)
from touchline.reports.squads import teammate_distance
from touchline.reports.transfers import club_transfer_rank, transfer_markets


def test_connected_components_with_long_chain_hub_and_isolated_nodes(frame):
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 400)
    chain = nodes[:200]
    hub = nodes[200:300]
    rest = nodes[300:]
    edges = [*pairwise(chain), *((hub[0], leaf) for leaf in hub), (chain[1], chain[0])]
    edges += [tuple(rng.sample(rest, 2)) for _ in range(40)]
    components_df = connected_components(
        frame("n bigint", zip(nodes)), frame("a bigint, b bigint", edges)
    )
    assert rows_of(components_df) == brute_force.components(nodes, edges)


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_with_sinks_duplicate_edges_and_isolated_node(frame, iterations):
    nodes = [1, 2, 3, 4, 5]
    edges = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 4)]
    scores_df = page_rank(
        frame("n int", zip(nodes)), frame("a int, b int", edges), iterations, 0.85
    )
    expected = brute_force.page_rank(nodes, edges, iterations)
    assert dict(rows_of(scores_df)) == pytest.approx(expected, rel=1e-12)


def test_nearest_source_ties_are_broken_by_smallest_id(frame):
    chain = [(member, group) for group in range(8) for member in (group, group + 1)]
    memberships = [*chain, (20, 20), (21, 20)]
    sources = [8, 0, 30]
    nearest_df = find_nearest_sources(
        frame("member int, team int", memberships),
        "member",
        ["team"],
        frame("s int", zip(sources)),
    )
    actual = {
        row[0]: row[1:] for row in rows_of(nearest_df, "member", "distance", "source")
    }
    assert actual == brute_force.nearest_sources_by_member(memberships, sources)
    assert actual[4] == (4, 0) and 20 not in actual


@pytest.fixture(params=["awkward", "sample"])
def root(request, awkward_root, sample_root):
    return awkward_root if request.param == "awkward" else sample_root("sf0.001")


def test_transfer_graph_reports_match_brute_force(spark, root):
    club_ids = sorted(
        set(run_reference_sql("gold_dim_players", root)["club_id"].to_pylist()) - {None}
    )
    transfers = rows_of(
        run_reference_sql("player_transfers", root), "from_club_id", "to_club_id"
    )
    assert rows_of(transfer_markets(spark, root)) == brute_force.components(
        club_ids, transfers
    )
    scores = dict(rows_of(club_transfer_rank(spark, root)))
    assert scores == pytest.approx(
        brute_force.page_rank(club_ids, transfers, 20), rel=1e-10
    )


def test_teammate_distance(spark, root):
    squad_rows = rows_of(
        run_reference_sql("cleaned_players", root), "player_id", "club_id", "load_ts"
    )
    player_ids = {row[0] for row in squad_rows}
    scorers = rows_of(
        run_reference_sql("bronze_top_scorers", root), "player_id", "goals"
    )
    star_ids = player_ids & {
        player_id for player_id, goals in scorers if (goals or 0) >= 15
    }
    nearest = brute_force.nearest_sources_by_member(
        [row for row in squad_rows if row[1] is not None], star_ids
    )
    expected = [
        (player_id, *nearest.get(player_id, (None, None)))
        for player_id in sorted(player_ids)
    ]
    assert star_ids and rows_of(teammate_distance(spark, root)) == expected
