import random
import string
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests import brute_force
from tests.compare import run_reference_sql, rows_of
from touchline.operators import edit_distance
from touchline.operators.edit_distance import find_similar_pairs
from touchline.operators.neighbours import find_nearest_neighbours
from touchline.reports.scorers import similar_scorers
from touchline.scratch import materialize


def make_misspelt_texts() -> list[tuple[int, str]]:
    """Return synthetic names with up to three random edits each, across two blocking keys."""
    rng, texts = random.Random(11), set()
    for name in (
        "",
        "ab",
        "aaaaaa",
        "ana maría",
        "a long shared first part 😀 of a name",
    ):
        for _ in range(45):
            chars = list(name)
            for _ in range(rng.randrange(4)):
                pos = rng.randint(0, len(chars))
                chars[pos : pos + rng.randrange(2)] = rng.choice(
                    ["", "a", "b", "é", "😀"]
                )
            texts.add((rng.randrange(2), "".join(chars)))
    return sorted(texts)


@pytest.mark.parametrize("crowd", [1000, 2])
def test_similar_pairs_are_exactly_those_within_two_edits(frame, crowd):
    texts = make_misspelt_texts()
    expected = [
        (left_block, left, right, distance)
        for (left_block, left), (right_block, right) in combinations(texts, 2)
        if left_block == right_block
        and (distance := brute_force.edit_distance(left, right)) <= 2
    ]
    df = materialize(frame("block int, name string", texts))
    assert rows_of(find_similar_pairs(df, ["block"], "name", crowd)) == expected


def test_large_block_with_common_prefix_avoids_all_pairs_comparison(frame, monkeypatch):
    rng = random.Random(3)
    max_partition_sizes = []
    original_join = edit_distance.fan_out_join
    suffixes = {
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(20_000)
    }
    names = [
        (1, f"maria del carmen fernandez {suffix}")
        for suffix in {*suffixes, "abcdefg", "abdefgh"}
    ]

    def join_spy(sides, keys):
        pairs_df = original_join(sides, keys)
        max_partition_sizes.append(
            pairs_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return pairs_df

    monkeypatch.setattr(edit_distance, "fan_out_join", join_spy)
    matches = rows_of(
        find_similar_pairs(
            materialize(frame("block int, name string", names)), ["block"], "name"
        )
    )
    assert ("abcdefg", "abdefgh", 2) in [
        (left[-7:], right[-7:], distance) for _, left, right, distance in matches
    ]
    assert len(max_partition_sizes) == 1 and max_partition_sizes[0] < 20 * len(names)


def make_random_points() -> dict[int, tuple]:
    rng = random.Random(2)
    duplicates = [(0.5, 0.0)] * 100
    grid_points = [(rng.randrange(6) / 8, rng.randrange(6) / 8) for _ in range(80)]
    gaussian_points = [(rng.gauss(0, 1), rng.gauss(0, 0.001)) for _ in range(120)]
    points = [*duplicates, *grid_points, *gaussian_points, (1e9, -3.0), (-40.0, 2.0)]
    return dict(zip(rng.sample(range(1000), len(points)), points, strict=True))


@pytest.mark.parametrize(
    "points",
    [
        make_random_points(),
        {1: (0.0, 0.0), 2: (-9.0, 4.0), 3: (0.0, 0.0)},
        {1: (1.0, 1.0)},
    ],
)
def test_nearest_neighbours_match_brute_force(frame, points):
    df = frame(
        "id int, x double, y double", [(key, *coords) for key, coords in points.items()]
    )
    neighbours_df = find_nearest_neighbours(df, "id", ["x", "y"], k=4)
    assert rows_of(neighbours_df) == brute_force.nearest_neighbours(points, 4)


@pytest.mark.parametrize("size", [None, "sf0.001"])
def test_similar_scorers(spark, awkward_root, sample_root, size):
    root = sample_root(size) if size else awkward_root
    columns = (
        "ingestion_ts",
        "player_id",
        "total_matches_played",
        "goals",
        "assists",
        "penalties",
    )
    facts = rows_of(run_reference_sql("silver_fact_top_scorers", root), *columns)
    latest_by_player = {row[1]: row[2:] for row in facts}
    points = {
        player: tuple(counter / matches for counter in counters)
        for player, (matches, *counters) in latest_by_player.items()
        if counters[0] is not None and (matches or 0) >= 5
    }
    assert rows_of(similar_scorers(spark, root)) == brute_force.nearest_neighbours(
        points, 5
    )
