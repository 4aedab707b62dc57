"""Incremental runs against a persistent warehouse lose no data and minimize rewrites."""

import pytest

from tests.compare import assert_same_rows, run_reference_sql, rows_of
from tests.inputs import (
    append_parquet_file,
    day,
    make_document,
    player,
    squad,
    write_inputs,
)
from touchline.cli import main
from touchline.functions.times import to_micros
from touchline.plans import layers
from touchline.plans.dimensions import PLAYERS, gold_dim_managers, gold_dim_players
from touchline.plans.run import PipelineRun
from touchline.plans.summable_facts import fact_league_standing_current
from touchline.sources.feeds import Feeds
from touchline.sources.warehouse import Warehouse


def make_transfer_document(club_id: int, load_day: float, *other_players: dict) -> dict:
    return make_document(
        int(load_day),
        load_day,
        teams=[squad(club_id, player(1)), squad(99, *other_players)],
    )


def test_merge_does_not_rewrite_closed_versions(spark, tmp_path):
    initial_docs = [
        make_transfer_document(club_id, club_id, player(2, f"name {club_id}"))
        for club_id in (1, 2, 3)
    ]
    root = write_inputs(tmp_path / "in", raw_player_details=initial_docs)
    PLAYERS.merge(PipelineRun.of_all_loads(spark, root, str(tmp_path / "out")))
    for load_day in (4, 5):
        append_parquet_file(
            root, "raw_player_details", [make_transfer_document(load_day, load_day)]
        )
        table = PLAYERS.merge(
            PipelineRun.of_all_loads(spark, root, str(tmp_path / "out"))
        )
        written_rows = rows_of(
            table.read_last_write(), "player_id", "valid_from", "is_current"
        )
        assert written_rows == [
            (1, day(load_day - 1), False),
            (1, day(load_day), True),
            (2, day(3), True),
        ]
    assert_same_rows(
        spark.table(table.name), run_reference_sql("gold_dim_players", root)
    )


def test_each_layer_runs_from_persisted_upstream_layer(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    published_snapshots = []
    warehouse_args = ["--warehouse", warehouse.root]
    for last_day, club_ids in ((2, (1, 2)), (4, (3, 4))):
        root = write_inputs(
            tmp_path / str(last_day),
            raw_player_details=[make_transfer_document(n, n) for n in club_ids],
        )
        layers.run_bronze(Feeds(spark, root), warehouse)
        main(["silver", *warehouse_args])
        main(["gold", *warehouse_args, "--clock", day(last_day).isoformat()])
        if not published_snapshots:
            main(["publish", *warehouse_args, "--database", "league"])
        published_snapshots.append(
            rows_of(spark.table("league.dim_players"), "club_id", "valid_from")
        )
    assert published_snapshots == [[(2, day(2))], [(2, day(2)), (4, day(4))]]

    files_before = set(tmp_path.rglob("*"))
    layers.run_silver(warehouse)
    layers.run_gold(warehouse, day(4), only="dim_players")
    assert set(tmp_path.rglob("*")) == files_before
