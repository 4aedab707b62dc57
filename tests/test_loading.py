"""The final warehouse state is the same however loads are batched, interrupted or rerun."""

import json

import pytest

from tests.compare import rows_of
from tests.inputs import day, make_document, player, squad, write_inputs
from touchline.functions.times import to_micros
from touchline.plans.dimensions import (
    PLAYERS,
    gold_dim_clubs,
    gold_dim_managers,
    gold_dim_players,
    gold_dim_season,
)
from touchline.plans.json_ingest import load_json_folders
from touchline.quality.integrity import fact_orphans
from touchline.reports.league import league_table_latest
from touchline.reports.managers import manager_contracts_expiring
from touchline.reports.scorers import scorer_leaderboard
from touchline.reports.transfers import player_transfers
from touchline.sources.warehouse import Warehouse


def read_player_keys(warehouse: Warehouse) -> set[tuple]:
    return set(
        rows_of(PLAYERS.table(warehouse).read(), "player_sk", "player_id", "valid_from")
    )


@pytest.fixture
def two_loads(spark, tmp_path):
    """Run a job incrementally with one document per load and return its rows after each load."""

    def run_loads(
        job, table: str, payloads: list[dict], *columns: str
    ) -> list[list[tuple]]:
        snapshots = []
        for load_day, payload in enumerate(payloads, start=1):
            root = write_inputs(
                tmp_path / str(load_day),
                **{table: [make_document(load_day, load_day, **payload)]}
            )
            snapshots.append(
                rows_of(job(spark, root, str(tmp_path / "warehouse")), *columns)
            )
        return snapshots

    return run_loads


def test_club_is_updated_in_place(two_loads):
    club = {"id": 64, "founded": 2**31, "runningCompetitions": [None]}
    payloads = [
        {"teams": [club | {"venue": venue}]} for venue in ("Old Park", "New-Park ")
    ]
    columns = ("club_id", "venue", "founded", "created_at", "updated_at")
    assert two_loads(gold_dim_clubs, "raw_club_info", payloads, *columns) == [
        [("64", "old park", None, day(1), day(1))],
        [("64", "newpark", None, day(1), day(2))],
    ]


def test_later_load_sets_updated_at_on_all_existing_seasons(two_loads):
    payloads = [{"season": {"id": 1}}, {"season": {"id": 2}}]
    assert two_loads(
        gold_dim_season, "raw_teams", payloads, "season_id", "updated_at"
    ) == [
        [(1, None)],
        [(1, day(2)), (2, None)],
    ]


def test_only_changed_manager_gets_new_version(two_loads):
    def make_teams_payload(*names):
        return {
            "teams": [
                {"coach": {"id": key, "name": name}} for key, name in enumerate(names)
            ]
        }

    payloads = [
        make_teams_payload("Cy Sample", "Di Test"),
        make_teams_payload(" CY SAMPLE", "Di Renamed"),
    ]
    columns = ("manager_id", "manager_name", "valid_to", "ingestion_ts")
    assert two_loads(gold_dim_managers, "raw_teams", payloads, *columns)[1] == [
        (0, "cy sample", None, day(1)),
        (1, "di renamed", None, day(2)),
        (1, "di test", day(2), day(2)),
    ]


def test_change_with_hash_collision_still_creates_new_version(two_loads):
    colliding_records = [
        player(1, "keeper", position=None),
        player(1, None, position="keeper"),
    ]
    payloads = [{"teams": [squad(1, record)]} for record in colliding_records]
    _, (old_hash, new_hash) = two_loads(
        gold_dim_players, "raw_player_details", payloads, "record_hash"
    )
    assert old_hash == new_hash
