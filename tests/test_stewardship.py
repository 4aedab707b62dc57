from itertools import pairwise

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
from touchline.plans import silver
from touchline.plans.dimensions import PLAYERS, gold_dim_players
from touchline.plans.stewardship import (
    club_corrections_merge,
    dim_players_manual_insert,
    player_corrections_merge,
)
from touchline.plans.summable_facts import fact_top_scorers_as_of
from touchline.quality.integrity import audit_history, dim_history_audit
from touchline.reports.lookups import player_as_of_lookup, player_change_log
from touchline.sources.warehouse import Warehouse

NAME_CORRECTION = {
    "correction_id": 1,
    "entered_at": day(1),
    "field_name": "player_name",
    "new_value": "x",
}


def test_corrections_preserve_surrogate_keys_and_are_idempotent(
    spark, awkward_root, tmp_path
):
    warehouse_root = str(tmp_path)
    key_columns = ("player_sk", "player_id", "valid_from")
    keys_before = rows_of(
        gold_dim_players(spark, awkward_root, warehouse_root), *key_columns
    )
    jobs = {
        "dim_players": player_corrections_merge,
        "dim_football_clubs": club_corrections_merge,
    }
    for folder, job in jobs.items():
        first_result = rows_of(job(spark, awkward_root, warehouse_root))
        files = set(tmp_path.rglob("*"))
        assert (
            rows_of(spark.read.parquet(f"{warehouse_root}/gold/{folder}"))
            == first_result
        )
        assert rows_of(job(spark, awkward_root, warehouse_root)) == first_result
        assert set(tmp_path.rglob("*")) == files
    assert set(keys_before) < set(
        rows_of(PLAYERS.read(Warehouse(spark, warehouse_root)), *key_columns)
    )


@pytest.mark.parametrize("next_load", [1.5, 2, 3])
def test_corrections_do_not_block_next_load(spark, tmp_path, next_load):
    def make_squad_documents(load_day: float, club_id: int) -> list[dict]:
        return [
            make_document(
                club_id, load_day, teams=[squad(club_id, player(1), player(2))]
            )
        ]

    corrections = [NAME_CORRECTION | {"player_id": 1}]
    warehouse_root = str(tmp_path / "out")
    root = write_inputs(
        tmp_path / "in",
        raw_player_details=make_squad_documents(1, 10),
        corrections=corrections,
    )
    player_corrections_merge(spark, root, warehouse_root)
    append_parquet_file(root, "raw_player_details", make_squad_documents(next_load, 20))
    versions_df = gold_dim_players(spark, root, warehouse_root)

    current_rows = rows_of(
        versions_df.filter("is_current"), "player_id", "club_id", "valid_from"
    )
    assert current_rows == [(1, 20, day(max(next_load, 2))), (2, 20, day(next_load))]
    effective_df = versions_df.filter(
        "player_id = 1 AND (is_current OR valid_from < valid_to)"
    )
    assert all(
        earlier[1] == later[0]
        for earlier, later in pairwise(rows_of(effective_df, "valid_from", "valid_to"))
    )


def test_manual_insert_is_published_audited_and_safe_for_downstream_jobs(
    spark, awkward_root, tmp_path
):
    job_args = (spark, awkward_root, str(tmp_path))
    before = rows_of(gold_dim_players(*job_args))
    after = rows_of(dim_players_manual_insert(*job_args))
    assert set(before) < set(after)
    warehouse = Warehouse(spark, str(tmp_path))
    assert rows_of(PLAYERS.read(warehouse)) == after
    assert PLAYERS.table(warehouse).read_last_write().count() == len(after) - len(
        before
    )
    assert_same_rows(
        dim_history_audit(*job_args),
        run_reference_sql("dim_history_audit", awkward_root),
    )

    expected_facts = run_reference_sql("silver_fact_top_scorers", awkward_root)
    assert_same_rows(fact_top_scorers_as_of(*job_args), expected_facts)
    expected_lookup_ids = run_reference_sql("player_as_of_lookup", awkward_root).select(
        ["lookup_id"]
    )
    assert_same_rows(player_as_of_lookup(*job_args), expected_lookup_ids)
    assert player_change_log(*job_args).filter("player_id IS NULL").isEmpty()


def test_audit_detects_overlaps_among_closed_versions(frame):
    adjacent = [(1, 0, 1), (1, 1, 2), (1, 1, 1)]
    nested = [(2, 0, 9), (2, 1, 2), (2, 4, 5), (2, 9, 12)]
    same_end = [(3, 0, 1), (3, 2, 5), (3, 4, 5)]
    periods = [
        (key, day(start), day(end)) for key, start, end in adjacent + nested + same_end
    ]
    df = frame("player_id int, valid_from timestamp, valid_to timestamp", periods)
    null_attributes = [f"NULL AS {name}" for name in silver.PLAYERS.attributes]
    versions_df = silver.PLAYERS.stamp(
        df.selectExpr("*", "false AS is_current", *null_attributes), "test"
    )
    violations = rows_of(audit_history(versions_df, silver.PLAYERS))
    assert violations == [(2, "overlap", 3, day(0)), (3, "overlap", 2, day(2))]
