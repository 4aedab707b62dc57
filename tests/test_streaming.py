"""Check that streaming results are independent of arrival order, batch size and restarts."""

import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, run_reference_sql, rows_of
from tests.inputs import (
    append_parquet_file,
    day,
    make_document,
    player,
    squad,
    write_inputs,
)
from touchline.definitions import has_sql_definition
from touchline.jobs import all_jobs
from touchline.sources.schemas import FEEDS
from touchline.sources.warehouse import Warehouse
from touchline.streaming.dimensions import stream_dim_players_history
from touchline.streaming.runner import StreamOptions

STREAMING_JOBS = [name for name in all_jobs() if name.startswith("stream_")]


class FailOnSecondBatch(StreamOptions):
    """Fails after the second micro-batch is written but before it is committed to the checkpoint."""

    def run(self, stream, warehouse, name, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped on purpose")

        super().run(stream, warehouse, name, process_then_fail)


@pytest.fixture(scope="module")
def shuffled_root(tmp_path_factory, awkward_tables):
    """Split each table's rows randomly across three files, ignoring load boundaries."""
    root = tmp_path_factory.mktemp("shuffled")
    for table, rows in awkward_tables.items():
        rows = random.Random(4).sample(rows, len(rows))
        for start in range(3):
            append_parquet_file(root, table, rows[start::3])
    return str(root)


@pytest.fixture(scope="module")
def restarted(spark, shuffled_root, tmp_path_factory):
    """Run all streams into one warehouse, one file per batch, with a failure and a restart."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("live")))

    def fail_and_restart(name: str):
        job = partial(all_jobs()[name], spark, shuffled_root, warehouse.root)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job(options=FailOnSecondBatch(files_per_batch=1))
        return job(options=StreamOptions(files_per_batch=1, max_layers=2))

    with ThreadPoolExecutor(4) as pool:
        return warehouse, {
            name: pool.submit(fail_and_restart, name) for name in STREAMING_JOBS
        }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restarted_stream_writes_rows_exactly_once(
    spark, restarted, awkward_root, name
):
    if has_sql_definition(name):
        expected = run_reference_sql(name, awkward_root)
    else:
        expected = all_jobs()[name](spark, awkward_root)
    assert_same_rows(restarted[1][name].result(), expected)


def test_invalid_rows_are_quarantined_exactly_once(restarted, awkward_root):
    warehouse, _ = restarted
    for rejects, source, key in [
        ("live_dim_players", "bronze_players_details", "player_id"),
        ("live_dim_clubs", "cleaned_clubs", "club_id"),
    ]:
        expected = run_reference_sql(source, awkward_root)[key].null_count
        assert warehouse.appended("rejects", rejects).read().count() == expected > 0

    entries = rows_of(
        run_reference_sql("scorer_entries", awkward_root),
        "doc_id",
        "outer_no",
        "player_id",
    )
    expected = sorted(
        (doc_id,) for doc_id, _, player_id in set(entries) if player_id is None
    )
    rejects = warehouse.appended("rejects", "live_fact_top_scorers").read()
    assert rows_of(rejects.filter("player_id IS NULL"), "doc_id") == expected


def test_late_documents_restate_history_without_reassigning_surrogate_keys(
    spark, tmp_path
):
    root = write_inputs(tmp_path / "in")
    columns = ("valid_from", "club_id", "player_sk")

    def ingest(*records: tuple[int, int, int]) -> list[tuple]:
        rows = [
            make_document(doc_id, load, teams=[squad(club_id, player(1))])
            for doc_id, load, club_id in records
        ]
        append_parquet_file(root, "raw_player_details", rows)
        return rows_of(
            stream_dim_players_history(spark, root, str(tmp_path / "out")), *columns
        )

    first, second = ingest((1, 1, 10), (2, 3, 20))
    assert ingest((3, 3, 10)) == [first]
    unchanged, transferred, returned = ingest((4, 2, 30))
    assert unchanged == first and (transferred[:2], returned[:2]) == (
        (day(2), 30),
        (day(3), 10),
    )
    assert len({first[2], second[2], transferred[2], returned[2]}) == 4


def test_later_batch_writes_incrementally_and_cleans_up_scratch_tables(
    spark, sample_root, tmp_path
):
    root = write_inputs(tmp_path / "in")
    live_dir = tmp_path / "out" / "live"
    keyed_jobs = set(STREAMING_JOBS) - {"stream_json_ingest", "stream_fact_top_scorers"}

    def run_all() -> set[Path]:
        with ThreadPoolExecutor(len(keyed_jobs)) as pool:
            list(
                pool.map(
                    lambda name: all_jobs()[name](spark, root, str(live_dir.parent)),
                    keyed_jobs,
                )
            )
        return set(live_dir.rglob("*.parquet"))

    def count_rows(files: set[Path], table: Path) -> int:
        return sum(
            pq.read_metadata(file).num_rows for file in files if table in file.parents
        )

    sample_paths = {
        feed.table: f"{sample_root('sf0.01')}/{feed.table}.parquet" for feed in FEEDS
    }
    for table, sample_path in sample_paths.items():
        shutil.copy(sample_path, f"{root}/{table}.parquet")
    initial_files = run_all()
    scratch_before = set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*"))
    for table, sample_path in sample_paths.items():
        append_parquet_file(
            root,
            table,
            [pq.read_table(sample_path)[:1].to_pylist()[0] | {"doc_id": -1}],
        )
    new_files = run_all() - initial_files

    assert count_rows(new_files, live_dir / "dim_players") > 0
    for table in live_dir.iterdir():
        assert (
            count_rows(new_files, table) <= count_rows(initial_files, table) / 10
        ), table.name
    assert (
        set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*")) == scratch_before
    )
