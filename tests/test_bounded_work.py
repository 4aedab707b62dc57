"""Test that jobs limit task sizes and shuffle counts without changing their results."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_same_rows, run_reference_sql
from tests.inputs import make_document, player, squad, write_inputs
from tests.test_footprint import get_shuffle_schemas
from touchline.jobs import all_jobs
from touchline.operators.layout import recluster
from touchline.plans import bronze, timelines
from touchline.session import small_splits
from touchline.sources.feeds import Feeds

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SMALL_PARTITION_SIZE = str(16 * 2**20)


class CapturedWrite:
    """A DataFrame's physical plan, shuffle schemas and advisory partition size at write time."""

    def __init__(self, df, path: str):
        self.path = path
        self.shuffles = get_shuffle_schemas(df)
        self.plan = df._jdf.queryExecution().executedPlan().toString()
        self.split = df.sparkSession.conf.get(ADVISORY_PARTITION_SIZE_KEY)


@pytest.fixture
def writes(spark, awkward_root, settings, monkeypatch):
    """Return a function that runs a job without broadcasts and lists its writes, then its result."""
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": -1, ADVISORY_PARTITION_SIZE_KEY: "64m"}
    )
    captured = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path, **options):
        captured.append(CapturedWrite(writer._df, path))
        original_write(writer, path, **options)

    def run_job(name: str) -> list[CapturedWrite]:
        result_df = all_jobs()[name](spark, awkward_root)
        return [*captured, CapturedWrite(result_df, "result")]

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return run_job


def test_club_overview_loads_in_small_partitions_and_limits_player_name_shuffles(
    writes,
):
    *table_writes, result = writes("gold_club_overview")
    assert {write.split for write in table_writes} == {
        SMALL_PARTITION_SIZE
    } and result.split == "64m"
    assert sum("player_name" in str(schema) for schema in result.shuffles) == 2


def test_bronze_clusters_by_competition_in_bounded_files(spark, tmp_path, monkeypatch):
    documents = [
        make_document(i, i, teams=[squad(i % 3, player(i))]) | {"competition_id": i % 3}
        for i in range(12)
    ]
    root = write_inputs(tmp_path / "in", raw_player_details=documents)
    monkeypatch.setattr(bronze, "_FILE_ROWS", 4)
    bronze.bronze_players_details(spark, root, str(tmp_path / "out"))
    files = sorted((tmp_path / "out").rglob("*.parquet"))
    club_ids_per_file = [pq.read_table(file)["club_id"].to_pylist() for file in files]
    assert club_ids_per_file == [[0] * 4, [1] * 4, [2] * 4]


@pytest.mark.parametrize("loads, searched", [(6, 1000), (20, 1000), (20, 10)])
def test_merging_consecutive_listings_preserves_departures(
    spark, tmp_path, monkeypatch, loads, searched
):
    def make_teams(load: int) -> list[dict]:
        first_squad = squad(
            1, player(1), *([] if load in (2, loads - 1) else [player(2)])
        )
        return [first_squad] if load == 3 else [first_squad, squad(2, player(3))]

    documents = [
        make_document(load, load, teams=make_teams(load)) for load in range(loads)
    ]
    root = write_inputs(tmp_path, raw_player_details=documents)
    monkeypatch.setattr(timelines, "_MAX_SEARCHED_LOADS", searched)
    feeds = Feeds(spark, root)
    stints_df = timelines._merge_consecutive_listings(
        feeds, timelines.PLAYERS, feeds.loads()
    )
    assert stints_df.count() == (5 if loads <= searched else 3 * loads - 3)
    for name in ("dim_players_with_departures", "squad_profile"):
        assert_same_rows(all_jobs()[name](spark, root), run_reference_sql(name, root))


def assert_parallel(steps: list[CapturedWrite]) -> None:
    plans = "".join(step.plan for step in steps)
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plans)
    assert not re.search(
        r"hashpartitioning\((player_id|_lookup_club_id)#\w+, \w*load_ts", plans
    )


def test_squad_profile_does_not_shuffle_per_load_rows(writes):
    steps = writes("squad_profile")
    assert ["load_ts" in schema for schema in steps[-1].shuffles] == [False]
    assert_parallel(steps)


@pytest.mark.parametrize("key, shuffles", [("id div 2", 0), ("id % 100", 1)])
def test_recluster_shuffles_only_if_most_file_ranges_overlap(
    spark, tmp_path, key, shuffles
):
    path = str(tmp_path / "rows")
    spark.range(0, 2000, 1, 20).selectExpr(f"{key} AS key", "id").write.parquet(path)
    overlapping_df = spark.range(0, 2000, 99, 1).selectExpr(
        "nullif(id, 99) - 5 AS key", "id"
    )
    overlapping_df.write.parquet(path, mode="append")
    source_df = spark.read.parquet(path)
    with small_splits(spark):
        recluster(source_df, "key", task_rows=300).write.parquet(f"{path}-copy")
        assert (
            len(get_shuffle_schemas(recluster(source_df, "key", task_rows=300)))
            == shuffles
        )
    reclustered_df = spark.read.parquet(f"{path}-copy")
    assert_same_rows(reclustered_df, source_df)
    file_stats = (
        reclustered_df.groupBy("_metadata.file_name")
        .agg(F.min("key"), F.max("key"))
        .collect()
    )
    key_ranges = sorted((low, high) for _, low, high in file_stats)
    assert all(high < low for (_, high), (low, _) in zip(key_ranges, key_ranges[1:]))
    assert shuffles or len(key_ranges) == 7


def test_manual_insert_is_published_without_shuffle(writes):
    draft_writes = [
        step for step in writes("dim_players_manual_insert") if "/drafts/" in step.path
    ]
    assert [write.shuffles for write in draft_writes] == [[]]


def test_new_top_scorers_batch_finds_rejects_without_join(writes):
    *table_writes, _ = writes("stream_fact_top_scorers")
    assert [step.shuffles for step in table_writes if "/rejects/" in step.path] == [[]]
    assert {step.split for step in table_writes} == {SMALL_PARTITION_SIZE}


def test_player_history_is_sorted_once_in_small_partitions(writes):
    *table_writes, _ = writes("gold_dim_players")
    assert (
        sum("player_sk" in schema for step in table_writes for schema in step.shuffles)
        == 1
    )
    assert {step.split for step in table_writes} == {SMALL_PARTITION_SIZE}


def test_player_manager_overlap_does_not_shuffle_player_attributes(writes):
    steps = writes("player_manager_overlap")
    assert not re.search(
        "player_name|nationality", str([step.shuffles for step in steps])
    )
    assert_parallel(steps)


def test_player_manager_overlap_shuffles_only_in_small_partitions(writes):
    *table_writes, result = writes("player_manager_overlap")
    assert {step.split for step in table_writes} == {
        SMALL_PARTITION_SIZE
    } and result.shuffles == []


def test_versioning_partition_count_scales_with_stint_count(
    spark, tmp_path, monkeypatch
):
    documents = [
        make_document(load, load, teams=[squad(1, *map(player, range(size)))])
        for load, size in enumerate((400, 300))
    ]
    root = write_inputs(tmp_path, raw_player_details=documents)
    monkeypatch.setattr(timelines, "_TASK_STINTS", 25, raising=False)
    versions_df = timelines.build_squad_memberships(Feeds(spark, root))
    assert (
        max(
            size
            for _, size in versions_df.groupBy(spark_partition_id()).count().collect()
        )
        < 50
    )
    assert_same_rows(
        versions_df, run_reference_sql("dim_players_with_departures", root)
    )
