"""Jobs minimize shuffle, storage and memory usage without changing their results."""

import json
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.compare import assert_same_rows
from touchline.functions import json_shapes
from touchline.jobs import all_jobs
from touchline.operators.dedupe import (
    MAX_PIVOT_TIMESTAMPS,
    keep_last,
    keep_last_by_timestamp,
)
from touchline.operators.layout import cluster_by_columns, colocate_by_keys
from touchline.plans import bronze, layers, silver
from touchline.session import small_splits
from touchline.sources.feeds import Feeds, collect_load_timestamps
from touchline.sources.warehouse import Warehouse


def get_shuffle_schemas(df) -> list[dict[str, str]]:
    """Return the column names and types of each shuffle in the physical plan."""
    schemas = []
    queue = [df._jdf.queryExecution().executedPlan()]
    for node in queue:
        if node.nodeName() == "AdaptiveSparkPlan":
            queue.append(node.executedPlan())
        if node.nodeName() == "Exchange":
            schemas.append(
                {f.name(): f.dataType().catalogString() for f in node.schema().fields()}
            )
        queue += [node.children().apply(i) for i in range(node.children().size())]
    return schemas


@pytest.fixture
def shuffles(spark, awkward_root, settings, monkeypatch):
    """Run a job without auto-broadcast and return the shuffle schemas of its writes and result."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    schemas = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        schemas.extend(get_shuffle_schemas(writer._df))
        original_parquet(writer, *args, **kwargs)

    def run_job(job_name: str, *args) -> list[dict[str, str]]:
        result_df = all_jobs()[job_name](spark, awkward_root, *args)
        return schemas + get_shuffle_schemas(result_df)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return run_job


def filter_shuffles_with_hashes(schemas: list[dict[str, str]]) -> list[dict[str, str]]:
    def contains_hash(name: str, data_type: str) -> bool:
        return bool(
            re.search(
                "(?<!record_hash:struct<)record_hash:string", f"{name}:{data_type}"
            )
        )

    assert schemas
    return [
        schema for schema in schemas if any(map(contains_hash, schema, schema.values()))
    ]


@pytest.mark.parametrize("moments", [1, 5, MAX_PIVOT_TIMESTAMPS + 1])
def test_keep_last_by_timestamp_matches_keep_last(spark, moments):
    df = spark.range(500).selectExpr(
        "nullif(id % 37, 3) AS key",
        f"timestamp_micros(nullif(id % {moments}, 2)) AS load_ts",
        "nullif(id % 3, 0) AS turn",
        "nullif(id % 11, 0) AS value",
    )
    deduped_df = keep_last_by_timestamp(
        df, ["key"], "load_ts", collect_load_timestamps(df), ["turn"]
    )
    assert_same_rows(deduped_df, keep_last(df, ["key", "load_ts"], ["turn"]))


def test_clustering_preserves_values_that_differ_from_derived_values(frame):
    df = frame(
        "id long, label string", [(1, "1"), (2, "other"), (3, None), (None, None)]
    )
    assert_same_rows(
        cluster_by_columns(df, ["id"], derived={"label": col("id").cast("string")}), df
    )


@pytest.mark.parametrize("given, inside", [("1g", str(32 * 2**20)), ("1m", "1m")])
def test_small_splits_only_lowers_split_size_and_restores_it(
    spark, settings, given, inside
):
    config_key = "spark.sql.files.maxPartitionBytes"
    settings({config_key: given})
    with small_splits(spark), small_splits(spark):
        assert spark.conf.get(config_key) == inside
    assert spark.conf.get(config_key) == given


@pytest.mark.parametrize(
    "table", [bronze.TEAMS_INFO, bronze.CLUBS_INFO], ids=lambda t: t.name
)
def test_club_is_shuffled_once_across_all_loads(spark, awkward_root, table):
    feeds = Feeds(spark, awkward_root)
    entries = feeds.entries(table.entries)
    df = table.rows(entries, feeds.loads(table.entries.feed))
    assert ["load_ts" in schema for schema in get_shuffle_schemas(df)] == [False]
    assert_same_rows(df, table.rows(entries))


def test_standalone_layer_run_uses_small_splits(spark, monkeypatch):
    split_sizes = set()

    def record_split_size(*_):
        split_sizes.add(spark.conf.get("spark.sql.files.maxPartitionBytes"))

    monkeypatch.setattr(silver.SilverTable, "refresh", record_split_size)
    layers.run_silver(Warehouse(spark))
    assert split_sizes == {str(32 * 2**20)}


def test_release_does_not_shuffle_hashes_of_full_dimension(shuffles):
    schemas = shuffles("dim_players_release")
    assert filter_shuffles_with_hashes(schemas[-2:]) == []


def test_corrections_merge_does_not_shuffle_hashes(shuffles):
    assert filter_shuffles_with_hashes(shuffles("player_corrections_merge")) == []


@pytest.mark.parametrize("summary", [json_shapes.flat_rows, json_shapes.path_kinds])
def test_json_batch_is_never_fully_materialized_as_python_objects(monkeypatch, summary):
    line = json.dumps({f"field_{i}": "x" * 50 for i in range(40)})
    lines = pa.array([line] * 2000)
    monkeypatch.setattr(F, "arrow_udf", lambda func, _: lambda _: func)
    summarize = summary("body")
    tracemalloc.start()
    try:
        assert sum(map(len, summarize(iter([lines])))) == len(lines)
        assert tracemalloc.get_traced_memory()[1] < lines.nbytes / 2
    finally:
        tracemalloc.stop()


def test_colocate_by_keys_bounds_partition_size_and_skips_skewed_input(spark):
    df = spark.range(20_000).selectExpr("id % 5000 AS even", "least(id, 10000) AS hot")
    partitions = (
        colocate_by_keys(df, ["even"], task_rows=1000)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in partitions) == 20_000
        and max(size for _, size in partitions) < 1500
    )
    assert colocate_by_keys(df, ["hot"], task_rows=1000) is df


def test_history_by_fetch_time_uses_one_shuffle(shuffles):
    assert len(shuffles("dim_players_by_fetch_time")) == 1


@pytest.mark.parametrize(
    "name", ["dim_players_with_departures", "squad_profile", "player_manager_overlap"]
)
def test_player_records_are_not_hash_partitioned_by_load(
    spark, awkward_root, settings, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = (
        all_jobs()[name](spark, awkward_root)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search(
        r"hashpartitioning\((player_id|_lookup_club_id)#\w+, \w*load_ts", plan
    )


def test_compaction_does_not_shuffle_hashes(shuffles):
    assert filter_shuffles_with_hashes(shuffles("dim_players_compaction")) == []


def test_manual_insert_does_not_shuffle_derived_hashes(shuffles):
    assert filter_shuffles_with_hashes(shuffles("dim_players_manual_insert")) == []


def test_scorer_stream_does_not_shuffle_hashes(shuffles):
    assert filter_shuffles_with_hashes(shuffles("stream_fact_top_scorers")) == []


def test_history_entries_are_shuffled_once(shuffles):
    schemas = shuffles("gold_dim_players")
    entry_schemas = [
        s for s in schemas if "player_sk" not in s and "club_name" not in s
    ]
    assert len(entry_schemas) == 1 and filter_shuffles_with_hashes(schemas) == []


def test_trimming_overlaps_does_not_shuffle_hashes(shuffles):
    assert filter_shuffles_with_hashes(shuffles("fact_top_scorers_as_of")) == []


def test_player_stream_sorts_entries_only_after_repartitioning(shuffles):
    schemas = shuffles("stream_dim_players_history")
    assert any("inner_no" in schema and "club_name" not in schema for schema in schemas)
