from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.compare import rows_of
from touchline.operators.layout import repartition_small_input
from touchline.plans.dimensions import PLAYERS, gold_dim_players
from touchline.plans.maintenance import (
    dim_players_compaction,
    fact_scorers_two_key_layout,
)
from touchline.plans.stewardship import dim_players_release
from touchline.sources.warehouse import Warehouse


def get_file_ranges(df, column: str) -> list[tuple]:
    """Return each file's number, row count, and min and max value of ``column``."""
    return rows_of(df.groupBy("file_no").agg(count("*"), F.min(column), F.max(column)))


def test_merge_writes_players_sorted_by_id(spark, sample_root, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    gold_dim_players(spark, sample_root("sf0.001"), str(tmp_path))
    for directory in [
        *tmp_path.glob("catalog/dim_players/*/*/"),
        tmp_path / "gold/dim_players",
    ]:
        files = sorted(directory.glob("*.parquet"))
        ids = [
            key
            for file in files
            for key in pq.read_table(file)["player_id"].to_pylist()
        ]
        assert len(files) > 1 and ids == sorted(ids)


@pytest.mark.parametrize("job", [dim_players_compaction, dim_players_release])
def test_compaction_writes_balanced_files_with_disjoint_ranges(spark, sample_root, job):
    file_stats = get_file_ranges(job(spark, sample_root("sf0.01")), "player_id")
    file_numbers, row_counts, _, _ = zip(*file_stats, strict=True)
    assert file_numbers == tuple(range(16))
    assert max(row_counts) <= sum(row_counts) / 8
    assert all(previous[3] < current[2] for previous, current in pairwise(file_stats))


def test_compaction_preserves_all_rows_and_keys(spark, awkward_root, tmp_path):
    expected = rows_of(gold_dim_players(spark, awkward_root, str(tmp_path)))
    dim_players_compaction(spark, awkward_root, str(tmp_path), max_files=3)
    warehouse = Warehouse(spark, str(tmp_path))
    for compacted_df in (PLAYERS.table(warehouse).read(), PLAYERS.read(warehouse)):
        assert rows_of(compacted_df) == expected and len(compacted_df.inputFiles()) == 3


def test_lookups_by_either_key_skip_most_files(spark, sample_root):
    df = fact_scorers_two_key_layout(spark, sample_root("sf0.01"))
    for column in ("player_id", "club_id"):
        file_stats = get_file_ranges(df, column)
        file_numbers, row_counts, _, _ = zip(*file_stats, strict=True)
        assert file_numbers == tuple(range(len(file_stats))) and len(file_stats) <= 64
        assert max(row_counts) <= sum(row_counts) / 16
        ranges = [(low, high) for _, _, low, high in file_stats if low is not None]
        values = rows_of(df.dropna(subset=column), column)
        files_scanned = sum(
            low <= value <= high for (value,) in values for low, high in ranges
        )
        assert files_scanned / len(values) <= 24


def test_only_small_input_is_repartitioned(spark):
    small_df = spark.range(0, 1000, 1, 1)
    large_df = spark.range(10**10)
    assert (
        repartition_small_input(small_df, bytes_per_task=100).rdd.getNumPartitions()
        == 4
    )
    assert repartition_small_input(large_df, bytes_per_task=100) is large_df
