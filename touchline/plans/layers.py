"""Run one layer at a time, each reading the stored tables of its upstream layer.

This suits teams that schedule bronze, silver and gold as separate jobs. Gold then sees only the
state of silver at run time, so several loads delivered in one batch produce at most one new
version.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from touchline.concurrency import run_concurrently, run_with_dependencies
from touchline.functions.times import to_datetime, to_micros
from touchline.operators.sets import union_all
from touchline.plans import bronze, silver
from touchline.plans.dimensions import DIMENSIONS, Dimension, Scd2Dimension
from touchline.plans.facts import FACTS, Fact
from touchline.plans.run import SOURCE_LABEL, PipelineRun
from touchline.scratch import materialize, scratch_scope
from touchline.session import small_splits
from touchline.sources.feeds import Feeds
from touchline.sources.warehouse import Warehouse

# The entity id column of each silver table.
_ID_COLUMNS = {
    "dim_football_clubs": "club_id",
    "dim_managers": "manager_id",
    "dim_players": "player_id",
    "dim_season": "season_id",
    "fact_league_standing": "club_id",
    "fact_top_scorers": "player_id",
}


def run_bronze(batch: Feeds, warehouse: Warehouse) -> None:
    """Write a batch to bronze. Tables whose feed is missing from the batch are left unchanged."""
    run = PipelineRun(batch, warehouse)
    with small_splits(run.spark):
        run_concurrently(
            run.spark, [partial(table.store, run) for table in bronze.TABLES]
        )


def run_silver(
    warehouse: Warehouse, source_label: str = SOURCE_LABEL, only: str | None = None
) -> None:
    """Refresh all silver tables, or the one named by ``only``, from the stored bronze tables."""
    steps = [
        partial(t.refresh, warehouse, source_label)
        for t in _select_tables(silver.TABLES, only)
    ]
    with small_splits(warehouse.spark):
        run_concurrently(warehouse.spark, steps)


def run_gold(
    warehouse: Warehouse, clock: datetime | str | None, only: str | None = None
) -> None:
    """Merge stored silver into the dimensions, rebuild the facts, and publish the results.

    ``only`` limits the run to one table. ``clock`` is the timestamp recorded on the rows that the
    merges change. If it is None or has already been used, nothing is merged.
    """
    clock_micros = None if clock is None else to_micros(clock)
    steps, dependencies = {}, {}
    for table in _select_tables((*DIMENSIONS, *FACTS), only):
        if isinstance(table, Fact):
            steps[table.name] = partial(table.rebuild, warehouse, clock_micros)
            dependencies[table.name] = [
                dimension.step for dimension in table.dimensions
            ]
            continue
        if clock_micros is not None:
            steps[table.step] = partial(table.merge_silver, warehouse, clock_micros)
        steps[table.name], dependencies[table.name] = partial(
            table.publish, warehouse
        ), [table.step]
    with scratch_scope(warehouse.spark), small_splits(warehouse.spark):
        run_with_dependencies(warehouse.spark, steps, dependencies)


def silver_from_stored_bronze(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    source_label: str = SOURCE_LABEL,
) -> DataFrame:
    """Run bronze and silver for the earlier loads, then the latest; summarize silver by load."""
    warehouse = Warehouse(spark, warehouse_root)
    for batch in Feeds(spark, input_root).split_at():
        run_bronze(batch, warehouse)
        run_silver(warehouse, source_label)
    return union_all(
        _summarize_silver(table, table.read(warehouse)) for table in silver.TABLES
    )


def gold_from_stored_silver(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    source_label: str = SOURCE_LABEL,
) -> DataFrame:
    """Run all layers for the earlier loads, then the latest; summarize gold after each run."""
    warehouse = Warehouse(spark, warehouse_root)
    summaries = []
    for run_no, batch in enumerate(Feeds(spark, input_root).split_at(), start=1):
        run_bronze(batch, warehouse)
        run_silver(warehouse, source_label)
        latest_load = batch.newest_load()
        run_gold(warehouse, None if latest_load is None else to_datetime(latest_load))
        summary_df = union_all(
            _summarize_gold(t, t.read(warehouse)) for t in (*DIMENSIONS, *FACTS)
        )
        summaries.append(
            materialize(summary_df.select(lit(run_no).alias("run_no"), "*"))
        )
    return union_all(summaries)


def _select_tables(tables: Sequence, only: str | None) -> list:
    selected = [table for table in tables if only in (None, table.name)]
    if not selected:
        raise ValueError(
            f"unknown table {only}; the tables are {', '.join(t.name for t in tables)}"
        )
    return selected


def _summarize_silver(table: silver.SilverTable, df: DataFrame) -> DataFrame:
    load_ts = col("ingestion_ts" if "ingestion_ts" in df.columns else "load_ts")
    hash_col = (
        col("record_hash") if "record_hash" in df.columns else lit(None).cast("string")
    )
    return df.groupBy(
        lit(table.step).alias("table_name"), load_ts.alias("load_ts")
    ).agg(
        count("*").alias("row_count"),
        count_distinct(_ID_COLUMNS[table.name]).alias("distinct_ids"),
        F.min(hash_col).alias("min_hash"),
    )


def _summarize_gold(table: Dimension | Fact, df: DataFrame) -> DataFrame:
    closed_count = lit(None)
    max_valid_from = lit(None)
    if isinstance(table, Scd2Dimension):
        closed_count = count_if(~col("is_current"))
        max_valid_from = F.max("valid_from")
    id_column = table.key if isinstance(table, Dimension) else table.columns[0]
    return df.select(
        lit(table.step).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct(id_column).alias("distinct_ids"),
        closed_count.cast("bigint").alias("closed_rows"),
        max_valid_from.cast("timestamp").alias("newest_version"),
    )
