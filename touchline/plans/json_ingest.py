"""Ingest landed JSON text into the warehouse and quarantine invalid lines."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from touchline.concurrency import run_concurrently
from touchline.operators.sets import union_all
from touchline.plans import bronze, loading
from touchline.plans.run import SOURCE_LABEL, PipelineRun
from touchline.scratch import materialize
from touchline.sources.landing import (
    LandedFeeds,
    parse_lines,
    read_json_folders,
    read_lines,
    unusable_lines,
    without_usable_text,
)
from touchline.sources.schemas import FEEDS
from touchline.sources.warehouse import Warehouse

# The entity id column of each bronze table.
_ID_COLUMNS = {
    "league_standing": "id",
    "teams_info": "id",
    "clubs_info": "id",
    "players_details": "player_id",
    "top_scorers": "player_id",
    "managers_info": "manager_id",
    "season_info": "season_id",
}


def ingest_lines(lines_df: DataFrame, warehouse: Warehouse) -> LandedFeeds:
    """Parse the lines once, store the result, and return the parsed documents as feeds."""
    table = warehouse.snapshot("landing", "parsed_lines")
    table.replace(without_usable_text(parse_lines(lines_df)))
    warehouse.set_aside(
        "landing_lines", unusable_lines(table.read()), zone="quarantine"
    )
    return LandedFeeds(warehouse.spark, table.location())


def load_json_folders(
    warehouse: Warehouse,
    json_root: str,
    load_ts: datetime | str,
    source_label: str = SOURCE_LABEL,
) -> list[int]:
    """Load one batch of JSON files, one folder per feed, through bronze, silver and gold."""
    feeds = ingest_lines(
        read_json_folders(warehouse.spark, json_root, load_ts), warehouse
    )
    return loading.load(feeds, warehouse, source_label)


def json_line_validation(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Validate every landed line against its feed's schema and quarantine the invalid ones."""
    parsed_df = without_usable_text(parse_lines(read_lines(spark, input_root)))
    validated_df = materialize(parsed_df.drop(*(feed.name for feed in FEEDS)))
    warehouse = Warehouse(spark, warehouse_root)
    warehouse.set_aside(
        "landing_lines", unusable_lines(validated_df), zone="quarantine"
    )
    return validated_df.select("line_id", "feed", "status", "entries")


def bronze_from_json_files(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Build the seven bronze tables from landed JSON; count rows and distinct ids per load."""
    warehouse = Warehouse(spark, warehouse_root)
    run = PipelineRun(ingest_lines(read_lines(spark, input_root), warehouse), warehouse)
    run_concurrently(spark, [partial(table.store, run) for table in bronze.TABLES])
    id_dfs = [
        table.read(warehouse).select(
            lit(table.step).alias("table_name"),
            "load_ts",
            col(_ID_COLUMNS[table.name]).alias("subject"),
        )
        for table in bronze.TABLES
    ]
    return (
        union_all(id_dfs)
        .groupBy("table_name", "load_ts")
        .agg(
            count("*").alias("row_count"),
            count_distinct("subject").alias("distinct_ids"),
        )
    )
