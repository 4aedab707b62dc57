"""Recipes for reading, writing and publishing tables."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from touchline.concurrency import run_concurrently
from touchline.functions.json_shapes import normalize_json_object
from touchline.operators.nested import get_leaf_types, extract_path_values
from touchline.operators.sets import union_all
from touchline.plans import bronze, silver
from touchline.plans.dimensions import CLUBS, MANAGERS, PLAYERS, SEASONS
from touchline.plans.maintenance import compact
from touchline.plans.results import get_table_entries
from touchline.plans.run import PipelineRun
from touchline.plans.stewardship import insert_rows, build_manual_versions
from touchline.scratch import materialize, scratch_path
from touchline.sources.feeds import Feeds, read_side_input
from touchline.sources.filesystem import Folder
from touchline.sources.landing import USABLE, parse_lines, read_lines
from touchline.sources.warehouse import Warehouse


def inferred_json_fields(spark: SparkSession, input_root: str) -> DataFrame:
    """Infer the schema of each feed's landed JSON objects and count the values of each field.

    This shows what a plain ``spark.read.json`` infers. A single line with a string in place of an
    array makes the whole field a string, so ``usable`` and ``wrong_type`` lines are read
    separately. Rows with a null path hold the line count per feed and status, including statuses
    excluded from inference.
    """
    status = when(col("status").isin(*USABLE), "usable").otherwise(col("status"))
    parsed = parse_lines(read_lines(spark, input_root))
    lines = materialize(parsed.select("feed", status.alias("status"), "body"))
    folder = Folder(spark, scratch_path(spark, "json"))
    objects = lines.filter(col("status").isin("usable", "wrong_type"))
    objects = objects.withColumn("body", normalize_json_object("body"))
    objects.write.partitionBy("feed", "status").text(folder.path)

    def profile_partition(subfolder: str) -> DataFrame:
        partition_values = (part.split("=") for part in subfolder.split("/"))
        fields = _count_field_values(spark.read.json(f"{folder.path}/{subfolder}"))
        return fields.withColumns(
            {name: lit(value) for name, value in partition_values}
        )

    null_string = lit(None).cast("string")
    line_counts = lines.groupBy("feed", "status").agg(
        null_string.alias("path"), null_string.alias("type"), count("*").alias("values")
    )
    tasks = [
        partial(profile_partition, subfolder)
        for subfolder in folder.find("feed=*/status=*")
    ]
    return union_all([line_counts, *run_concurrently(spark, tasks)])


def _count_field_values(documents: DataFrame) -> DataFrame:
    fields = []
    for path, data_type in get_leaf_types(documents.schema).items():
        if not re.fullmatch(r"\w+(\[\])?(\.\w+(\[\])?)*", path):
            value_count = lit(None)
        elif "[]" in path:
            value_count = F.sum(array_size(array_compact(extract_path_values(path))))
        else:
            value_count = count(path)
        fields.append(struct(lit(path), lit(data_type.simpleString()), value_count))
    field_stats = array(*fields).cast(
        "array<struct<path: string, type: string, values: bigint>>"
    )
    return documents.agg(field_stats.alias("fields")).select(inline("fields"))


def stored_matchdays(spark: SparkSession, input_root: str) -> DataFrame:
    """Read a stored table by path and return the latest matchday of each season."""
    run = PipelineRun.of_all_loads(spark, input_root)
    bronze.SEASON_INFO.store(run)
    stored = (
        Warehouse(spark, run.warehouse.root).snapshot("bronze", "season_info").read()
    )
    return stored.groupBy("season_id").agg(F.max("current_matchday").alias("matchday"))


def clubs_by_founding_decade(spark: SparkSession, input_root: str) -> DataFrame:
    """Count clubs per founding decade, querying the dimension by its catalog name in SQL."""
    clubs = CLUBS.merge(PipelineRun.of_all_loads(spark, input_root))
    return spark.sql(
        """SELECT founded - pmod(founded, 10) AS decade, count(*) AS clubs
        FROM IDENTIFIER(:table) GROUP BY decade""",
        args={"table": clubs.name},
    )


def newest_bronze_scorers(spark: SparkSession, input_root: str) -> DataFrame:
    """Overwrite a table with the earlier loads, then with the latest. Only the latest remains."""
    warehouse = Warehouse(spark)
    table = bronze.TOP_SCORERS
    for feeds in Feeds(spark, input_root).split_at():
        table.table(warehouse).replace(feeds.entries(table.entries))
    return table.read(warehouse).select(*table.columns)


def accumulated_coaches(spark: SparkSession, input_root: str) -> DataFrame:
    """Append the earlier loads, then all loads, to a table. Each load is stored only once."""
    warehouse = Warehouse(spark)
    table = bronze.MANAGERS_INFO
    feeds = Feeds(spark, input_root)
    for batch in (feeds.split_at()[0], feeds):
        table.store(PipelineRun(batch, warehouse))
    return table.read(warehouse).select("load_ts", "club_id", "manager_id")


def restaged_standings(spark: SparkSession, input_root: str) -> DataFrame:
    """Overwrite a bronze standings catalog table, including its schema, with its silver version."""
    staging_table = Warehouse(spark).catalog("standings")
    staging_table.replace(Feeds(spark, input_root).entries(silver.STANDING_ENTRIES))
    staging_table.replace(silver.build_standing_facts(staging_table.read()))
    return spark.table(staging_table.name)


def redeclared_seasons(spark: SparkSession, input_root: str) -> DataFrame:
    """Run create-if-absent on a populated table, as every run does. Its rows are preserved."""
    run = PipelineRun.of_all_loads(spark, input_root)
    SEASONS.merge(run)
    table = Warehouse(spark, run.warehouse.root).catalog(SEASONS.name)
    table.create_if_absent(SEASONS.schema)
    return spark.table(table.name).select("season_id", "season_name", "season")


def hand_entered_dimension(spark: SparkSession, input_root: str) -> DataFrame:
    """Insert manually entered players into an empty dimension, generating their surrogate keys."""
    table = PLAYERS.table(Warehouse(spark))
    entries = read_side_input(spark, input_root, "manual_players")
    insert_rows(PLAYERS, table, build_manual_versions(entries))
    return table.read()


def published_managers(spark: SparkSession, input_root: str) -> DataFrame:
    """Publish a dimension and read its current rows back as plain Parquet."""
    run = PipelineRun.of_all_loads(spark, input_root)
    MANAGERS.merge(run)
    MANAGERS.publish(run.warehouse)
    published = spark.read.parquet(run.warehouse.path("gold", MANAGERS.folder))
    return published.filter("is_current").select(
        "manager_id", "manager_name", "club_id"
    )


def clustered_standings(
    spark: SparkSession, input_root: str, max_files: int = 16
) -> DataFrame:
    """Compact and cluster stored standings so that a filter on season or club skips most files."""
    table = Warehouse(spark).snapshot("silver", "standings")
    entries = get_table_entries(Feeds(spark, input_root), "points")
    table.replace(entries.select("season_id", "club_id", "fetched_at", "points"))
    compact(table, ["season_id", "club_id"], max_files)
    return table.read()
