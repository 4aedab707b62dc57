"""Compact and cluster tables so that lookups skip most files. Row contents never change."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from touchline.operators.layout import cluster_by_columns, with_file_numbers
from touchline.operators.merge import conform_to_schema
from touchline.operators.surrogate_keys import assign_surrogate_keys
from touchline.plans import silver
from touchline.plans.dimensions import PLAYERS
from touchline.plans.run import PipelineRun
from touchline.scratch import materialize
from touchline.session import small_splits
from touchline.sources.tables import SnapshotTable


def compact(
    table: SnapshotTable,
    columns: list[str],
    max_files: int | None,
    derived: Mapping[str, Column] | None = None,
) -> None:
    """Rewrite a table into at most ``max_files`` files, clustered by the given columns.

    Readers see the old files until the new ones are complete. If ``max_files`` is None, files are
    sized by bytes and only one column is supported. See ``cluster_by_columns`` for ``derived``.
    """
    table.replace(
        cluster_by_columns(table.read(), columns, max_files, derived),
        max_files=max_files,
    )


def dim_players_compaction(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    max_files: int | None = 16,
) -> DataFrame:
    """Compact the player dimension into files with disjoint id ranges; report each version's file.

    If the dimension does not exist, it is first written with each load's versions in separate
    files, as incremental inserts would leave them. The result is published. For a large table, set
    ``max_files`` to None.
    """
    run = PipelineRun.of_all_loads(spark, input_root, warehouse_root)
    table = PLAYERS.table(run.warehouse)
    if not table.exists():
        loads = run.loads(PLAYERS.feed)
        versions_df = PLAYERS.derive(
            PLAYERS.feed_source(run.feeds, run.source_label), loads
        )
        with small_splits(spark):
            keyed_df = assign_surrogate_keys(
                versions_df.drop(*PLAYERS.derived), PLAYERS.surrogate_key
            )
        table.replace(
            conform_to_schema(keyed_df.withColumns(PLAYERS.derived), PLAYERS.schema),
            split_by=unix_micros("valid_from"),
            loads=loads,
            clock=max(loads, default=None),
        )
    compact(table, ["player_id"], max_files, PLAYERS.derived)
    PLAYERS.publish(run.warehouse)
    return with_file_numbers(table.read(), "player_id").select(
        "player_id",
        "club_id",
        "valid_from",
        "valid_to",
        "is_current",
        "record_hash",
        "file_no",
    )


def fact_scorers_two_key_layout(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    max_files: int = 64,
) -> DataFrame:
    """Write the scorer fact clustered by player and club, so a lookup by either reads few files."""
    run = PipelineRun.of_all_loads(spark, input_root, warehouse_root)
    facts_df = materialize(
        silver.build_scorer_facts(run.feeds.entries(silver.SCORER_ENTRIES))
    )
    table = run.warehouse.published("fact_top_scorers_clustered")
    table.replace(cluster_by_columns(facts_df, ["player_id", "club_id"], max_files))
    return with_file_numbers(table.read(), "player_id")
