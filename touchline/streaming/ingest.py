"""Append-only streaming ingestion jobs with exactly-once semantics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, unix_micros, when

from touchline.concurrency import run_concurrently
from touchline.functions.times import SECOND, week_start, floor_to_units
from touchline.operators.dedupe import keep_last
from touchline.operators.joins import lookup_join
from touchline.operators.sets import union_all
from touchline.plans import bronze, silver
from touchline.plans.dimensions import PLAYERS
from touchline.plans.run import PipelineRun
from touchline.scratch import materialize
from touchline.session import small_splits
from touchline.sources.feeds import LIST_POSITION, collect_load_timestamps
from touchline.sources.landing import (
    as_documents,
    parse_lines,
    unusable_lines,
    without_usable_text,
)
from touchline.sources.schemas import FEEDS, PLAYER_DETAILS, SIDE_INPUTS
from touchline.sources.tables import LoadTable
from touchline.sources.warehouse import Warehouse
from touchline.streaming.runner import DEFAULT_OPTIONS, StreamOptions


def stream_json_ingest(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Append players from raw JSON squad documents to bronze and quarantine invalid lines."""
    warehouse = Warehouse(spark, warehouse_root)
    view = bronze.PLAYERS_DETAILS.entries
    players_table = warehouse.appended("bronze", "live_players_details")
    quarantine_table = warehouse.appended("quarantine", "live_players_details")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(batch_df)
        entries_df = view.of(as_documents(parsed_df, PLAYER_DETAILS))
        players_df = entries_df.select(
            col("doc_id").alias("line_id"), "load_ts", *view.fields
        )
        appends = [
            (players_table, players_df),
            (quarantine_table, unusable_lines(parsed_df).hint("rebalance")),
        ]
        run_concurrently(
            spark, [partial(table.append_batch, df, batch_id) for table, df in appends]
        )

    lines_stream = options.read(
        spark, input_root, "landing_lines", SIDE_INPUTS["landing_lines"]
    )
    parsed_stream = parse_lines(
        lines_stream.filter(col("feed") == PLAYER_DETAILS.name), [PLAYER_DETAILS]
    )
    options.run(
        without_usable_text(parsed_stream), warehouse, "players_details", process_batch
    )
    return players_table.read()


def stream_fact_top_scorers(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Append incoming scorers to the fact table, joined to their current player dimension row.

    The player dimension is updated first. Scorers with no match are written to the rejects table.
    """
    run = PipelineRun.of_all_loads(spark, input_root, warehouse_root)
    PLAYERS.merge(run)
    current_players_df = PLAYERS.current(
        run.feeds, run.warehouse.root, "player_sk", "valid_from"
    )
    with small_splits(spark, run.feeds.size(PLAYERS.feed)):
        players_df = materialize(
            current_players_df.withColumnRenamed("valid_from", "player_valid_from")
        )
    fact_table = run.warehouse.appended("live", "fact_top_scorers")
    rejects_table = run.warehouse.appended("rejects", "live_fact_top_scorers")
    columns = (
        "doc_id",
        "load_ts",
        "player_sk",
        "player_id",
        "club_id",
        *silver.SCORER_COUNTERS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Key scorers with a null id by list position so they all survive deduplication as rejects.
        keyed_df = batch_df.withColumn(
            "place", when(isnull("player_id"), col("outer_no"))
        )
        scorers_df = keep_last(
            keyed_df, ["doc_id", "player_id", "place"], LIST_POSITION
        )
        new_df = _drop_seen_documents(
            silver.clean_scorers(scorers_df),
            ["doc_id"],
            [fact_table, rejects_table],
            batch_id,
        )
        joined_df = lookup_join(new_df, players_df, ["player_id"]).select(
            *columns, "player_valid_from"
        )
        joined_df = materialize(joined_df)
        if batch_id > fact_table.notes().get("batch_id", -1):
            fact_table.append_batch(joined_df.dropna(subset="player_sk"), batch_id)
            rejected_df = joined_df.filter(isnull("player_sk"))
        else:
            # On replay, derive rejects from the stored facts, since the dimension may have changed.
            rejected_df = joined_df.join(
                fact_table.read_last_write(), ["doc_id", "player_id"], "left_anti"
            )
        rejects_table.append_batch(
            rejected_df.drop("player_sk", "player_valid_from"), batch_id
        )

    view = silver.SCORER_ENTRIES
    entries_stream = view.of(
        options.documents(spark, input_root, view.feed, view.paths)
    )
    with small_splits(spark, run.feeds.size(view.feed)):
        options.run(entries_stream, run.warehouse, "fact_top_scorers", process_batch)
    return fact_table.read()


def stream_feed_activity(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Report document, competition and entry counts and maximum delay per feed and fetch week.

    New documents are recorded for deduplication and added to running totals. The totals are stored
    per competition, which keeps the distinct competition count exact.
    """
    warehouse = Warehouse(spark, warehouse_root)
    keys = ["week_start", "feed", "competition_id"]
    seen_table = warehouse.appended("live", "documents_seen")
    activity_table = options.table(warehouse, "feed_activity", keys)
    total_documents, total_entries = (
        F.sum(name).alias(name) for name in ("documents", "entries")
    )
    max_delay = F.max("max_delay_seconds").alias("max_delay_seconds")

    def aggregate_activity(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(total_documents, total_entries, max_delay)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        unseen_df = _drop_seen_documents(
            batch_df.distinct(), ["feed", "doc_id"], [seen_table], batch_id
        )
        seen_table.append_batch(unseen_df, batch_id)
        if batch_id > activity_table.notes().get("batch_id", -1):
            new_df = seen_table.read_last_write().withColumn("documents", lit(1))
            activity_table.upsert(
                aggregate_activity(new_df), aggregate_activity, batch_id=batch_id
            )

    delay_seconds = floor_to_units(
        unix_micros("load_ts") - unix_micros("fetched_at"), SECOND
    )
    documents_stream = union_all(
        options.documents(spark, input_root, feed, [feed.club_path]).select(
            lit(feed.name).alias("feed"),
            "doc_id",
            "load_ts",
            week_start("fetched_at").alias("week_start"),
            "competition_id",
            feed.entry_count.alias("entries"),
            delay_seconds.alias("max_delay_seconds"),
        )
        for feed in FEEDS
    )
    options.run(documents_stream, warehouse, "feed_activity", process_batch)
    weekly_groups = activity_table.read().groupBy("feed", "week_start")
    return weekly_groups.agg(
        total_documents, count("*").alias("competitions"), total_entries, max_delay
    )


def _drop_seen_documents(
    df: DataFrame, keys: list[str], tables: list[LoadTable], batch_id: int
) -> DataFrame:
    """Drop documents that earlier batches already wrote to any of the given tables.

    Duplicates of a document share a load timestamp, so only the partitions for this batch's loads
    are scanned. This avoids streaming state, which could never be evicted without a watermark.
    """
    tables = [table for table in tables if table.exists()]
    if not tables:
        return df
    df = materialize(df)
    load_timestamps = set(collect_load_timestamps(df))
    seen_keys_df = union_all(
        table.read_before_batch(batch_id, load_timestamps).select(*keys)
        for table in tables
    )
    return df.join(seen_keys_df.distinct(), keys, "left_anti")
