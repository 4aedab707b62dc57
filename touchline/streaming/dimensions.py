"""Streaming jobs that incrementally maintain the club and player dimensions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from touchline.concurrency import run_concurrently
from touchline.operators.dedupe import keep_last
from touchline.operators.layout import colocate_by_keys
from touchline.operators.merge import conform_to_schema
from touchline.operators.surrogate_keys import assign_surrogate_keys, highest_key
from touchline.plans import silver
from touchline.plans.dimensions import CLUBS, PLAYERS, Dimension
from touchline.plans.run import SOURCE_LABEL
from touchline.session import small_splits
from touchline.sources.feeds import FETCH_ORDER, LOAD_ORDER
from touchline.sources.warehouse import Warehouse
from touchline.streaming.runner import DEFAULT_OPTIONS, StreamOptions


def stream_dim_clubs_upsert(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    source_label: str = SOURCE_LABEL,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Upsert incoming clubs into a streaming club dimension that converges to the batch result.

    Each stored row keeps the ordering columns of its source entry, so a late-arriving older
    document cannot overwrite newer data.
    """
    warehouse = Warehouse(spark, warehouse_root)
    clubs_table = options.table(warehouse, CLUBS.name, [CLUBS.key])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert = partial(
            clubs_table.upsert, CLUBS.latest(CLUBS.candidates(batch_df)), CLUBS.latest
        )
        run_concurrently(
            spark,
            [
                upsert,
                partial(_quarantine_null_keys, warehouse, CLUBS, batch_df, batch_id),
            ],
        )

    view = silver.CLUB_ENTRIES
    entries_df = view.of(options.documents(spark, input_root, view.feed, view.paths))
    options.run(
        silver.clean_club_entries(entries_df, source_label),
        warehouse,
        CLUBS.name,
        process_batch,
    )
    return clubs_table.read().select(*CLUBS.schema.names)


def stream_dim_players_history(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Maintain an SCD Type 2 player history that converges to the batch result in any arrival order.

    A late-arriving document can split, shift or remove a past version, so the last entry per player
    and load is stored, and the history of each player in a micro-batch is rebuilt from those
    entries. Versions that still exist keep their surrogate keys, and keys are never reused.
    """
    warehouse = Warehouse(spark, warehouse_root)
    view = PLAYERS.origin.entries
    key = PLAYERS.key
    surrogate_key = PLAYERS.surrogate_key
    people = PLAYERS.people
    listings_table = options.table(warehouse, "player_listings", [key, "load_ts"])
    history_table = options.table(warehouse, PLAYERS.name, [key])
    deduplicate_per_load = partial(keep_last, keys=[key, "load_ts"], order=FETCH_ORDER)

    def update_history(entries_df: DataFrame) -> None:
        latest_df = people.last_entries(
            colocate_by_keys(entries_df.dropna(subset=key), [key]), "load_ts"
        )
        listings_table.upsert(
            latest_df.select(key, *people.attributes, *LOAD_ORDER), deduplicate_per_load
        )
        affected_keys_df = (
            listings_table.read_last_write().select(key)
            if history_table.exists()
            else None
        )
        versions_df = PLAYERS.versions(
            colocate_by_keys(listings_table.read(affected_keys_df), [key])
        ).drop(*PLAYERS.derived)
        if history_table.exists():
            existing_keys_df = history_table.read(affected_keys_df).select(
                key, "valid_from", surrogate_key
            )
            versions_df = versions_df.join(
                existing_keys_df, [key, "valid_from"], "left"
            )
        max_assigned_key = history_table.notes().get("highest_key", 0)
        keyed_df = assign_surrogate_keys(
            versions_df, surrogate_key, after=max_assigned_key
        )
        keyed_df = conform_to_schema(
            keyed_df.withColumns(PLAYERS.derived), PLAYERS.schema
        )
        history_table.replace_keys(
            keyed_df,
            highest_key=max(max_assigned_key, highest_key(keyed_df, surrogate_key)),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries_df = view.of(batch_df)
        quarantine = partial(
            _quarantine_null_keys, warehouse, PLAYERS, entries_df, batch_id
        )
        with small_splits(batch_df.sparkSession):
            run_concurrently(spark, [partial(update_history, entries_df), quarantine])

    documents_df = options.documents(spark, input_root, view.feed, view.paths)
    options.run(documents_df, warehouse, PLAYERS.name, process_batch)
    return history_table.read()


def _quarantine_null_keys(
    warehouse: Warehouse, dimension: Dimension, rows: DataFrame, batch_id: int
) -> None:
    rejects_table = warehouse.appended("rejects", f"live_{dimension.name}")
    rejects_table.append_batch(
        rows.filter(isnull(dimension.key)).hint("rebalance", "load_ts"), batch_id
    )
