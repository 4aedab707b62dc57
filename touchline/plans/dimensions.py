"""Gold dimensions: clubs and seasons as SCD Type 1, managers and players as SCD Type 2.

Each dimension is a catalog table that tracks which loads it has applied, so merging a load is
idempotent. Consumers read the published copy in the gold zone.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, nullif
from pyspark.sql.types import StructType

from touchline.concurrency import run_concurrently
from touchline.functions.records import record_hash
from touchline.functions.times import timestamp_literal, is_in_timestamps, to_datetime
from touchline.operators.dedupe import keep_last
from touchline.operators.joins import lookup_join
from touchline.operators.layout import (
    cluster_by_columns,
    restore_derived_values,
    strip_derived_values,
)
from touchline.operators.merge import conform_to_schema, upsert
from touchline.operators.surrogate_keys import assign_surrogate_keys, highest_key
from touchline.operators.versions import (
    merge_versions,
    build_versions,
    resolve_overlaps,
)
from touchline.plans import bronze, silver
from touchline.plans.run import SOURCE_LABEL, OutOfOrderError, PipelineRun, RollbackRun
from touchline.scratch import materialize
from touchline.session import use_microsecond_timestamps, small_splits
from touchline.sources.feeds import LOAD_ORDER, Feeds, collect_load_timestamps
from touchline.sources.schemas import (
    BIGINT,
    BOOLEAN,
    CLUB_INFO,
    DATE,
    INT,
    TEAMS,
    TEXT,
    TIMESTAMP,
    Feed,
    struct_of,
)
from touchline.sources.warehouse import CatalogTable, Warehouse

# The partition of an SCD2 table that holds closed versions, which merges never modify.
CLOSED = 0


class Dimension(ABC):
    """A catalog table that one feed's loads are merged into.

    Attributes:
        name: The table's name in the catalog.
        folder: The gold folder that it is published to.
        origin: The upstream table in a warehouse run.
        silver_table: The upstream table when the gold layer is run on its own.
    """

    name: str
    folder: str
    feed: Feed
    origin: bronze.BronzeTable | silver.SilverTable
    silver_table: silver.SilverTable
    key: str
    schema: StructType

    @property
    def step(self) -> str:
        return f"gold_{self.name}"

    @property
    def derived(self) -> dict[str, Column]:
        """Expressions for the derived columns. Manually inserted rows may hold other values."""
        return {}

    @abstractmethod
    def feed_source(self, feeds: Feeds, source_label: str) -> DataFrame:
        """Return rows equivalent to those of ``origin``, computed directly from the feed."""

    @abstractmethod
    def derive(self, source: DataFrame, loads: Sequence[int] = ()) -> DataFrame:
        """Return the rows that merging the source into an empty dimension would produce.

        ``loads``, if given, must list every load in the source. Passing it can avoid a shuffle.
        """

    @abstractmethod
    def as_one_load(self, silver_df: DataFrame, clock: int) -> DataFrame:
        """Return the result of ``derive``, treating all of ``silver_table`` as a single load."""

    def absorb(
        self, table: CatalogTable, updates_df: DataFrame, clock: int, **notes: Any
    ) -> None:
        """Upsert ``updates_df``, the result of ``derive`` for the loads up to ``clock``."""
        merged_df = upsert(
            table.read(), updates_df, [self.key], insert_only=["created_at"]
        )
        self._replace(table, merged_df, clock, **notes)

    def table(self, warehouse: Warehouse) -> CatalogTable:
        table = warehouse.catalog(self.name)
        table.create_if_absent(self.schema)
        return table

    def rows(self, feeds: Feeds, warehouse_root: str | None = None) -> DataFrame:
        """Read the dimension from a warehouse or, without one, derive it without writing.

        Derived rows lack the values that a merge assigns: surrogate keys and a season's update time.
        """
        if warehouse_root:
            return Warehouse(feeds.spark, warehouse_root).catalog(self.name).read()
        return self.derive(self.feed_source(feeds, SOURCE_LABEL))

    def pending(self, warehouse: Warehouse, loads: list[int]) -> list[int]:
        """Return the loads that have been neither applied nor rolled back.

        Raises:
            OutOfOrderError: If any of them is older than the last applied load.
        """
        notes = warehouse.catalog(self.name).notes()
        applied = notes.get("loads", [])
        pending = sorted(set(loads) - {*applied, *notes.get("withdrawn", [])})
        if pending and applied and pending[0] < applied[-1]:
            raise OutOfOrderError(
                f"{self.name} stands at {to_datetime(applied[-1])} and cannot take the load of "
                f"{to_datetime(pending[0])}"
            )
        return pending

    def merge(self, run: PipelineRun, source: DataFrame | None = None) -> CatalogTable:
        """Merge all pending loads in a single write. The source defaults to the feed."""
        table = self.table(run.warehouse)
        if pending := self.pending(run.warehouse, run.loads(self.feed)):
            if source is None:
                source = self.feed_source(run.feeds, run.source_label)
            updates_df = self.derive(
                source.filter(is_in_timestamps("load_ts", pending)), pending
            )
            with small_splits(run.spark, run.feeds.size(self.feed)):
                self.absorb(
                    table, updates_df, pending[-1], loads=_loads(table) + pending
                )
        return table

    def merge_silver(self, warehouse: Warehouse, clock: int) -> None:
        """Merge all of ``silver_table`` as one load at ``clock``, if that load is pending."""
        table = self.table(warehouse)
        if self.pending(warehouse, [clock]):
            updates_df = self.as_one_load(self.silver_table.read(warehouse), clock)
            self.absorb(table, updates_df, clock, loads=[*_loads(table), clock])

    def restate(self, run: RollbackRun) -> None:
        """Recompute the records affected by the rolled-back load from the remaining loads."""
        table = self.table(run.warehouse)
        if run.load not in _loads(table):
            return
        key = col(self.key).cast(self.schema[self.key].dataType)
        affected_keys = self.feed_source(run.withdrawn, run.source_label).select(key)
        affected_keys = materialize(affected_keys.dropna().distinct())
        # Spark pushes this join down to the scan if the keys are few enough to broadcast. Otherwise
        # it reuses the shuffle of the aggregated rows.
        source = self.origin.read(run.warehouse)
        restated_df = self.derive(source, collect_load_timestamps(source)).join(
            affected_keys, self.key, "left_semi"
        )
        loads = [load for load in _loads(table) if load != run.load]
        rolled_back = [*table.notes().get("withdrawn", []), run.load]
        self._substitute(
            table, affected_keys, restated_df, loads=loads, withdrawn=rolled_back
        )

    def store(self, run: PipelineRun, source: DataFrame | None = None) -> None:
        """Merge the source, by default ``origin``, and reject its rows with a null key.

        A null key never matches in a merge, so every load would insert those rows again.
        """
        if source is None:
            source = self.origin.read(run.warehouse, run.loads(self.feed))
        write_rejects = partial(
            run.warehouse.set_aside, self.folder, source.filter(isnull(self.key))
        )
        run_concurrently(run.spark, [partial(self.merge, run, source), write_rejects])

    def publish(self, warehouse: Warehouse) -> None:
        warehouse.publish(self.table(warehouse), self.folder)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the published copy."""
        return warehouse.published(self.folder).read()

    def _replace(
        self, table: CatalogTable, df: DataFrame, clock: int | None, **notes: Any
    ) -> None:
        table.replace(conform_to_schema(df, self.schema), clock=clock, **notes)

    def _substitute(
        self, table: CatalogTable, keys: DataFrame, restated_df: DataFrame, **notes: Any
    ) -> None:
        """Replace all stored rows for the given keys with ``restated_df``."""
        unaffected_df = table.read().join(keys, self.key, "left_anti")
        merged_df = unaffected_df.unionByName(
            conform_to_schema(restated_df, self.schema)
        )
        self._replace(table, merged_df, max(notes["loads"], default=None), **notes)


class ClubDimension(Dimension):
    """One row per club. ``updated_at`` is the last load that contained it, changed or not."""

    name = "dim_clubs"
    folder = "dim_football_clubs"
    feed = CLUB_INFO
    origin = silver_table = silver.DIM_CLUBS
    key = "club_id"
    schema = struct_of(
        club_id=TEXT,
        football_club=TEXT,
        club_abbreviation=TEXT,
        club_logo=TEXT,
        club_address=TEXT,
        club_website=TEXT,
        founded=INT,
        venue=TEXT,
        data_source=TEXT,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    )

    def feed_source(self, feeds: Feeds, source_label: str) -> DataFrame:
        return silver.clean_club_entries(
            feeds.entries(silver.CLUB_ENTRIES), source_label
        )

    def derive(self, source: DataFrame, loads: Sequence[int] = ()) -> DataFrame:
        return self.latest(self.candidates(source)).select(*self.schema.names)

    def as_one_load(self, silver_df: DataFrame, clock: int) -> DataFrame:
        audit_columns = dict.fromkeys(
            ("created_at", "updated_at"), timestamp_literal(clock)
        )
        return self.derive(silver_df).withColumns(audit_columns)

    def candidates(self, source: DataFrame) -> DataFrame:
        """Map each source row with a non-null key to a dimension row, without deduplicating."""
        typed_df = source.dropna(subset=self.key).withColumns(
            {
                "club_id": col("club_id").cast("string"),
                "founded": col("founded").try_cast("int"),
                "created_at": col("load_ts"),
                "updated_at": col("load_ts"),
            }
        )
        return typed_df.select(*self.schema.names, *LOAD_ORDER)

    def latest(self, candidates_df: DataFrame) -> DataFrame:
        """Keep the latest row per club. The result can be deduplicated again with further rows."""
        return keep_last(
            candidates_df, [self.key], LOAD_ORDER, created_at=F.min("created_at")
        )


class SeasonDimension(Dimension):
    """One row per season. Every load refreshes ``updated_at`` on all existing seasons."""

    name = "dim_season"
    folder = "dim_season"
    feed = TEAMS
    origin = silver_table = silver.DIM_SEASON
    key = "season_id"
    schema = struct_of(
        season_id=BIGINT,
        season_name=TEXT,
        season=TEXT,
        season_start_date=TEXT,
        season_end_date=TEXT,
        current_matchday=BIGINT,
        winner=TEXT,
        source=TEXT,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    )

    def feed_source(self, feeds: Feeds, source_label: str) -> DataFrame:
        return silver.stamp_seasons(
            feeds.entries(bronze.SEASON_INFO.entries), source_label
        )

    def derive(self, source: DataFrame, loads: Sequence[int] = ()) -> DataFrame:
        valid_df = source.dropna(subset=self.key)
        seasons_df = keep_last(
            valid_df, [self.key], LOAD_ORDER, created_at=F.min("load_ts")
        )
        return seasons_df.drop("ingestion_ts", *LOAD_ORDER)

    def as_one_load(self, silver_df: DataFrame, clock: int) -> DataFrame:
        return self.derive(silver_df).withColumn("created_at", timestamp_literal(clock))

    def _replace(
        self, table: CatalogTable, df: DataFrame, clock: int | None, **notes: Any
    ) -> None:
        updated_df = df.withColumn(
            "updated_at", nullif(timestamp_literal(clock), "created_at")
        )
        super()._replace(table, updated_df, clock, **notes)


class Scd2Dimension(Dimension):
    """An SCD Type 2 dimension with one row per version of a person, sorted by business key.

    The source is the bronze table, with the silver rules applied per load. The silver table itself
    keeps only the latest of several loads and would lose the intermediate versions.

    Closed versions are stored in separate folders that later merges retain. A merge writes only the
    current rows and those that it closes.
    """

    def __init__(
        self, name: str, people: silver.PersonEntity, source: str, schema: StructType
    ):
        self.name = self.folder = name
        self.people = people
        self.feed = people.entries.feed
        self.origin = people.bronze
        self.silver_table = next(
            table for table in silver.TABLES if table.bronze is people.bronze
        )
        self.key = people.key
        self.source = source
        self.schema = schema
        self.surrogate_key = schema.names[0]

    @property
    def derived(self) -> dict[str, Column]:
        return {"record_hash": record_hash(self.people.hashed)}

    def feed_source(self, feeds: Feeds, source_label: str) -> DataFrame:
        return feeds.entries(self.people.bronze.entries)

    def store(self, run: PipelineRun, source: DataFrame | None = None) -> None:
        if source is None:
            # The silver step already rejects bronze rows with a null key.
            self.merge(run, self.origin.read(run.warehouse, run.loads(self.feed)))
        else:
            super().store(run, source)

    def derive(self, source: DataFrame, loads: Sequence[int] = ()) -> DataFrame:
        return self.versions(self.people.news(source, loads))

    def as_one_load(self, silver_df: DataFrame, clock: int) -> DataFrame:
        load_ts = timestamp_literal(clock).alias("load_ts")
        return self.versions(
            silver_df.select(self.key, *self.people.attributes, load_ts)
        )

    def publish(self, warehouse: Warehouse) -> None:
        warehouse.publish(self.table(warehouse), self.folder, self.key, self.derived)

    def rows(self, feeds: Feeds, warehouse_root: str | None = None) -> DataFrame:
        """Return the history with non-overlapping validity intervals for each person.

        Manually inserted rows can have a null key or overlap other versions. Rows with a null key
        are dropped, and the newest version takes precedence in an overlap.
        """
        history_df = super().rows(feeds, warehouse_root)
        if not warehouse_root:
            return history_df
        resolved_df = resolve_overlaps(
            strip_derived_values(history_df, self.derived), self.key, self.surrogate_key
        )
        return restore_derived_values(resolved_df, self.derived)

    def rows_of(
        self, feeds: Feeds, warehouse_root: str | None, wanted: DataFrame
    ) -> DataFrame:
        """Return the versions for the keys in ``wanted``, filtering before building the history."""
        if warehouse_root:
            stored_df = self._among(super().rows(feeds, warehouse_root), wanted)
            return resolve_overlaps(stored_df, self.key, self.surrogate_key)
        return self.derive(self._among(feeds.entries(self.people.entries), wanted))

    def current(
        self,
        feeds: Feeds,
        warehouse_root: str | None,
        *attributes: str,
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        """Return the key and the given attributes of each person's current version.

        ``wanted``, if given, limits the result to its keys. Without a warehouse no history is
        built, because the latest entry has the same values.
        """
        if warehouse_root:
            # Manual inserts can leave a person with several current rows. Keep the newest.
            stored_df = (
                super()
                .rows(feeds, warehouse_root)
                .filter("is_current")
                .dropna(subset=self.key)
            )
            order_by = ["valid_from", self.surrogate_key]
            columns = dict.fromkeys([self.key, *attributes, *order_by])
            current_df = keep_last(
                self._among(stored_df, wanted).select(*columns), [self.key], order_by
            )
        else:
            people = self.people.only(*attributes)
            current_df = people.last_entries(
                self._among(feeds.entries(people.entries), wanted)
            )
        return current_df.select(self.key, *attributes)

    def sightings(
        self, feeds: Feeds, warehouse_root: str | None, *attributes: str
    ) -> DataFrame:
        """Return each person's given attributes at every ``load_ts`` that may have changed them."""
        if warehouse_root:
            load_ts = col("valid_from").alias("load_ts")
            return self.rows(feeds, warehouse_root).select(
                self.key, *attributes, load_ts
            )
        people = self.people.only(*attributes)
        return people.observations(feeds.entries(people.entries))

    def versions(self, observations_df: DataFrame) -> DataFrame:
        """Build SCD2 versions from per-load observations, without surrogate keys."""
        versions_df = build_versions(
            observations_df, [self.key], self.people.attributes, at="load_ts"
        )
        return self.people.stamp(versions_df, self.source)

    def last_key(self, table: CatalogTable) -> int:
        """Return the highest surrogate key ever assigned, including to rolled-back versions."""
        return max(
            highest_key(table.read(), self.surrogate_key),
            table.notes().get("last_key", 0),
        )

    def absorb(
        self, table: CatalogTable, updates_df: DataFrame, clock: int, **notes: Any
    ) -> None:
        if not table.exists():
            keyed_df = assign_surrogate_keys(
                self._unhashed(updates_df), self.surrogate_key
            )
            self._replace(table, keyed_df, clock, **notes)
            return
        previous_clock = table.notes().get("clock") or clock
        if previous_clock > max(_loads(table), default=previous_clock):
            updates_df = self._after_corrections(table, updates_df)
        closed_partitions = table.settled(CLOSED)
        merged_df = merge_versions(
            strip_derived_values(table.read_except(closed_partitions), self.derived),
            self._unhashed(updates_df),
            [self.key],
            self.people.attributes,
            self.surrogate_key,
            stamped_on_close=["ingestion_ts"],
            last_key=self.last_key(table),
        )
        self._replace(
            table,
            materialize(merged_df),
            max(clock, previous_clock),
            keep=closed_partitions,
            **notes,
        )

    def _after_corrections(
        self, table: CatalogTable, updates_df: DataFrame
    ) -> DataFrame:
        """Delay updates to a corrected person so they take effect no earlier than the correction.

        Corrections are dated after the last load, so the next load may be older than they are.
        """
        closed_after_last_load = col("valid_to") > greatest(
            "valid_from", timestamp_literal(_loads(table)[-1])
        )
        corrections_df = (
            table.read()
            .filter(closed_after_last_load)
            .groupBy(self.key)
            .agg(F.max("valid_to").alias("at"))
        )
        delayed_df = (
            updates_df.join(corrections_df, self.key, "left")
            .withColumn("valid_from", greatest("valid_from", "at"))
            .filter("is_current OR valid_from < valid_to")
        )
        return self.people.stamp(delayed_df, self.source)

    def _replace(
        self, table: CatalogTable, df: DataFrame, clock: int | None, **notes: Any
    ) -> None:
        """Write rows in ``strip_derived_values`` form, computing their hashes on write."""
        partition_col = col("is_current").cast("int")
        sorted_df = cluster_by_columns(df, [self.key]).sortWithinPartitions(
            partition_col, self.key
        )
        output_df = conform_to_schema(
            restore_derived_values(sorted_df, self.derived), self.schema
        )
        table.replace(
            output_df, split_by=partition_col, clock=clock, max_files=None, **notes
        )

    def _unhashed(self, versions_df: DataFrame) -> DataFrame:
        """Return new versions in ``strip_derived_values`` form, without computing any hashes."""
        return strip_derived_values(versions_df.drop(*self.derived), self.derived)

    def _substitute(
        self, table: CatalogTable, keys: DataFrame, restated_df: DataFrame, **notes: Any
    ) -> None:
        """Replace the given keys' versions, reusing surrogate keys and keeping manual inserts."""
        stored_df = strip_derived_values(table.read(), self.derived)
        last_key = self.last_key(table)
        replaced_df = self._among(stored_df.filter(col("source") == self.source), keys)
        version_key = [self.key, "valid_from"]
        surrogate_key = self.surrogate_key
        existing_keys = replaced_df.groupBy(*version_key).agg(
            F.min(surrogate_key).alias(surrogate_key)
        )
        joined_df = self._unhashed(restated_df).join(existing_keys, version_key, "left")
        keyed_df = assign_surrogate_keys(joined_df, surrogate_key, after=last_key)
        unaffected_df = stored_df.join(
            replaced_df.select(surrogate_key), surrogate_key, "left_anti"
        )
        clock = table.notes()["clock"]
        self._replace(
            table,
            unaffected_df.unionByName(keyed_df),
            clock,
            last_key=last_key,
            **notes,
        )

    def _among(self, df: DataFrame, wanted: DataFrame | None) -> DataFrame:
        if wanted is None:
            return df
        return lookup_join(
            df, wanted.select(self.key).distinct(), [self.key], "left_semi"
        )


def _loads(table: CatalogTable) -> list[int]:
    return table.notes().get("loads", [])


_VERSION_FIELDS = {
    "valid_from": TIMESTAMP,
    "valid_to": TIMESTAMP,
    "is_current": BOOLEAN,
    "ingestion_ts": TIMESTAMP,
    "source": TEXT,
    "record_hash": TEXT,
}

CLUBS = ClubDimension()
SEASONS = SeasonDimension()
MANAGERS = Scd2Dimension(
    "dim_managers",
    silver.MANAGERS,
    source="silver_managers",
    schema=struct_of(
        manager_sk=BIGINT,
        manager_id=BIGINT,
        club_id=BIGINT,
        manager_name=TEXT,
        date_of_birth=DATE,
        manager_nationality=TEXT,
        contract_start_date=DATE,
        contract_end_date=DATE,
        **_VERSION_FIELDS,
    ),
)
PLAYERS = Scd2Dimension(
    "dim_players",
    silver.PLAYERS,
    source="silver_players",
    schema=struct_of(
        player_sk=BIGINT,
        player_id=BIGINT,
        club_id=BIGINT,
        player_name=TEXT,
        position=TEXT,
        date_of_birth=DATE,
        player_nationality=TEXT,
        **_VERSION_FIELDS,
    ),
)

DIMENSIONS = (CLUBS, SEASONS, MANAGERS, PLAYERS)


def get_club_names(feeds: Feeds, warehouse_root: str | None = None) -> DataFrame:
    """Return ``football_club`` by numeric ``club_id``, which the dimension stores as a string."""
    clubs_df = CLUBS.rows(feeds, warehouse_root)
    return clubs_df.select(col("club_id").cast("bigint"), "football_club")


def gold_dim_clubs(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    source_label: str = SOURCE_LABEL,
) -> DataFrame:
    """Upsert the latest values for each club (SCD Type 1) and publish the dimension."""
    return _build_dimension(
        CLUBS, PipelineRun.of_all_loads(spark, input_root, warehouse_root, source_label)
    )


def gold_dim_season(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    source_label: str = SOURCE_LABEL,
) -> DataFrame:
    """Upsert the latest values for each season (SCD Type 1) and publish the dimension."""
    return _build_dimension(
        SEASONS,
        PipelineRun.of_all_loads(spark, input_root, warehouse_root, source_label),
    )


def gold_dim_managers(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Merge and publish the SCD2 manager dimension, adding a version whenever a manager changes."""
    return _build_dimension(
        MANAGERS, PipelineRun.of_all_loads(spark, input_root, warehouse_root)
    )


def gold_dim_players(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Merge and publish the SCD2 player dimension, adding a version whenever a player changes."""
    return _build_dimension(
        PLAYERS, PipelineRun.of_all_loads(spark, input_root, warehouse_root)
    )


def _build_dimension(dimension: Dimension, run: PipelineRun) -> DataFrame:
    with small_splits(
        run.spark, run.feeds.size(dimension.feed)
    ), use_microsecond_timestamps(run.spark):
        dimension.store(run, dimension.feed_source(run.feeds, run.source_label))
        dimension.publish(run.warehouse)
    return dimension.read(run.warehouse)
