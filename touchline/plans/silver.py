"""Silver layer: clean bronze rows, standardize column names and deduplicate by key.

The cleaning rules are plain functions of bronze rows, shared by the batch steps, the streams and
the reports. Deduplication always runs before cleaning, so discarded rows are never cleaned.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, trim

from touchline.concurrency import run_concurrently
from touchline.functions.records import record_hash
from touchline.functions.text import (
    hyphens_to_spaces,
    normalize,
    remove_chars,
    strip_final_word,
)
from touchline.functions.times import parse_date
from touchline.operators.dedupe import keep_last, keep_last_by_timestamp
from touchline.plans import bronze
from touchline.plans.bronze import BronzeTable
from touchline.plans.run import SOURCE_LABEL, PipelineRun, RollbackRun
from touchline.sources.feeds import FETCH_ORDER, LOAD_ORDER, EntryView, Feeds
from touchline.sources.tables import LoadTable, SnapshotTable
from touchline.sources.warehouse import Warehouse

# Maps the provider's standings counters to warehouse column names.
COUNTER_NAMES = {
    "playedGames": "total_games_played",
    "won": "won",
    "draw": "draw",
    "lost": "lost",
    "goalsFor": "total_goals_scored",
    "goalsAgainst": "total_goals_conceded",
    "goalDifference": "goal_difference",
    "points": "points",
}
STANDING_COUNTERS = tuple(COUNTER_NAMES.values())
SCORER_COUNTERS = ("total_matches_played", "goals", "assists", "penalties")
VERSION_COLUMNS = (
    "valid_from",
    "valid_to",
    "is_current",
    "ingestion_ts",
    "source",
    "record_hash",
)

# Punctuation and suffix stripped from venues and club names.
VENUE_PUNCTUATION = "'-"
CLUB_NAME_PUNCTUATION = "&-"
CLUB_NAME_SUFFIX = "fc"

# Bronze views pruned to the columns silver uses, for jobs that read the feeds directly.
CLUB_ENTRIES = bronze.CLUBS_INFO.entries.without("name", "clubColors")
STANDING_ENTRIES = bronze.LEAGUE_STANDING.entries.only("id", *COUNTER_NAMES)
SCORER_ENTRIES = bronze.TOP_SCORERS.entries.without(
    "football_club", "player_name", "section"
)


@dataclass(frozen=True)
class PersonEntity:
    """An entity with SCD Type 2 history: players or managers.

    Attributes:
        rules: Maps each attribute to its bronze column and cleaning function. A change in any
            attribute starts a new version.
        hashed: The columns of the record hash, in concatenation order.
    """

    bronze: BronzeTable
    key: str
    rules: Mapping[str, tuple[str, Callable[[str], Column]]]
    hashed: tuple[str, ...]

    @property
    def attributes(self) -> tuple[str, ...]:
        return tuple(self.rules)

    @property
    def entries(self) -> EntryView:
        """Return a view of the feed pruned to the key and the attributes' source columns."""
        return self.bronze.entries.only(
            self.key, *(column for column, _ in self.rules.values())
        )

    def only(self, *attributes: str) -> Self:
        return replace(self, rules={name: self.rules[name] for name in attributes})

    def clean(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: rule(column) for name, (column, rule) in self.rules.items()}
        )

    def last_entries(
        self, rows: DataFrame, ts_column: str | None = None, moments: Sequence[int] = ()
    ) -> DataFrame:
        """Return each person's latest bronze row, cleaned, overall or per ``ts_column`` value.

        ``ts_column`` is the load or fetch timestamp. Listing all of its values in ``moments``
        reduces the shuffle.
        """
        valid_df = rows.select(*self.entries.fields, *LOAD_ORDER).dropna(
            subset=self.key
        )
        if ts_column:
            return self.clean(
                keep_last_by_timestamp(
                    valid_df, [self.key], ts_column, moments, FETCH_ORDER
                )
            )
        return self.clean(keep_last(valid_df, [self.key], LOAD_ORDER))

    def observations(
        self, rows: DataFrame, at: str = "load_ts", moments: Sequence[int] = ()
    ) -> DataFrame:
        """Return each person's attributes at each load or fetch timestamp."""
        return self.last_entries(rows, at, moments).select(
            self.key, *self.attributes, at
        )

    def news(self, rows: DataFrame, loads: Sequence[int] = ()) -> DataFrame:
        """Return the ``observations`` per load, possibly dropping consecutive duplicates.

        Most observations are unchanged, so dropping them avoids cleaning and sorting them.
        ``loads``, if given, must list all loads.
        """
        valid_df = rows.select(*self.entries.fields, *LOAD_ORDER).dropna(
            subset=self.key
        )
        value_columns = [name for name in self.entries.fields if name != self.key]
        deduped_df = keep_last_by_timestamp(
            valid_df, [self.key], "load_ts", loads, FETCH_ORDER, value_columns
        )
        return self.clean(deduped_df).select(self.key, *self.attributes, "load_ts")

    def stamp(self, versions_df: DataFrame, source: str) -> DataFrame:
        """Add audit columns to each version. ``ingestion_ts`` is when it was last written."""
        return versions_df.withColumns(
            {
                "ingestion_ts": coalesce("valid_to", "valid_from"),
                "source": lit(source),
                "record_hash": record_hash(self.hashed),
            }
        ).select(self.key, *self.attributes, *VERSION_COLUMNS)

    def latest(self, rows: DataFrame, source_label: str) -> DataFrame:
        """Return one current version per person, from their latest entry across all loads."""
        current_df = self.last_entries(rows).withColumns(
            {
                "valid_from": col("load_ts"),
                "valid_to": lit(None).cast("timestamp"),
                "is_current": lit(True),
            }
        )
        return self.stamp(current_df, source_label)


PLAYERS = PersonEntity(
    bronze.PLAYERS_DETAILS,
    key="player_id",
    rules={
        "club_id": ("club_id", col),
        "player_name": ("player_name", normalize),
        "position": ("position", lambda text: hyphens_to_spaces(normalize(text))),
        "date_of_birth": ("date_of_birth", parse_date),
        "player_nationality": ("nationality", normalize),
    },
    hashed=(
        "player_id",
        "club_id",
        "player_name",
        "position",
        "date_of_birth",
        "player_nationality",
    ),
)

MANAGERS = PersonEntity(
    bronze.MANAGERS_INFO,
    key="manager_id",
    rules={
        "club_id": ("club_id", col),
        "manager_name": ("manager_name", normalize),
        "date_of_birth": ("date_of_birth", parse_date),
        "manager_nationality": ("nationality", normalize),
        "contract_start_date": ("contract_start_date", parse_date),
        "contract_end_date": ("contract_end_date", parse_date),
    },
    hashed=(
        "manager_id",
        "manager_name",
        "manager_nationality",
        "date_of_birth",
        "contract_start_date",
        "contract_end_date",
        "club_id",
    ),
)


def clean_clubs(rows: DataFrame, source_label: str) -> DataFrame:
    """Clean bronze club rows without deduplicating them."""
    return rows.select(
        col("id").alias("club_id"),
        normalize("shortName").alias("football_club"),
        trim("TLA").alias("club_abbreviation"),
        trim("crest").alias("club_logo"),
        normalize("address").alias("club_address"),
        trim("website").alias("club_website"),
        "founded",
        remove_chars(normalize("venue"), VENUE_PUNCTUATION).alias("venue"),
        col("load_ts").alias("ingestion_ts"),
        lit(source_label).alias("data_source"),
        *LOAD_ORDER,
    )


def clean_club_entries(entries_df: DataFrame, source_label: str) -> DataFrame:
    """Apply the bronze filter to the feed's club entries, then clean them."""
    return clean_clubs(bronze.CLUBS_INFO.with_children(entries_df), source_label)


def stamp_seasons(rows: DataFrame, source_label: str) -> DataFrame:
    return rows.withColumns(
        {"ingestion_ts": col("load_ts"), "source": lit(source_label)}
    )


def build_standing_facts(rows: DataFrame) -> DataFrame:
    renamed_df = rows.withColumnsRenamed({"id": "club_id"} | COUNTER_NAMES)
    return renamed_df.select("club_id", *STANDING_COUNTERS, "load_ts")


def clean_scorers(rows: DataFrame) -> DataFrame:
    """Rename the matches column and fill null assists and penalties with 0.

    The provider sends null for zero assists or penalties. Null goals are unknown and stay null.
    """
    renamed_df = rows.withColumnRenamed("playedMatches", "total_matches_played")
    return renamed_df.fillna(0, ["assists", "penalties"])


def build_scorer_facts(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest entry per player and load, including ``extra_columns``."""
    valid_df = rows.select(*SCORER_ENTRIES.fields, *LOAD_ORDER, *extra_columns).dropna(
        subset="player_id"
    )
    return clean_scorers(
        keep_last(valid_df, ["player_id", "load_ts"], FETCH_ORDER)
    ).select(
        "player_id",
        "club_id",
        *SCORER_COUNTERS,
        col("load_ts").alias("ingestion_ts"),
        *extra_columns,
    )


@dataclass(frozen=True)
class SilverTable:
    """A table built by applying ``refine`` to a bronze table's rows and the source label.

    Attributes:
        step: The name of the job and the warehouse step that build the table.
        appended: Whether the table retains every load. Otherwise each run overwrites it.
        key: Bronze rows with a null in this column are written to the rejects table.
        technical: Internal columns stored only for downstream steps.
    """

    step: str
    name: str
    bronze: BronzeTable
    refine: Callable[[DataFrame, str], DataFrame]
    appended: bool = False
    key: str | None = None
    technical: tuple[str, ...] = LOAD_ORDER

    def table(self, warehouse: Warehouse) -> LoadTable | SnapshotTable:
        return (warehouse.appended if self.appended else warehouse.snapshot)(
            "silver", self.name
        )

    def refresh(self, warehouse: Warehouse, source_label: str) -> None:
        """Refresh the table and its rejects from the stored bronze table if they are stale."""
        rows = self.bronze.read(warehouse)
        rejects_table = warehouse.appended("rejects", self.name)
        origin = [self.bronze.table(warehouse).last_write(), source_label]

        def write_if_stale(table: LoadTable | SnapshotTable, df: DataFrame) -> None:
            if table.notes().get("origin") != origin:
                write_fn = (
                    table.append if isinstance(table, LoadTable) else table.replace
                )
                write_fn(df, origin=origin)

        writes = [
            partial(
                write_if_stale, self.table(warehouse), self.refine(rows, source_label)
            )
        ]
        if self.key:
            null_key_df = rows.filter(isnull(self.key)).hint("rebalance", "load_ts")
            writes.append(partial(write_if_stale, rejects_table, null_key_df))
        run_concurrently(warehouse.spark, writes)

    def store(self, run: PipelineRun) -> None:
        self.refresh(run.warehouse, run.source_label)

    def restate(self, run: RollbackRun) -> None:
        run.warehouse.appended("rejects", self.name).withdraw(run.load)
        if self.appended:
            self.table(run.warehouse).withdraw(run.load)
        else:
            self.store(run)

    def read(self, warehouse: Warehouse, loads: list[int] | None = None) -> DataFrame:
        """Read the stored table. The ``loads`` filter applies only to appended tables."""
        table = self.table(warehouse)
        return table.read(loads) if self.appended else table.read()


DIM_CLUBS = SilverTable(
    "silver_dim_clubs", "dim_football_clubs", bronze.CLUBS_INFO, clean_clubs
)
DIM_MANAGERS = SilverTable(
    "silver_dim_managers",
    "dim_managers",
    MANAGERS.bronze,
    MANAGERS.latest,
    key=MANAGERS.key,
)
DIM_PLAYERS = SilverTable(
    "silver_dim_players", "dim_players", PLAYERS.bronze, PLAYERS.latest, key=PLAYERS.key
)
DIM_SEASON = SilverTable(
    "silver_dim_season", "dim_season", bronze.SEASON_INFO, stamp_seasons, appended=True
)
FACT_LEAGUE_STANDING = SilverTable(
    "silver_fact_league_standing",
    "fact_league_standing",
    bronze.LEAGUE_STANDING,
    lambda rows, _label: build_standing_facts(rows),
    appended=True,
    technical=(),
)
FACT_TOP_SCORERS = SilverTable(
    "silver_fact_top_scorers",
    "fact_top_scorers",
    bronze.TOP_SCORERS,
    lambda rows, _label: build_scorer_facts(rows, "load_ts"),
    appended=True,
    key="player_id",
)

TABLES = (
    DIM_CLUBS,
    DIM_MANAGERS,
    DIM_PLAYERS,
    DIM_SEASON,
    FACT_LEAGUE_STANDING,
    FACT_TOP_SCORERS,
)


def silver_dim_clubs(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    source_label: str = SOURCE_LABEL,
) -> DataFrame:
    """Write the bronze clubs with standardized column names, cleaned text and audit columns."""
    return _build_table(
        DIM_CLUBS,
        PipelineRun.of_all_loads(spark, input_root, warehouse_root, source_label),
    )


def silver_dim_managers(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    source_label: str = SOURCE_LABEL,
) -> DataFrame:
    """Write the latest record for each manager, cleaned and with a record hash."""
    return _build_table(
        DIM_MANAGERS,
        PipelineRun.of_all_loads(spark, input_root, warehouse_root, source_label),
    )


def silver_dim_players(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    source_label: str = SOURCE_LABEL,
) -> DataFrame:
    """Write the latest record for each player, cleaned and with a record hash."""
    return _build_table(
        DIM_PLAYERS,
        PipelineRun.of_all_loads(spark, input_root, warehouse_root, source_label),
    )


def silver_dim_season(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    source_label: str = SOURCE_LABEL,
) -> DataFrame:
    """Append each load's bronze seasons with their ingestion timestamp and source."""
    return _build_table(
        DIM_SEASON,
        PipelineRun.of_all_loads(spark, input_root, warehouse_root, source_label),
    )


def silver_fact_league_standing(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Append each load's standings as a club id and the provider's eight counters."""
    return _build_table(
        FACT_LEAGUE_STANDING,
        PipelineRun.of_all_loads(spark, input_root, warehouse_root),
    )


def silver_fact_top_scorers(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Append one row per scorer and load, filling null assists and penalties with 0."""
    return _build_table(
        FACT_TOP_SCORERS, PipelineRun.of_all_loads(spark, input_root, warehouse_root)
    )


def scorer_labels_cleaned(spark: SparkSession, input_root: str) -> DataFrame:
    """Return every scorer entry with a short club name and a position without hyphens."""
    view = bronze.TOP_SCORERS.entries.only(
        "player_id", "club_id", "football_club", "section"
    )
    club_name = strip_final_word(normalize("football_club"), CLUB_NAME_SUFFIX)
    entries_df = Feeds(spark, input_root).entries(view)
    return entries_df.select(
        "doc_id",
        "player_id",
        "club_id",
        remove_chars(club_name, CLUB_NAME_PUNCTUATION).alias("football_club"),
        hyphens_to_spaces("section").alias("position"),
    )


def _build_table(table: SilverTable, run: PipelineRun) -> DataFrame:
    table.bronze.store(run)
    table.store(run)
    return table.read(run.warehouse).drop(*table.technical)
