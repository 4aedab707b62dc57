"""Bronze layer: source feeds flattened into tables, with raw values preserved.

In addition to the columns the jobs return, the stored tables keep each row's fetch time and array
position, so downstream layers can identify the latest entry.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct

from touchline.operators.dedupe import aggregate_by_timestamp
from touchline.operators.nested import collect_children
from touchline.plans.run import PipelineRun, RollbackRun
from touchline.sources.feeds import FETCH_ORDER, EntryView
from touchline.sources.schemas import (
    CLUB_INFO,
    PLAYER_DETAILS,
    PROVIDER_COUNTERS,
    SCORERS,
    STANDINGS,
    TEAMS,
)
from touchline.sources.tables import LoadTable, SnapshotTable
from touchline.sources.warehouse import Warehouse

# Spark packs only a few files into each input split, so capping rows per file bounds the rows a
# downstream task has to sort, regardless of compression ratio.
_FILE_ROWS = 400_000


@dataclass(frozen=True)
class BronzeTable:
    """Definition of a bronze table that stores a feed's entries.

    Attributes:
        appended: Whether the table retains every load, rather than only those of the latest run.
        children: Array column to aggregate. Entries where it is empty are dropped, and entries in
            the same load that match on all other columns become one row with their arrays merged.
        distinct_children: Whether to deduplicate the merged array.
    """

    name: str
    entries: EntryView
    appended: bool = False
    children: str | None = None
    distinct_children: bool = False

    @property
    def step(self) -> str:
        return f"bronze_{self.name}"

    @property
    def columns(self) -> list[str]:
        lineage_cols = ["load_ts"] if self.children else ["doc_id", "load_ts"]
        return [*lineage_cols, *self.entries.fields]

    def with_children(self, entries: DataFrame) -> DataFrame:
        return entries.filter(size(self.children) > 0)

    def rows(self, entries: DataFrame, loads: Sequence[int] = ()) -> DataFrame:
        """Build the table's rows. Passing all ``loads`` keeps each parent's rows co-located."""
        if not self.children:
            return entries
        parent_cols = [name for name in self.entries.fields if name != self.children]
        collect_fn = partial(collect_children, distinct=self.distinct_children)
        aggregations = {
            self.children: (collect_fn, col(self.children)),
            "_last": (F.max, struct(*FETCH_ORDER)),
        }
        agg_df = aggregate_by_timestamp(
            self.with_children(entries), parent_cols, "load_ts", loads, **aggregations
        )
        return agg_df.select(*self.columns, "_last.*")

    def table(self, warehouse: Warehouse) -> LoadTable | SnapshotTable:
        table_factory = warehouse.appended if self.appended else warehouse.snapshot
        return table_factory("bronze", self.name, _FILE_ROWS)

    def store(self, run: PipelineRun) -> None:
        """Write the run's rows, unless the table exists and the run has no loads for this feed."""
        if not self.table(run.warehouse).exists() or run.loads(self.entries.feed):
            self._write(run)

    def restate(self, run: RollbackRun) -> None:
        if self.appended:
            self.table(run.warehouse).withdraw(run.load)
        else:
            self._write(run)

    def read(self, warehouse: Warehouse, loads: list[int] | None = None) -> DataFrame:
        """Read the stored table. The ``loads`` filter only applies to append-mode tables."""
        table = self.table(warehouse)
        return table.read(loads) if self.appended else table.read()

    def _write(self, run: PipelineRun) -> None:
        loads = run.feeds.loads(self.entries.feed) if self.children else ()
        is_regrouped = self.children or self.appended
        read_entries = (
            run.feeds.entries if is_regrouped else run.feeds.entries_by_competition
        )
        table = self.table(run.warehouse)
        df = self.rows(read_entries(self.entries), loads)
        (table.append if self.appended else table.replace)(df)


def _field_paths(parent_path: str, *names: str, **aliases: str) -> dict[str, str]:
    """Map column names to field paths under ``parent_path``. ``names`` keep their source names."""
    fields = {name: name for name in names} | aliases
    return {column: f"{parent_path}.{field}" for column, field in fields.items()}


_TEAM_PATH = "teams[]"
_SQUAD_MEMBER_PATH = "teams[].squad[]"
_TABLE_ENTRY_PATH = "standings[].table[]"
_SCORER_PATH = "scorers[]"

LEAGUE_STANDING = BronzeTable(
    "league_standing",
    EntryView(
        STANDINGS,
        _TABLE_ENTRY_PATH,
        _field_paths(_TABLE_ENTRY_PATH, "position")
        | _field_paths(
            f"{_TABLE_ENTRY_PATH}.team", "id", "name", "shortName", "tla", "crest"
        )
        | _field_paths(_TABLE_ENTRY_PATH, *PROVIDER_COUNTERS),
    ),
)

TEAMS_INFO = BronzeTable(
    "teams_info",
    EntryView(
        TEAMS,
        _TEAM_PATH,
        _field_paths(_TEAM_PATH, "id", "name", "shortName", "tla", "crest")
        | _field_paths(_TEAM_PATH, "founded", "venue", "address", "website")
        | _field_paths(_TEAM_PATH, coach="coach.name", nationality="coach.nationality")
        | _field_paths(_SQUAD_MEMBER_PATH, players="name"),
    ),
    children="players",
)

CLUBS_INFO = BronzeTable(
    "clubs_info",
    EntryView(
        CLUB_INFO,
        _TEAM_PATH,
        _field_paths(_TEAM_PATH, "id", "name", "shortName", TLA="tla")
        | _field_paths(
            _TEAM_PATH, "crest", "address", "website", "founded", "clubColors", "venue"
        )
        | _field_paths(_TEAM_PATH, runningCompetitions="runningCompetitions[].name"),
    ),
    children="runningCompetitions",
    distinct_children=True,
)

PLAYERS_DETAILS = BronzeTable(
    "players_details",
    EntryView(
        PLAYER_DETAILS,
        _SQUAD_MEMBER_PATH,
        _field_paths(
            _SQUAD_MEMBER_PATH,
            player_id="id",
            player_name="name",
            position="position",
            date_of_birth="dateOfBirth",
            nationality="nationality",
        )
        | _field_paths(_TEAM_PATH, club_id="id", club_name="name"),
    ),
)

TOP_SCORERS = BronzeTable(
    "top_scorers",
    EntryView(
        SCORERS,
        _SCORER_PATH,
        _field_paths(f"{_SCORER_PATH}.team", club_id="id", football_club="name")
        | _field_paths(_SCORER_PATH, "playedMatches", "goals", "assists", "penalties")
        | _field_paths(
            f"{_SCORER_PATH}.player",
            player_id="id",
            player_name="name",
            section="section",
        ),
    ),
)

MANAGERS_INFO = BronzeTable(
    "managers_info",
    EntryView(
        TEAMS,
        _TEAM_PATH,
        _field_paths(
            _TEAM_PATH,
            manager_id="coach.id",
            club_id="id",
            manager_name="coach.name",
            date_of_birth="coach.dateOfBirth",
            nationality="coach.nationality",
            contract_start_date="coach.contract.start",
            contract_end_date="coach.contract.until",
        ),
    ),
    appended=True,
)

SEASON_INFO = BronzeTable(
    "season_info",
    EntryView(
        TEAMS,
        "",
        {
            "season_id": "season.id",
            "season_name": "competition.name",
            "season": "filters.season",
            "season_start_date": "season.startDate",
            "season_end_date": "season.endDate",
            "current_matchday": "season.currentMatchday",
            "winner": "season.winner",
        },
    ),
)

TABLES = (
    LEAGUE_STANDING,
    TEAMS_INFO,
    CLUBS_INFO,
    PLAYERS_DETAILS,
    TOP_SCORERS,
    MANAGERS_INFO,
    SEASON_INFO,
)


def bronze_league_standing(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Write one row per league table entry, without distinguishing total, home and away tables."""
    return _build_table(
        LEAGUE_STANDING, PipelineRun.of_all_loads(spark, input_root, warehouse_root)
    )


def bronze_teams_info(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Write each load's teams with their coach and all squad member names, including duplicates."""
    return _build_table(
        TEAMS_INFO, PipelineRun.of_all_loads(spark, input_root, warehouse_root)
    )


def bronze_clubs_info(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Write each load's clubs with the distinct names of the competitions they play in."""
    return _build_table(
        CLUBS_INFO, PipelineRun.of_all_loads(spark, input_root, warehouse_root)
    )


def bronze_players_details(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Write one row per squad entry, with the club that lists it."""
    return _build_table(
        PLAYERS_DETAILS, PipelineRun.of_all_loads(spark, input_root, warehouse_root)
    )


def bronze_top_scorers(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Write one row per top scorer entry, with its player, club and statistics."""
    return _build_table(
        TOP_SCORERS, PipelineRun.of_all_loads(spark, input_root, warehouse_root)
    )


def bronze_managers_info(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Append each team's coach and contract dates, skipping loads that are already stored."""
    return _build_table(
        MANAGERS_INFO, PipelineRun.of_all_loads(spark, input_root, warehouse_root)
    )


def bronze_season_info(
    spark: SparkSession, input_root: str, warehouse_root: str | None = None
) -> DataFrame:
    """Write one row of season details per teams document."""
    return _build_table(
        SEASON_INFO, PipelineRun.of_all_loads(spark, input_root, warehouse_root)
    )


def _build_table(table: BronzeTable, run: PipelineRun) -> DataFrame:
    table.store(run)
    return table.read(run.warehouse).select(*table.columns)
