"""Declared schemas of the five feeds and the side inputs."""

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BIGINT = LongType()
INT = IntegerType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()


def struct_of(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def array_of_structs(**fields: DataType) -> ArrayType:
    return ArrayType(struct_of(**fields))


@dataclass(frozen=True)
class Feed:
    """A provider document type. The last field of the payload schema is its outer array."""

    name: str
    payload: StructType = field(compare=False, repr=False)
    club_path: str
    """Path to the club ID. This is also the only leaf field needed to get the outer array's size."""

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    @property
    def outer_list(self) -> str:
        return self.payload.names[-1]

    @property
    def entry_count(self) -> Column:
        """Return the size of a document's outer array, or 0 if the array is null."""
        return coalesce(array_size(self.outer_list), lit(0))


# Metadata columns added by the landing zone. Rows with the same doc_id are duplicates.
ENVELOPE = struct_of(
    doc_id=BIGINT, load_ts=TIMESTAMP, fetched_at=TIMESTAMP, competition_id=BIGINT
)

# Season-to-date counters for a club, in the provider's field order.
PROVIDER_COUNTERS = (
    "playedGames",
    "won",
    "draw",
    "lost",
    "points",
    "goalsFor",
    "goalsAgainst",
    "goalDifference",
)

_SEASON = struct_of(
    id=BIGINT, startDate=TEXT, endDate=TEXT, currentMatchday=BIGINT, winner=TEXT
)
_CLUB = {"id": BIGINT, "name": TEXT, "shortName": TEXT, "tla": TEXT, "crest": TEXT}

PLAYER_DETAILS = Feed(
    "player_details",
    struct_of(
        teams=array_of_structs(
            id=BIGINT,
            name=TEXT,
            squad=array_of_structs(
                id=BIGINT, name=TEXT, position=TEXT, dateOfBirth=TEXT, nationality=TEXT
            ),
        )
    ),
    club_path="teams[].id",
)

TEAMS = Feed(
    "teams",
    struct_of(
        filters=struct_of(season=TEXT),
        competition=struct_of(name=TEXT),
        season=_SEASON,
        teams=array_of_structs(
            **_CLUB,
            founded=BIGINT,
            venue=TEXT,
            address=TEXT,
            website=TEXT,
            coach=struct_of(
                id=BIGINT,
                name=TEXT,
                dateOfBirth=TEXT,
                nationality=TEXT,
                contract=struct_of(start=TEXT, until=TEXT),
            ),
            squad=array_of_structs(name=TEXT),
        ),
    ),
    club_path="teams[].id",
)

CLUB_INFO = Feed(
    "club_info",
    struct_of(
        teams=array_of_structs(
            **_CLUB,
            address=TEXT,
            website=TEXT,
            founded=BIGINT,
            clubColors=TEXT,
            venue=TEXT,
            runningCompetitions=array_of_structs(name=TEXT),
        )
    ),
    club_path="teams[].id",
)

STANDINGS = Feed(
    "standings",
    struct_of(
        season=_SEASON,
        standings=array_of_structs(
            type=TEXT,
            table=array_of_structs(
                position=BIGINT,
                team=struct_of(**_CLUB),
                **dict.fromkeys(PROVIDER_COUNTERS, BIGINT),
            ),
        ),
    ),
    club_path="standings[].table[].team.id",
)

SCORERS = Feed(
    "scorers",
    struct_of(
        season=_SEASON,
        scorers=array_of_structs(
            player=struct_of(id=BIGINT, name=TEXT, section=TEXT),
            team=struct_of(id=BIGINT, name=TEXT),
            playedMatches=BIGINT,
            goals=BIGINT,
            assists=BIGINT,
            penalties=BIGINT,
        ),
    ),
    club_path="scorers[].team.id",
)

FEEDS = (PLAYER_DETAILS, TEAMS, CLUB_INFO, STANDINGS, SCORERS)

SIDE_INPUTS = {
    "landing_lines": struct_of(
        line_id=BIGINT, load_ts=TIMESTAMP, feed=TEXT, file_name=TEXT, body=TEXT
    ),
    "corrections": struct_of(
        correction_id=BIGINT,
        entered_at=TIMESTAMP,
        player_id=BIGINT,
        club_id=BIGINT,
        field_name=TEXT,
        new_value=TEXT,
    ),
    "manual_players": struct_of(
        entry_id=BIGINT,
        entered_at=TIMESTAMP,
        player_id=BIGINT,
        club_id=BIGINT,
        player_name=TEXT,
        position=TEXT,
        date_of_birth=DATE,
        player_nationality=TEXT,
        source=TEXT,
        record_hash=TEXT,
    ),
    "player_lookups": struct_of(
        lookup_id=BIGINT, player_id=BIGINT, player_name=TEXT, as_of=TIMESTAMP
    ),
}
