"""Builders for small test input tables. All names, IDs and dates are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from touchline.sources.feeds import document_schema
from touchline.sources.schemas import FEEDS, SIDE_INPUTS

SCHEMAS = {feed.table: document_schema(feed) for feed in FEEDS} | SIDE_INPUTS


def day(offset: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def write_inputs(root: Path, **tables: list[dict]) -> str:
    """Write each input table as a directory with one Parquet file. Omitted tables are empty."""
    for table in SCHEMAS:
        append_parquet_file(root, table, tables.get(table, []))
    return str(root)


def append_parquet_file(root: Path | str, table: str, rows: list[dict]) -> None:
    table_dir = Path(root) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def make_document(
    doc_id: int, load_day: float, fetched: float | None = None, **payload
) -> dict:
    fetched_at = day(load_day - 0.5 if fetched is None else fetched)
    envelope = {"doc_id": doc_id, "load_ts": day(load_day), "fetched_at": fetched_at}
    return envelope | {"competition_id": 1} | payload


def player(player_id: int | None, name: str | None = "Ada Example", **fields) -> dict:
    defaults = {
        "position": "Centre-Back",
        "dateOfBirth": "1999-04-05",
        "nationality": "England",
    }
    return {"id": player_id, "name": name} | defaults | fields


def squad(club_id: int | None, *players: dict | None) -> dict:
    return {"id": club_id, "name": f"Club {club_id}", "squad": list(players)}


class EdgeCaseInputGenerator:
    """Generate low-cardinality tables in which ties, duplicates and conflicts are common.

    Nullable fields are randomly set to null at every nesting level. Malformed text is intentional.
    """

    LOADS = (10, 20.99, 21.01, 40, 400)
    IDS = (1, 1, 1, 2, 3, 4, 5, 8, 12, -7, 0, 2**40)
    TEXTS = {
        "type": ("TOTAL", "TOTAL", "TOTAL", "HOME", "AWAY", "total"),
        "position": ("Goalkeeper", " goalkeeper", "Left-Back", "peru"),
        "nationality": ("Peru", "peru ", "Éire"),
        "winner": (None, None, "Harbour AFC"),
        "name": (
            "Ana Maria",
            " ANA MARIA ",
            "Ana María",
            "Anna Maria",
            "N & S-Bay \tFC",
            "",
            " ",
        ),
    }
    DATES = (
        "1999-04-05",
        "1999-04-05",
        " 1999-4-5 x",
        "2025-06",
        "2024",
        "1999-02-30",
        "\t1999",
    )
    STRAY_VALUES = ("7", "", 7.5, 7.0, True, 2**63, {"z": 1, "a": ["é"]}, [], [1])
    FIELDS = (
        "player_name",
        "position",
        "player_nationality",
        "venue",
        "football_club",
        "Venue",
    )
    OTHER_TEXTS = ("St. Anne's Park-End", " st. anne's park-end ", "- a b", "")

    def __init__(self, seed: int, documents: int = 45):
        self.random = random.Random(seed)
        self.documents = documents

    def tables(self) -> dict[str, list[dict]]:
        feeds = {feed.table: self._feed(feed.payload) for feed in FEEDS}
        row_ids = range(self.documents)
        return feeds | {
            "landing_lines": [
                self._line(row_id) for row_id in range(4 * self.documents)
            ],
            "corrections": [self._correction(row_id) for row_id in row_ids],
            "manual_players": [self._manual_player(row_id) for row_id in range(12)],
            "player_lookups": [self._lookup(row_id) for row_id in row_ids],
        }

    def _feed(self, payload: StructType) -> list[dict]:
        choice = self.random.choice
        load_days = self.random.sample(self.LOADS, len(self.LOADS) - 1)
        rows = [
            make_document(
                doc_id,
                choice(load_days),
                choice((5, 15, 30.25)) + choice((-1, 0, 0.5, 1, 3)) / 24,
            )
            | {"competition_id": choice((1, 1, 2))}
            | (self._value("", payload) or {})
            for doc_id in self.random.sample(range(1000), self.documents)
        ]
        return rows + self.random.choices(rows, k=6)

    def _value(self, name: str, data_type: DataType):
        if self.random.random() < 0.07:
            return None
        if isinstance(data_type, StructType):
            return {
                field.name: self._value(field.name, field.dataType)
                for field in data_type
            }
        if isinstance(data_type, ArrayType):
            length = self.random.randrange(5)
            return [self._value(name, data_type.elementType) for _ in range(length)]
        if isinstance(data_type, LongType):
            small_ints = (-1, 0, 1, 2, 3, 5, 5, 6, 10, 16)
            return self.random.choice(
                self.IDS if name in ("id", "founded") else small_ints
            )
        if name in ("dateOfBirth", "startDate", "start", "until"):
            return self.random.choice(self.DATES)
        # Bias towards the first choice so that records are often unchanged between loads.
        choices = self.TEXTS.get(name, self.OTHER_TEXTS)
        use_first = name != "type" and self.random.random() < 0.4
        return choices[0] if use_first else self.random.choice(choices)

    def _line(self, line_id: int) -> dict:
        feed = self.random.choice(FEEDS)
        body = json.dumps(self._drifted(self._value("", feed.payload)))
        if self.random.random() < 0.3:
            body = self.random.choice(
                [
                    None,
                    " \t\r\n",
                    body[: len(body) // 2],
                    f"{body} {body}",
                    f"{body},{body}",
                    f"{body}]}}",
                    f"[{body}]",
                    f" {body}\n",
                    body.replace('"', "'"),
                    body.replace("null", "NaN"),
                    f'{{"{feed.outer_list}": 7, {body[1:]}',
                    f'{body[:-1]}, "{feed.outer_list}": "gone"}}',
                    '{"message": "try again"}',
                    "<html>",
                ]
            )
        return {
            "line_id": line_id,
            "load_ts": day(self.random.choice(self.LOADS[:3])),
            "feed": feed.name if self.random.random() < 0.95 else feed.name.upper(),
            "file_name": f"{feed.name}/{line_id % 3}.json",
            "body": body,
        }

    def _drifted(self, value):
        """Simulate schema drift by randomly dropping fields, adding fields or changing types."""
        draw = self.random.random()
        if draw < 0.02:
            return self.random.choice(self.STRAY_VALUES)
        if isinstance(value, list):
            return [self._drifted(element) for element in value]
        if not isinstance(value, dict):
            return value
        record = {
            k: self._drifted(v) for k, v in value.items() if self.random.random() > 0.02
        }
        return (
            record | {"rating": self.random.choice([1, 2.5, None])}
            if draw < 0.06
            else record
        )

    def _maybe(self, choices):
        return self.random.choice([*choices, None])

    def _moment(self) -> datetime:
        return day(self.random.choice((0, 15, *self.LOADS, 500)))

    def _correction(self, correction_id: int) -> dict:
        return {
            "correction_id": correction_id,
            "entered_at": self._moment(),
            "player_id": self._maybe([*self.IDS[3:8], 99]),
            "club_id": self._maybe([*self.IDS[3:8], 99]),
            "field_name": self._maybe(self.FIELDS),
            "new_value": self._maybe(["goalkeeper", "peru", " Raw Text "]),
        }

    def _manual_player(self, entry_id: int) -> dict:
        return {
            "entry_id": entry_id,
            "entered_at": self._moment(),
            "player_id": self._maybe([1, 2, 3, 98, 99]),
            "club_id": self._maybe(self.IDS),
            "player_name": self._maybe(self.TEXTS["name"]),
            "date_of_birth": self._maybe([date(2000, 12, 30)]),
            "record_hash": self._maybe(["made-up"]),
        }

    def _lookup(self, lookup_id: int) -> dict:
        return {
            "lookup_id": lookup_id,
            "player_id": self._maybe([*self.IDS, 99]),
            "player_name": self._maybe(self.TEXTS["name"]),
            "as_of": self._maybe([self._moment(), self._moment()]),
        }
