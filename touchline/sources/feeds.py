"""Read the input tables, each stored as ``<input root>/<table>.parquet``."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, unix_micros
from pyspark.sql.types import StructType

from touchline.functions.times import (
    timestamp_literal,
    timestamp_array_literal,
    to_micros,
)
from touchline.operators.layout import repartition_small_input
from touchline.operators.nested import flatten, prune_schema
from touchline.operators.sets import union_all
from touchline.sources.filesystem import Folder
from touchline.sources.schemas import ENVELOPE, FEEDS, SIDE_INPUTS, Feed

# Position of an entry within its document: outer array index, then inner array index.
LIST_POSITION = ("outer_no", "inner_no")
# Event-time ordering. The most recently fetched entry sorts last, regardless of arrival time.
FETCH_ORDER = ("fetched_at", "doc_id", *LIST_POSITION)
# Ingestion-time ordering. A later load takes precedence, even if its content is stale.
LOAD_ORDER = ("load_ts", *FETCH_ORDER)

# Load timestamps (one per run) are collected to the driver. This allows a decade of hourly runs.
MAX_LOADS = 100_000

_DOCUMENT_BYTES_PER_TASK = 400_000


@dataclass(frozen=True)
class EntryView:
    """A flattened view of a feed: one row per element at ``grain``, with columns from field paths."""

    feed: Feed
    grain: str
    fields: Mapping[str, str]

    @classmethod
    def of_clubs(cls, feed: Feed) -> Self:
        """Create a view of the feed's club references, with a single ``club_id`` field."""
        return cls(
            feed, feed.club_path.rpartition("[]")[0] + "[]", {"club_id": feed.club_path}
        )

    @property
    def paths(self) -> list[str]:
        return list(self.fields.values())

    def only(self, *columns: str) -> Self:
        return replace(self, fields={name: self.fields[name] for name in columns})

    def without(self, *columns: str) -> Self:
        return self.only(*(name for name in self.fields if name not in columns))

    def plus(self, **fields: str) -> Self:
        return replace(self, fields={**self.fields, **fields})

    def of(self, documents_df: DataFrame) -> DataFrame:
        """Flatten documents into this view's fields plus the ``LOAD_ORDER`` columns."""
        envelope_columns = ("doc_id", "load_ts", "fetched_at")
        return flatten(
            documents_df, self.grain, self.fields, envelope_columns, LIST_POSITION
        )


class Feeds:
    """Reader for the feeds under an input root, optionally limited to a range of loads."""

    input_format = "feed_tables"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        first_load: int | None = None,
        last_load: int | None = None,
    ):
        self.spark = spark
        self.root = root
        self._first_load = first_load
        self._last_load = last_load
        self._loads: dict[tuple[Feed, ...], list[int]] = {}

    def documents(self, feed: Feed, paths: Iterable[str] | None = None) -> DataFrame:
        """Read a feed with its declared schema, pruned to ``paths`` if provided."""
        documents_df = self._scan(feed, paths)
        if self._first_load is not None:
            documents_df = documents_df.filter(
                col("load_ts") >= timestamp_literal(self._first_load)
            )
        if self._last_load is not None:
            documents_df = documents_df.filter(
                col("load_ts") <= timestamp_literal(self._last_load)
            )
        return documents_df

    def entries(self, view: EntryView) -> DataFrame:
        """Flatten a feed, reading only the leaf fields that the view selects."""
        return view.of(repartition_documents(self.documents(view.feed, view.paths)))

    def entries_by_competition(self, view: EntryView) -> DataFrame:
        """Flatten a feed like ``entries``, sorting documents by competition within each partition.

        Documents for the same competition share most entries, so this order compresses well.
        """
        documents_df = repartition_documents(self.documents(view.feed, view.paths))
        return view.of(
            documents_df.sortWithinPartitions("competition_id", "fetched_at")
        )

    def loads(self, *feeds: Feed) -> list[int]:
        """Return the load timestamps of the given feeds (default: all), oldest first."""
        if feeds not in self._loads:
            load_ts_dfs = (
                self.documents(feed, ()).select("load_ts") for feed in feeds or FEEDS
            )
            self._loads[feeds] = collect_load_timestamps(union_all(load_ts_dfs))
        return self._loads[feeds]

    def size(self, *feeds: Feed) -> int:
        """Return the size in bytes of the largest of the given feeds (default: all)."""
        root = Folder(self.spark, self.root)
        tables = (f"{feed.table}.parquet" for feed in feeds or FEEDS)
        return max((root.size(table) for table in tables if root.has(table)), default=0)

    def newest_load(self, *feeds: Feed) -> int | None:
        return max(self.loads(*feeds), default=None)

    def split_at(self, load_ts: datetime | str | None = None) -> tuple[Self, Self]:
        """Return readers for the loads before ``load_ts`` (default: latest) and for that load."""
        split_micros = (
            (self.newest_load() or 0) if load_ts is None else to_micros(load_ts)
        )
        return self.between(self._first_load, split_micros - 1), self.between(
            split_micros, split_micros
        )

    def between(self, first_load: int | None, last_load: int | None) -> Self:
        """Return a reader for an inclusive load range under the same root. None means unbounded."""
        return type(self)(self.spark, self.root, first_load, last_load)

    def left_out(self, after: int | None) -> list[int]:
        """Return the load timestamps later than ``after`` that precede this reader's range."""
        if self._first_load is None:
            return []
        return self.between(
            None if after is None else after + 1, self._first_load - 1
        ).loads()

    def _scan(self, feed: Feed, paths: Iterable[str] | None) -> DataFrame:
        reader = self.spark.read.schema(document_schema(feed, paths))
        return reader.parquet(table_path(self.root, feed.table))


def repartition_documents(documents_df: DataFrame) -> DataFrame:
    """Repartition a small input across cores before exploding its arrays multiplies the rows."""
    return repartition_small_input(documents_df, _DOCUMENT_BYTES_PER_TASK)


def read_side_input(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.schema(SIDE_INPUTS[table]).parquet(table_path(root, table))


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def document_schema(feed: Feed, paths: Iterable[str] | None = None) -> StructType:
    payload_schema = (
        feed.payload if paths is None else prune_schema(feed.payload, paths)
    )
    return StructType(ENVELOPE.fields + payload_schema.fields)


def collect_load_timestamps(df: DataFrame) -> list[int]:
    """Return the distinct ``load_ts`` values as epoch microseconds, oldest first."""
    distinct_df = df.select(unix_micros("load_ts").alias("micros")).distinct()
    loads = [row.micros for row in distinct_df.orderBy("micros").take(MAX_LOADS + 1)]
    if len(loads) > MAX_LOADS:
        raise ValueError(
            f"over {MAX_LOADS} load times: load_ts must be the clock of a whole run"
        )
    return loads


def build_load_calendar(spark: SparkSession, loads: list[int]) -> DataFrame:
    """Pair each ``load_ts`` after the first with its ``previous_load_ts``."""
    pairs = inline(
        arrays_zip(
            timestamp_array_literal(loads[1:]), timestamp_array_literal(loads[:-1])
        )
    )
    return spark.range(1, numPartitions=1).select(
        pairs.alias("load_ts", "previous_load_ts")
    )
