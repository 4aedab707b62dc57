"""Parquet tables with atomic writes.

Each write goes to a new numbered subdirectory of the table and is committed once Spark creates
its ``_SUCCESS`` marker::

    dim_players/00000001-5f0c2a1e/   superseded
    dim_players/00000002-91be77d0/   no marker: interrupted write, ignored by readers
    dim_players/00000002-0c44d8a3/   current

Files are never overwritten or deleted, so a table can be computed from its own previous state,
and a failed run leaves that state intact. Concurrent writers to a table are not supported.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank, unix_micros
from pyspark.sql.types import StructType

from touchline.functions.times import is_in_timestamps
from touchline.operators.merge import conform_to_schema
from touchline.operators.sets import union_all
from touchline.scratch import PARQUET_OPTIONS, materialize
from touchline.sources.filesystem import Folder

METADATA_FILE = "_write.json"
# Once a table has this many layers (writes still in use), the newest are compacted into one.
MAX_LAYERS = 8

_WRITE_GLOB = "[0-9]*-*"
_PARTITION_COLUMN = "table_part"
_TYPE_PROMOTIONS = (
    ("bigint", "double"),
    ("bigint", "string"),
    ("double", "string"),
    ("boolean", "string"),
)


class SchemaMismatchError(ValueError):
    """Raised when incoming columns or types are incompatible with the table's schema."""


class FolderTable:
    """Base class for tables stored as committed writes, each with its own schema and metadata."""

    kind: str

    def __init__(
        self, spark: SparkSession, path: str, max_file_rows: int | None = None
    ):
        self.spark = spark
        self._options = PARQUET_OPTIONS | (
            {"maxRecordsPerFile": max_file_rows} if max_file_rows else {}
        )
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def last_write(self) -> str | None:
        """Return the directory name of the latest committed write, if any."""
        return next(self._writes(), None)

    def exists(self) -> bool:
        return self.last_write() is not None

    def notes(self) -> dict[str, Any]:
        """Return the writer-defined metadata, which is committed atomically with the data."""
        write_dir = self.last_write()
        return self._description(write_dir)["notes"] if write_dir else {}

    def schema(self, write_dir: str | None = None) -> StructType:
        return StructType.fromJson(
            self._description(write_dir or self._required_write())["schema"]
        )

    def read_last_write(self) -> DataFrame:
        write_dir = self._required_write()
        return self._scan([write_dir], self.schema(write_dir))

    def obsolete(self) -> list[str]:
        """List the directories of superseded and failed writes, for a retention policy to expire."""
        latest_dir = self.last_write()
        if latest_dir is None:
            return []
        active_dirs = {latest_dir, *map(_parse_write_folder, self._kept())}
        if self._description(latest_dir)["kind"] == LoadTable.kind:
            active_dirs.update(self._writes())
        # Writes numbered higher than the latest committed one may still be in progress.
        finished_dirs = {
            name
            for name in self._folder.find(_WRITE_GLOB)
            if _parse_write_number(name) <= _parse_write_number(latest_dir)
        }
        return [f"{self.path}/{name}" for name in sorted(finished_dirs - active_dirs)]

    def _writes(self) -> Iterator[str]:
        """Yield the directory names of committed writes, newest first."""
        return filter(self._is_complete, reversed(self._folder.find(_WRITE_GLOB)))

    def _is_complete(self, write_dir: str) -> bool:
        return self._folder.has(f"{write_dir}/_SUCCESS")

    def _required_write(self) -> str:
        write_dir = self.last_write()
        if write_dir is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return write_dir

    def _description(self, write_dir: str) -> dict[str, Any]:
        return self._folder.read_json(f"{write_dir}/{METADATA_FILE}")

    def _write(
        self, df: DataFrame, notes: dict[str, Any], keep: Sequence[str] = ()
    ) -> str:
        """Write ``df`` to a new directory, partitioned by the partition column if present."""
        latest_dir = self.last_write()
        write_dir = f"{_parse_write_number(latest_dir) + 1 if latest_dir else 1:08d}-{uuid.uuid4().hex[:8]}"
        metadata = {
            "kind": self.kind,
            "schema": df.drop(_PARTITION_COLUMN).schema.toNullable().jsonValue(),
            "kept": list(keep),
            "notes": (self._description(latest_dir)["notes"] if latest_dir else {})
            | notes,
        }
        self._folder.write_json(f"{write_dir}/{METADATA_FILE}", metadata)
        writer = df.write.options(**self._options)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            f"{self.path}/{write_dir}",
            mode="append",
            partitionBy=_PARTITION_COLUMN if _PARTITION_COLUMN in df.columns else None,
        )
        return write_dir

    def _kept(self) -> list[str]:
        """List the earlier directories that the latest write still references, oldest first."""
        latest_dir = self.last_write()
        return self._description(latest_dir).get("kept", []) if latest_dir else []

    def _unfolded(self, layers: list[str], max_layers: int) -> list[str]:
        """Return the oldest layers, which can be retained while the rest are compacted.

        Compaction is size-tiered: an older layer is included only if the newer layers total at
        least half its size. Each row is therefore rewritten about once per doubling of the table.
        """
        if len(layers) < max_layers:
            return layers
        sizes = [self._folder.size(layer) for layer in layers]
        num_retained = len(layers) - 2
        while num_retained > 0 and sizes[num_retained - 1] <= 2 * sum(
            sizes[num_retained:]
        ):
            num_retained -= 1
        return layers[:num_retained]

    def _pattern(self, subdirs: Sequence[str]) -> str:
        joined_dirs = ",".join(subdirs)
        return (
            f"{self.path}/{{{joined_dirs}}}"
            if len(subdirs) > 1
            else f"{self.path}/{joined_dirs}"
        )

    def _scan(self, subdirs: Sequence[str], schema: StructType) -> DataFrame:
        if not subdirs:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/{name}" for name in subdirs))


class SnapshotTable(FolderTable):
    """A table where each write replaces the schema and data, except for retained directories."""

    kind = "snapshot"

    def replace(
        self,
        df: DataFrame,
        split_by: Column | None = None,
        keep: Sequence[str] = (),
        **notes: Any,
    ) -> None:
        """Replace the table's contents with ``df`` plus the existing directories in ``keep``.

        If ``split_by`` is given, the output is partitioned by its integer value.
        """
        output_df = (
            df if split_by is None else df.withColumn(_PARTITION_COLUMN, split_by)
        )
        self._write(output_df, notes, keep)

    def folders(self) -> list[str]:
        """List the subdirectories of the current snapshot, oldest first."""
        latest_dir = self.last_write()
        return (
            self._kept()
            + (self._folder.find(f"{latest_dir}/{_PARTITION_COLUMN}=*") or [latest_dir])
            if latest_dir
            else []
        )

    def settled(self, partition: int) -> list[str]:
        """List a partition's directories that the next write can retain without compaction."""
        partition_dirs = [
            name
            for name in self.folders()
            if name.endswith(f"{_PARTITION_COLUMN}={partition}")
        ]
        return self._unfolded(partition_dirs, MAX_LAYERS)

    def location(self) -> str:
        """Return the current snapshot's directory, or a glob pattern if it spans several."""
        return self._pattern([*self._kept(), self._required_write()])

    def read(self) -> DataFrame:
        return self.read_except(())

    def read_except(self, excluded_dirs: Collection[str]) -> DataFrame:
        return self._scan(
            [name for name in self.folders() if name not in excluded_dirs],
            self.schema(),
        )


class LoadTable(FolderTable):
    """An append-only table partitioned by load timestamp."""

    kind = "appended"

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append rows idempotently, skipping loads (``load_ts``) already stored or withdrawn."""
        if known_loads := self.loads() + self._withdrawn():
            df = df.filter(~is_in_timestamps("load_ts", known_loads))
        self._add(df, notes)

    def withdraw(self, load: int) -> None:
        """Permanently exclude a load by recording a tombstone. No data is rewritten."""
        if self.exists() and load not in self._withdrawn():
            self._add(
                empty_dataframe(self.spark, self.schema()),
                {"withdrawn": [*self._withdrawn(), load]},
            )

    def location(self) -> str | None:
        """Return a glob pattern for the directories of all loads, or None if there are none."""
        partition_dirs = self._folders(None)
        return self._pattern(partition_dirs) if partition_dirs else None

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a streaming micro-batch unless it is a replay. It may contain a partial load."""
        if batch_id > self.notes().get("batch_id", -1):
            self._add(df, {"batch_id": batch_id})

    def loads(self) -> list[int]:
        return sorted(set(map(_parse_partition_number, self._folders(None))))

    def read(self, loads: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions of the given loads."""
        return self._scan(self._folders(loads), self.schema())

    def read_before_batch(self, batch_id: int, loads: Collection[int]) -> DataFrame:
        """Read the given loads as they were before a micro-batch, even if it is being replayed."""
        partition_dirs, latest_dir = self._folders(loads), self.last_write()
        if self.notes().get("batch_id") == batch_id:
            partition_dirs = [
                name
                for name in partition_dirs
                if _parse_write_folder(name) != latest_dir
            ]
        return self._scan(partition_dirs, self.schema())

    def _withdrawn(self) -> list[int]:
        return self.notes().get("withdrawn", [])

    def _folders(self, loads: Collection[int] | None) -> list[str]:
        partition_dirs = self._folder.find(f"{_WRITE_GLOB}/{_PARTITION_COLUMN}=*")
        withdrawn_loads = self._withdrawn()
        active_dirs = [
            name
            for name in partition_dirs
            if _parse_partition_number(name) not in withdrawn_loads
        ]
        selected_dirs = [
            name
            for name in active_dirs
            if loads is None or _parse_partition_number(name) in loads
        ]
        committed_writes = set(
            filter(self._is_complete, set(map(_parse_write_folder, selected_dirs)))
        )
        return [
            name
            for name in selected_dirs
            if _parse_write_folder(name) in committed_writes
        ]

    def _add(self, df: DataFrame, notes: dict[str, Any]) -> None:
        self._write(
            self._admit(df).withColumn(_PARTITION_COLUMN, unix_micros("load_ts")), notes
        )

    def _admit(self, df: DataFrame) -> DataFrame:
        """Enforce the table's schema, since Parquet silently accepts mismatched columns or types."""
        if not self.exists():
            return df
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema()
        }
        if sorted(df.dtypes) != sorted(expected_types.items()):
            raise SchemaMismatchError(
                f"{self.path} has {expected_types}, not {dict(df.dtypes)}"
            )
        return df.select(*expected_types)


class WideningTable(LoadTable):
    """An append-only table with schema evolution: later loads may add columns and widen types."""

    def read(self, loads: Collection[int] | None = None) -> DataFrame:
        """Read each write with its own schema and conform it to the latest schema."""
        latest_schema = self.schema()
        schemas = {write_dir: self.schema(write_dir) for write_dir in self._writes()}
        dirs_by_schema = defaultdict(list)
        for name in self._folders(loads):
            dirs_by_schema[schemas[_parse_write_folder(name)]].append(name)
        dfs = [
            conform_to_schema(self._scan(names, schema), latest_schema)
            for schema, names in dirs_by_schema.items()
        ]
        return union_all(dfs or [empty_dataframe(self.spark, latest_schema)])

    def _admit(self, df: DataFrame) -> DataFrame:
        """Validate that the incoming schema is backward compatible with earlier loads."""
        incoming_types = dict(df.dtypes)
        for field in self.schema() if self.exists() else ():
            current_type = field.dataType.simpleString()
            promoted_types = {
                current_type.replace(narrow, wide) for narrow, wide in _TYPE_PROMOTIONS
            }
            if incoming_types.get(field.name) not in {current_type, *promoted_types}:
                raise SchemaMismatchError(
                    f"{self.path} needs {field.name} as {current_type} or wider"
                )
        return df


class KeyedTable(FolderTable):
    """A merge-on-read table: each key's rows come from the latest write containing that key.

    An update writes only the affected keys. Files are sorted by key, so a lookup can skip data
    outside the requested range of the first key column. Each key must have only a few rows.
    """

    kind = "keyed"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_layers: int = MAX_LAYERS,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self._max_layers = max(2, max_layers)
        if self.exists() and self._description(self.last_write())["kind"] != self.kind:
            raise SchemaMismatchError(f"{self.path} holds another kind of table")

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read all rows, or those matching a materialized DataFrame of leading key columns."""
        return self._newest([*self._kept(), self._required_write()], keys_df)

    def upsert(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame], **notes: Any
    ) -> None:
        """Merge rows into the table.

        ``df`` must be ready to store as is. ``merge_fn`` reduces its union with the matching stored
        rows; it must process each key independently and return at least one row per key.
        """
        if self.exists():
            df = materialize(df)
            df = merge_fn(self.read(df.select(*self.keys)).unionByName(df))
        self.replace_keys(df, **notes)

    def replace_keys(self, df: DataFrame, **notes: Any) -> None:
        """Replace all rows for the keys in ``df``, which becomes the table's latest write."""
        layers = [*self._kept(), self.last_write()] if self.exists() else []
        retained_layers = self._unfolded(layers, self._max_layers)
        if layers_to_compact := layers[len(retained_layers) :]:
            compacted_df = self._newest(layers_to_compact).repartitionByRange(
                *self.keys
            )
            retained_layers = [
                *retained_layers,
                self._write(
                    compacted_df.sortWithinPartitions(*self.keys), {}, retained_layers
                ),
            ]
        self._write(df.sortWithinPartitions(*self.keys), notes, retained_layers)

    def _newest(self, layers: list[str], keys_df: DataFrame | None = None) -> DataFrame:
        schema = self.schema()
        df = union_all(
            self._scan([layer], schema).withColumn("_layer", lit(index))
            for index, layer in enumerate(layers)
        )
        if keys_df is not None:
            first_key = col(self.keys[0])
            min_key, max_key = (
                bound[0].as_py()
                for bound in keys_df.agg(F.min(first_key), F.max(first_key)).toArrow()
            )
            df = df.filter(first_key.between(min_key, max_key)).join(
                keys_df, keys_df.columns, "left_semi"
            )
        if len(layers) > 1:
            layer_rank = rank().over(
                Window.partitionBy(*self.keys).orderBy(desc("_layer"))
            )
            df = df.withColumn("_age", layer_rank).filter("_age = 1")
        return df.select(*schema.names)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and can prune from joins."""
    null_row_df = spark.range(1).select(
        lit(None).cast(schema.toNullable()).alias("row")
    )
    return null_row_df.select("row.*").filter(lit(False))


def _parse_write_number(write_dir: str) -> int:
    return int(write_dir.split("-")[0])


def _parse_write_folder(relative_path: str) -> str:
    return relative_path.split("/")[0]


def _parse_partition_number(relative_path: str) -> int:
    return int(relative_path.split("=")[1])
