"""Manage the directories and catalog tables under a warehouse root."""

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.operators.layout import cluster_by_columns, recluster
from touchline.scratch import scratch_path
from touchline.session import small_splits
from touchline.sources.filesystem import Folder, escape_glob
from touchline.sources.tables import (
    METADATA_FILE,
    FolderTable,
    LoadTable,
    SnapshotTable,
    empty_dataframe,
)

_RETIRED = "retired"


class CatalogTable(SnapshotTable):
    """A snapshot table registered in the catalog so that SQL can query it by name.

    The entry is an external table pointing at the current snapshot. The files are the source of
    truth: a missing or stale entry, e.g. in a new session or after a crash, is fixed on first use.
    """

    def __init__(self, spark: SparkSession, path: str, name: str):
        super().__init__(spark, path)
        self.name = name
        self._registered_location: str | None = None

    def create_if_absent(self, schema: StructType) -> None:
        """Register the existing table, or an empty one with ``schema`` if none has been written."""
        if self.exists():
            self._register(self.location(), self.schema())
        else:
            self._register(self._folder.make_folder("empty"), schema)

    def replace(
        self,
        df: DataFrame,
        split_by: Column | None = None,
        keep: Sequence[str] = (),
        **notes: Any,
    ) -> None:
        super().replace(df, split_by, keep, **notes)
        self._register(self.location(), self.schema())

    def read(self) -> DataFrame:
        if not self.exists() and self.spark.catalog.tableExists(self.name):
            return empty_dataframe(self.spark, self.spark.table(self.name).schema)
        self._register(self.location(), self.schema())
        return self.spark.table(self.name)

    def _register(self, location: str, schema: StructType) -> None:
        if location == self._registered_location:
            return
        is_registered = self.spark.catalog.tableExists(self.name)
        if is_registered and self.spark.table(self.name).schema == schema:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_quote_literal(location)}"
            )
        else:
            if is_registered:
                self.spark.sql(f"DROP TABLE {self.name}")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toDDL()}) USING parquet "
                f"OPTIONS (recursiveFileLookup true) LOCATION {_quote_literal(location)}"
            )
        self._registered_location = location


class PublishedTable:
    """A plain Parquet directory at ``<root>/gold/<name>`` that any Parquet reader can consume.

    New data is staged as a draft. Once it is committed, the old directory is archived and the
    draft is moved into place. To recover from a failure between the two moves, publish again.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = name
        self.path = f"{root}/gold/{name}"
        self._root = Folder(spark, root)
        self._drafts = SnapshotTable(spark, f"{root}/drafts/{name}")
        self._description = f"gold/{name}/{METADATA_FILE}"

    def exists(self) -> bool:
        return self._root.has(self._description)

    def notes(self) -> dict[str, Any]:
        if not self.exists():
            return self._drafts.notes()
        return self._root.read_json(self._description)["notes"]

    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"no table has been published to {self.path}")
        return StructType.fromJson(self._root.read_json(self._description)["schema"])

    def replace(self, df: DataFrame, **notes: Any) -> None:
        self._drafts.replace(df, **notes)
        if self._root.has(f"gold/{self.name}"):
            self._root.move(
                f"gold/{self.name}", f"{_RETIRED}/{self.name}/{uuid.uuid4().hex}"
            )
        self._root.move(
            f"drafts/{self.name}/{self._drafts.last_write()}", f"gold/{self.name}"
        )

    def read(self) -> DataFrame:
        """Read the published data. The DataFrame is valid only until the table is republished."""
        return self.spark.read.schema(self.schema()).parquet(self.path)


class Warehouse:
    """Tables stored at ``<root>/<zone>/<name>``. The root defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        # Use a full URI, because the catalog resolves relative paths against its own directory.
        self.root = Folder(spark, root or scratch_path(spark, "warehouse")).path
        if escape_glob(self.root) != self.root:
            raise ValueError(
                f"Spark would read the warehouse root {self.root} as a glob pattern"
            )
        # One database per root, so that several warehouses can share a catalog.
        self.database = (
            f"touchline_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self._catalog_tables: dict[str, CatalogTable] = {}

    def path(self, zone: str, name: str) -> str:
        return f"{self.root}/{zone}/{name}"

    def snapshot(
        self, zone: str, name: str, max_file_rows: int | None = None
    ) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(zone, name), max_file_rows)

    def appended(
        self, zone: str, name: str, max_file_rows: int | None = None
    ) -> LoadTable:
        return LoadTable(self.spark, self.path(zone, name), max_file_rows)

    def published(self, name: str) -> PublishedTable:
        return PublishedTable(self.spark, self.root, name)

    def catalog(self, name: str) -> CatalogTable:
        if name not in self._catalog_tables:
            self._create_database(self.database, "catalog")
            table = CatalogTable(
                self.spark, self.path("catalog", name), f"{self.database}.{name}"
            )
            self._catalog_tables.setdefault(name, table)
        return self._catalog_tables[name]

    def expose(
        self, database: str, name: str, location: str | None, schema: StructType
    ) -> None:
        """Create or replace a catalog view over Parquet directories, without copying data.

        Because it is a view, each query sees the files present at query time. If ``location`` is
        None, the view is empty.
        """
        if location:
            columns = ", ".join(map(_quote_identifier, schema.names))
            query = f"SELECT {columns} FROM parquet.{_quote_identifier(location)}"
        else:
            query = f"SELECT inline(CAST(array() AS ARRAY<{schema.simpleString()}>))"
        self._create_database(
            database, "catalog" if database == self.database else "views"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{name} AS {query}"
        )

    def publish(
        self,
        table: CatalogTable,
        target_name: str,
        cluster_by: str | None = None,
        derived_columns: Mapping[str, Column] | None = None,
    ) -> None:
        """Copy a catalog table to the gold zone, unless this version is already published.

        With ``cluster_by``, the output files cover disjoint ranges of that column. The file count
        follows the ``max_files`` recorded by compaction if present, and otherwise the table's size.
        """
        target_table = self.published(target_name)
        source_version = table.last_write() or "empty"
        if (
            not target_table.exists()
            or target_table.notes().get("copy_of") != source_version
        ):
            df = table.read()
            max_files = table.notes().get("max_files")
            if cluster_by and max_files:
                df = cluster_by_columns(df, [cluster_by], max_files, derived_columns)
            elif cluster_by and table.exists():
                df = recluster(df, cluster_by, derived_columns)
            with small_splits(self.spark):
                target_table.replace(df, copy_of=source_version)

    def set_aside(
        self, name: str, rejected_df: DataFrame, zone: str = "rejects"
    ) -> None:
        """Quarantine rejected rows once per load, rebalancing to avoid small files."""
        self.appended(zone, name).append(rejected_df.hint("rebalance", "load_ts"))

    def obsolete_folders(self) -> list[str]:
        """List directories that no table references. Deletion is left to the warehouse owner."""
        root = Folder(self.spark, self.root)
        obsolete_dirs = [
            path
            for table_dir in root.find("*/*")
            for path in FolderTable(self.spark, f"{self.root}/{table_dir}").obsolete()
        ]
        return obsolete_dirs + [
            f"{self.root}/{retired_dir}" for retired_dir in root.find(f"{_RETIRED}/*/*")
        ]

    def _create_database(self, name: str, subdir: str) -> None:
        location = _quote_literal(f"{self.root}/{subdir}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {location}"
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
