"""Run context shared by all warehouse steps."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from touchline.sources.feeds import Feeds
from touchline.sources.schemas import Feed
from touchline.sources.warehouse import Warehouse

# The provider that silver rows are attributed to, unless a run overrides it.
SOURCE_LABEL = "football-data.org"


class OutOfOrderError(ValueError):
    """Raised when a load is older than one already processed, or would skip a pending one."""


@dataclass(frozen=True)
class PipelineRun:
    """Context for ingesting one or more loads into a warehouse."""

    feeds: Feeds
    warehouse: Warehouse
    source_label: str = SOURCE_LABEL
    planned_loads: Mapping[str, list[int]] | None = None

    @classmethod
    def of_all_loads(
        cls,
        spark: SparkSession,
        input_root: str,
        warehouse_root: str | None = None,
        source_label: str = SOURCE_LABEL,
    ) -> Self:
        return cls(
            Feeds(spark, input_root), Warehouse(spark, warehouse_root), source_label
        )

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def loads(self, feed: Feed) -> list[int]:
        """Return the loads of this run in which the feed has documents, oldest first."""
        if self.planned_loads is None:
            return self.feeds.loads(feed)
        return self.planned_loads[feed.name]


@dataclass(frozen=True, kw_only=True)
class RollbackRun(PipelineRun):
    """A run that rolls back one ``load``. Its ``feeds`` cover all remaining loads."""

    load: int
    withdrawn: Feeds
