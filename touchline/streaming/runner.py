"""Read input tables as streams and run streaming queries that write to the warehouse.

No stream uses a watermark, because documents can arrive months late and none may be dropped.
Instead, each job is idempotent and its result is independent of row order and batch boundaries.
This gives exactly-once results when restarting from a checkpoint.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.scratch import scratch_scope
from touchline.session import small_splits
from touchline.sources.feeds import document_schema
from touchline.sources.filesystem import escape_glob
from touchline.sources.schemas import Feed
from touchline.sources.tables import MAX_LAYERS, KeyedTable
from touchline.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamOptions:
    """Source, trigger and storage options for a streaming job.

    Attributes:
        files_per_batch: Maximum number of files read from each input table per micro-batch.
        poll_interval: Processing-time trigger interval, e.g. ``"1 minute"``. If set, the job keeps
            polling for new files. By default it processes the available files and returns.
        max_layers: Number of change batches a table accumulates before compacting some of them.
    """

    files_per_batch: int = 1000
    poll_interval: str | None = None
    max_layers: int = MAX_LAYERS

    def table(self, warehouse: Warehouse, name: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(
            warehouse.spark, warehouse.path("live", name), keys, self.max_layers
        )

    def read(
        self, spark: SparkSession, root: str, table_name: str, schema: StructType
    ) -> DataFrame:
        # Use a glob so the path matches both single-file tables and directories of files.
        pattern = f"{escape_glob(root.rstrip('/'))}/{{{table_name}.parquet}}"
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default, Spark skips newly arrived files whose modification time is over a week old.
        return reader.option("maxFileAge", "36500d").parquet(pattern)

    def documents(
        self, spark: SparkSession, root: str, feed: Feed, field_paths: Iterable[str]
    ) -> DataFrame:
        return self.read(spark, root, feed.table, document_schema(feed, field_paths))

    def run(
        self,
        stream: DataFrame,
        warehouse: Warehouse,
        checkpoint_name: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its id, resuming from the checkpoint."""

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(warehouse.spark):
                process_batch(batch_df, batch_id)

        writer = stream.writeStream.foreachBatch(process_batch_with_cleanup)
        writer = writer.option(
            "checkpointLocation", warehouse.path("checkpoints", checkpoint_name)
        )
        if self.poll_interval:
            writer = writer.trigger(processingTime=self.poll_interval)
        else:
            writer = writer.trigger(availableNow=True)
        # A streaming query retains the session configuration it was started with.
        with small_splits(warehouse.spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


DEFAULT_OPTIONS = StreamOptions()
