"""Join corpus-wide aggregates onto document blocks of a few megabytes each.

Some operators need a corpus-wide statistic, such as a count, for nearly every word. One Spark row
per word would shuffle many times the size of the corpus. Instead, documents are stored in blocks,
each block requests each of its distinct keys once, and the requests are packed into a few
compressed rows. Spark groups the requests by key shard, then groups the responses by block.

A task holds one block or roughly one shard in memory at a time. Duplicate requests are
pre-aggregated, so even a hot key present in every block adds a bounded number of records to its
shard.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from touchline.llm.arrays import reduce_over_runs, mark_run_starts
from touchline.llm.frames import store, store_with_metrics
from touchline.llm.shards import (
    REQUEST_SCHEMA,
    RequestType,
    sort_by_shard,
    levels,
    process_requests,
    build_requests,
    unpack_payloads,
)
from touchline.llm.texts import split_batches
from touchline.scratch import scratch_scope

BLOCK_BYTES = 2 * 2**20
KEYS_PER_SHARD = 2**21

_DOCUMENTS = "documents"
_COUNTS = "counts"
_COUNT_REQUEST_DTYPE = np.dtype([("key", "u4"), ("count", "u4")])
_COUNT_RESPONSE_DTYPE = np.dtype("u4")


class Block:
    """Task-local view of one block: its ``rows`` and the responses to its requests so far."""

    def __init__(self, parcels: pa.Table, topics: dict[str, tuple[int, np.dtype]]):
        self._parcels, self._topics = parcels, topics
        (documents,) = self._payloads(_DOCUMENTS).to_pylist()
        self.number = parcels["block"][0].as_py()
        self.rows = pa.ipc.open_stream(documents).read_next_batch()

    def answers(self, topic: str, routing_hashes: np.ndarray) -> np.ndarray:
        """Return the responses in request order, given the routing hashes the requests used."""
        num_shards, dtype = self._topics[topic]
        responses = np.empty(len(routing_hashes), dtype)
        if len(routing_hashes):
            shard_responses = unpack_payloads(self._payloads(topic), dtype)
            responses[sort_by_shard(routing_hashes, num_shards)[0]] = np.concatenate(
                shard_responses
            )
        return responses

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count of each hash this block passed to ``Blocks.count``."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return self.answers(_COUNTS, unique_hashes)[inverse]

    def _payloads(self, topic: str) -> pa.ChunkedArray:
        topic_rows = self._parcels.filter(pc.equal(self._parcels["topic"], topic))
        return topic_rows["payload"].take(pc.sort_indices(topic_rows["shard"]))


@dataclass(frozen=True)
class Blocks:
    """Materialized blocks of whole rows and the responses to their requests, keyed by topic.

    Functions that receive a ``Block`` must depend only on that block.
    """

    parcels: DataFrame
    text_bytes: int
    topics: dict[str, tuple[int, np.dtype]]

    @classmethod
    def of(cls, df: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Materialize rows in blocks of about ``block_bytes`` of ``text``, without a shuffle."""

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_block_id = TaskContext.get().partitionId() << 32
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            for block_id, batch in enumerate(
                split_batches(batches, block_bytes), first_block_id
            ):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch)
                record = {
                    "block": block_id,
                    "shard": 0,
                    "payload": sink.getvalue().to_pybytes(),
                }
                yield pa.RecordBatch.from_pylist(
                    [record | {"bytes": batch["text"].nbytes}]
                )

        blocks_df = df.mapInArrow(
            serialize_blocks, "block long, shard long, payload binary, bytes long"
        )
        stored_df, metrics = store_with_metrics(blocks_df, bytes=F.sum("bytes"))
        payloads_df = stored_df.drop("bytes").withColumn("topic", lit(_DOCUMENTS))
        return cls(payloads_df, metrics["bytes"] or 0, {})

    def map(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to every block and return the resulting rows."""
        topics = self.topics

        def apply_to_block(parcels: pa.Table) -> pa.Table:
            return func(Block(parcels, topics))

        def apply_to_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield from apply_to_block(pa.table(batch.slice(i, 1))).to_batches()

        if not topics:
            return self.parcels.mapInArrow(apply_to_partition, schema)
        return self.parcels.groupBy("block").applyInArrow(apply_to_block, schema)

    def consult(
        self,
        request_type: RequestType,
        request_fn: Callable[[Block], tuple[np.ndarray, np.ndarray]],
        num_shards: float,
    ) -> "Blocks":
        """Process every block's requests and return the blocks with the responses attached.

        Args:
            request_fn: Returns routing hashes and one request per hash. Requests with equal
                hashes are routed to the same shard.
        """
        num_shards = max(1, math.ceil(num_shards))
        span, *remaining_levels = levels(num_shards)

        def route_requests(block: Block) -> pa.Table:
            routing_hashes, requests = request_fn(block)
            order, shard_ids = sort_by_shard(routing_hashes, num_shards)
            return build_requests(block.number, shard_ids, requests.take(order), span)

        with scratch_scope(self.parcels.sparkSession) as persist:
            responses_df = persist(
                process_requests(
                    self.map(route_requests, REQUEST_SCHEMA),
                    request_type,
                    remaining_levels,
                )
            )
        payloads_df = responses_df.toDF("block", "shard", "payload").withColumn(
            "topic", lit(request_type.name)
        )
        return replace(
            self,
            parcels=self.parcels.union(payloads_df),
            topics={
                **self.topics,
                request_type.name: (num_shards, request_type.answer_type),
            },
        )

    def count(
        self, hash_fn: Callable[[Block], np.ndarray], expected_keys: float
    ) -> "Blocks":
        """Count about ``expected_keys`` 64-bit hashes across the corpus, for ``Block.counts``.

        Only 32 bits distinguish hashes within a shard, so collisions inflate about one count in
        2,000. Counts are never underestimated, and equal hashes get the same count. Counts
        saturate at 2**32 - 1.
        """

        def build_count_requests(block: Block) -> tuple[np.ndarray, np.ndarray]:
            unique_hashes, counts = np.unique(hash_fn(block), return_counts=True)
            requests = np.empty(len(unique_hashes), _COUNT_REQUEST_DTYPE)
            requests["key"], requests["count"] = unique_hashes >> 32, counts
            return unique_hashes, requests

        def sum_counts(requests: np.ndarray) -> np.ndarray:
            return np.minimum(
                totals_by_key(requests), np.iinfo(_COUNT_RESPONSE_DTYPE).max
            )

        request_type = RequestType(
            _COUNTS,
            _COUNT_REQUEST_DTYPE,
            _COUNT_RESPONSE_DTYPE,
            sum_counts,
            "count",
            np.add,
        )
        return self.consult(
            request_type, build_count_requests, expected_keys / KEYS_PER_SHARD
        )


def totals_by_key(records: np.ndarray) -> np.ndarray:
    """Return, for each record, the sum of ``count`` over all records with the same ``key``."""
    order = np.argsort(records["key"])
    is_run_start = mark_run_starts(records["key"][order])
    totals = np.empty(len(records), np.int64)
    totals[order] = reduce_over_runs(
        np.add, records["count"][order].astype(np.int64), is_run_start
    )
    return totals
