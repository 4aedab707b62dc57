"""Shuffle queries to the shards that handle them, and responses back to their senders.

All queries from one sender to one receiver are batched into a single compressed request row. With
very many shards, these batches would shrink to one query each, and a key present in every sender
would skew its shard. In that case the queries go through tree aggregation: a relay collects the
queries from a subset of senders for a range of shards, deduplicates them, and forwards them to
narrower ranges. This bounds each task's fan-in and fan-out regardless of corpus size, at the cost
of one more shuffle in each direction per tree level.
"""

import math
from collections.abc import Callable, Iterable
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from touchline.llm.arrays import mix, sizes_to_offsets, mark_run_starts
from touchline.llm.frames import store

# Maximum number of receivers per sender, and roughly the number of senders per receiver.
FAN_OUT = 1024

_REPLY_SCHEMA = "sender long, receiver long, payload binary"
REQUEST_SCHEMA = f"{_REPLY_SCHEMA}, addresses binary"
_INDEX_DTYPE = np.dtype("u4")


class RequestType(NamedTuple):
    """A request type. The ``answer`` handler takes all of a shard's queries and responds to each.

    Queries that differ only in the field named by ``pooled`` must get the same response, and that
    response must not change if they are first aggregated into one query with ``pool``.
    """

    name: str
    question_type: np.dtype
    answer_type: np.dtype
    answer: Callable[[np.ndarray], np.ndarray]
    pooled: str
    pool: np.ufunc


def levels(num_shards: int) -> list[int]:
    """Return the number of shards per receiver at each tree level, which is 1 at the last level."""
    depth = next(depth for depth in count(1) if FAN_OUT**depth >= num_shards)
    branching_factor = min(FAN_OUT, math.ceil(num_shards ** (1 / depth)))
    return [branching_factor**level for level in reversed(range(depth))]


def sort_by_shard(
    shard_keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort hashed keys by shard, and the sorted shard ids."""
    addresses = (shard_keys.astype(np.uint32) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(addresses, kind="stable")
    return order, addresses[order]


def build_requests(
    sender: int, addresses: np.ndarray, queries: np.ndarray, span: int
) -> pa.Table:
    """Batch queries, which must be sorted by shard, into one request per range of ``span`` shards.

    Each range has as many receivers as shards, and a hash of the sender selects one of them.
    """
    batch_starts = np.flatnonzero(mark_run_starts(addresses // span))
    salt = mix(np.array([sender])).item() % span
    return pa.table(
        {
            "sender": np.full(len(batch_starts), sender, np.int64),
            "receiver": addresses[batch_starts].astype(np.int64) // span * span + salt,
            "payload": _pack_payloads(np.split(queries, batch_starts)[1:]),
            "addresses": (
                _pack_payloads(
                    np.split(addresses.astype(_INDEX_DTYPE), batch_starts)[1:]
                )
                if span > 1
                else pa.nulls(len(batch_starts), pa.binary())
            ),
        }
    )


def process_requests(
    requests_df: DataFrame, request_type: RequestType, spans: list[int]
) -> DataFrame:
    """Route requests through the remaining tree levels and materialize one response row for each."""

    def handle_requests(requests: pa.Table) -> pa.Table:
        batches = unpack_payloads(requests["payload"], request_type.question_type)
        responses = request_type.answer(np.concatenate(batches)).astype(
            request_type.answer_type, copy=False
        )
        return _split_by_request(requests, batches, "payload", responses)

    def relay_requests(requests: pa.Table) -> pa.Table:
        batches = unpack_payloads(requests["payload"], request_type.question_type)
        addresses = np.concatenate(unpack_payloads(requests["addresses"], _INDEX_DTYPE))
        addresses, queries, inverse = _merge_requests(
            request_type, addresses, np.concatenate(batches)
        )
        forwarded = build_requests(
            requests["receiver"][0].as_py(), addresses, queries, spans[0]
        )
        index_maps = _split_by_request(requests, batches, "places", inverse)
        return pa.concat_tables([forwarded, index_maps], promote_options="default")

    def relay_responses(index_maps: pa.Table, response_rows: pa.Table) -> pa.Table:
        sorted_payloads = response_rows.sort_by("receiver")["payload"]
        responses = np.concatenate(
            unpack_payloads(sorted_payloads, request_type.answer_type)
        )
        payloads = _pack_payloads(
            responses[idx]
            for idx in unpack_payloads(index_maps["places"], _INDEX_DTYPE)
        )
        return index_maps.select(["sender", "receiver"]).append_column(
            "payload", payloads
        )

    by_receiver = requests_df.groupBy("receiver")
    if not spans:
        return store(by_receiver.applyInArrow(handle_requests, _REPLY_SCHEMA))
    # Materialize index maps and forwarded requests together so a task retry cannot mismatch them.
    relayed_df = store(
        by_receiver.applyInArrow(relay_requests, f"{REQUEST_SCHEMA}, places binary")
    )
    index_maps_df = relayed_df.filter("places IS NOT NULL").select(
        "sender", "receiver", "places"
    )
    responses_df = process_requests(
        relayed_df.filter("places IS NULL").drop("places"), request_type, spans[1:]
    )
    by_relay = index_maps_df.groupBy("receiver").cogroup(responses_df.groupBy("sender"))
    return store(by_relay.applyInArrow(relay_responses, _REPLY_SCHEMA))


def unpack_payloads(payloads: pa.ChunkedArray, dtype: np.dtype) -> list[np.ndarray]:
    """Decompress each payload into an array of records."""
    byte_planes = (
        np.frombuffer(zstandard.decompress(payload.as_py()), np.uint8)
        for payload in payloads
    )
    return [
        planes.reshape(dtype.itemsize, -1).T.flatten().view(dtype)
        for planes in byte_planes
    ]


def _pack_payloads(batches: Iterable[np.ndarray]) -> pa.Array:
    """Compress each batch after transposing its records into byte planes (byte stream split)."""
    byte_planes = (
        batch.view(np.uint8).reshape(len(batch), -1).T.tobytes() for batch in batches
    )
    return pa.array(
        [zstandard.compress(planes, 1) for planes in byte_planes], pa.binary()
    )


def _split_by_request(
    requests: pa.Table, batches: list[np.ndarray], name: str, values: np.ndarray
) -> pa.Table:
    """Split per-query values into one payload per request, in a column called ``name``."""
    payloads = _pack_payloads(
        np.split(values, sizes_to_offsets([len(batch) for batch in batches])[1:-1])
    )
    return requests.select(["sender", "receiver"]).append_column(name, payloads)


def _merge_requests(
    request_type: RequestType, addresses: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted shard ids, their aggregated queries, and each input's index into them.

    Sorting by hash makes duplicates adjacent, but equality is checked on the raw bytes.
    """
    keys = queries.copy()
    keys[request_type.pooled] = 0
    key_bytes = keys.view(np.uint8).reshape(len(keys), -1)
    key_words = np.pad(key_bytes, ((0, 0), (0, -keys.itemsize % 8))).view(np.uint64).T
    hashes = reduce(lambda acc, word: mix(acc + word), key_words, np.uint64(0))
    order = np.argsort(addresses.astype(np.uint64) << 32 | hashes >> 32)
    is_run_start = mark_run_starts(addresses[order], *key_words[:, order])

    merged = queries[order[is_run_start]]
    inverse = np.empty(len(order), _INDEX_DTYPE)
    aggregated = request_type.pool.reduceat(
        queries[request_type.pooled][order], np.flatnonzero(is_run_start)
    )
    merged[request_type.pooled] = np.minimum(
        aggregated, np.iinfo(queries.dtype[request_type.pooled]).max
    )
    inverse[order] = np.cumsum(is_run_start) - 1
    return addresses[order[is_run_start]], merged, inverse
