from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from touchline.llm.arrays import mix
from touchline.llm.blocks import Blocks, totals_by_key
from touchline.llm.shards import FAN_OUT, RequestType, _merge_requests, levels

REQUEST_DTYPE = np.dtype([("key", "u4"), ("count", "u4")])


@settings(deadline=None, database=None)
@given(st.integers(1, 2**32 - 1) | st.sampled_from([FAN_OUT, FAN_OUT + 1, FAN_OUT**3]))
def test_no_level_exceeds_fan_out(num_shards):
    spans = levels(num_shards)
    assert spans[-1] == 1 and (len(spans) == 1) == (num_shards <= FAN_OUT)
    assert all(
        child <= parent <= child * FAN_OUT
        for parent, child in pairwise([num_shards, *spans])
    )


def test_requests_merge_per_shard_without_count_overflow():
    request_type = RequestType(
        "counts", REQUEST_DTYPE, np.dtype("i8"), totals_by_key, "count", np.add
    )
    requests = np.array([(7, 1), (7, 2**31), (7, 4), (7, 2**31), (8, 3)], REQUEST_DTYPE)
    shard_ids, merged, inverse_indices = _merge_requests(
        request_type, np.array([9, 2, 9, 2, 9], np.uint32), requests
    )
    assert shard_ids.tolist() == [2, 9, 9]
    assert merged["count"][inverse_indices].tolist() == [5, 2**32 - 1, 5, 2**32 - 1, 3]


def test_hot_key_does_not_skew_shards(spark, relayed):
    response_dtype = np.dtype([("total", "i8"), ("shard_size", "i8")])

    def make_keys(id: int) -> np.ndarray:
        return np.array(
            [0, 1 + id % 50, 100 + id % 7, 200 + id % 11, 300 + id % 13, 1000 + id]
        )

    def build_requests(block):
        keys = make_keys(block.rows["id"][0].as_py())
        return mix(keys), np.array([(key, 1) for key in keys], REQUEST_DTYPE)

    def handle_requests(requests):
        totals = totals_by_key(requests)
        return np.array([(total, len(requests)) for total in totals], response_dtype)

    def build_response_table(block):
        routing_keys, requests = build_requests(block)
        responses = block.answers("load", routing_keys)
        columns = {name: responses[name].copy() for name in response_dtype.names}
        return pa.table({"key": requests["key"].astype(np.int64), **columns})

    blocks = Blocks.of(
        spark.range(600).withColumn("text", lit("x" * 99)), block_bytes=1
    )
    blocks_with_responses = blocks.consult(
        RequestType(
            "load", REQUEST_DTYPE, response_dtype, handle_requests, "count", np.add
        ),
        build_requests,
        60,
    )
    actual = blocks_with_responses.map(
        build_response_table, "key long, total long, shard_size long"
    ).collect()
    expected = Counter(key for id in range(600) for key in make_keys(id).tolist())
    assert len(actual) == expected.total() and all(
        row.total == expected[row.key] for row in actual
    )
    assert max(row.shard_size for row in actual) < 50
    rows_per_block = (
        blocks_with_responses.parcels.filter("topic = 'load'").groupBy("block").count()
    )
    assert rows_per_block.agg(F.max("count")).first()[0] <= 4
