"""Connected components for graphs made up of many small clusters."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.arrays import distinct
from touchline.llm.frames import store
from touchline.operators.graph import connected_components


def label_components(
    edges: DataFrame, num_edges: int, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return each node ``id`` in ``edges`` with its ``component``, the smallest reachable id.

    Each task first contracts its own bounded partition of the edges into star graphs. Spark then
    merges the stars across partitions, which takes fewer iterations than the raw edges would.
    """
    num_partitions = max(1, math.ceil(num_edges / edges_per_task))
    star_edges = edges.repartition(num_partitions).mapInArrow(
        _contract_edges, "id long, component long"
    )
    if num_partitions == 1:
        return star_edges
    star_edges = store(star_edges)
    components = connected_components(star_edges.select("id").distinct(), star_edges)
    return components.selectExpr("node AS id", "component")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    ids, _, endpoints = distinct(
        np.hstack([np.zeros((2, 0), np.int64), *edges]).ravel()
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pa.record_batch([ids, ids[roots]], ["id", "component"])
