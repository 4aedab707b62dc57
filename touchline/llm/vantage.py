"""Cosine nearest-neighbour search using one vantage-point tree per shard of the vectors.

On unit vectors the largest cosine is the smallest Euclidean distance, which obeys the triangle
inequality (Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric
Spaces", 1993). Each block of queries is run against every tree, and Spark merges the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    expr,
    pmod,
    row_number,
    size,
    xxhash64,
)

from touchline.llm.arrays import sizes_to_offsets, concat_ranges
from touchline.llm.frames import store
from touchline.operators.joins import lookup_join

# Rounding tolerances for cosines and the distances derived from them, so ties are never pruned.
_COSINE_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-6

_CANDIDATES = 8
_SENTINEL_ID = np.iinfo(np.int64).max
_TREE_SCHEMA = (
    "dimensions int, part long, vectors array<double>, copies array<long>, ids array<long>, "
    "nodes array<long>, radii array<double>"
)


@dataclass(frozen=True)
class VantageIndex:
    """Materialized ``trees``, one per row, and the number of ``shards`` per vector length.

    Rows are excluded from both indexing and querying if their id is null or their vector is null,
    empty, zero, or contains a null or non-finite component. Only vectors of equal length are
    compared. Duplicate ids keep the greatest vector. Empty input gives an empty result.
    """

    trees: DataFrame
    shards: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        shard_values: int = 2**19,
        leaf_size: int = 64,
    ) -> "VantageIndex":
        """Index every row, in shards of about ``shard_values`` vector components."""

        def build_tree(shard: pa.Table) -> pa.Table:
            tree = _Tree.build(*_extract_ids_and_vectors(shard), leaf_size)
            fields = {name: [values.ravel()] for name, values in tree._asdict().items()}
            return pa.table(
                {name: shard[name][:1] for name in ("dimensions", "part")} | fields
            )

        vectors_df, shard_counts_df = _assign_partitions(
            df, id_column, vector_column, shard_values
        )
        return cls(
            store(
                vectors_df.groupBy("dimensions", "part").applyInArrow(
                    build_tree, _TREE_SCHEMA
                )
            ),
            shard_counts_df,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        relax: float = 1.0,
        exclude_own: bool = True,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        block_values: int = 2**19,
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` of the top ``k`` matches.

        Ties go to the smaller id. Scores are double-precision cosine similarities of the input
        vectors.

        Args:
            relax: Approximation factor. A branch is pruned unless it could contain a vector this
                many times closer than the current k-th neighbour. At 1 the search is exact.
            exclude_own: Exclude the indexed row that has the same id as the query.
            block_values: Approximate number of vector components per block of queries. The queries
                in a block traverse a tree together.
        """
        if k < 1 or relax < 1:
            raise ValueError("k and relax must be at least 1")

        def search_tree(tree_row: pa.Table, query_block: pa.Table) -> pa.Table:
            ids, vectors = _extract_ids_and_vectors(query_block)
            return _BatchTreeSearch(
                _Tree.load(tree_row), ids, vectors, k, exclude_own
            ).run(relax)

        queries_df, block_counts_df = _assign_partitions(
            queries, id_column, vector_column, block_values
        )
        trees_df = lookup_join(self.trees, block_counts_df, ["dimensions"], "inner")
        trees_df = trees_df.withColumns(
            {"shard": col("part"), "block": _explode_partitions()}
        )
        queries_df = lookup_join(queries_df, self.shards, ["dimensions"], "inner")
        queries_df = queries_df.withColumns(
            {"shard": _explode_partitions(), "block": col("part")}
        )
        group_keys = ("dimensions", "shard", "block")
        candidates_df = (
            trees_df.groupBy(*group_keys)
            .cogroup(queries_df.groupBy(*group_keys))
            .applyInArrow(search_tree, "query_id long, vec_id long, score double")
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        ranked_df = candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked_df.filter(col("rank") <= k)


def _assign_partitions(
    df: DataFrame, id_column: str, vector_column: str, values_per_partition: int
) -> tuple[DataFrame, DataFrame]:
    """Return valid rows hashed by id into a ``part``, and the ``parts`` count per vector length."""
    valid_df = store(
        df.select(
            col(id_column).cast("long").alias("id"),
            col(vector_column).cast("array<double>").alias("vector"),
        )
        .filter("id IS NOT NULL AND exists(vector, x -> x != 0)")
        .filter("forall(vector, x -> abs(x) < double('inf'))")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("dimensions", size("vector"))
    )
    num_partitions = ceil(F.sum("dimensions") / values_per_partition).alias("parts")
    counts_df = store(valid_df.groupBy("dimensions").agg(num_partitions))
    joined_df = lookup_join(valid_df, counts_df, ["dimensions"], "inner")
    return (
        joined_df.withColumn("part", pmod(xxhash64("id"), "parts")).drop("parts"),
        counts_df,
    )


def _explode_partitions() -> Column:
    return explode(expr("sequence(0L, parts - 1)"))


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), components.reshape(len(table), -1)


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and their norms, scaled by powers of two to avoid overflow when squaring."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class _Tree(NamedTuple):
    """Distinct vectors in tree order. Each maps to ``copies`` entries of ``ids``, sorted ascending.

    A node is (start, end, inner child): its range of vectors and the index of its inner child. The
    outer child is the next node after the inner one. Leaves have a child index of 0. In other
    nodes, the first vector is the vantage point and the node's radius splits the rest.
    """

    vectors: np.ndarray
    copies: np.ndarray
    ids: np.ndarray
    nodes: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> "_Tree":
        distinct, inverse_idx, counts = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        scaled, norms = _rescale_vectors(distinct)
        unit_vectors = scaled / norms[:, None]
        order = np.arange(len(distinct))
        rng = np.random.default_rng(0)
        nodes, radii = [[0, len(order), 0]], []
        for node in nodes:
            start, end, _ = node
            if end - start <= max(leaf_size, 2):
                radii.append(0.0)
                continue
            # Choose the candidate with the highest distance variance as the vantage point.
            candidates = rng.integers(start, end, _CANDIDATES)
            variances = _cosine_to_distance(
                unit_vectors[order[candidates]] @ unit_vectors[order[start:end]].T
            ).var(axis=1)
            vantage_idx = candidates[variances.argmax()]
            order[[start, vantage_idx]] = order[[vantage_idx, start]]
            remaining = order[start + 1 : end]
            distances = _cosine_to_distance(
                unit_vectors[remaining] @ unit_vectors[order[start]]
            )
            distance_order = np.argsort(distances, kind="stable")
            mid = len(remaining) // 2
            order[start + 1 : end] = remaining[distance_order]
            radii.append(distances[distance_order[mid]])
            node[2] = len(nodes)
            nodes += [[start + 1, start + 1 + mid, 0], [start + 1 + mid, end, 0]]
        id_order = np.lexsort((ids, np.argsort(order)[inverse_idx]))
        return cls(
            distinct[order],
            counts[order],
            ids[id_order],
            np.array(nodes),
            np.array(radii),
        )

    @classmethod
    def load(cls, row: pa.Table) -> "_Tree":
        vectors, counts, ids, nodes, radii = (
            row[name][0].values.to_numpy() for name in cls._fields
        )
        return cls(
            vectors.reshape(len(counts), -1), counts, ids, nodes.reshape(-1, 3), radii
        )


class _BatchTreeSearch:
    """Searches one tree for a block of queries, using one matrix product per node visit."""

    def __init__(
        self,
        tree: _Tree,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        exclude_own: bool,
    ):
        self.tree = tree
        self.ids = ids
        self.k = k
        self.exclude_own = exclude_own
        self.vectors, self.norms = _rescale_vectors(tree.vectors)
        self.queries, self.query_norms = _rescale_vectors(queries)
        self.units = self.vectors / self.norms[:, None]
        self.query_units = self.queries / self.query_norms[:, None]
        self.first_ids = sizes_to_offsets(tree.copies)
        self.best_scores = np.full((len(ids), k), -np.inf)
        self.best_ids = np.full((len(ids), k), _SENTINEL_ID)

    def run(self, relax: float) -> pa.Table:
        """Descend to each query's leaf, then backtrack through skipped branches, deepest first."""
        stack = sorted(self._descend(), key=lambda branch: branch[0])
        while stack:
            node, query_idx, lower_bounds = stack.pop()
            in_range = (
                lower_bounds * relax
                <= _cosine_to_distance(self.best_scores[query_idx, -1])
                + _DISTANCE_TOLERANCE
            )
            query_idx = query_idx[in_range]
            lower_bounds = lower_bounds[in_range]
            inner_child, margins = self._visit(node, query_idx)
            if inner_child and len(query_idx):
                stack.append(
                    (inner_child + 1, query_idx, np.maximum(lower_bounds, -margins))
                )
                stack.append(
                    (inner_child, query_idx, np.maximum(lower_bounds, margins))
                )

        row_idx, rank_idx = np.nonzero(self.best_scores > -np.inf)
        columns = [
            self.ids[row_idx],
            self.best_ids[row_idx, rank_idx],
            self.best_scores[row_idx, rank_idx],
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    def _descend(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each node with the queries that skipped it and their distance lower bounds."""
        stack = [(0, np.arange(len(self.ids)))]
        while stack:
            node, query_idx = stack.pop()
            inner_child, margins = self._visit(node, query_idx)
            if inner_child and len(query_idx):
                for child_offset, mask in enumerate((margins < 0, margins >= 0)):
                    stack.append((inner_child + child_offset, query_idx[mask]))
                    yield inner_child + 1 - child_offset, query_idx[mask], np.abs(
                        margins[mask]
                    )

    def _visit(self, node: int, query_idx: np.ndarray) -> tuple[int, np.ndarray]:
        """Update the top k from a node. Return its inner child and query distances minus radius."""
        start, end, inner_child = self.tree.nodes[node]
        cosines = (
            self.query_units[query_idx]
            @ self.units[start : start + 1 if inner_child else end].T
        )
        row_idx, col_idx = np.nonzero(
            cosines >= self.best_scores[query_idx, -1:] - _COSINE_TOLERANCE
        )
        if len(row_idx):
            self._offer(query_idx[row_idx], start + col_idx)
        return inner_child, _cosine_to_distance(cosines[:, 0]) - self.tree.radii[node]

    def _offer(self, query_idx: np.ndarray, vector_idx: np.ndarray) -> None:
        # Unlike a matrix product, this gives equal vectors the same score regardless of position.
        dot_products = (self.queries[query_idx] * self.vectors[vector_idx]).sum(axis=1)
        scores = dot_products / (self.query_norms[query_idx] * self.norms[vector_idx])
        id_counts = np.minimum(self.tree.copies[vector_idx], self.k + 1)
        ids = self.tree.ids[concat_ranges(self.first_ids[vector_idx], id_counts)]
        query_idx = np.repeat(query_idx, id_counts)
        scores = np.repeat(scores, id_counts)
        if self.exclude_own:
            scores[ids == self.ids[query_idx]] = -np.inf

        updated_idx, candidate_counts = np.unique(query_idx, return_counts=True)
        query_idx = np.concatenate([query_idx, np.repeat(updated_idx, self.k)])
        scores = np.concatenate([scores, self.best_scores[updated_idx].ravel()])
        ids = np.concatenate([ids, self.best_ids[updated_idx].ravel()])
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[
            sizes_to_offsets(candidate_counts + self.k)[:-1, None] + np.arange(self.k)
        ]
        self.best_scores[updated_idx], self.best_ids[updated_idx] = (
            scores[top_k],
            ids[top_k],
        )
