import math

import numpy as np
import pytest

from touchline.llm.vantage import VantageIndex, _BatchTreeSearch, _Tree

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    def cosine_similarity(a, b):
        return math.sumprod(a, b) / (math.hypot(*a) * math.hypot(*b))

    rows = []
    for query_id in sorted(query_ids):
        query_vector = vectors[query_id]
        candidates = {
            id: v
            for id, v in vectors.items()
            if id != query_id and len(v) == len(query_vector)
        }
        nearest = sorted(
            (-cosine_similarity(query_vector, v), id) for id, v in candidates.items()
        )[:k]
        rows += [
            (query_id, rank, id, -score) for rank, (score, id) in enumerate(nearest, 1)
        ]
    return rows


def test_unrelaxed_search_is_exact_across_shards_and_blocks(frame, with_clashes):
    rng = np.random.default_rng(1)
    vectors = dict(enumerate(rng.normal(size=(900, 4)).tolist()))
    vectors |= {id: vectors[0] for id in range(3, 900, 3)}
    vectors |= {1000: [1.0, 0.0], 1001: [0.0, 2.0], 1002: [0.0, -1.0], 1010: [5.0]}
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [math.nan] * 4,
        [math.inf, 0.0, 1.0, 1.0],
    ]
    rows = [
        *vectors.items(),
        *zip(range(2000, 2100, 10), invalid_vectors),
        (None, vectors[1]),
        (1, vectors[1]),
    ]
    embeddings_df = with_clashes(frame(SCHEMA, rows))
    index = VantageIndex.build(embeddings_df, shard_values=1000, leaf_size=4)
    actual = index.search(embeddings_df.filter("vec_id % 10 = 0"), 5, block_values=150)
    actual = actual.orderBy("query_id", "rank").collect()
    expected = brute_force_neighbours(
        vectors, [id for id in vectors if id % 10 == 0], 5
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def test_handles_extreme_magnitudes_and_empty_tables(frame):
    embeddings_df = frame(SCHEMA, [(1, [3e200, 4e200]), (2, [4e-200, 3e-200])])
    index = VantageIndex.build(embeddings_df)
    assert [
        row.score for row in index.search(embeddings_df).collect()
    ] == pytest.approx([0.96, 0.96])
    assert index.search(embeddings_df.limit(0)).collect() == []
    assert (
        VantageIndex.build(embeddings_df.limit(0)).search(embeddings_df).collect() == []
    )


def test_larger_relaxation_factor_trades_recall_for_fewer_comparisons():
    class CountingSearch(_BatchTreeSearch):
        comparisons = 0

        def _visit(self, node, query_indices):
            start, end, inner = self.tree.nodes[node]
            self.comparisons += len(query_indices) * (1 if inner else end - start)
            return super()._visit(node, query_indices)

    vectors = np.random.default_rng(2).normal(size=(5000, 6))
    ids = np.arange(5000)
    tree = _Tree.build(ids, vectors, leaf_size=16)
    neighbours, comparisons = {}, {}
    for relax_factor in (1, 1.5, 8):
        search = CountingSearch(tree, ids[:200], vectors[:200], 5, exclude_own=True)
        neighbours[relax_factor] = {
            (row["query_id"], row["vec_id"])
            for row in search.run(relax_factor).to_pylist()
        }
        comparisons[relax_factor] = search.comparisons
    assert 200 * len(vectors) / 5 > comparisons[1] > comparisons[1.5] > comparisons[8]
    assert (
        len(neighbours[1.5] & neighbours[1])
        >= 0.9 * len(neighbours[1])
        > len(neighbours[8] & neighbours[1])
    )
