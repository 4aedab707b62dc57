from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from tests.llm.prose import TextGenerator, split_words
from touchline.llm.mixing import Mixer, compute_sampling_thresholds

MIXER = Mixer(weights=(5, 2, 1), budget=1.5, max_repeats=2)


def brute_force_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


@pytest.fixture(scope="module")
def rows():
    text_gen = TextGenerator(5)
    sources = text_gen.choices(
        ["Zed", "big", "small", "é", "", None], (5, 60, 2, 20, 3, 10), k=4000
    )
    rows = [
        (doc_id, text_gen.text(text_gen.randint(1, 40)), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, "blank"),
        (-2, " \n", "blank"),
        (-3, "a b\vc", "big"),
        (None, "x", "é"),
    ]
    return rows + edge_cases + [(-4, text_gen.text(30_000), "long")] + rows[:3]


@pytest.fixture(scope="module")
def plan(documents, rows):
    return MIXER.plan(documents(rows, "source string"))


def test_sampled_size_per_source_is_within_half_a_document_of_target(plan, rows):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    assert sum(map(len, rows_by_source.values())) == len(rows)
    for source, target in brute_force_targets(sizes).items():
        source_rows, size_by_id = rows_by_source[source], Counter()
        for row in source_rows:
            size_by_id[row.doc_id] += row.size
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken == row.copies * row.size <= 2 * row.size
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(size_by_id.values()) / 2 + 1e-6
        )


def test_mix_matches_plan_regardless_of_partitioning(documents, plan, rows):
    docs = documents(rows, "source string").repartition(7)
    mixed_df = MIXER.mix(docs)
    assert mixed_df.columns == [*docs.columns, "epoch"]
    expected = [
        (row.doc_id, epoch + 1) for row in plan.collect() for epoch in range(row.copies)
    ]
    assert Counter((row.doc_id, row.epoch) for row in mixed_df.collect()) == Counter(
        expected
    )


def test_weights_are_assigned_round_robin_across_partitions(documents, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    sizes = {None: 3} | {f"site{i}": i % 7 + 1 for i in range(500)}
    rows = [
        (doc_id, "word " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    plan_rows = MIXER.plan(documents(rows, "source string")).collect()
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        brute_force_targets(sizes)
    )


def test_accepts_weights_as_dataframe(documents, frame):
    rows = [
        (doc_id, "one two", ("a", None, "unlisted")[doc_id % 3])
        for doc_id in range(300)
    ]
    weights_df = frame("name string, share int", [("a", 1), (None, 2), ("absent", 9)])
    mixed_df = replace(MIXER, weights=weights_df, budget=0.5).mix(
        documents(rows, "source string")
    )
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 50, None: 100}


def test_sampling_thresholds_are_monotonic_and_match_sorted_cutoffs(frame):
    rng = TextGenerator(6)
    sampling_keys = sorted(
        [rng.getrandbits(60) for _ in range(500)] + list(range(2**40, 2**40 + 500))
    )
    sizes_df = frame(
        "key int, ticket long, size long", [(1, key, 10) for key in sampling_keys]
    )
    budgets_df = frame(
        "key int, budget double", [(1, float(b)) for b in (0, 2004, 2006, 7000, 10**6)]
    )
    thresholds = (
        compute_sampling_thresholds(sizes_df, budgets_df, bits=20)
        .orderBy("budget")
        .collect()
    )
    sampled_counts = [
        sum(key < row.threshold for key in sampling_keys) for row in thresholds
    ]
    assert sampled_counts == [0, 200, 201, 700, 1000]


def test_physical_plan_has_no_sort_window_or_python_udf(plan):
    physical_plan = plan._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in physical_plan for operator in ("Sort", "Python", "Arrow", "Window")
    )


def test_empty_input_returns_no_rows(documents):
    assert MIXER.plan(documents([], "source string")).collect() == []
