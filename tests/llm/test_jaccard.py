from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.prose import TextGenerator, split_words
from touchline.llm import jaccard
from touchline.llm.components import label_components
from touchline.llm.jaccard import drop_near_duplicates, similar_pairs, similarity_groups
from touchline.llm.signatures import ShingleSets, Similarity


def build_shingle_sets(rows, width):
    sets = {}
    for doc_id, text in rows:
        words = split_words(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    return sets


def brute_force_groups(rows, threshold, width):
    sets = build_shingle_sets(rows, width)
    labels = {doc_id: doc_id for doc_id in sets}
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if overlap and overlap >= threshold * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return {(doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sets}


def make_edge_case_rows():
    text_gen = TextGenerator(3)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "One",
        "one",
        "one two",
        "one  TWO\n",
        "É",
        "é",
        "a " * 99,
        "a " * 5,
    ]
    for num_words in (8, 20, 45, 100, 300):
        for num_copies in (2, 6, 30):
            base = text_gen.text(num_words)
            texts += [
                text_gen.edited(base, text_gen.randint(0, num_words // 25 + 1))
                for _ in range(num_copies)
            ]
    boilerplate = text_gen.text(60)
    texts += [
        f"{boilerplate} {text_gen.text(text_gen.randint(6, 30))}" for _ in range(60)
    ]
    chain_words = text_gen.text(400).split()
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 300, 10)]
    boundary_words = text_gen.text(17).split()
    texts += [
        " ".join(boundary_words[:13]),
        " ".join(boundary_words[:16]),
        " ".join(boundary_words[5:]),
    ]
    long_text = text_gen.text(30_000)
    texts += [
        long_text,
        text_gen.edited(long_text, 700),
        text_gen.edited(long_text, 1200),
    ]
    text_gen.shuffle(texts)
    return list(enumerate(texts, -3))


@pytest.mark.parametrize(
    ("threshold", "width", "plan"),
    [(Fraction(3, 4), 5, {"block_bytes": 20_000}), (Fraction(3, 5), 3, {"crowd": 3})],
)
def test_groups_match_brute_force(documents, threshold, width, plan):
    rows = make_edge_case_rows()
    docs = documents(rows + rows[:20] + [(None, "one")] * 2)
    actual = similarity_groups(docs, float(threshold), width, **plan).collect()
    assert len(actual) == len(rows) + 1
    assert set(map(tuple, actual)) == brute_force_groups(rows, threshold, width) | {
        (None, 1, None)
    }


def test_groups_match_brute_force_with_multi_stage_shuffle(documents, relayed):
    test_groups_match_brute_force(documents, Fraction(3, 4), 5, {"block_bytes": 20_000})


def test_finds_all_similar_pairs_of_distinct_texts(documents):
    sets = build_shingle_sets(make_edge_case_rows(), 5)
    edges_df, membership_df = similar_pairs(documents(make_edge_case_rows()))
    canonical_ids = {
        doc_id: min(n for n in sets if sets[n] == shingles) if shingles else doc_id
        for doc_id, shingles in sets.items()
    }
    assert dict(membership_df.collect()) == canonical_ids
    assert sorted(edges_df.collect()) == sorted(
        (high, low)
        for low, high in combinations(sorted(set(canonical_ids.values())), 2)
        if 4 * len(sets[low] & sets[high]) >= 3 * len(sets[low] | sets[high]) > 0
    )


def test_deduplicates_large_buckets_without_all_pairs_comparison(
    documents, monkeypatch
):
    text_gen = TextGenerator(4)
    base = text_gen.text(120)
    boilerplate = text_gen.text(70)
    texts = [text_gen.edited(base, text_gen.randint(1, 3)) for _ in range(999)] + [base]
    texts += [f"{boilerplate} {text_gen.text(30)}" for _ in range(1000)]
    pair_counts, original_links = [], jaccard._links

    def links_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_links(pairs, *args)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    docs = documents([*enumerate(texts), (0, texts[0]), (None, base)])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        0,
        *range(1000, 2000),
    ]
    assert sum(pair_counts) < 3 * len(texts)


@pytest.mark.parametrize("links_per_task", [1000, 20])
def test_labels_connected_components_within_and_across_tasks(frame, links_per_task):
    ids = TextGenerator(5).sample(range(40), 40)
    edges_df = frame("one long, other long", zip(ids, ids[4:]))
    labels = label_components(edges_df, 36, links_per_task).collect()
    assert sorted(labels) == sorted(
        (node, min(ids[index % 4 :: 4])) for index, node in enumerate(ids)
    )


def test_empty_input_returns_no_rows(documents):
    assert similarity_groups(documents([])).collect() == []


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 400), st.fractions(Fraction(1, 10), 1, max_denominator=20), st.data()
)
def test_sets_at_threshold_share_a_selected_signature(overlap, threshold, data):
    num_differences = int(overlap / threshold) - overlap
    num_left_only = data.draw(st.integers(0, num_differences))
    rng = np.random.default_rng(overlap + num_left_only)
    shingles = rng.integers(0, 2**64, overlap + num_differences, np.uint64)
    pair = np.sort(shingles[: num_left_only + overlap]), np.sort(
        shingles[num_left_only:]
    )
    sets = ShingleSets(np.concatenate(pair), np.array([len(side) for side in pair]))
    signatures = Similarity(threshold, 5).signatures(sets)
    _, inverse, counts = np.unique(
        signatures.keys, return_inverse=True, return_counts=True
    )
    other_doc_counts = rng.integers(0, 3, len(counts))
    indices, rows, _ = signatures.rarest_shared((counts + other_doc_counts)[inverse])
    assert set(signatures.keys[indices[rows == 0]]) & set(
        signatures.keys[indices[rows == 1]]
    )
