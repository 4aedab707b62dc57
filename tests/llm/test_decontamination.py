import re
from collections import Counter
from itertools import product

import pytest

from tests.llm.prose import TextGenerator
from touchline.llm.decontamination import Decontaminator

ITEM_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def weighted_jaccard(left, right):
    a, b = (
        Counter(" ".join(w[n : n + 3]) for n in range(max(len(w) - 2, 1)))
        for w in (left, right)
    )
    intersection, union = (
        sum(len(shingle) * n for shingle, n in bag.items()) for bag in (a & b, a | b)
    )
    return intersection / union


def brute_force_contamination(rows, items, min_similarity=0.5):
    """Compare every benchmark item with every document at every word offset."""
    best_scores = {}
    for (doc_id, text), (item_id, item) in product(rows, items):
        words, item = split_words(text), split_words(item)
        starts = range(1 - len(item), len(words))
        passages = (words[max(start, 0) : start + len(item)] for start in starts)
        best_scores[doc_id, item_id] = max(
            weighted_jaccard(passage, item) for passage in passages
        )
    return {
        pair: similarity
        for pair, similarity in best_scores.items()
        if similarity >= min_similarity
    }


def test_matches_agree_with_brute_force(documents, frame):
    text_gen = TextGenerator(9)
    items = list(
        enumerate(
            [
                text_gen.text(14),
                text_gen.text(30),
                text_gen.text(6) + " ba do" * 9,
                text_gen.text(90),
            ]
        )
    )
    texts = []
    for _, item in items:
        shuffled = " ".join(text_gen.sample(item.split(), len(item.split())))
        texts += [item, item.split(" ", 2)[2], text_gen.around(shuffled)]
        texts += [text_gen.around(text_gen.edited(item, i % 4), 30) for i in range(24)]
    rows = list(enumerate(texts))
    decontaminator = Decontaminator(max_index_rows=50)
    actual = decontaminator.matches(
        documents(rows), frame(ITEM_SCHEMA, items)
    ).collect()
    expected = brute_force_contamination(rows, items)
    assert {
        (row.doc_id, row.item_id): row.similarity for row in actual
    } == pytest.approx(expected)
    assert all(
        expected[doc_id, item_id] == 1
        for doc_id, text in rows
        for item_id, item in items
        if item in text
    )
    assert sum(similarity < 1 for similarity in expected.values()) > 20


@pytest.mark.parametrize("least", [0.5, 0.2])
def test_detects_copies_edited_at_any_position(documents, frame, least):
    # The benchmark items and their corrupted copies are synthetic.
    text_gen = TextGenerator(11)
    items = list(enumerate(text_gen.text(length) for length in (12, 17, 26)))
    texts = []
    for words in (item.split() for _, item in items):
        for index, (inserted, num_deleted) in product(
            range(len(words)), [(["xx"], 1), (["xx"], 0), ([], 1)]
        ):
            texts.append(
                text_gen.around(
                    " ".join(words[:index] + inserted + words[index + num_deleted :]), 8
                )
            )
        texts.append(" ".join(words[len(words) // 2 :] + words[: len(words) // 2]))
    rows = list(enumerate(texts))
    decontaminator = Decontaminator(min_similarity=least)
    actual = decontaminator.matches(
        documents(rows), frame(ITEM_SCHEMA, items)
    ).collect()
    expected = brute_force_contamination(rows, items, least)
    assert {
        (row.doc_id, row.item_id): row.similarity for row in actual
    } == pytest.approx(expected)
    assert len(expected) > 150


def test_handles_null_empty_duplicate_and_long_rows(documents, frame):
    text_gen = TextGenerator(10)
    item = "Which river is longest?"
    items = frame(
        ITEM_SCHEMA,
        [(1, item), (1, item), (2, item), (None, "zugzwang"), (3, None), (4, "?!")],
    )
    long_text = text_gen.text(30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} WHICH river,\nis longest"),
        (5, "Zugzwang"),
    ]
    docs = documents([*rows, rows[-1], (None, item), (None, "a long river")])
    flags = (
        Decontaminator()
        .flags(docs.filter("doc_id > 0"), items)
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:] for row in flags] == [(False, 0, 0)] * 3 + [(True, 2, 1)] + [
        (True, 1, 1)
    ] * 2
    clean_df = Decontaminator().keep_clean(docs, items)
    assert clean_df.columns == docs.columns
    assert Counter(row.text for row in clean_df.collect()) == Counter(
        [None, "", long_text, "a long river"]
    )


def test_handles_empty_documents_or_benchmark(documents, frame):
    docs = documents([(1, "one two")])
    items = frame(ITEM_SCHEMA, [(1, "one two")])
    assert Decontaminator().flags(docs, items.limit(0)).first().contaminated is False
    assert Decontaminator().flags(docs.limit(0), items).collect() == []
