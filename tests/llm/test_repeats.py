import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.prose import TextGenerator
from touchline.llm.repeats import PrefixFreeParser, remove_repeats
from touchline.llm.texts import TextBuffer


def brute_force_remove_repeats(rows, length):
    """Return each row's ID, size in bytes, removed spans and remaining bytes."""
    encoded = [
        (math.inf if id is None else id, (text or "").encode()) for id, text in rows
    ]
    first_seen = {}
    for sort_key, data in sorted(encoded):
        for start in range(len(data) - length + 1):
            first_seen.setdefault(data[start : start + length], sort_key)
    results = []
    for (id, _), (sort_key, data) in zip(rows, encoded):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen[data[start : start + length]] < sort_key:
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        results.append(
            (
                id,
                len(data),
                spans,
                bytes(b for b, removed in zip(data, removal_mask) if not removed),
            )
        )
    return results


def make_edge_case_rows():
    generator = TextGenerator(1)
    passage = generator.text(80)
    line = generator.text(12)
    texts = [generator.text(generator.randint(1, 200)) for _ in range(30)]
    texts += [
        generator.around(
            passage[generator.randint(0, 99) :][: generator.randint(45, 300)]
        )
        for _ in range(40)
    ]
    texts += [generator.around(line) for _ in range(40)]
    texts += [generator.edited(passage, 3) for _ in range(10)] + [passage] * 20
    texts += ["".join(generator.choices("a\0", (30, 1), k=400)) for _ in range(10)]
    texts += [
        None,
        "",
        "a" * 49,
        "a" * 50,
        "a" * 5000,
        "ab" * 400,
        "ba" * 30,
        "😀" * 40,
        "😀" * 13,
    ]
    texts += [generator.text(20) * 3, generator.around(passage, 30_000)]
    generator.shuffle(texts)
    rows = list(enumerate(texts, -5))
    duplicate_text = generator.text(40)
    return rows + [
        (900, duplicate_text),
        (900, duplicate_text),
        (None, duplicate_text),
        (None, generator.text(30)),
        (2**62, line),
    ]


@pytest.mark.parametrize(
    ("length", "plan"),
    [
        (50, {}),
        (50, {"block_bytes": 3000, "shard_bytes": 20_000, "crowd": 25}),
        (9, {"block_bytes": 20_000, "shard_bytes": 50_000, "crowd": 100}),
        (133, {"block_bytes": 5000}),
    ],
)
def test_removal_matches_brute_force(documents, length, plan):
    rows = make_edge_case_rows()
    result = remove_repeats(documents(rows), length, **plan).collect()
    actual = [
        (id, size, tuple(map(tuple, spans)), bytes(kept_bytes))
        for id, size, spans, kept_bytes in result
    ]
    assert Counter(actual) == Counter(brute_force_remove_repeats(rows, length))


def test_removal_matches_brute_force_with_multi_level_routing(documents, relayed):
    plan = {"block_bytes": 3000, "shard_bytes": 5000, "crowd": 25}
    test_removal_matches_brute_force(documents, 50, plan)


def test_matches_do_not_cross_document_boundaries(documents):
    text = TextGenerator(2).text(30).replace("é", "e")[:80]
    rows = [
        (1, text[:40]),
        (2, text[40:]),
        (3, text[:40] + "\n" + text[40:]),
        (4, text),
    ]
    assert [
        row.spans for row in remove_repeats(documents(rows).coalesce(1)).collect()
    ] == [[]] * 4


def test_empty_table_returns_no_rows(documents):
    assert remove_repeats(documents([])).collect() == []


@settings(deadline=None, database=None)
@given(
    st.binary(min_size=50, max_size=300) | st.text("ab", min_size=50).map(str.encode)
)
def test_every_minimum_length_substring_contains_a_trigger(data):
    parser = PrefixFreeParser(length=50, crowd=1)
    trigger_starts = parser.triggers(TextBuffer(pa.array([data])))
    substring_starts = np.arange(len(data) - 49)
    assert (
        trigger_starts[np.searchsorted(trigger_starts, substring_starts)]
        - substring_starts
        <= parser.reach
    ).all()
