"""Tests for PII replacement. All names, addresses and numbers here are synthetic."""

import ipaddress
import re
from itertools import product

import pyarrow as pa
import pytest

from tests.llm.prose import TextGenerator
from touchline.llm.entities import GIVEN_NAMES, luhn_checksum, iban_checksum
from touchline.llm.pii import (
    _replace_mentions,
    _iter_texts_with_mentions,
    replace_personal_data,
)

SECRET_KEY = b"made up for the test"


def rewrite_with_initial_surrogates(
    text: str, key: bytes = SECRET_KEY
) -> tuple[str, list[str]]:
    """Return the rewritten text and its surrogates, without resolving surrogate collisions."""
    mentions = [
        mention
        for *_, detected in _iter_texts_with_mentions(pa.array([text]))
        for mention in detected
    ]
    rewritten, spans = _replace_mentions(text, mentions, key, {})
    return rewritten, [rewritten[start:end] for _, start, end in spans]


@pytest.mark.parametrize(
    ("original", "form"),
    [
        (
            "Kim.Lee42@mail7.example.com",
            r"[A-Z][a-z]{2}\.[A-Z][a-z]{2}\d\d@[a-z]{4}\d\.[a-z]{7}\.com",
        ),
        ("иван@пример.рф", r"[а-я]{4}@[а-я]{6}\.рф"),
        ("+1 (415) 555-0134", r"\+1 \([2-9]\d\d\) \d{3}-\d{4}"),
        ("+44 20 7946 0958", r"\+44 \d\d \d{4} \d{4}"),
        ("٤١٥-٥٥٥-٠١٣٤", r"[٠-٩]{3}-[٠-٩]{3}-[٠-٩]{4}"),
        ("4111 1111 1111 1111", r"4\d{3}( \d{4}){3}"),
        ("219-09-9999", r"\d{3}-\d\d-\d{4}"),
        ("192.0.2.17", r"[12]\d\d\.\d\.\d\.\d\d"),
        ("2001:db8::8a2e:7334", r"[0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{4}"),
        ("GB82 WEST 1234 5698 7654 32", r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d"),
        ("Mrs. Zelmira Quarles", r"Mrs\. [A-Z][a-z]+a [A-Z][a-z]+"),
        ("Ольга Смирнова", r"[А-Я][а-я]+[ая] [А-Я][а-я]+ова"),
        ("Νίκος Λαμπρόπουλος", r"[Α-Ω]\w+ς [Α-Ω][α-ω]+ος"),
    ],
)
def test_surrogate_preserves_original_format(original, form):
    rewritten, _ = rewrite_with_initial_surrogates(f"é, see {original}. End")
    assert re.fullmatch(rf"é, see {form}\. End", rewritten)
    assert original not in rewritten
    assert (
        rewritten
        != rewrite_with_initial_surrogates(f"é, see {original}. End", b"another key")[0]
    )


def test_surrogates_have_valid_checksums():
    _, (card, iban) = rewrite_with_initial_surrogates(
        "4111111111111111 and DE89370400440532013000"
    )
    assert (luhn_checksum(card), iban_checksum(iban)) == (0, 1)


def test_mentions_of_same_entity_get_consistent_surrogates():
    _, surrogates = rewrite_with_initial_surrogates(
        "Mary Holt met John Holt. Ms. Holt paid, and Mary left."
    )
    mary, holt, john, *remaining = surrogates
    assert remaining == [holt, holt, mary]
    assert mary.lower() in GIVEN_NAMES["female"] and john.lower() in GIVEN_NAMES["male"]
    _, (formatted_phone, plain_phone, lower_email, upper_email) = (
        rewrite_with_initial_surrogates(
            "(415) 555-0134, +14155550134, a@b.org, A@B.ORG"
        )
    )
    assert (re.sub(r"\D", "", formatted_phone), lower_email.upper()) == (
        plain_phone,
        upper_email,
    )


def test_non_pii_lookalikes_are_unchanged():
    text = "Apache License 2.0 of 2024-01-15 12:30:45, build 1.2.3.4.5, 1700000000000 ms, @all"
    assert rewrite_with_initial_surrogates(text) == (text, [])
    assert rewrite_with_initial_surrogates("order 4111111111111112")[1] == []


def test_surrogates_do_not_collide_in_small_value_space(documents):
    addresses = [".".join(digits) for digits in product("123456", repeat=4)]
    rows = list(enumerate(addresses * 2))
    surrogates = [
        row.text
        for row in replace_personal_data(documents(rows), SECRET_KEY)
        .orderBy("doc_id")
        .collect()
    ]
    assert surrogates[: len(addresses)] == surrogates[len(addresses) :]
    assert len(set(map(ipaddress.IPv4Address, surrogates))) == len(addresses)
    assert not set(surrogates) & set(addresses)


def test_handles_null_empty_long_and_duplicate_rows(documents):
    long_text = TextGenerator(11).text(30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "7" * 50_000),
        *[(None, f"{long_text} kim@example.org")] * 2,
    ]
    docs_df = documents(rows)
    replaced_df = replace_personal_data(docs_df, SECRET_KEY, spans_column="row")
    assert replaced_df.columns == docs_df.columns
    first, second, *unchanged = replaced_df.orderBy("doc_id").collect()
    assert [(row.doc_id, row.text, row.row) for row in unchanged] == [
        (*row, []) for row in rows[:4]
    ]
    assert (
        first == second
        and first.text == rewrite_with_initial_surrogates(rows[-1][1])[0]
    )
    assert first.row == [("email", len(long_text) + 1, len(first.text))]
    assert replace_personal_data(docs_df.limit(0), SECRET_KEY).collect() == []
