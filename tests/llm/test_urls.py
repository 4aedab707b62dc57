import hashlib
from collections import Counter
from itertools import count

import pytest

from touchline.llm.urls import apply_url_rules

RULE_SCHEMA = "host string, path string, verdict string"
RULE_ROWS = [
    ("org", "/", "allow"),
    ("Example.org", "/en/1", "block"),
    ("example.org", "/en/1", "block"),
    ("docs.example.org", "/en/", "allow"),
    ("a.test", "/", "allow"),
    ("test", "/ab", "block"),
    ("both.test", "/", "allow"),
    ("both.test", "/", "block"),
    ("whole.test", None, "block"),
    (None, "/", "block"),
    ("net", "/", None),
]
LONG_HOST = "a." * 20_000 + "org"
LONG_PATH = "/b" * 50_000
CASES = [
    (
        "https://example.org/en/123?q=/x#y",
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    (
        "HTTP://WWW.Example.ORG/en/1",
        "www.example.org",
        "/en/1",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
    ("http://notexample.org/en/1", "notexample.org", "/en/1", "org/", "allow"),
    (
        "http://docs.example.org/en/1",
        "docs.example.org",
        "/en/1",
        "docs.example.org/en/",
        "allow",
    ),
    ("http://example.org?next=http://a.org/", "example.org", "", None, "unlisted"),
    ("http://example.org:80/en/1", "example.org:80", "/en/1", None, "unlisted"),
    ("http://É.net/a\nb", "É.net", "/a\nb", None, "unlisted"),
    ("http://a.test/abc", "a.test", "/abc", "test/ab", "block"),
    ("http://both.test/", "both.test", "/", "both.test/", "block"),
    ("://x.whole.test#top", "x.whole.test", "", "whole.test", "block"),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "org/", "allow"),
    ("example.org/en/1", "", "", None, "unlisted"),
    ("", "", "", None, "unlisted"),
    (None, "", "", None, "unlisted"),
]


def test_longest_matching_rule_takes_precedence(frame, with_clashes):
    cases_with_ids = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    pages_df = frame(
        "page_id long, url string, host int",
        [(id, case[0], 1) for id, case in cases_with_ids],
    )
    actual = apply_url_rules(
        with_clashes(pages_df), frame(RULE_SCHEMA, RULE_ROWS), default="unlisted"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (id, *case[1:]) for id, case in cases_with_ids
    )


def test_hash_prefix_collision_is_not_a_match(frame):
    host_by_prefix = {}
    for i in count():
        host = f"h{i}.test"
        blocked_host = host_by_prefix.setdefault(
            hashlib.sha256(f"{host}#/".encode()).digest()[:4], host
        )
        if blocked_host != host:
            break
    pages_df = frame(
        "page_id long, url string",
        [(1, f"http://{blocked_host}/"), (2, f"http://{host}/")],
    )
    verdicts_df = apply_url_rules(
        pages_df, frame(RULE_SCHEMA, [(blocked_host, "/", "block")])
    ).orderBy("page_id")
    assert [row.verdict for row in verdicts_df.collect()] == ["block", "allow"]


def test_handles_empty_tables_and_rejects_unknown_verdicts(frame):
    pages_df = frame("page_id long, url string", [(1, "http://a.org/")])
    assert apply_url_rules(pages_df, frame(RULE_SCHEMA, [])).first()[3:] == (
        None,
        "allow",
    )
    assert (
        apply_url_rules(pages_df.limit(0), frame(RULE_SCHEMA, RULE_ROWS)).collect()
        == []
    )
    with pytest.raises(ValueError, match="deny"):
        apply_url_rules(pages_df, frame(RULE_SCHEMA, [("org", "/", "deny")]))
