import pytest

from tests.compare import rows_of
from touchline.operators.nested import (
    collect_children,
    flatten,
    get_leaf_types,
    flag_duplicates,
    prune_schema,
    extract_path_values,
)
from touchline.sources.schemas import TEAMS

FIELDS = {"team": "teams[].id", "name": "teams[].squad[].name"}


@pytest.fixture
def documents(frame):
    schema = "doc int, teams array<struct<id: int, squad: array<struct<name: string>>>>"
    teams = [
        (1, [("b",), None, ("a",), ("b",)]),
        (2, []),
        (3, None),
        None,
        (4, [("c",)]),
    ]
    return frame(schema, [(1, teams), (2, []), (3, None)])


def test_flatten_keeps_null_elements_and_drops_empty_arrays(documents):
    flattened_df = flatten(
        documents, "teams[].squad[]", FIELDS, positions=["i", "j", "unused"]
    )
    assert rows_of(flattened_df, "i", "j", "unused", "team", "name") == [
        (1, 1, 0, 1, "b"),
        (1, 2, 0, 1, None),
        (1, 3, 0, 1, "a"),
        (1, 4, 0, 1, "b"),
        (5, 1, 0, 4, "c"),
    ]


def test_outer_flatten_keeps_parents_without_children(documents):
    flattened_df = flatten(
        documents, "teams[].squad[]", FIELDS, keep=["doc"], outer=True
    )
    expected = [(1, None), (1, 1), (1, 2), (1, 3), (2, None), (3, None)]
    assert rows_of(flattened_df.filter("name IS NULL"), "doc", "team") == expected


def test_path_values_are_extracted_across_nested_arrays(documents):
    extracted_df = documents.select("doc", extract_path_values("teams[].squad[].name"))
    assert rows_of(extracted_df) == [
        (1, ["b", None, "a", "b", "c"]),
        (2, []),
        (3, None),
    ]


def test_children_are_collected_sorted_and_without_nulls(documents):
    teams_df = flatten(documents, "teams[]", FIELDS)
    collected_df = teams_df.agg(
        collect_children("name"), collect_children("name", distinct=True)
    )
    assert tuple(collected_df.first()) == (["a", "b", "b", "c"], ["a", "b", "c"])


def test_duplicate_keys_are_flagged_after_first_occurrence(frame):
    df = frame("keys array<int>", [([3, None, 1, 3, None, 3],), ([],), (None,)])
    flagged_df = df.select(flag_duplicates(df["keys"], df["keys"])["repeated"])
    assert rows_of(flagged_df) == [
        (None,),
        ([],),
        ([False, False, False, True, False, True],),
    ]


def test_pruned_schema_keeps_only_selected_leaves_and_subtrees():
    pruned_schema = prune_schema(TEAMS.payload, ["season.id", "teams[].coach.contract"])
    contract = "teams[].coach.contract"
    assert list(get_leaf_types(pruned_schema)) == [
        "season.id",
        f"{contract}.start",
        f"{contract}.until",
    ]
