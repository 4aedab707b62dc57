import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from tests.compare import rows_of
from touchline.operators import merge
from touchline.operators.dedupe import keep_last
from touchline.operators.surrogate_keys import assign_surrogate_keys, highest_key

SCHEMA = "id int, value string, created string"


@pytest.fixture
def target(frame):
    rows = [
        (1, "same"),
        (2, "old"),
        (3, "cleared"),
        (4, None),
        (5, "absent"),
        (None, "keyless"),
    ]
    return frame(SCHEMA, [(*row, "then") for row in rows])


@pytest.fixture
def source(frame):
    rows = [
        (1, "same"),
        (2, "new"),
        (3, None),
        (4, None),
        (6, "added"),
        (None, "keyless"),
    ]
    return frame(SCHEMA, [(*row, "now") for row in rows])


def test_upsert_overwrites_with_nulls_and_preserves_insert_only_columns(target, source):
    assert rows_of(merge.upsert(target, source, ["id"], insert_only=["created"])) == [
        (None, "keyless", "now"),
        (None, "keyless", "then"),
        (1, "same", "then"),
        (2, "new", "then"),
        (3, None, "then"),
        (4, None, "then"),
        (5, "absent", "then"),
        (6, "added", "now"),
    ]


def test_upsert_rejects_duplicate_source_keys(target, source):
    with pytest.raises(SparkRuntimeException, match="several source rows"):
        merge.upsert(target, source.union(source), ["id"]).collect()


def test_changed_and_unmatched_rows(target, source):
    assert rows_of(merge.get_changed_rows(target, source, ["id"], ["value"]), "id") == [
        (2,),
        (3,),
    ]
    assert rows_of(merge.get_unmatched_rows(target, source, ["id"]), "id") == [
        (None,),
        (6,),
    ]
    assert merge.insert_unmatched(target, source, ["id", "value"]).count() == 11


def test_update_matched_only_updates_rows_meeting_condition(target, source):
    assignments = {"created": col("source.created")}
    updated_df = merge.update_matched(
        target, source, ["id"], assignments, isnull("source.value")
    )
    assert updated_df.count() == target.count()
    assert rows_of(updated_df.filter("created = 'now'"), "id", "value") == [
        (3, "cleared"),
        (4, None),
    ]


def test_conform_to_schema_matches_by_name_and_rejects_unknown_columns(frame, target):
    df = frame("value string, id bigint", [("x", 1)])
    assert merge.conform_to_schema(df, target.schema).dtypes == target.dtypes
    assert rows_of(merge.conform_to_schema(df, target.schema)) == [(1, "x", None)]
    with pytest.raises(ValueError, match="no column typo"):
        merge.conform_to_schema(df.withColumn("typo", lit(0)), target.schema)


def test_keep_last_returns_entire_latest_row_including_nulls(frame):
    df = frame(
        "id int, at int, a int, b int", [(1, 1, 7, 7), (1, 2, None, 8), (None, 1, 0, 0)]
    )
    deduped_df = keep_last(df, ["id"], ["at"], first=F.min("at"), b=F.sum("b"))
    assert rows_of(deduped_df) == [(None, 1, 0, 0, 1), (1, 2, None, 15, 1)]


def test_surrogate_keys_are_unique_stable_and_start_after_offset(spark):
    skewed_df = spark.range(0, 1000, 1, 7).filter("id % 3 = 0 OR id > 900")
    keyed_df = assign_surrogate_keys(skewed_df, "sk", after=50)
    keys = {key for key, _ in rows_of(keyed_df)}
    assert len(keys) == skewed_df.count() and min(keys) == 51
    assert rows_of(keyed_df.repartition(3)) == rows_of(keyed_df)
    assert highest_key(keyed_df, "sk") == max(keys)


def test_existing_surrogate_keys_are_preserved(frame):
    keyed_df = assign_surrogate_keys(
        frame("id int, sk bigint", [(1, 9), (2, None)]), "sk", after=9
    )
    existing_row, new_row = rows_of(keyed_df)
    assert existing_row == (1, 9) and new_row[1] > 9
