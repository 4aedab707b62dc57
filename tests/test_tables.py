import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from tests.compare import rows_of
from tests.inputs import day
from touchline.functions.times import to_micros
from touchline.scratch import materialize, materialize_all, scratch_path, scratch_scope
from touchline.sources.filesystem import Folder
from touchline.sources.tables import KeyedTable, SchemaMismatchError, WideningTable
from touchline.sources.warehouse import Warehouse

LOAD_SCHEMA = "load_ts timestamp, id bigint"


@pytest.fixture
def warehouse(spark, tmp_path):
    # The root path contains characters that need escaping in URIs and SQL.
    return Warehouse(spark, str(tmp_path / "it's 100% a warehouse"))


def with_failing_column(df):
    return df.withColumn(
        "id", when(col("id") < 0, 0).otherwise(raise_error(lit("stop")))
    )


def test_root_with_glob_characters_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="glob"):
        Warehouse(spark, str(tmp_path / "[ware]house"))


def test_snapshot_can_be_overwritten_while_reading_from_it(spark, warehouse):
    table = warehouse.snapshot("gold", "numbers")
    table.replace(spark.range(3), step=1, kept=True)
    original_df = table.read()
    table.replace(original_df.select((col("id") * 2).alias("doubled")), step=2)
    assert rows_of(table.read(), "doubled") == [(0,), (2,), (4,)]
    assert table.notes() == {"step": 2, "kept": True}
    assert original_df.count() == 3


def test_failed_write_leaves_data_and_metadata_unchanged(spark, warehouse):
    table = warehouse.snapshot("gold", "numbers")
    table.replace(spark.range(3), step=1)
    with pytest.raises(PySparkException, match="stop"):
        table.replace(with_failing_column(spark.range(3)), step=2)
    assert (table.read().count(), table.notes()) == (3, {"step": 1})

    assert table.obsolete() == []
    table.replace(spark.range(5))
    assert len(table.obsolete()) == 2 and table.location() not in table.obsolete()


def test_files_without_commit_marker_are_ignored(frame, warehouse):
    table = warehouse.appended("silver", "facts")
    df = frame(LOAD_SCHEMA, [(day(1), 1), (day(2), 2)])
    table.append(df.filter("id = 1"))
    df.write.parquet(f"{table.path}/00000002-unmarked/table_part={to_micros(day(2))}")
    assert table.loads() == [to_micros(day(1))]
    table.append(df)
    assert rows_of(table.read()) == rows_of(df)


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.snapshot("gold", "nothing").read()


def test_append_skips_existing_loads(frame, warehouse):
    table = warehouse.appended("silver", "facts")
    table.append(frame(LOAD_SCHEMA, [(day(1), 1), (day(1), 1)]))
    table.append(frame(LOAD_SCHEMA, [(day(1), 9), (day(2), 2)]).select("id", "load_ts"))
    assert rows_of(table.read()) == [(day(1), 1), (day(1), 1), (day(2), 2)]
    assert rows_of(table.read([to_micros(day(2))])) == [(day(2), 2)]


@pytest.mark.parametrize("other", ["id int", "other bigint", "id bigint, more int"])
def test_append_rejects_schema_mismatch(frame, warehouse, other):
    table = warehouse.appended("silver", "facts")
    table.append(frame(LOAD_SCHEMA, []))
    with pytest.raises(SchemaMismatchError):
        table.append(frame(f"load_ts timestamp, {other}", []))


def test_append_batch_is_idempotent(frame, warehouse):
    table = warehouse.appended("live", "facts")
    for batch_id in (0, 1, 1):
        table.append_batch(frame(LOAD_SCHEMA, [(day(1), batch_id)]), batch_id)
    assert rows_of(table.read(), "id") == [(0,), (1,)]
    assert rows_of(table.read_before_batch(1, table.loads()), "id") == [(0,)]


def test_widening_table_reads_old_loads_with_latest_schema(spark, frame, warehouse):
    table = WideningTable(spark, warehouse.path("bronze", "facts"))
    table.append(frame(LOAD_SCHEMA, [(day(1), 2**60 + 1)]))
    table.append(
        frame("load_ts timestamp, id string, new double", [(day(2), "n/a", 0.5)])
    )
    assert rows_of(table.read()) == [
        (day(1), str(2**60 + 1), None),
        (day(2), "n/a", 0.5),
    ]
    with pytest.raises(SchemaMismatchError):
        table.append(frame(f"{LOAD_SCHEMA}, new double", [(day(3), 3, 0.5)]))


def test_upsert_writes_only_affected_keys(spark, warehouse):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    ones_df = spark.range(20_000).withColumn("n", lit(1).cast("bigint"))
    table = KeyedTable(spark, warehouse.path("live", "sums"), ["id"], max_layers=3)
    table.upsert(ones_df, sum_by_id)
    initial_files = set(table.read().inputFiles())
    for _ in range(4):
        table.upsert(ones_df.filter("id % 800 = 0"), sum_by_id)
        assert table.read_last_write().count() == 25
    assert rows_of(table.read()) == [
        (key, 1 if key % 800 else 5) for key in range(20_000)
    ]
    assert initial_files < set(table.read().inputFiles())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert len(table.obsolete()) == 4


def test_replace_can_retain_existing_partitions(spark, warehouse):
    table = warehouse.catalog("numbers")
    table.replace(spark.range(4), split_by=col("id") % 2)
    table.replace(spark.range(7, 8), keep=table.settled(0))
    assert rows_of(spark.table(table.name)) == [(0,), (2,), (7,)]
    assert table.obsolete() == []


def test_published_path_is_stable_after_interrupted_publish(
    spark, warehouse, monkeypatch
):
    table = warehouse.catalog("numbers")
    original_move = Folder.move
    table.replace(spark.range(3))
    warehouse.publish(table, "numbers")
    warehouse.expose(
        "served", "numbers", warehouse.path("gold", "numbers"), table.schema()
    )
    assert spark.table("served.numbers").count() == 3

    def move_then_fail(*args):
        original_move(*args)
        raise InterruptedError

    table.replace(spark.range(5))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_then_fail)
        warehouse.publish(table, "numbers")
    warehouse.publish(table, "numbers")
    assert spark.read.parquet(warehouse.path("gold", "numbers")).count() == 5
    assert spark.table("served.numbers").count() == 5
    assert sum("/retired/" in folder for folder in warehouse.obsolete_folders()) == 1


def test_catalog_stays_in_sync_with_table_files(spark, warehouse):
    table = warehouse.catalog("numbers")
    table.create_if_absent(spark.range(1).schema)
    assert spark.table(table.name).isEmpty()
    table.replace(spark.range(3))
    table.replace(table.read().selectExpr("string(id) AS text"))
    assert rows_of(spark.sql(f"SELECT text FROM {table.name}")) == [
        ("0",),
        ("1",),
        ("2",),
    ]

    spark.sql(f"DROP TABLE {table.name}")
    assert Warehouse(spark, warehouse.root).catalog("numbers").read().count() == 3


def test_relative_root_resolves_consistently_for_files_and_catalog(spark, tmp_path):
    relative_warehouse = Warehouse(spark, os.path.relpath(tmp_path))
    relative_warehouse.catalog("numbers").replace(spark.range(3))
    assert (
        spark.table(f"{Warehouse(spark, str(tmp_path)).database}.numbers").count() == 3
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def exists(files):
        return Path(files[0].removeprefix("file://")).exists()

    preexisting = materialize(spark.range(1)).inputFiles()
    with scratch_scope(spark) as keep:
        retained, temporary = materialize_all(spark.range(2), spark.range(3))
        retained, temporary = keep(retained).inputFiles(), temporary.inputFiles()
    assert [exists(files) for files in (preexisting, retained, temporary)] == [
        True,
        True,
        False,
    ]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")
