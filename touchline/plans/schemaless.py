"""Flatten landed JSON into linked tables without a declared schema.

Each feed gets a ``documents`` table, a table for every nested array, and ``rejects`` for lines
that are not JSON objects. A row carries its ``line_id`` and its ``positions`` in the enclosing
arrays; dropping the last position gives the key of its parent row.

Names in the data are arbitrary, so tables and columns get safe, generated names. The table
``schemaless/directory`` maps each of them to its feed, array and JSON path.
"""

from collections.abc import Callable
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    desc,
    expr,
    format_string,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    posexplode_outer,
    regexp_replace,
    right,
    row_number,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from touchline.concurrency import run_concurrently
from touchline.functions import json_shapes
from touchline.operators.joins import lookup_join
from touchline.operators.sets import union_all
from touchline.scratch import materialize, scratch_scope
from touchline.sources.landing import read_lines
from touchline.sources.warehouse import Warehouse

ZONE = "schemaless"

_TABLE_KEYS = ["feed", "table_name"]
_COLUMN_TYPES = {
    json_shapes.BOOLEAN: "boolean",
    json_shapes.BIGINT: "bigint",
    json_shapes.DOUBLE: "double",
}


class Field(NamedTuple):
    column: str
    path: str
    data_type: str


def bronze_schemaless_tables(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    max_tables: int = 64,
    max_columns: int = 200,
) -> DataFrame:
    """Write all landed lines to flat tables. Return each table's row count, value count and fields.

    A column's type is inferred from its values, falling back to string if they share no type.

    Args:
        max_tables: Maximum number of dedicated tables, assigned to the arrays with the most rows.
            All others overflow into ``table_0``.
        max_columns: Maximum number of dedicated columns per table. The least frequent fields
            overflow into the ``other_values`` column.
    """
    warehouse = Warehouse(spark, warehouse_root)
    with scratch_scope(spark):
        lines_df = read_lines(spark, input_root).withColumn(
            "rows", json_shapes.flat_rows("body")
        )
        table_name_col = when(col("path") == "", "documents").otherwise(col("path"))
        rows = materialize(
            lines_df.withColumn("body", when(isnull("rows"), col("body")))
            .select(
                "feed", "line_id", "load_ts", "file_name", "body", inline_outer("rows")
            )
            .withColumn("table_name", coalesce(table_name_col, lit("rejects")))
            .sortWithinPartitions(*_TABLE_KEYS)
        )
        rejects_df = rows.filter("path IS NULL").drop("path", "positions", "cells")
        rows = rows.filter("path IS NOT NULL")
        catalog_table = warehouse.snapshot(ZONE, "directory")
        catalog_df = materialize(_build_table_catalog(rows, max_tables, max_columns))

        tables = {
            "table_0": (
                lookup_join(
                    rows, catalog_df.select(*_TABLE_KEYS), _TABLE_KEYS, "left_anti"
                ),
                [],
            )
        }
        for (folder, feed, table_name), columns in groupby(
            sorted(catalog_df.collect()), lambda row: row[:3]
        ):
            table_df = rows.filter(
                (col("feed") == feed) & (col("table_name") == table_name)
            )
            tables[folder] = table_df, [
                Field(*row[3:]) for row in columns if row.path is not None
            ]
        writes = [
            partial(_write_table, warehouse, folder, *args)
            for folder, args in tables.items()
        ]
        written_dfs = run_concurrently(spark, writes)
        warehouse.snapshot(ZONE, "rejects").replace(rejects_df)
        catalog_table.replace(catalog_df)

    empty_paths = array().cast("array<string>").alias("paths")
    written_dfs.append(
        warehouse.snapshot(ZONE, "rejects").read().select(*_TABLE_KEYS, empty_paths)
    )
    return (
        union_all(written_dfs)
        .select(*_TABLE_KEYS, posexplode_outer("paths").alias("place", "path"))
        .groupBy(*_TABLE_KEYS, "path")
        .agg(
            count_if(expr("nvl(place, 0) = 0")).alias("rows"),
            count("path").alias("values"),
        )
        .groupBy(*_TABLE_KEYS)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("values").alias("value_count"),
            sort_array(collect_list("path")).alias("fields"),
        )
    )


def _build_table_catalog(
    rows: DataFrame, max_tables: int, max_columns: int
) -> DataFrame:
    """Return each table's ``folder``, feed and name, with each column's name, ``path`` and type."""
    largest_tables_df = (
        rows.groupBy(*_TABLE_KEYS)
        .count()
        .orderBy(desc("count"), *_TABLE_KEYS)
        .limit(max_tables)
    )
    folder = concat(
        lit("table_"), substring(sha2(to_json(struct(*_TABLE_KEYS)), 256), 1, 16)
    )
    frequency_window = Window.partitionBy(*_TABLE_KEYS).orderBy(
        count("*").desc(), "path"
    )
    type_map = create_map(
        *(lit(part) for pair in _COLUMN_TYPES.items() for part in pair)
    )
    path_suffix = right(regexp_replace("path", r"(?s)\A.*\[\]\.?", ""), lit(64))
    fields_df = (
        rows.select(*_TABLE_KEYS, inline("cells"))
        .groupBy(*_TABLE_KEYS, "path")
        .agg(
            row_number().over(frequency_window).alias("number"),
            coalesce(type_map[bit_or("kinds")], lit("string")).alias("data_type"),
        )
        .filter(col("number") <= max_columns)
        .withColumn(
            "column",
            format_string("c%d_%s", "number", regexp_replace(path_suffix, r"\W", "_")),
        )
    )
    catalog_df = largest_tables_df.join(fields_df, _TABLE_KEYS, "left")
    return catalog_df.select(folder.alias("folder"), *_TABLE_KEYS, *Field._fields)


def _write_table(
    warehouse: Warehouse, folder: str, rows: DataFrame, fields: list[Field]
) -> DataFrame:
    """Write one table, read it back and return the ``paths`` of the values in each row."""
    paths = [field.path for field in fields]

    def has_column(cell: Column) -> Column:
        return cell["path"].isin(paths) & ~cell["repeated"]

    def get_path_value_pairs(predicate: Callable[[Column], Column]) -> Column:
        return transform(
            F.filter("cells", predicate),
            lambda cell: cell.dropFields("kinds", "repeated"),
        )

    table = warehouse.snapshot(ZONE, folder)
    table.replace(
        rows.withColumn(
            "values", map_from_entries(get_path_value_pairs(has_column))
        ).select(
            *_TABLE_KEYS,
            "line_id",
            "load_ts",
            "positions",
            *(
                col("values")[field.path].cast(field.data_type).alias(field.column)
                for field in fields
            ),
            get_path_value_pairs(lambda cell: ~has_column(cell)).alias("other_values"),
        )
    )
    populated_paths = array(
        *(when(isnotnull(field.column), field.path) for field in fields)
    )
    all_paths = concat(
        array_compact(populated_paths.cast("array<string>")), "other_values.path"
    )
    return table.read().select(*_TABLE_KEYS, all_paths.alias("paths"))
