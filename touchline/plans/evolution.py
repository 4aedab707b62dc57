"""Schema evolution for bronze tables when the provider adds fields or changes their types.

Each run appends its loads with a schema that fits all data seen so far, without rewriting existing
files. Types only widen, so the latest schema can read every earlier load:

- A new field becomes a column, null in earlier loads. Objects and arrays are kept as JSON strings.
  Invalid column names are sanitized to ASCII letters, digits and underscores.
- Dynamic keys, as in a map, cannot be modeled as columns. Such fields are stored together, as one
  JSON object in the column ``other_fields``.
- A new numeric field starts as ``bigint``, and widens to ``double`` and to ``string`` as needed.
- A declared integer that arrives as any other type becomes ``string``, which keeps ids exact.
- A line whose declared arrays or objects changed type cannot be flattened and is quarantined.
"""

import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    exists,
    from_json,
    inline,
    inline_outer,
    isnotnull,
    lit,
    row_number,
    size,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from touchline.concurrency import run_concurrently
from touchline.functions import json_shapes
from touchline.functions.times import timestamp_literal, is_in_timestamps
from touchline.operators.nested import get_leaf_types
from touchline.operators.sets import union_all
from touchline.plans import bronze
from touchline.plans.bronze import BronzeTable
from touchline.scratch import materialize
from touchline.sources.feeds import LOAD_ORDER
from touchline.sources.landing import (
    as_documents,
    parse_lines,
    read_lines,
    unusable_lines,
    without_usable_text,
)
from touchline.sources.schemas import BIGINT, BOOLEAN, ENVELOPE, FEEDS, TEXT, Feed
from touchline.sources.tables import WideningTable
from touchline.sources.warehouse import Warehouse

OTHER_FIELDS = "other_fields"

_NEW_FIELD_TYPES = {
    json_shapes.BOOLEAN: BOOLEAN,
    json_shapes.BIGINT: BIGINT,
    json_shapes.DOUBLE: DoubleType(),
    json_shapes.BIGINT | json_shapes.DOUBLE: DoubleType(),
}
_DECLARED_SCHEMAS = {feed.name: feed.payload for feed in FEEDS}

# Maps (feed, parent path, JSON-encoded field name) to the sanitized name of each new field.
FieldNameMap = dict[tuple[str, str, str], str]


class FieldObservation(NamedTuple):
    """The first load in which a line had a given set of JSON types (``kinds``) at a path."""

    feed: str
    path: str
    kinds: int
    load: int


def widen_payload(
    declared_type: DataType, kinds_by_path: Mapping[str, int], path: str = ""
) -> DataType:
    """Widen the declared type to hold the JSON types observed at each path.

    New fields are prepended, so the outer array stays last.
    """
    if isinstance(declared_type, ArrayType):
        return ArrayType(
            widen_payload(declared_type.elementType, kinds_by_path, f"{path}[]")
        )
    if not isinstance(declared_type, StructType):
        return _widen_type(declared_type, kinds_by_path.get(path, 0))

    prefix = f"{path}." if path else ""
    new_fields = [
        StructField(match[1], _NEW_FIELD_TYPES.get(kinds, TEXT))
        for field_path, kinds in sorted(kinds_by_path.items())
        if (match := re.fullmatch(rf"{re.escape(prefix)}(\w+)", field_path))
        and match[1] not in declared_type.names
    ]
    existing_fields = [
        StructField(
            field.name,
            widen_payload(field.dataType, kinds_by_path, prefix + field.name),
        )
        for field in declared_type.fields
    ]
    return StructType(new_fields + existing_fields)


def add_new_field_columns(table: BronzeTable, feed: Feed) -> BronzeTable:
    """Add a column for each new field in the document or in an array that the table reads.

    The column is named after the full path: ``teams[].rating`` becomes ``teams_rating``.
    """
    declared_types = get_leaf_types(table.entries.feed.payload)
    used_names = {name.lower() for name in (*table.entries.fields, *LOAD_ORDER)}
    new_columns = {}
    for path in get_leaf_types(feed.payload):
        array_path = path.rpartition("[]")[0]
        if path not in declared_types and any(
            read_path.startswith(array_path) for read_path in table.entries.paths
        ):
            name = path.replace("[]", "").replace(".", "_")
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            new_columns[name] = path
    return replace(table, entries=table.entries.plus(**new_columns))


def get_evolved_table(warehouse: Warehouse, table: BronzeTable) -> WideningTable:
    return WideningTable(warehouse.spark, warehouse.path("bronze_evolved", table.name))


def bronze_schema_evolution(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    max_new_fields: int = 200,
) -> DataFrame:
    """Append landed JSON to bronze tables, adding and widening columns as the schema drifts.

    Returns one row per table and column: its current ``data_type``, whether it is as ``declared``,
    ``added`` or ``retyped``, the load that first required that change, and its non-null count
    across all stored loads. ``provider_field`` is the provider's original field path.

    Args:
        max_new_fields: Maximum number of columns added per feed, earliest and most frequent first.
            Further fields, and those of a line with more than this many, go into ``other_fields``.
    """
    warehouse = Warehouse(spark, warehouse_root)
    targets = [get_evolved_table(warehouse, table) for table in bronze.TABLES]
    processed_loads = set.intersection(*(set(table.loads()) for table in targets))
    lines_df = read_lines(spark, input_root).filter(
        ~is_in_timestamps("load_ts", processed_loads)
    )

    # Written first, so the observations in its metadata always cover the schemas of the tables.
    quarantine = warehouse.appended("quarantine", "evolved_lines")
    previous_observations = {
        FieldObservation(*values) for values in quarantine.notes().get("sightings", [])
    }
    profile_df = materialize(_profile_fields(lines_df, max_new_fields))
    name_map = {tuple(key): name for *key, name in quarantine.notes().get("names", [])}
    name_map = _assign_new_field_names(name_map, profile_df, max_new_fields)
    observations = _earliest_observations(
        previous_observations | _collect_observations(profile_df, name_map)
    )
    evolved_feeds = {
        feed: replace(
            feed,
            payload=widen_payload(feed.payload, _get_kinds_by_path(observations, feed)),
        )
        for feed in FEEDS
    }
    parsed_df = materialize(
        without_usable_text(
            _parse_with_renamed_fields(lines_df, list(evolved_feeds.values()), name_map)
        )
    )
    metadata = {
        "sightings": observations,
        "names": [(*key, name) for key, name in name_map.items()],
    }
    quarantine.append(
        unusable_lines(parsed_df).hint("rebalance", "load_ts"), **metadata
    )

    def append_and_report(
        declared_table: BronzeTable, target: WideningTable
    ) -> DataFrame:
        feed = evolved_feeds[declared_table.entries.feed]
        table = add_new_field_columns(declared_table, feed)
        entries_df = table.entries.of(as_documents(parsed_df, feed))
        target.append(table.rows(entries_df).select(*table.columns))
        return _build_column_report(table, target.read(), observations, name_map)

    tasks = [
        partial(append_and_report, *pair)
        for pair in zip(bronze.TABLES, targets, strict=True)
    ]
    return union_all(run_concurrently(spark, tasks))


def _profile_fields(lines_df: DataFrame, max_new_fields: int) -> DataFrame:
    """Profile the fields of lines that produce a stored row, which excludes error responses."""
    grains = {(table.entries.feed.name, table.entries.grain) for table in bronze.TABLES}
    shapes_df = lines_df.filter(col("feed").isin(*_DECLARED_SCHEMAS)).select(
        "feed",
        "load_ts",
        json_shapes.find_schema_drift("body", "feed", _DECLARED_SCHEMAS).alias("shape"),
    )

    def is_grain(field: Column) -> Column:
        feed_path = concat_ws(" ", "feed", field["path"])
        return field["name"].isNull() & feed_path.isin(
            [" ".join(grain) for grain in grains]
        )

    is_map = size(array_compact("shape.name")) > max_new_fields
    stored_shape = when(exists("shape", is_grain), col("shape"))
    flagged_df = shapes_df.withColumns({"is_map": is_map, "shape": stored_shape})
    fields_df = flagged_df.select("feed", "load_ts", "is_map", inline_outer("shape"))
    name = when(col("is_map") & isnotnull("name"), "").otherwise(col("name"))
    return fields_df.groupBy("feed", "path", name.alias("name"), "kinds").agg(
        unix_micros(F.min("load_ts")).alias("load"), F.count("*").alias("lines")
    )


def _assign_new_field_names(
    name_map: FieldNameMap, profile_df: DataFrame, max_new_fields: int
) -> FieldNameMap:
    """Assign sanitized names to new fields, up to ``max_new_fields`` per feed."""
    priority_window = Window.partitionBy("feed").orderBy(
        F.min("load"), F.sum("lines").desc(), "path", "name"
    )
    grouped_fields = profile_df.filter("name != ''").groupBy("feed", "path", "name")
    ranked_df = grouped_fields.agg(row_number().over(priority_window).alias("turn"))
    top_fields_df = ranked_df.filter(col("turn") <= max_new_fields)
    name_map = dict(name_map)
    for feed, parent, name, _ in sorted(
        top_fields_df.collect(), key=lambda row: row.turn
    ):
        feed_fields = {
            key: sanitized for key, sanitized in name_map.items() if key[0] == feed
        }
        if (feed, parent, name) not in feed_fields and len(
            feed_fields
        ) < max_new_fields:
            siblings = [
                sanitized for key, sanitized in feed_fields.items() if key[1] == parent
            ]
            name_map[feed, parent, name] = _sanitize_column_name(
                name, siblings + _get_declared_names(feed, parent)
            )
    return name_map


def _get_declared_names(feed: str, parent: str) -> list[str]:
    relative_paths = (
        path.removeprefix(parent)
        for path in get_leaf_types(_DECLARED_SCHEMAS[feed])
        if path.startswith(parent)
    )
    return [re.match(r"\w+", path)[0] for path in relative_paths] + (
        [] if parent else ENVELOPE.names
    )


def _sanitize_column_name(name: str, used_names: list[str]) -> str:
    """Convert a JSON-encoded field name to a valid, case-insensitively unique column name."""
    ascii_name = (
        unicodedata.normalize("NFKD", json.loads(name))
        .encode("ascii", "ignore")
        .decode()
    )
    sanitized = re.sub(r"\W", "_", ascii_name[:64])
    sanitized = (
        sanitized if sanitized[:1].isalpha() else f"field_{sanitized.lstrip('_')}"
    )
    reserved = {used.lower() for used in (*used_names, OTHER_FIELDS)}
    candidates = chain([sanitized], (f"{sanitized}_{suffix}" for suffix in count(2)))
    return next(
        candidate for candidate in candidates if candidate.lower() not in reserved
    )


def _unescape_json_string(escaped: str) -> str:
    return json.loads(f'"{escaped}"').encode(errors="replace").decode()


def _collect_observations(
    profile_df: DataFrame, name_map: FieldNameMap
) -> set[FieldObservation]:
    """Collect the JSON types per declared or mapped path; other fields count as ``other_fields``."""
    name_map_json = json.dumps(
        {" ".join(key): sanitized for key, sanitized in name_map.items()}
    )
    lookup_key = concat_ws(" ", "feed", "path", "name")
    sanitized_name = from_json(lit(name_map_json), "map<string, string>")[lookup_key]
    is_unmapped = isnotnull("name") & sanitized_name.isNull()
    path = concat_ws(
        "", "path", when(is_unmapped, OTHER_FIELDS).otherwise(sanitized_name)
    )
    kinds = when(is_unmapped, json_shapes.STRUCT).otherwise(col("kinds"))
    observations_df = (
        profile_df.filter("kinds != 0").groupBy("feed", path, kinds).agg(F.min("load"))
    )
    return {FieldObservation(*row) for row in observations_df.collect()}


def _parse_with_renamed_fields(
    lines_df: DataFrame, feeds: list[Feed], name_map: FieldNameMap
) -> DataFrame:
    """Parse the lines using sanitized names for new fields, preserving the raw ``body``."""
    known_feed_body = when(col("feed").isin(*_DECLARED_SCHEMAS), col("body"))
    renamed_body = json_shapes.rename_undeclared_fields(
        known_feed_body, "feed", _DECLARED_SCHEMAS, name_map, OTHER_FIELDS
    )
    renamed_df = lines_df.withColumns(
        {"delivered": col("body"), "body": coalesce(renamed_body, "body")}
    )
    return (
        parse_lines(renamed_df, feeds)
        .withColumn("body", col("delivered"))
        .drop("delivered")
    )


def _earliest_observations(
    observations: set[FieldObservation],
) -> list[FieldObservation]:
    return sorted({obs[:3]: obs for obs in sorted(observations, reverse=True)}.values())


def _get_kinds_by_path(
    observations: list[FieldObservation], feed: Feed
) -> dict[str, int]:
    kinds_by_path = defaultdict(int)
    for obs in observations:
        if obs.feed == feed.name:
            kinds_by_path[obs.path] |= obs.kinds
    return kinds_by_path


def _build_column_report(
    table: BronzeTable,
    df: DataFrame,
    observations: list[FieldObservation],
    name_map: FieldNameMap,
) -> DataFrame:
    feed = table.entries.feed
    column_types = dict(df.dtypes)
    declared_types = get_leaf_types(feed.payload)
    provider_paths = {
        parent + sanitized: parent + name[1:-1]
        for (feed_name, parent, name), sanitized in name_map.items()
        if feed_name == feed.name
    }
    columns = []
    for name, path in table.entries.fields.items():
        change_loads = [
            obs.load
            for obs in observations
            if (obs.feed, obs.path) == (feed.name, path)
            and (
                path not in declared_types
                or _widen_type(declared_types[path], obs.kinds) != declared_types[path]
            )
        ]
        change = (
            "declared"
            if not change_loads
            else "retyped" if path in declared_types else "added"
        )
        report_fields = {
            "column_name": lit(name),
            "data_type": lit(column_types[name]),
            "change": lit(change),
            "changed_at": timestamp_literal(min(change_loads, default=None)),
            "row_count": F.count("*"),
            "filled_rows": F.count(name),
            "provider_field": lit(
                _unescape_json_string(provider_paths.get(path, path))
            ),
        }
        columns.append(
            struct(*(expr.alias(label) for label, expr in report_fields.items()))
        )
    report_df = df.select(array(*columns).alias("columns"))
    return report_df.select(lit(table.step).alias("table_name"), inline("columns"))


def _widen_type(declared_type: DataType, kinds: int) -> DataType:
    """Widen a declared integer or string type to string if non-integer values were observed."""
    return TEXT if kinds & ~json_shapes.BIGINT else declared_type
