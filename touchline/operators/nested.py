"""Flatten nested documents into rows.

A *path* separates field names with ``.`` and marks array elements with ``[]``, as in
``teams[].squad[].id``.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    collect_set,
    concat,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType


def flatten(
    documents_df: DataFrame,
    grain: str,
    fields: Mapping[str, str],
    keep: Sequence[str] = (),
    positions: Sequence[str] = (),
    outer: bool = False,
) -> DataFrame:
    """Return one row per array element at the path ``grain``, or per document if the path is empty.

    Args:
        fields: Mapping of output column to path. A null parent yields null, and a path through an
            array below the grain yields an array.
        keep: Top-level columns to pass through.
        positions: Column names for the element's 1-based index in each array down to the grain.
            Columns beyond the depth of the grain are set to 0.
        outer: Emit a row of nulls for a null or empty array instead of dropping the row.
    """
    explode = posexplode_outer if outer else posexplode
    segments = grain.split("[]")[:-1]
    df, parent_path, passthrough_cols, pending_fields = (
        documents_df,
        "",
        list(keep),
        dict(fields),
    )
    for level in range(len(segments)):
        # Project the parent's fields before exploding, so the array is not copied to every row.
        element_path = "[]".join(segments[: level + 1]) + "[]"
        parent_fields = [
            name
            for name, path in pending_fields.items()
            if not path.startswith(element_path)
        ]
        parent_cols = [
            _resolve_path(parent_path, pending_fields.pop(name)).alias(name)
            for name in parent_fields
        ]
        df = df.select(
            *passthrough_cols,
            *parent_cols,
            _resolve_path(parent_path, element_path).alias("_list"),
        )
        df = df.select("*", explode("_list").alias(f"_index_{level}", "_element"))
        parent_path, passthrough_cols = element_path, [
            *passthrough_cols,
            *parent_fields,
            f"_index_{level}",
        ]
    element_cols = {
        name: _resolve_path(parent_path, path).alias(name)
        for name, path in pending_fields.items()
    }
    position_cols = [
        (col(f"_index_{level}") + 1 if level < len(segments) else lit(0)).alias(name)
        for level, name in enumerate(positions)
    ]
    return df.select(
        *keep, *(element_cols.get(name, name) for name in fields), *position_cols
    )


def extract_path_values(path: str) -> Column:
    """Return all values at a path through nested arrays as one flat array, in document order."""
    root, *segments = (segment.removeprefix(".") for segment in path.split("[]"))
    values = col(root)
    for depth, segment in enumerate(segments, start=1):
        for name in filter(None, segment.split(".")):
            values = values[name]
        if depth < len(segments):
            values = F.flatten(array_compact(values))
    return values


def flag_duplicates(entries: Column, keys: Column) -> Column:
    """Wrap each array element in an ``(entry, repeated)`` struct that flags duplicate keys.

    ``keys`` holds the key of each entry. It is sorted once, so exploded rows do not need a copy of
    the whole array to search. First occurrences and null keys are never flagged.
    """
    sorted_keys = sort_array(
        transform(
            keys, lambda key, index: struct(key.alias("key"), index.alias("place"))
        )
    )
    previous_keys = F.slice(concat(array(lit(None)), sorted_keys["key"]), 1, size(keys))
    duplicate_flags = zip_with(
        sorted_keys,
        previous_keys,
        lambda x, prev_key: struct(x.place, (x.key == prev_key).alias("same")),
    )
    return zip_with(
        entries,
        sort_array(duplicate_flags)["same"],
        lambda entry, flag: struct(
            entry.alias("entry"), flag.eqNullSafe(True).alias("repeated")
        ),
    )


def collect_children(children: Column | str, distinct: bool = False) -> Column:
    """Aggregate a group's arrays into one sorted array without nulls.

    Arrays are collected without exploding, so parent columns are not repeated for each child. With
    ``distinct``, identical arrays are deduplicated before the shuffle.
    """
    if distinct:
        values = array_distinct(F.flatten(collect_set(children)))
    else:
        values = F.flatten(collect_list(children))
    return sort_array(array_compact(values))


def get_leaf_types(data_type: DataType, path: str = "") -> dict[str, DataType]:
    """Map the path of each leaf field in a schema to its data type."""
    if isinstance(data_type, ArrayType):
        return get_leaf_types(data_type.elementType, f"{path}[]")
    if not isinstance(data_type, StructType):
        return {path: data_type}
    leaf_types = {}
    for field in data_type.fields:
        leaf_types |= get_leaf_types(
            field.dataType, f"{path}.{field.name}" if path else field.name
        )
    return leaf_types


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune a schema to the fields at ``paths``, including their ancestors and descendants.

    Spark's nested schema pruning does not handle multiple fields below an explode. Reading with
    the pruned schema keeps unused leaf fields out of the scan.
    """
    return _prune_type(schema, [path.replace("[]", "").split(".") for path in paths])


def _prune_type(data_type: DataType, paths: list[list[str]]) -> DataType:
    if [] in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_type(data_type.elementType, paths))
    fields = []
    for field in data_type.fields:
        subpaths = [path[1:] for path in paths if path[0] == field.name]
        if subpaths:
            fields.append(
                StructField(field.name, _prune_type(field.dataType, subpaths))
            )
    return StructType(fields)


def _resolve_path(parent_path: str, path: str) -> Column:
    """Resolve a path against the exploded element at ``parent_path``, or the root if empty."""
    column_path = f"_element{path.removeprefix(parent_path)}" if parent_path else path
    return col(column_path.replace("[]", ""))
