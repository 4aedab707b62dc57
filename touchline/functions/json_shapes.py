"""JSON inspection and rewriting that Spark's built-in parser does not support.

Spark's parser cannot report value types at arbitrary depth, distinguish a missing field from a null
one, or recover when a duplicate key overrides an invalid value. It also needs all field names in
advance. These Arrow UDFs process one JSON line at a time and leave all aggregation to Spark.
"""

import json
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

# Bit flags for JSON value types ("kinds"), so a set of types fits in one integer. Null has no flag.
STRUCT = 1
ARRAY = 2
BOOLEAN = 4
STRING = 8
BIGINT = 16
DOUBLE = 32

_VALUE_KINDS = {
    dict: STRUCT,
    list: ARRAY,
    bool: BOOLEAN,
    str: STRING,
    int: BIGINT,
    float: DOUBLE,
}
_DECLARED_KINDS = {
    StructType: STRUCT,
    ArrayType: ARRAY,
    StringType: STRING,
    LongType: BIGINT,
}
_BIGINT_RANGE = range(-(2**63), 2**63)
# Limit the batch size: as Python objects, results use far more memory than the source text.
_MAX_BATCH_CHARS = 2**17

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_json_object(body: Column | str) -> Column:
    """Return the object as compact JSON, keeping the last value of each duplicate key."""
    return _summarize(
        body, lambda value: json.dumps(value, separators=(",", ":")), StringType()
    )


def path_kinds(body: Column | str) -> Column:
    """Return each distinct ``path`` in the object with a ``kinds`` bitmask of its value types."""
    item_type = StructType().add("path", StringType()).add("kinds", IntegerType())
    return _summarize(body, _collect_path_kinds, ArrayType(item_type))


def departures(
    body: Column | str, schema: Column | str, schemas: dict[str, StructType]
) -> Column:
    """Return the ``path`` and ``finding`` of each violation of the schema named by ``schema``."""

    def validate(value: dict, name: str) -> list[tuple[str, str]]:
        violations = _find_schema_violations([value], schemas[name], "")
        return sorted({(_sanitize_path(path), finding) for path, finding in violations})

    item_type = StructType().add("path", StringType()).add("finding", StringType())
    return _summarize(body, validate, ArrayType(item_type), schema)


def find_schema_drift(
    body: Column | str, schema: Column | str, schemas: dict[str, StructType]
) -> Column:
    """Return the observed ``kinds`` at each path, for detecting drift from the named schema.

    An undeclared field has its parent's ``path`` (with a trailing dot unless empty) and a
    JSON-encoded ``name``. Its nested fields are not listed. Declared values and array elements have
    a null ``name``.
    """

    def detect_drift(value: dict, name: str) -> list[tuple[str, str | None, int]]:
        entries = _find_undeclared([value], schemas[name], "")
        return [
            (path, field, kinds)
            for path, field, kinds in entries
            if kinds or field is None
        ]

    item_type = StructType().add("path", StringType()).add("name", StringType())
    return _summarize(
        body, detect_drift, ArrayType(item_type.add("kinds", IntegerType())), schema
    )


def rename_undeclared_fields(
    body: Column | str,
    schema: Column | str,
    schemas: dict[str, StructType],
    column_mapping: dict[tuple[str, str, str], str],
    overflow_field: str,
) -> Column:
    """Return the object as JSON with its undeclared fields renamed.

    ``column_mapping`` is keyed by schema name, parent path and JSON-encoded field name. Non-null
    undeclared fields without a mapping are nested under ``overflow_field``.
    """

    def rename(value: object, data_type: DataType, name: str, path: str = "") -> object:
        if isinstance(data_type, ArrayType) and type(value) is list:
            return [
                rename(element, data_type.elementType, name, f"{path}[]")
                for element in value
            ]
        if not isinstance(data_type, StructType) or type(value) is not dict:
            return value
        prefix, renamed = path and f"{path}.", {}
        for field, child in value.items():
            if field in data_type.names:
                renamed[field] = rename(
                    child, data_type[field].dataType, name, prefix + field
                )
            elif column := column_mapping.get((name, prefix, json.dumps(field))):
                renamed[column] = child
            elif child is not None:
                renamed.setdefault(overflow_field, {})[field] = child
        return renamed

    def rewrite(value: dict, name: str) -> str:
        return json.dumps(rename(value, schemas[name], name), separators=(",", ":"))

    return _summarize(body, rewrite, StringType(), schema)


def flat_rows(body: Column | str) -> Column:
    """Flatten the object into one row for the root and one for each array element.

    Each row has the ``path`` of its array (empty for the root), its 1-based ``positions`` in the
    enclosing arrays, and ``cells`` holding its strings, numbers and booleans outside nested arrays.
    Each cell has a ``path``, a string ``value``, a ``kinds`` bitmask, and a ``repeated`` flag that
    is set if the path already occurred in the row.
    """
    cell_type = StructType().add("path", StringType()).add("value", StringType())
    cell_type.add("kinds", IntegerType()).add("repeated", BooleanType())
    row_type = (
        StructType()
        .add("path", StringType())
        .add("positions", ArrayType(IntegerType()))
    )
    return _summarize(
        body, _flatten_document, ArrayType(row_type.add("cells", ArrayType(cell_type)))
    )


def _summarize(
    body: Column | str, func: Callable, return_type: DataType, *extra_cols: Column | str
) -> Column:
    """Apply ``func`` to the parsed body. Return null unless it is exactly one valid JSON object."""
    arrow_type = to_arrow_type(return_type)

    def summarize_json(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            results, num_chars = [], 0
            for row in zip(*(batch if extra_cols else [batch]), strict=True):
                text, *args = (scalar.as_py() for scalar in row)
                value = _parse_object(text)
                results.append(None if value is None else func(value, *args))
                num_chars += len(text or "")
                if num_chars >= _MAX_BATCH_CHARS:
                    yield pa.array(results, arrow_type)
                    results, num_chars = [], 0
            if results:
                yield pa.array(results, arrow_type)

    return arrow_udf(summarize_json, return_type)(body, *extra_cols)


def _parse_object(text: str | None) -> dict | None:
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not standard JSON")


def _collect_path_kinds(document: dict) -> list[tuple[str, int]]:
    kinds_by_path: dict[str, int] = defaultdict(int)
    stack = [("", [document])]
    while stack:
        path, values = stack.pop()
        kinds = _kind_mask(values)
        if path:
            kinds_by_path[_sanitize_path(path)] |= kinds
        if kinds & STRUCT:
            stack += [
                (f"{path}.{name}", children)
                for name, children in _fields(values).items()
            ]
        if kinds & ARRAY and (elements := _flatten_arrays(values)):
            stack.append((f"{path}[]", elements))
    return list(kinds_by_path.items())


def _find_schema_violations(
    values: list, data_type: DataType, path: str
) -> Iterator[tuple[str, str]]:
    """Recursively validate a document's values at ``path`` against the declared type."""
    expected = _DECLARED_KINDS[type(data_type)]
    if _kind_mask(values) & ~expected:
        yield path, "retyped"
    if expected == ARRAY:
        yield from _find_schema_violations(
            _flatten_arrays(values), data_type.elementType, f"{path}[]"
        )
    if expected == STRUCT:
        fields = _fields(values)
        num_objects = sum(type(value) is dict for value in values)
        for name in fields.keys() - data_type.names:
            yield f"{path}.{name}", "added"
        for field in data_type.fields:
            if len(fields[field.name]) < num_objects:
                yield f"{path}.{field.name}", "missing"
            yield from _find_schema_violations(
                fields[field.name], field.dataType, f"{path}.{field.name}"
            )


def _find_undeclared(values: list, data_type: DataType, path: str) -> Iterator[tuple]:
    if values:
        yield path, None, _kind_mask(values)
    if isinstance(data_type, ArrayType):
        yield from _find_undeclared(
            _flatten_arrays(values), data_type.elementType, f"{path}[]"
        )
    if isinstance(data_type, StructType):
        prefix = path and f"{path}."
        for name, children in _fields(values).items():
            if name in data_type.names:
                yield from _find_undeclared(
                    children, data_type[name].dataType, prefix + name
                )
            else:
                yield prefix, json.dumps(name), _kind_mask(children)


def _flatten_document(document: dict) -> list[tuple]:
    rows, stack = [], [("", (), document)]
    while stack:
        array_path, positions, element = stack.pop()
        cells = []
        seen = set()
        queue = [(array_path, element)]
        for path, value in queue:
            if type(value) is dict:
                queue += [(f"{path}.{name}", child) for name, child in value.items()]
            elif type(value) is list:
                stack += [
                    (f"{path}[]", (*positions, n), child)
                    for n, child in enumerate(value, 1)
                ]
            elif value is not None:
                text, path = (
                    value if type(value) is str else json.dumps(value)
                ), _sanitize_path(path)
                cells.append(
                    (
                        path,
                        text.encode(errors="replace"),
                        _kind_mask([value]),
                        path in seen,
                    )
                )
                seen.add(path)
        rows.append((_sanitize_path(array_path), positions, cells))
    return rows


def _kind_mask(values: list) -> int:
    """Return a bitmask of the value types. Integers that overflow 64 bits also set ``DOUBLE``."""
    kinds = sum(
        _VALUE_KINDS.get(value_type, 0) for value_type in set(map(type, values))
    )
    if kinds & BIGINT and any(
        type(v) is int and v not in _BIGINT_RANGE for v in values
    ):
        kinds |= DOUBLE
    return kinds


def _fields(values: list) -> dict[str, list]:
    """Group the field values of all objects in ``values`` by field name."""
    fields = defaultdict(list)
    for value in values:
        if type(value) is dict:
            for name, child in value.items():
                fields[name].append(child)
    return fields


def _flatten_arrays(values: list) -> list:
    return [element for value in values if type(value) is list for element in value]


def _sanitize_path(path: str) -> str:
    """Strip the leading dot and replace unpaired surrogates, which UTF-8 cannot encode."""
    return path[1:].encode(errors="replace").decode()
