"""Compare the JSON jobs with a pure-Python reference that parses each line."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import ArrayType, StructType

from tests.compare import run_reference_sql, sort_rows, rows_of
from tests.inputs import append_parquet_file, day, player, squad, write_inputs
from touchline.plans import bronze
from touchline.plans.evolution import bronze_schema_evolution, get_evolved_table
from touchline.plans.json_ingest import bronze_from_json_files, json_line_validation
from touchline.plans.schemaless import bronze_schemaless_tables
from touchline.quality.json_schemas import feed_schema_drift, feed_schema_inference
from touchline.recipes.storage import inferred_json_fields
from touchline.sources.schemas import FEEDS
from touchline.sources.warehouse import Warehouse
from touchline.streaming.ingest import stream_json_ingest

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
ID_COLUMNS = ("id", "player_id", "manager_id", "season_id")


def parse_json_object(body: str | None) -> dict | None:
    try:
        value = json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def kind(value) -> str | None:
    type_names = {
        dict: "struct",
        list: "array",
        bool: "boolean",
        str: "string",
        float: "double",
    }
    if type(value) is int:
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    return type_names.get(type(value))


def walk_json(value, path: str = ""):
    """Recursively yield the path and value of every descendant of a JSON value."""
    children = []
    if isinstance(value, dict):
        children = [
            (f"{path}.{name}".lstrip("."), child) for name, child in value.items()
        ]
    elif isinstance(value, list):
        children = [(f"{path}[]", child) for child in value]
    for child_path, child in children:
        yield child_path, child
        yield from walk_json(child, child_path)


def get_declared_kinds(data_type, path: str = "") -> dict[str, str]:
    types_by_path = {path: data_type.simpleString().split("<")[0]}
    if isinstance(data_type, ArrayType):
        types_by_path |= get_declared_kinds(data_type.elementType, f"{path}[]")
    elif isinstance(data_type, StructType):
        for field in data_type:
            types_by_path |= get_declared_kinds(
                field.dataType, f"{path}.{field.name}".lstrip(".")
            )
    return types_by_path


def classify_line(line: dict) -> tuple[str, int | None]:
    feed = FEEDS_BY_NAME.get(line["feed"])
    document = parse_json_object(line["body"])
    if feed is None:
        return "unknown_feed", None
    if not (line["body"] or "").strip(" \t\r\n"):
        return "blank", None
    if document is None:
        return "malformed", None
    declared_types = get_declared_kinds(feed.payload)
    for path, value in walk_json(document):
        if value is not None and declared_types.get(path, "string") not in (
            "string",
            kind(value),
        ):
            return "wrong_type", None
    entry_count = len(document.get(feed.outer_list) or [])
    return ("ok" if entry_count else "no_entries"), entry_count


def coerce_to_declared_type(value, data_type):
    if value is None:
        return None
    if isinstance(data_type, StructType):
        return {
            field.name: coerce_to_declared_type(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [
            coerce_to_declared_type(element, data_type.elementType) for element in value
        ]
    if data_type.simpleString() == kind(value):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


@pytest.fixture(scope="module", params=["awkward", "sample"])
def root(request, awkward_root, sample_root):
    return awkward_root if request.param == "awkward" else sample_root("sf0.01")


@pytest.fixture(scope="module")
def lines(root):
    return pq.read_table(f"{root}/landing_lines.parquet").to_pylist()


@pytest.fixture(scope="module")
def parsed_root(lines, tmp_path_factory):
    """Write the valid lines as feed tables so that the reference SQL can read them."""
    tables = defaultdict(list)
    for line in lines:
        if classify_line(line)[1] is not None:
            feed = FEEDS_BY_NAME[line["feed"]]
            payload = coerce_to_declared_type(
                parse_json_object(line["body"]), feed.payload
            )
            envelope = {"doc_id": line["line_id"], "load_ts": line["load_ts"]}
            tables[feed.table].append(envelope | payload)
    return write_inputs(tmp_path_factory.mktemp("parsed"), **tables)


def test_validation_classifies_every_line_and_quarantines_invalid_ones(
    spark, root, lines, tmp_path
):
    validated_df = json_line_validation(spark, root, str(tmp_path))
    expected = [(line["line_id"], line["feed"], *classify_line(line)) for line in lines]
    assert rows_of(validated_df) == sort_rows(expected)
    quarantine_df = (
        Warehouse(spark, str(tmp_path)).appended("quarantine", "landing_lines").read()
    )
    assert rows_of(quarantine_df, "file_name", "body", "status") == sort_rows(
        (line["file_name"], line["body"], classify_line(line)[0])
        for line in lines
        if classify_line(line)[1] is None
    )


def test_bronze_from_json_matches_bronze_from_tables(
    spark, root, parsed_root, tmp_path
):
    counts = rows_of(bronze_from_json_files(spark, root, str(tmp_path)))
    expected = []
    for table in bronze.TABLES:
        reference = run_reference_sql(f"bronze_{table.name}", parsed_root)
        stored_df = table.read(Warehouse(spark, str(tmp_path)))
        assert rows_of(stored_df, *table.columns) == rows_of(reference)
        id_column = next(name for name in ID_COLUMNS if name in table.columns)
        load_id_pairs = rows_of(reference, "load_ts", id_column)
        for load_ts, count in Counter(load_ts for load_ts, _ in load_id_pairs).items():
            ids = {key for ts, key in load_id_pairs if ts == load_ts} - {None}
            expected.append((f"bronze_{table.name}", load_ts, count, len(ids)))
    assert counts == sorted(expected)


def test_streamed_json_matches_bronze_from_tables(spark, root, parsed_root):
    expected = rows_of(run_reference_sql("bronze_players_details", parsed_root))
    assert rows_of(stream_json_ingest(spark, root)) == expected


def test_schema_inference(spark, root, lines):
    types_by_field = defaultdict(set)
    line_ids_by_field = defaultdict(set)
    for line in lines:
        for path, value in walk_json(parse_json_object(line["body"])):
            types_by_field[line["feed"], path] |= {kind(value)} - {None}
            line_ids_by_field[line["feed"], path].add(line["line_id"])
    expected = []
    for field_key, types in types_by_field.items():
        types = {"double"} if types == {"bigint", "double"} else types
        data_type = min(types) if len(types) == 1 else "string"
        expected.append(
            (*field_key, data_type, len(types) > 1, len(line_ids_by_field[field_key]))
        )
    assert rows_of(feed_schema_inference(spark, root)) == sorted(expected)


def test_schema_drift(spark, root, lines):
    line_ids_by_drift = defaultdict(set)
    for line in lines:
        document = parse_json_object(line["body"])
        if line["feed"] not in FEEDS_BY_NAME or document is None:
            continue
        declared_types = get_declared_kinds(FEEDS_BY_NAME[line["feed"]].payload)
        for path, value in [("", document), *walk_json(document)]:
            drifts = []
            if (
                path in declared_types
                and value is not None
                and declared_types[path] != kind(value)
            ):
                drifts = [(path, "retyped")]
            elif path in declared_types and isinstance(value, dict):
                actual_fields = {f"{path}.{name}".lstrip(".") for name in value}
                child_paths = {
                    p for p in declared_types if p and p.rpartition(".")[0] == path
                }
                declared_fields = {p for p in child_paths if not p.endswith("[]")}
                drifts = [
                    (p, "added" if p in actual_fields else "missing")
                    for p in actual_fields ^ declared_fields
                ]
            for drift in drifts:
                line_ids_by_drift[line["feed"], line["load_ts"], *drift].add(
                    line["line_id"]
                )
    expected = sorted(
        (*key, len(ids), min(ids)) for key, ids in line_ids_by_drift.items()
    )
    assert rows_of(feed_schema_drift(spark, root)) == expected


def make_squad_line(line_id: int, teams) -> dict:
    body = json.dumps({"teams": teams})
    return {
        "line_id": line_id,
        "load_ts": day(line_id),
        "feed": "player_details",
        "body": body,
    }


def test_schema_evolution_handles_added_and_retyped_fields_across_runs(spark, tmp_path):
    first_batch = [
        make_squad_line(1, [squad(2**60 + 1, player(1))]),
        make_squad_line(2, [squad(5, player(2, shirt=9))]),
    ]
    second_batch = [
        make_squad_line(
            3,
            [squad("n/a", player(3, shirt=9.5)) | {"meta": {"tags": ["a"]}, "a b": 1}],
        ),
        make_squad_line(4, [squad(5, player(4))]),
        make_squad_line(5, "unavailable"),
    ]
    root = write_inputs(tmp_path / "in", landing_lines=first_batch)
    warehouse_path = str(tmp_path / "out")
    bronze_schema_evolution(spark, root, warehouse_path)
    append_parquet_file(root, "landing_lines", second_batch)
    report_df = bronze_schema_evolution(spark, root, warehouse_path)

    stored_df = get_evolved_table(
        Warehouse(spark, warehouse_path), bronze.PLAYERS_DETAILS
    ).read()
    assert rows_of(
        stored_df, "player_id", "club_id", "teams_squad_shirt", "teams_meta"
    ) == [
        (1, str(2**60 + 1), None, None),
        (2, "5", 9.0, None),
        (3, "n/a", 9.5, '{"tags":["a"]}'),
        (4, "5", None, None),
    ]
    assert rows_of(report_df.filter("change != 'declared'").drop("table_name")) == [
        ("club_id", "string", "retyped", day(3), 4, 4, "teams[].id"),
        ("teams_a_b", "bigint", "added", day(3), 4, 1, "teams[].a b"),
        ("teams_meta", "string", "added", day(3), 4, 1, "teams[].meta"),
        ("teams_squad_shirt", "double", "added", day(2), 4, 2, "teams[].squad[].shirt"),
    ]


def test_schema_evolution_preserves_fields_regardless_of_name_or_count(spark, tmp_path):
    unusual_fields = {
        "shirt-number": 1,
        "_rev": 2,
        "año": 3,
        "2ndName": 4,
        "height": 5,
        "ID": 6,
        "a.b": 7,
    }
    overflow_fields = {f"key {i}": i for i in range(20_001)}
    no_entries = {"feed": "teams", "body": '{"season": {"id": 1, "stage": "FINAL"}}'}
    lines = [
        make_squad_line(1, [squad(1, player(1) | unusual_fields)]),
        make_squad_line(2, [squad(1, player(2) | overflow_fields)]),
    ]
    root = write_inputs(
        tmp_path / "in", landing_lines=[*lines, make_squad_line(3, None) | no_entries]
    )
    report_df = bronze_schema_evolution(spark, root, str(tmp_path / "out"))

    warehouse = Warehouse(spark, str(tmp_path / "out"))
    players_df = get_evolved_table(warehouse, bronze.PLAYERS_DETAILS).read()
    first_row, second_row = players_df.orderBy("doc_id").collect()
    column_by_field = dict(
        rows_of(report_df.filter("change = 'added'"), "provider_field", "column_name")
    )
    assert {
        name: first_row[column_by_field[f"teams[].squad[].{name}"]]
        for name in unusual_fields
    } == unusual_fields
    assert json.loads(second_row.teams_squad_other_fields) == overflow_fields
    season_row = get_evolved_table(warehouse, bronze.SEASON_INFO).read().first()
    assert season_row[column_by_field["season.stage"]] == "FINAL"


def test_line_body_cannot_spoof_end_of_line_sentinel(spark, tmp_path):
    # The malformed lines are synthetic test data.
    line = make_squad_line(1, [squad(1, player(1))])
    bodies = [
        line["body"] + ',{"end_of_line":true}]}',
        line["body"] + '],"landed_line":[' + line["body"],
        line["body"][:-1] + ',"end_of_line":"yes"}',
    ]
    lines = [
        line | {"line_id": line_id, "body": body} for line_id, body in enumerate(bodies)
    ]
    validated_df = json_line_validation(
        spark, write_inputs(tmp_path, landing_lines=lines)
    )
    assert rows_of(validated_df, "line_id", "status") == [
        (0, "malformed"),
        (1, "malformed"),
        (2, "ok"),
    ]


def test_schemaless_tables_contain_every_value(spark, root, lines):
    row_counts = Counter()
    value_paths = defaultdict(list)
    for line in lines:
        document = parse_json_object(line["body"])
        row_counts[line["feed"], "rejects" if document is None else "documents"] += 1
        for path, value in walk_json(document):
            table = line["feed"], "".join(path.rpartition("[]")[:2]) or "documents"
            row_counts[table] += path.endswith("[]")
            if kind(value) not in (None, "struct", "array"):
                value_paths[table].append(path)
    expected = [
        (*table, n, len(value_paths[table]), sorted(set(value_paths[table])))
        for table, n in row_counts.items()
    ]
    assert rows_of(bronze_schemaless_tables(spark, root)) == sorted(expected)


def test_schemaless_rows_reference_parents_regardless_of_field_names(spark, tmp_path):
    body = {
        "a.b": 1,
        "a": {"b": 2},
        "": True,
        "l": [{"`x`": 7, "m": [[0.5, None]]}, {"`x`": 8}, None],
    }
    body |= {f"key {i}": "v" for i in range(3000)}
    line = {"line_id": 5, "load_ts": day(1), "feed": "../é", "body": json.dumps(body)}
    root = write_inputs(tmp_path / "in", landing_lines=[line])
    warehouse_path = str(tmp_path / "out")
    report_df = bronze_schemaless_tables(
        spark, root, warehouse_path, max_tables=3, max_columns=2
    )
    assert rows_of(report_df, "table_name", "row_count", "value_count") == [
        ("documents", 1, 3003),
        ("l[]", 3, 2),
        ("l[].m[]", 1, 0),
        ("l[].m[][]", 2, 1),
    ]

    def read_table(name: str):
        return Warehouse(spark, warehouse_path).snapshot("schemaless", name).read()

    fields_by_path = {row.path: row for row in read_table("directory").collect()}
    for path, expected in [
        ("l[].`x`", [(5, [1], 7), (5, [2], 8), (5, [3], None)]),
        ("l[].m[][]", [(5, [1, 1, 1], 0.5), (5, [1, 1, 2], None)]),
    ]:
        field = fields_by_path[path]
        assert (
            rows_of(read_table(field.folder), "line_id", "positions", field.column)
            == expected
        )


def test_schema_evolution_keeps_all_rows_accepted_by_declared_schemas(
    spark, root, parsed_root
):
    report_df = bronze_schema_evolution(spark, root)
    for table_name, row_count in dict(
        rows_of(report_df, "table_name", "row_count")
    ).items():
        assert row_count >= run_reference_sql(table_name, parsed_root).num_rows


def test_inferred_fields_are_counted(spark, tmp_path):
    teams = [
        {"id": 1, "squad": [{"id": 1}, {"id": None}, {"id": 2, "height": 1.8}]},
        {"id": 2},
    ]
    lines = [
        make_squad_line(1, teams),
        make_squad_line(2, None),
        make_squad_line(3, "gone"),
    ]
    lines += [
        make_squad_line(4, [{"id": 3}]) | {"feed": "teams"},
        make_squad_line(5, None) | {"body": "<html>"},
    ]
    assert rows_of(
        inferred_json_fields(spark, write_inputs(tmp_path, landing_lines=lines))
    ) == [
        ("player_details", "malformed", None, None, 1),
        ("player_details", "usable", None, None, 2),
        ("player_details", "usable", "teams[].id", "bigint", 2),
        ("player_details", "usable", "teams[].squad[].height", "double", 1),
        ("player_details", "usable", "teams[].squad[].id", "bigint", 2),
        ("player_details", "wrong_type", None, None, 1),
        ("player_details", "wrong_type", "teams", "string", 1),
        ("teams", "usable", None, None, 1),
        ("teams", "usable", "teams[].id", "bigint", 1),
    ]
