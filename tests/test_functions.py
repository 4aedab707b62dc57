from datetime import UTC, date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from touchline.functions import times
from touchline.functions.numbers import clip, safe_divide
from touchline.functions.records import any_differs, column_differences, record_hash
from touchline.functions.text import (
    hyphens_to_spaces,
    normalize,
    remove_chars,
    strip_final_word,
)
from touchline.plans import silver


@pytest.fixture
def check(frame):
    """Assert that an expression over the ``value`` column maps each input to its expected output."""

    def assert_outputs(expression, cases: dict, data_type: str = "string") -> None:
        df = frame(f"value {data_type}", [(value,) for value in cases])
        assert df.select(expression).toArrow()[0].to_pylist() == list(cases.values())

    return assert_outputs


def test_normalize_trims_only_spaces_and_lowercases_unicode(check):
    cases = {"  A  B ": "a  b", "\tA ": "\ta ", "ΟΔΟΣ": "οδος", "İ": "i̇", None: None}
    check(normalize("value"), cases)


def test_removing_characters_preserves_surrounding_spaces(check):
    check(
        remove_chars("value", "'-"),
        {"st. anne's park-end": "st. annes parkend", "- a": " a"},
    )
    check(hyphens_to_spaces("value"), {"box-to--box": "box to  box"})


def test_strip_final_word_matches_whole_words_only(check):
    unchanged = ("harbour afc", "fc", "a fc\n", "a fc", "fc a")
    cases = {"bay \t fc": "bay", "a fc fc": "a fc"} | {text: text for text in unchanged}
    check(strip_final_word("value", "fc"), cases)


def test_parse_date_accepts_only_supported_formats(check):
    full_dates = (
        "1999-04-05",
        " 1999-4-5 ",
        "1999-04-05T23:00:00-09:00",
        "1999-04-05 any\ntext",
    )
    invalid = (
        "",
        "junk",
        "05/04/1999",
        "1999-02-30",
        "0000",
        "\t1999",
        "+1999",
        "19999",
        None,
    )
    cases = {"2027": date(2027, 1, 1), "2027-06": date(2027, 6, 1), "2027-06T1": None}
    check(
        times.parse_date("value"),
        cases | dict.fromkeys(full_dates, date(1999, 4, 5)) | dict.fromkeys(invalid),
    )


def test_strict_parsing_raises_on_invalid_text_but_allows_null(check):
    strict_expr = times.parse_date("value", strict=True)
    check(strict_expr, {"2027": date(2027, 1, 1), None: None})
    with pytest.raises(SparkRuntimeException, match="not a date: junk"):
        check(strict_expr, {"junk": None})


def test_day_and_week_boundaries_use_utc(check):
    sunday = datetime(2024, 3, 10, 23, 59, tzinfo=UTC)
    monday = datetime(2024, 3, 11, tzinfo=UTC)
    pre_epoch = datetime(1969, 12, 31, 12, tzinfo=UTC)
    check(
        times.utc_date("value"),
        {ts: ts.date() for ts in (sunday, monday, pre_epoch)},
        "timestamp",
    )
    week_starts = {
        sunday: datetime(2024, 3, 4, tzinfo=UTC),
        monday: monday,
        pre_epoch: datetime(1969, 12, 29, tzinfo=UTC),
    }
    check(times.week_start("value"), week_starts, "timestamp")


def test_timestamps_round_trip_through_microseconds():
    timestamp = datetime(2025, 7, 1, 3, 0, 0, 123456, tzinfo=UTC)
    assert times.to_datetime(times.to_micros(timestamp)) == timestamp
    assert times.to_micros("2025-07-01T05:00+02:00") == times.to_micros(
        "2025-07-01 03:00"
    )


def test_safe_divide_requires_positive_denominator_and_clip_bounds_values(check):
    check(
        safe_divide("value", "value"), {2: 1.0, 0: None, -2: None, None: None}, "bigint"
    )
    check(clip(col("value"), 0, 3), {-1: 0, 2: 2, 9: 3, None: None}, "bigint")


def test_record_hash_follows_entity_column_order(spark):
    def hash_record(entity, *values) -> str:
        return spark.createDataFrame([values], entity.hashed).select(
            record_hash(entity.hashed)
        )

    player = (88, 57, "ada example", "centre back", date(1999, 4, 5), "england")
    dates = (date(1970, 1, 2), date(2024, 7, 1), date(2027, 6, 1))
    manager = (11323, "cy sample", "portugal", *dates, 57)
    assert (
        hash_record(silver.PLAYERS, *player)
        .first()[0]
        .startswith("c6fa0b92f71fd1e2aae321d4")
    )
    assert (
        hash_record(silver.MANAGERS, *manager)
        .first()[0]
        .startswith("1fc9366da4cafa3089248680")
    )


def test_record_comparison_is_null_safe(frame):
    pairs = [((None, 1), (None, 1)), (("x", 1), (None, 1)), ((None, 1), ("x", 2))]
    df = frame("l struct<a: string, b: int>, r struct<a: string, b: int>", pairs)
    diff_df = df.select(
        any_differs("l", "r", "ab"), column_differences("l", "r", "ab")["name"]
    )
    assert list(map(tuple, diff_df.collect())) == [
        (False, []),
        (True, ["a"]),
        (True, ["a", "b"]),
    ]
