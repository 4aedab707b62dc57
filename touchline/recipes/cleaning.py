"""Recipes for cleaning and hashing values, and for adding audit columns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, lit, trim

from touchline.functions.records import record_hash, concat_record_values
from touchline.functions.text import (
    hyphens_to_spaces,
    normalize,
    remove_chars,
    strip_final_word,
)
from touchline.functions.times import timestamp_literal, parse_date, to_micros
from touchline.plans import bronze, silver
from touchline.plans.dimensions import CLUBS
from touchline.plans.stewardship import (
    corrected_values,
    build_manual_versions,
    resolve_corrections,
)
from touchline.sources.feeds import EntryView, Feeds, read_side_input


def club_links(spark: SparkSession, input_root: str) -> DataFrame:
    """Trim each club's code and URLs, preserving case because they are case-sensitive."""
    fields = ("TLA", "crest", "website")
    clubs = _read_clubs(spark, input_root, *fields)
    return clubs.select("id", *(trim(name).alias(name) for name in fields)).distinct()


def searched_names(spark: SparkSession, input_root: str) -> DataFrame:
    """Count lookups per player name, ignoring case and leading or trailing spaces."""
    lookups = read_side_input(spark, input_root, "player_lookups")
    return lookups.groupBy(normalize("player_name").alias("name")).count()


def venue_spellings(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each distinct raw venue and its normalized value without apostrophes or hyphens."""
    venues = _read_clubs(spark, input_root, "venue").select("venue").distinct()
    return venues.withColumn(
        "cleaned", remove_chars(normalize("venue"), silver.VENUE_PUNCTUATION)
    )


def position_spellings(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each raw scorer position, its count and its value with hyphens replaced by spaces."""
    view = bronze.TOP_SCORERS.entries.only("section")
    section_counts = _read_entries(spark, input_root, view).groupBy("section").count()
    return section_counts.withColumn("cleaned", hyphens_to_spaces("section"))


def club_name_spellings(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each distinct raw club name and its normalized value without the "FC" suffix."""
    names = _read_clubs(spark, input_root, "name").select("name").distinct()
    cleaned_name = strip_final_word(normalize("name"), silver.CLUB_NAME_SUFFIX)
    return names.withColumn("cleaned", cleaned_name)


def contract_end_spellings(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each raw contract end date, its count and its parsed date (null if unparseable)."""
    view = bronze.MANAGERS_INFO.entries.only("contract_end_date")
    end_date_counts = (
        _read_entries(spark, input_root, view).groupBy("contract_end_date").count()
    )
    return end_date_counts.withColumn("parsed", parse_date("contract_end_date"))


def manual_entry_texts(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the input string for the record hash of each manual player entry."""
    entries = read_side_input(spark, input_root, "manual_players")
    return entries.select(
        "entry_id", concat_record_values(silver.PLAYERS.hashed).alias("hashed_text")
    )


def manual_entry_hashes(spark: SparkSession, input_root: str) -> DataFrame:
    """Return each manually entered record hash alongside the expected hash."""
    entries = read_side_input(spark, input_root, "manual_players")
    expected_hash = record_hash(silver.PLAYERS.hashed).alias("right_hash")
    return entries.select("entry_id", "record_hash", expected_hash)


def manual_open_versions(spark: SparkSession, input_root: str) -> DataFrame:
    """Return the open-ended validity period that each manual player entry would get."""
    versions = build_manual_versions(
        read_side_input(spark, input_root, "manual_players")
    )
    return versions.select("player_id", "valid_from", "valid_to")


def manual_entry_dates_checked(
    spark: SparkSession,
    input_root: str,
    born_after: str = "1940-01-01",
    entered_after: str = "2000-01-01T00:00:00Z",
) -> DataFrame:
    """Check each manual entry's birth date and entry timestamp against plausible lower bounds."""
    return read_side_input(spark, input_root, "manual_players").select(
        "entry_id",
        (col("date_of_birth") > date.fromisoformat(born_after)).alias(
            "plausible_birth"
        ),
        (col("entered_at") > timestamp_literal(to_micros(entered_after))).alias(
            "plausible_entry"
        ),
    )


def stamped_lookups(spark: SparkSession, input_root: str) -> DataFrame:
    """Add the timestamp of the latest load to each lookup as ``answered_from``."""
    latest_load_ts = timestamp_literal(Feeds(spark, input_root).newest_load())
    lookups = read_side_input(spark, input_root, "player_lookups")
    return lookups.select("lookup_id", "as_of", latest_load_ts.alias("answered_from"))


def labelled_corrections(
    spark: SparkSession, input_root: str, source_label: str = "stewards"
) -> DataFrame:
    """Add a ``source`` column so that corrections can be stored alongside the provider's rows."""
    corrections = read_side_input(spark, input_root, "corrections")
    return corrections.withColumn("source", lit(source_label))


def filled_scorer_counters(spark: SparkSession, input_root: str) -> DataFrame:
    """Fill null assists and penalties with 0, and leave null goals unchanged."""
    view = silver.SCORER_ENTRIES.only("player_id", "goals", "assists", "penalties")
    return silver.clean_scorers(_read_entries(spark, input_root, view))


def corrected_venues(spark: SparkSession, input_root: str) -> DataFrame:
    """Preview every club's venue with the data stewards' corrections applied."""
    corrections = read_side_input(spark, input_root, "corrections")
    clubs = CLUBS.rows(Feeds(spark, input_root)).select(
        col("club_id").cast("bigint"), "venue"
    )
    joined = clubs.join(
        resolve_corrections(corrections, "club_id", ["venue"]), "club_id", "left"
    )
    return joined.withColumns(corrected_values(["venue"])).select("club_id", "venue")


def distinct_running_competitions(spark: SparkSession, input_root: str) -> DataFrame:
    """Deduplicate each club entry's array of competitions, preserving order."""
    clubs = _read_clubs(spark, input_root, "runningCompetitions")
    competitions = array_distinct("runningCompetitions").alias("competitions")
    return clubs.select("doc_id", "id", competitions)


def _read_entries(spark: SparkSession, input_root: str, view: EntryView) -> DataFrame:
    return Feeds(spark, input_root).entries(view).select("doc_id", *view.fields)


def _read_clubs(spark: SparkSession, input_root: str, *columns: str) -> DataFrame:
    return _read_entries(
        spark, input_root, bronze.CLUBS_INFO.entries.only("id", *columns)
    )
