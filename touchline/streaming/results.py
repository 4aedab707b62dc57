"""Streaming jobs for the league table, goal events, and scorer lists joined to standings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    unix_micros,
    when,
)

from touchline.functions.times import HOUR, floor_to_units
from touchline.operators.dedupe import keep_last
from touchline.operators.joins import lookup_join
from touchline.plans.results import (
    SEASON_SCORERS,
    filter_valid_entries,
    build_standings_view,
)
from touchline.plans.silver import STANDING_COUNTERS
from touchline.sources.feeds import FETCH_ORDER, LIST_POSITION
from touchline.sources.schemas import SCORERS, STANDINGS
from touchline.sources.warehouse import Warehouse
from touchline.streaming.runner import DEFAULT_OPTIONS, StreamOptions

# Maximum difference in fetch time for a scorer list to match a standings document.
MAX_FETCH_GAP = HOUR
# Documents are matched within time buckets of this size to spread a large competition across tasks.
_SLOT_DURATION = 6 * HOUR
_TIME_BUCKET_KEYS = ["slot", "competition_id"]


def stream_league_table(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Upsert the latest standing per season and club. Stale documents never overwrite it."""
    warehouse = Warehouse(spark, warehouse_root)
    keys = ["season_id", "club_id"]
    table = options.table(warehouse, "league_table", keys)
    keep_latest = partial(keep_last, keys=keys, order=FETCH_ORDER)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(keep_latest(batch_df), keep_latest)

    view = build_standings_view("position", *STANDING_COUNTERS)
    entries_stream = filter_valid_entries(
        view.of(options.documents(spark, input_root, view.feed, view.paths))
    )
    options.run(entries_stream.drop("type"), warehouse, "league_table", process_batch)
    return table.read().select(*keys, "fetched_at", "position", *STANDING_COUNTERS)


def stream_goal_increments(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Emit an event each time a player's season-to-date goal total reaches a new maximum.

    A late document can invalidate existing events, but never turns a previously discarded report
    into an event. The stored events are therefore the only state required.
    """
    warehouse = Warehouse(spark, warehouse_root)
    scorer_keys = ["player_id", "season_id"]
    events_table = options.table(warehouse, "goal_events", scorer_keys)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        reports_df = keep_last(batch_df, [*scorer_keys, "doc_id"], LIST_POSITION)
        events_table.upsert(_filter_new_goal_highs(reports_df), _filter_new_goal_highs)

    view = SEASON_SCORERS.only(*scorer_keys, "goals", "club_id")
    entries_stream = view.of(
        options.documents(spark, input_root, view.feed, view.paths)
    )
    options.run(
        entries_stream.dropna(subset=[*scorer_keys, "goals"]),
        warehouse,
        "goal_events",
        process_batch,
    )
    return events_table.read()


def stream_scorers_with_standings(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Compare each club's goals in a scorer list with the standings nearest in fetch time.

    A closer standings document can arrive at any time, so a match is never final. Both streams are
    stored as one compact row per document and time bucket, and matches are recomputed for the
    buckets affected by each batch.
    """
    warehouse = Warehouse(spark, warehouse_root)
    documents_table = options.table(
        warehouse, "goal_documents", [*_TIME_BUCKET_KEYS, "is_table", "doc_id"]
    )
    matches_table = options.table(
        warehouse, "scorers_with_standings", [*_TIME_BUCKET_KEYS, "scorers_doc_id"]
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        documents_table.replace_keys(batch_df.distinct())
        affected_buckets_df = (
            documents_table.read_last_write().select(*_TIME_BUCKET_KEYS)
            if matches_table.exists()
            else None
        )
        matches_table.replace_keys(
            _compare_goals(documents_table.read(affected_buckets_df))
        )

    scorer_paths = ["scorers[].team.id", "scorers[].goals"]
    scorers_stream = _assign_time_buckets(
        options.documents(spark, input_root, SCORERS, scorer_paths),
        is_table=False,
        clubs="transform(scorers, s -> struct(s.team.id AS club_id, s.goals AS goals))",
    )
    standings_stream = _assign_time_buckets(
        options.documents(
            spark,
            input_root,
            STANDINGS,
            build_standings_view("total_goals_scored").paths,
        ),
        is_table=True,
        clubs="""transform(
            flatten(array_compact(filter(standings, g -> g.type = 'TOTAL').table)),
            e -> struct(e.team.id AS club_id, e.goalsFor AS goals))""",
    )
    options.run(
        scorers_stream.unionByName(standings_stream),
        warehouse,
        "scorers_with_standings",
        process_batch,
    )
    return matches_table.read().drop("slot")


def _filter_new_goal_highs(reports: DataFrame) -> DataFrame:
    """Return the reports whose goal total exceeds all earlier totals for that player and season.

    Only the first report of each total can qualify. Deduplicating to those first bounds the window
    size by the number of goals, regardless of how often a player is reported.
    """
    first_reports_df = (
        reports.filter("goals > 0")
        .groupBy("player_id", "season_id", "goals")
        .agg(F.min(struct("fetched_at", "doc_id", "club_id")).alias("first"))
    )
    preceding_window = (
        Window.partitionBy("player_id", "season_id")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    goal_increment = col("goals") - coalesce(
        F.max("goals").over(preceding_window), lit(0)
    )
    source_columns = ("first.club_id", "first.doc_id", "first.fetched_at")
    events_df = first_reports_df.withColumn("new_goals", goal_increment).filter(
        "new_goals > 0"
    )
    return events_df.select(
        "season_id", "player_id", "goals", "new_goals", *source_columns
    )


def _assign_time_buckets(
    documents_df: DataFrame, is_table: bool, clubs: str
) -> DataFrame:
    """Assign scorer lists to their time bucket, and standings to all within ``MAX_FETCH_GAP``."""
    fetch_micros = unix_micros("fetched_at")
    tolerance = MAX_FETCH_GAP if is_table else 0
    buckets = sequence(
        floor_to_units(fetch_micros - tolerance, _SLOT_DURATION),
        floor_to_units(fetch_micros + tolerance, _SLOT_DURATION),
    )
    return documents_df.select(
        "competition_id",
        explode(buckets).alias("slot"),
        fetch_micros.alias("at"),
        lit(is_table).alias("is_table"),
        "doc_id",
        expr(clubs).alias("clubs"),
    )


def _match_nearest_standings(documents_df: DataFrame) -> DataFrame:
    """Find the nearest standings document within ``MAX_FETCH_GAP`` of each fetch time.

    Candidates come from a forward and backward fill over the fetch times in each time bucket.
    """
    fetch_times_df = documents_df.groupBy(*_TIME_BUCKET_KEYS, "at").agg(
        F.max(when(col("is_table"), col("doc_id"))).alias("table_id")
    )
    standings_struct = when(isnotnull("table_id"), struct("at", "table_id"))
    bucket_window = Window.partitionBy(*_TIME_BUCKET_KEYS)
    candidates = [
        last(standings_struct, ignorenulls=True).over(bucket_window.orderBy(sort_order))
        for sort_order in (asc("at"), desc("at"))
    ]
    # Break ties between equidistant standings documents by the highest document id.
    best_match = greatest(
        *(
            struct(
                (-F.abs(candidate.at - col("at"))).alias("nearness"),
                candidate.table_id.alias("id"),
            )
            for candidate in candidates
        )
    )
    return (
        fetch_times_df.withColumn("best", best_match)
        .filter(col("best.nearness") >= -MAX_FETCH_GAP)
        .select(*_TIME_BUCKET_KEYS, "at", col("best.id").alias("standings_doc_id"))
    )


def _compare_goals(documents_df: DataFrame) -> DataFrame:
    entries_df = (
        documents_df.select(
            *_TIME_BUCKET_KEYS, "at", "is_table", "doc_id", posexplode("clubs")
        )
        .select("*", "col.*")
        .dropna(subset="club_id")
    )
    scorer_goals_df = (
        entries_df.filter("NOT is_table")
        .groupBy(
            *_TIME_BUCKET_KEYS, "at", col("doc_id").alias("scorers_doc_id"), "club_id"
        )
        .agg(F.sum(coalesce("goals", lit(0))).alias("listed_goals"))
    )
    standings_goals_df = (
        entries_df.filter("is_table")
        .groupBy(col("doc_id").alias("standings_doc_id"), "club_id")
        .agg(max_by("goals", "pos").alias("table_goals"))
    )
    matched_df = lookup_join(
        scorer_goals_df,
        _match_nearest_standings(documents_df),
        [*_TIME_BUCKET_KEYS, "at"],
        "inner",
    )
    return lookup_join(
        matched_df, standings_goals_df, ["standings_doc_id", "club_id"]
    ).select(
        "scorers_doc_id",
        "club_id",
        *_TIME_BUCKET_KEYS,
        "standings_doc_id",
        "listed_goals",
        "table_goals"
    )
