"""Feed delivery monitoring, row count reconciliation and column profiling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    nvl2,
    posexplode_outer,
    struct,
    trim,
    when,
)

from touchline.functions.times import timestamp_array_literal
from touchline.operators.joins import lookup_join
from touchline.operators.nested import extract_path_values
from touchline.operators.sets import union_all
from touchline.plans import bronze, silver
from touchline.sources.feeds import EntryView, Feeds, build_load_calendar
from touchline.sources.schemas import FEEDS

_KEYED_ENTRIES = {
    "player": silver.PLAYERS.entries.only("player_id"),
    "manager": silver.MANAGERS.entries.only("manager_id"),
    "scorer": silver.SCORER_ENTRIES.only("player_id"),
}


def feed_delivery_report(spark: SparkSession, input_root: str) -> DataFrame:
    """Report missing, duplicate, late and empty documents per feed, competition and load.

    A document is late if it was fetched before the previous load. A load is ``stale`` if an earlier
    load already had a more recent fetch.
    """
    feeds = Feeds(spark, input_root)
    loads = feeds.loads()
    deliveries = union_all(
        feeds.documents(feed, [feed.club_path]).select(
            lit(feed.name).alias("feed"),
            "competition_id",
            "load_ts",
            "doc_id",
            "fetched_at",
            feed.entry_count.alias("entries"),
        )
        for feed in FEEDS
    )
    documents = deliveries.groupBy(*deliveries.columns).count()
    group_keys = ["feed", "competition_id", "load_ts"]
    metrics = {
        "documents": count("*"),
        "repeated_rows": F.sum(col("count") - 1),
        "late_documents": count_if(col("fetched_at") < col("previous_load_ts")),
        "empty_documents": count_if(col("entries") == 0),
    }
    delivery_stats = (
        lookup_join(documents, build_load_calendar(spark, loads), ["load_ts"])
        .groupBy(*group_keys)
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            F.max("fetched_at").alias("newest_fetch"),
        )
    )
    expected_deliveries = (
        deliveries.select("competition_id")
        .distinct()
        .withColumn("feed", explode(lit([feed.name for feed in FEEDS])))
        .withColumn("load_ts", explode(timestamp_array_literal(loads)))
    )
    cumulative_window = Window.partitionBy("feed", "competition_id").orderBy("load_ts")
    is_stale = col("newest_fetch") < F.max("newest_fetch").over(cumulative_window)
    return (
        expected_deliveries.join(delivery_stats, group_keys, "left")
        .fillna(0, list(metrics))
        .withColumn("stale", coalesce(is_stale, lit(False)))
    )


def layer_reconciliation(spark: SparkSession, input_root: str) -> DataFrame:
    """Reconcile each load's entries with silver by counting null keys, duplicates and kept rows."""
    entry_keys = union_all(
        _get_keys_by_document(Feeds(spark, input_root), view).withColumn(
            "entity", lit(entity_name)
        )
        for entity_name, view in _KEYED_ENTRIES.items()
    )
    # Count each document once: at its first entry, or at its null placeholder row if it is empty.
    counts_by_key = entry_keys.groupBy("entity", "load_ts", "key").agg(
        count_if(coalesce("place", lit(0)) == 0).alias("documents"),
        count_if(isnull("place")).alias("empty_documents"),
        count("place").alias("entries"),
    )
    null_key_count = F.sum(nvl2("key", lit(0), "entries"))
    return counts_by_key.groupBy("entity", "load_ts").agg(
        *(
            F.sum(name).alias(name)
            for name in ("documents", "empty_documents", "entries")
        ),
        null_key_count.alias("null_keys"),
        (F.sum("entries") - null_key_count - count("key")).alias("duplicates"),
        count("key").alias("kept"),
    )


def player_field_profile(spark: SparkSession, input_root: str) -> DataFrame:
    """Profile each bronze player column per load to detect degrading feed quality."""
    view = bronze.PLAYERS_DETAILS.entries
    string_columns = [col(name).cast("string") for name in view.fields]
    frequencies = (
        Feeds(spark, input_root)
        .entries(view)
        .select("load_ts", *string_columns)
        .unpivot("load_ts", list(view.fields), "column_name", "value")
        .groupBy("load_ts", "column_name", "value")
        .count()
    )
    row_count = col("count")
    most_frequent = F.min(
        when(isnotnull("value"), struct((-row_count).alias("rarity"), "value"))
    )
    return frequencies.groupBy("load_ts", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(isnull("value"), row_count).otherwise(0)).alias("null_count"),
        F.sum(when(trim("value") == "", row_count).otherwise(0)).alias("blank_count"),
        count("value").alias("distinct_count"),
        F.max(length("value")).cast("bigint").alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_count"),
    )


def _get_keys_by_document(feeds: Feeds, view: EntryView) -> DataFrame:
    """Return each entry's ``key`` and position (``place``), or one null row per empty document."""
    (key_path,) = view.paths
    documents = feeds.documents(view.feed, view.paths)
    return documents.select(
        "load_ts", posexplode_outer(extract_path_values(key_path)).alias("place", "key")
    )
