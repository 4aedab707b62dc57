"""Results stay correct and work stays parallel when the data is skewed towards one hot key."""

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    desc_nulls_last,
    rank,
    spark_partition_id,
    xxhash64,
)

from tests.compare import assert_same_rows, rows_of
from tests.inputs import make_document, write_inputs
from touchline.operators.joins import fan_out_join, lookup_join
from touchline.operators.ranking import rank_descending
from touchline.quality.consistency import standings_validation
from touchline.sources.schemas import PROVIDER_COUNTERS
from touchline.streaming.results import stream_scorers_with_standings


def make_skewed_df(spark, num_rows: int, value_column: str):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id % 40 END AS key"
    return spark.range(0, num_rows, 1, 8).selectExpr(key_expr, f"id AS {value_column}")


def test_lookup_join_against_unmaterialized_aggregate_uses_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 20,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    fact_df = make_skewed_df(spark, 60_000, "fact")
    dim_df = make_skewed_df(spark, 1000, "row").groupBy("key").count()
    joined_df = lookup_join(fact_df, dim_df, ["key"])
    assert_same_rows(joined_df, fact_df.join(dim_df, "key", "left"))
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_fan_out_join_matches_inner_join_and_spreads_hot_key_across_partitions(spark):
    dfs = [make_skewed_df(spark, 210, name) for name in "abc"]
    expected_df = dfs[0].join(dfs[1], "key").join(dfs[2], "key")
    joined_df = fan_out_join(dfs, ["key"], cell_rows=1000, size_column="rows")

    def checksum_by_key(df):
        return df.groupBy("key").agg(
            F.count("*"), bit_xor(xxhash64(*"abc")).alias("mix")
        )

    assert_same_rows(checksum_by_key(joined_df), checksum_by_key(expected_df))
    assert joined_df.groupBy("key", "rows").count().filter("rows != count").isEmpty()
    hot_key_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("key") == 0)
    )
    hot_key_counts = [count for _, count in hot_key_counts_df.collect()]
    assert max(hot_key_counts) < 0.4 * sum(hot_key_counts)


def test_fan_out_join_drops_hot_key_missing_from_one_side(spark):
    left_df = make_skewed_df(spark, 3000, "a")
    right_df = make_skewed_df(spark, 90, "b").filter("key > 0")
    assert_same_rows(
        fan_out_join([left_df, right_df], ["key"], cell_rows=100),
        left_df.join(right_df, "key"),
    )


def test_large_array_is_not_copied_for_each_element(spark, tmp_path):
    club_ids = [*range(40_000), 7]
    standings = [
        {"team": {"id": club_id}} | dict.fromkeys(PROVIDER_COUNTERS, 0)
        for club_id in club_ids
    ]
    scorers = [{"team": {"id": club_id}, "goals": 1} for club_id in club_ids]
    root = write_inputs(
        tmp_path,
        raw_standings=[
            make_document(1, 1, standings=[{"type": "TOTAL", "table": standings}])
        ],
        raw_scorers=[make_document(2, 1, scorers=scorers)],
    )
    assert rows_of(standings_validation(spark, root)) == [
        (1, 1, len(club_ids), 7, "repeated_club")
    ]
    grouped = stream_scorers_with_standings(spark, root).groupBy(
        "listed_goals", "table_goals"
    )
    assert rows_of(grouped.count()) == [(1, 0, 39_999), (2, 0, 1)]


def test_count_based_rank_matches_window_rank(spark):
    score_exprs = ("nullif(n % 7, 3) AS a", "nullif(n % 4, 1) AS b")
    df = make_skewed_df(spark, 3000, "n").dropna().selectExpr("*", *score_exprs)
    window = Window.partitionBy("key").orderBy(
        desc_nulls_last("a"), desc_nulls_last("b")
    )
    expected_df = df.withColumn("rank", rank().over(window))
    assert_same_rows(rank_descending(df, ["key"], ["a", "b"], "rank"), expected_df)
