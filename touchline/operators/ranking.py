"""Ranking that scales to arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit, struct

from touchline.operators.joins import lookup_join


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], score_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Rank rows within each group by descending score, like SQL ``RANK()``. Nulls rank last.

    Rows are counted per distinct score and only those counts are sorted, so the window size
    depends on the number of distinct scores rather than rows. Group keys must not be null.

    ``df`` is read twice, so it should be stored or materialized.
    """
    scored_df = df.withColumn("_score", struct(*score_cols))
    higher_scores_window = (
        Window.partitionBy(*group_cols)
        .orderBy(desc("_score"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("count").over(higher_scores_window), lit(0)) + 1
    ranks_df = (
        scored_df.groupBy(*group_cols, "_score")
        .count()
        .select(*group_cols, "_score", rank.alias(rank_col))
    )
    return lookup_join(scored_df, ranks_df, [*group_cols, "_score"], "inner").drop(
        "_score"
    )
