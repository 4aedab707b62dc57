"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is materialized to a scratch table, which truncates lineage and survives executor
loss. No step collects a node's neighbours into one task: high-degree nodes are reduced by partial
aggregation and joined with ``lookup_join``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from touchline.operators.joins import lookup_join
from touchline.operators.sets import union_all
from touchline.scratch import materialize, materialize_and_measure, release


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (smallest node id) and the component's ``size``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a chain of n nodes takes about
    log n iterations.

    Args:
        nodes_df: One column of distinct nodes, including all edge endpoints.
        edges_df: Two columns of edge endpoints. Direction is ignored and duplicates are allowed.
    """
    current_edges_df = materialize(
        _canonicalize_edges(edges_df.toDF("a", "b"), col("a"), col("b"))
    )
    while True:
        node_stats_df, metrics = materialize_and_measure(
            _aggregate_neighbours(current_edges_df), unsettled=count_if("unsettled")
        )
        if not metrics["unsettled"]:
            break
        # Large star: connect each node's larger neighbours to the minimum of its neighbourhood.
        min_neighbour_df = node_stats_df.select(col("node").alias("low"), "least")
        stars_df = _canonicalize_edges(
            lookup_join(current_edges_df, min_neighbour_df, ["low"], "inner"),
            col("high"),
            col("least"),
        )
        # Small star: connect each node and its smaller neighbours to the smallest of them.
        min_neighbour_df = stars_df.groupBy("high").agg(F.min("low").alias("least"))
        relinked_node = when(col("low") == col("least"), col("high")).otherwise(
            col("low")
        )
        stars_df = _canonicalize_edges(
            lookup_join(stars_df, min_neighbour_df, ["high"], "inner"),
            relinked_node,
            col("least"),
        )
        previous_edges_df = current_edges_df
        current_edges_df = materialize(stars_df)
        release(previous_edges_df)
        release(node_stats_df)

    degrees_df = node_stats_df.select(col("node").alias("component"), "degree")
    labelled_df = (
        nodes_df.toDF("node")
        .join(node_stats_df, "node", "left")
        .select("node", coalesce("least", "node").alias("component"))
    )
    size = coalesce("degree", lit(0)) + 1
    return lookup_join(labelled_df, degrees_df, ["component"]).select(
        "node", "component", size.alias("size")
    )


def page_rank(
    nodes_df: DataFrame, edges_df: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over a fixed number of iterations.

    Args:
        nodes_df: One column of distinct nodes, including all edge endpoints.
        edges_df: Source and target columns. Duplicate edges add weight. A sink (a node without
            outgoing edges) distributes its score evenly across all nodes.
    """
    weighted_edges_df = materialize(
        edges_df.toDF("node", "target").groupBy("node", "target").count()
    )
    out_degrees_df = weighted_edges_df.groupBy("node").agg(
        F.sum("count").alias("degree")
    )
    state_df, counts = materialize_and_measure(
        nodes_df.toDF("node")
        .join(out_degrees_df, "node", "left")
        .withColumn("received", lit(0.0)),
        nodes=count("*"),
        sinks=count_if(isnull("degree")),
    )
    num_nodes = counts["nodes"]
    if not num_nodes:
        return state_df.selectExpr("node", "received AS score")

    # A node's score is its incoming contributions plus a base score common to all nodes. The base
    # score needs a sum over the sinks, which is collected as a metric while writing each iteration.
    base_score, received_by_sinks = 1 / num_nodes, 0.0
    for _ in range(iterations):
        contribution = ((col("received") + base_score) * damping / col("degree")).alias(
            "share"
        )
        contributions_df = lookup_join(
            weighted_edges_df, state_df.select("node", contribution), ["node"], "inner"
        ).selectExpr("target AS node", "NULL AS degree", "share * count AS received")
        base_score = (
            1 - damping + damping * (received_by_sinks + base_score * counts["sinks"])
        ) / num_nodes
        previous_state_df = state_df
        state_df, metrics = materialize_and_measure(
            previous_state_df.selectExpr("node", "degree", "0D AS received")
            .union(contributions_df)
            .groupBy("node")
            .agg(F.max("degree").alias("degree"), F.sum("received").alias("received")),
            by_sinks=F.sum(when(isnull("degree"), col("received"))),
        )
        release(previous_state_df)
        received_by_sinks = metrics["by_sinks"] or 0.0
    return state_df.select("node", (col("received") + base_score).alias("score"))


def find_nearest_sources(
    memberships_df: DataFrame,
    member_col: str,
    group_cols: Sequence[str],
    sources_df: DataFrame,
) -> DataFrame:
    """Run a multi-source breadth-first search in which members of the same group are adjacent.

    Returns each reachable member with its ``distance`` and nearest ``source``, breaking ties by the
    smallest source. Each step joins members to groups and back, avoiding a self-join within groups.

    Args:
        memberships_df: Stored or materialized (member, group) rows; read twice per step.
        sources_df: One column of distinct members to start from.
    """
    member_count = approx_count_distinct(member_col)
    num_members = memberships_df.agg(member_count).first()[0]
    frontier_df = sources_df.toDF(member_col).withColumn("source", col(member_col))
    layers: list[DataFrame] = []
    num_visited = 0
    while True:
        frontier_df, frontier_metrics = materialize_and_measure(
            frontier_df, members=count("*")
        )
        if not frontier_metrics["members"]:
            break
        # Prune visited members once they exceed half of the remaining graph, so that a long tail
        # of small frontiers does not rescan the whole graph at every step.
        if num_visited > num_members / 2:
            unvisited_df = lookup_join(
                memberships_df, union_all(layers), [member_col], "left_anti"
            )
            memberships_df, unvisited_metrics = materialize_and_measure(
                unvisited_df, members=member_count
            )
            num_members = unvisited_metrics["members"]
            num_visited = 0
        layers.append(frontier_df)
        num_visited += frontier_metrics["members"]

        min_source = F.min("source").alias("source")
        groups_df = (
            lookup_join(memberships_df, frontier_df, [member_col], "inner")
            .groupBy(*group_cols)
            .agg(min_source)
        )
        # The graph is undirected, so a visited neighbour must be in one of the last two layers.
        frontier_df = (
            lookup_join(memberships_df, groups_df, group_cols, "inner")
            .groupBy(member_col)
            .agg(min_source)
            .join(union_all(layers[-2:]), member_col, "left_anti")
        )
    return union_all(
        layer_df.withColumn("distance", lit(distance))
        for distance, layer_df in enumerate(layers or [frontier_df])
    )


def _canonicalize_edges(edges_df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Return distinct edges as (``high``, ``low``) pairs, dropping self-loops."""
    ordered_df = edges_df.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return ordered_df.filter("high > low").distinct()


def _aggregate_neighbours(edges_df: DataFrame) -> DataFrame:
    """Compute each node's neighbourhood minimum and degree.

    A node is ``unsettled`` (not converged) until it is either the centre or a leaf of a star.
    """
    bidirectional_df = edges_df.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    return (
        bidirectional_df.groupBy("node")
        .agg(
            least("node", F.min("neighbour")).alias("least"), count("*").alias("degree")
        )
        .withColumn("unsettled", expr("least < node AND degree > 1"))
    )
