"""Connected components of keys that share a value, directly or transitively.

Components are found with the alternating large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, and the number of iterations is
roughly logarithmic in the length of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.functions.expressions import quote_identifier
from siltbed.operators.skew import HotKeys, join_totals, with_group_aggregate
from siltbed.runtime import Workspace, truncate_lineage, stored

_BIDIRECTIONAL_EDGES_SQL = (
    "inline(array(struct(node, other), struct(other AS node, node AS other)))"
)


def find_linked_groups(df: DataFrame, key_col: str, link_expr: str) -> DataFrame:
    """Return each distinct non-null key with its `group_id` (the minimum key in the group) and `group_size`.

    Keys that ever shared a non-null value of `link_expr` belong to the same group. Each value produces one
    edge per key, to the minimum key with that value, rather than an edge for every pair of keys.
    """
    node_links_df = truncate_lineage(
        df.selectExpr(f"{quote_identifier(key_col)} AS node", f"{link_expr} AS link")
        .dropna(subset="node")
        .distinct()
    )
    linked_df = node_links_df.filter("link IS NOT NULL")
    edges_df = with_group_aggregate(
        linked_df, HotKeys.find(linked_df, ["link"]), "min(node)", "other"
    )
    components_df = find_connected_components(edges_df.select("node", "other"))

    members_df = with_group_aggregate(
        components_df, HotKeys.find(components_df, ["other"]), "count(*)", "others"
    )
    roots_df = (
        components_df.groupBy("other")
        .agg(F.expr("count(*) AS others"))
        .selectExpr("other AS node", "*")
    )
    return (
        node_links_df.select("node")
        .distinct()
        .join(members_df.unionByName(roots_df), "node", "left")
        .selectExpr(
            f"node AS {quote_identifier(key_col)}",
            "coalesce(other, node) AS group_id",
            "coalesce(others, 0) + 1 AS group_size",
        )
    )


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Reduce edges (`node`, `other`) to one edge from each non-root node to the minimum node of its component.

    Edges are partially aggregated per node before the shuffle, so a high-degree node does not overload a task.
    """
    edges_df = edges_df.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges_df = stored(edges_df.filter("node <> other").distinct())
    while True:
        with Workspace(edges_df.sparkSession) as workspace:
            node_stats_df = workspace.keep(
                _aggregate_neighbourhoods(edges_df.selectExpr(_BIDIRECTIONAL_EDGES_SQL))
            )
            if not node_stats_df.filter("lowest < node AND degree > 1").count():
                return edges_df
            large_star_df = workspace.keep(_large_star(edges_df, node_stats_df))
            edges_df = stored(
                _small_star(
                    large_star_df,
                    workspace.keep(_aggregate_neighbourhoods(large_star_df)),
                ).distinct()
            )


def _aggregate_neighbourhoods(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(
        F.min("other").alias("lowest"), F.count("*").alias("degree")
    )


def _large_star(edges_df: DataFrame, node_stats_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    larger_neighbours_df = join_totals(
        edges_df.selectExpr("other AS node", "node AS other"),
        node_stats_df,
        ["node"],
        "degree",
    )
    return larger_neighbours_df.selectExpr(
        "other AS node", "least(lowest, node) AS other"
    )


def _small_star(edges_df: DataFrame, node_stats_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    smaller_neighbours_df = join_totals(edges_df, node_stats_df, ["node"], "degree")
    return smaller_neighbours_df.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    )
