"""Reachability in directed graphs in O(log depth) iterations."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from opsframe.concurrency import run_concurrently
from opsframe.operators.joins import tiled_join
from opsframe.scratch import materialize


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Return the minimum `hops` for every pair of distinct nodes connected by a path of (source, target) edges.

    Once all distances up to d are known, any new shortest path of up to 2d hops is a path of exactly d hops followed
    by a known path. Cycles only rediscover known pairs, so the search ends when no pair is at distance d. A tiled join
    handles skew from high-degree nodes, and each iteration materializes only the new pairs.
    """
    pair_cols = ["source", "target"]
    is_distinct_pair = col("source") != col("target")
    paths = new_paths = materialize(
        edges.filter(is_distinct_pair)
        .select(*pair_cols, lit(1).alias("hops"))
        .distinct()
    )
    depth = 1
    while not (frontier := new_paths.filter(col("hops") == depth)).isEmpty():
        suffixes = paths.select(
            col("source").alias("via"), "target", (col("hops") + depth).alias("hops")
        )
        extended = tiled_join(
            frontier.select("source", col("target").alias("via")), suffixes, ["via"]
        ).filter(is_distinct_pair)
        shortest = (
            paths.unionByName(extended.drop("via"))
            .groupBy(*pair_cols)
            .agg(F.min("hops").alias("hops"))
        )
        new_paths = materialize(shortest.filter(col("hops") > depth))
        paths, depth = paths.union(new_paths), 2 * depth
    return paths


def follow_chains(links: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return every `node` reachable from `start_nodes`, where each `node` links to at most one `next`.

    The chains from the start nodes must not merge or contain cycles. Uses pointer jumping: each iteration doubles
    both the visited prefix and the distance that each link spans.
    """
    visited = materialize(start_nodes.select("node"))
    links = materialize(links.filter(isnotnull("next")).select("node", "next"))
    while not links.isEmpty():
        reached = links.join(visited, "node", "left_semi").select(
            col("next").alias("node")
        )
        doubled_links = (
            links.toDF("node", "via")
            .join(links.toDF("via", "next"), "via")
            .select("node", "next")
        )
        visited, links = run_concurrently(
            links.sparkSession,
            partial(materialize, visited.union(reached).hint("rebalance")),
            partial(materialize, doubled_links),
        )
    return visited
