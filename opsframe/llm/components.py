"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from opsframe.operators.joins import lookup_join
from opsframe.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given integer edges (`low`, `high`), return each `node` with its `root`, the smallest node in its component.

    Each iteration range-partitions the edges evenly, which also splits up high-degree nodes, and contracts each
    partition's components to their smallest nodes. If partitions assign different roots to a node, those roots are
    connected for the next iteration. With hashed node IDs, the iteration count is logarithmic in the longest path.
    """
    parent_dfs = []
    edges_df = materialize(edges_df.select("low", "high"))
    while num_edges := edges_df.count():
        num_partitions = math.ceil(num_edges / links_per_task)
        partitioned_df = edges_df.repartitionByRange(num_partitions, "low", "high")
        local_roots_df = materialize(
            partitioned_df.mapInArrow(_contract_edges, "node long, root long")
        )
        parents_df = materialize(
            local_roots_df.groupBy("node")
            .agg(F.min("root").alias("parent"))
            .coalesce(num_partitions)
        )
        conflicts_df = lookup_join(local_roots_df, parents_df, ["node"]).filter(
            "root != parent"
        )
        edges_df = materialize(
            conflicts_df.selectExpr("parent AS low", "root AS high").coalesce(
                num_partitions
            )
        )
        parent_dfs.append(parents_df)
    roots_df = (parent_dfs.pop() if parent_dfs else edges_df).toDF("node", "root")
    for parents_df in reversed(parent_dfs):
        joined_df = lookup_join(
            parents_df, roots_df.toDF("parent", "root"), ["parent"], "left"
        )
        roots_df = joined_df.select("node", coalesce("root", "parent").alias("root"))
    return roots_df


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["low"].to_numpy(), batch["high"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})
