"""Distributed connected components for graphs of any size.

Each iteration contracts bounded chunks of edges within tasks, then runs one large-star and one
small-star step (Kiveris et al., 2014). These steps use only min aggregations and joins, so a
high-degree node is partially aggregated before the shuffle, and adaptive query execution (AQE)
splits its skewed partition afterwards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.frames import Batches, coalesce_batches, join_summary
from quotemill.session import materialize

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    pairs_df: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``node, root`` for each node connected, directly or transitively, to a smaller one.

    ``pairs_df`` has two columns of long ids. The root is the minimum node id in the component.
    """
    endpoints = F.greatest(*pairs_df.columns).alias("node"), F.least(
        *pairs_df.columns
    ).alias("root")
    edges = materialize(pairs_df.select(*endpoints))
    n_tasks = max(1, math.ceil(edges.count() / chunk_size))

    def contract(batches: Batches) -> Batches:
        return map(_contract_to_stars, coalesce_batches(batches, chunk_size))

    while True:
        edges = materialize(
            edges.coalesce(n_tasks).mapInArrow(contract, "node long, root long")
        )
        if _is_star_forest(edges):
            return edges
        edges = materialize(_small_star(_large_star(edges)))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Connect each node directly to the minimum node of its component within the batch."""
    ids, endpoints = np.unique(
        [col.to_numpy() for col in edges.columns], return_inverse=True
    )
    parent = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    is_child = ids != ids[parent]
    return pa.record_batch({"node": ids[is_child], "root": ids[parent][is_child]})


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("centre", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    grouped = _symmetrize_edges(edges).groupBy("centre")
    degrees_df = grouped.agg(
        F.min("neighbour").alias("least"), F.count("*").alias("degree")
    )
    return degrees_df.filter("least < centre AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots_df = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined_df = join_summary(edges, min_roots_df, "root", "left")
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_roots_df = edges.groupBy("node").agg(F.min("root").alias("least"))
    relinked_df = (
        join_summary(edges, min_roots_df, "node")
        .filter("root != least")
        .select("root", "least")
    )
    return min_roots_df.union(relinked_df).toDF("node", "root").distinct()
