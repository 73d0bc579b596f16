"""Near-duplicate clustering with locality-sensitive hashing (LSH) on DartMinHash signatures.

Exact duplicates collapse to one node. Nodes that match on a whole band share a bucket, and two
nodes in a bucket are connected by an edge if their exact weighted Jaccard similarity meets the
threshold. Clusters (the ``class`` column) are the connected components of that graph.

A bucket may hold a third of the corpus, so its pairs are never enumerated. Each iteration selects
some pivots per bucket, initially one, compares them with the bucket's members in bounded-size
tiles, and then removes them. A bucket is resolved once all its members are in one cluster, and a
member is pruned when a similarity upper bound shows it cannot match another cluster. Iteration
continues until every bucket is resolved, so no match within a bucket is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import list_array, struct_array
from quotemill.llm.components import connected_components
from quotemill.llm.dart_minhash import (
    SHINGLE_WORDS,
    band_keys,
    signatures,
    weighted_shingles,
)
from quotemill.llm.frames import (
    with_computed_columns,
    join_summary,
    unused_column_name,
    text_digest,
    text_or_empty,
)
from quotemill.operators.skew import broadcast_if_small
from quotemill.session import materialize, materialize_as_parquet

SECOND_ROUND_PIVOTS = 512
PIVOT_GROWTH = 4
TILE_SIDE_TEXTS = 1000
TILE_SIDE_BYTES = 4 << 20
# Allow for floating-point error in weight sums, so a similarity exactly at the threshold matches.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. The default bands miss 6 in 100,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 32
    band_size: int = 6


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, class_id, class_size, kept`` and the text ``digest`` for each input row.

    ``class_id`` is the largest id in the cluster, and that document is kept; null ids sort lowest,
    and ties go to the larger digest. Texts without words, including null and empty ones, form one
    cluster. Rows with the same id and text all count towards the size and get the same ``kept``
    value. Other columns are ignored, and empty input gives empty output.
    """

    def compute_buckets(texts: pa.Array) -> list[pa.Array]:
        shingle_sets = weighted_shingles(texts, likeness.shingle_words)
        keys = band_keys(
            signatures(shingle_sets, likeness.bands * likeness.band_size),
            likeness.bands,
        )
        return [list_array(keys.ravel(), np.full(len(texts), likeness.bands))]

    key_cols = ["doc_id", text_digest().alias("digest")]
    hashed = with_computed_columns(
        docs, F.col("text"), "buckets array<long>", compute_buckets, carried=key_cols
    )
    hashed = materialize_as_parquet(hashed, "signatures")
    deduplicated = hashed.groupBy("digest").agg(
        F.max("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )
    nodes = materialize_as_parquet(
        deduplicated.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    clustered = _with_cluster(
        nodes.drop("buckets"), _find_cluster_roots(docs, nodes, likeness)
    )
    clusters = clustered.groupBy("class").agg(
        F.max(F.struct("doc_id", "digest")).alias("best"),
        F.sum("copies").alias("class_size"),
    )
    assignments = join_summary(clustered, clusters, "class").select(
        "digest", "best", "class_size"
    )
    return hashed.join(assignments, "digest").select(
        "doc_id",
        F.col("best.doc_id").alias("class_id"),
        "class_size",
        (F.struct("doc_id", "digest") == F.col("best")).alias("kept"),
        "digest",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marks as kept, with all their columns."""
    key_col = unused_column_name(docs, "loser")
    duplicates = cluster_near_duplicates(docs, likeness).filter(~F.col("kept"))
    duplicates = materialize_as_parquet(
        duplicates.select(F.struct("doc_id", "digest").alias(key_col)), "near-copies"
    )
    join_key = F.struct("doc_id", text_digest().alias("digest"))
    return docs.join(
        broadcast_if_small(duplicates), join_key == F.col(key_col), "left_anti"
    )


def _find_cluster_roots(
    docs: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``node, root`` for every node except the smallest in each cluster."""
    banded = nodes.select("node", "node", F.explode("buckets")).toDF(
        "node", "class", "bucket"
    )
    banded = materialize(_filter_unresolved_buckets(banded))
    texts = _get_candidate_texts(docs, nodes, banded)
    members = materialize(banded.join(texts.drop("text"), "node"))
    roots = nodes.select("node", F.col("node").alias("root")).limit(0)
    n_pivots = 1
    while members.count():
        flagged = materialize(_with_pivots(members, n_pivots))
        roots = connected_components(
            roots.union(_compare(_assign_tiles(flagged), texts, likeness))
        )
        members = materialize(
            _with_cluster(flagged.filter("NOT is_pivot")[members.columns], roots)
        )
        members = materialize(_filter_unresolved_buckets(members))
        if members.count():
            members = materialize(
                _filter_unresolved_buckets(
                    _prune_by_similarity_bound(members, texts, likeness)
                )
            )
        n_pivots = max(SECOND_ROUND_PIVOTS, n_pivots * PIVOT_GROWTH)
    return roots


def _with_cluster(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots, "node", "left")
    return joined.withColumn("class", F.coalesce("root", "node")).drop("root")


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    bucket_status = members.groupBy("bucket").agg(
        (F.min("class") != F.max("class")).alias("is_open")
    )
    return join_summary(
        members, bucket_status.filter("is_open").select("bucket"), "bucket", "left_semi"
    )


def _get_candidate_texts(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the ``text`` of each node that shares a bucket with another node.

    Also adds ``load``, the node's share of a tile's capacity, and ``lot``, a pseudorandom key.
    """
    candidates = nodes.join(members, "node", "left_semi")
    candidates = candidates.select(
        "node", F.struct("doc_id", "digest").alias("identity")
    )
    join_key = F.struct("doc_id", text_digest().alias("digest")).alias("identity")
    texts = docs.select(join_key, text_or_empty().alias("text"))
    candidate_texts = (
        join_summary(texts, candidates, "identity").select("node", "text").distinct()
    )
    tile_load = F.octet_length("text") / TILE_SIDE_BYTES + 1 / TILE_SIDE_TEXTS
    random_key = F.shiftrightunsigned(F.xxhash64("text"), 1)
    return materialize_as_parquet(
        candidate_texts.withColumns({"load": tile_load, "lot": random_key}),
        "candidates",
    )


def _with_pivots(members: DataFrame, count: int) -> DataFrame:
    """Sample about ``count`` pivots per bucket from outside its largest cluster.

    Buckets with the same first pivot share a ``team`` key, so texts that collide in many bands are
    compared only once.
    """
    cluster_stats = F.struct(
        F.count("*").alias("size"), F.min("lot").alias("lot"), "class"
    )
    clusters = members.groupBy("bucket", "class").agg(cluster_stats.alias("one"))
    bucket_stats = clusters.groupBy("bucket").agg(
        F.min("one")["lot"].alias("team"),
        F.max("one")["class"].alias("largest"),
        (F.sum("one.size") - F.max("one.size")).alias("outsiders"),
    )
    is_sampled = F.col("lot") / 2.0**63 * F.col("outsiders") < count - 1
    is_pivot = F.expr("lot = team") | (is_sampled & F.expr("class != largest"))
    return join_summary(members, bucket_stats, "bucket").withColumn(
        "is_pivot", is_pivot
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Partition each ``team`` into a grid of bounded-size tiles covering every pivot-member pair.

    Each member is replicated to all tiles in one column, and each pivot also to all in one row.
    """
    team_nodes = members.groupBy("team", "node", "class", "load")
    team_nodes = materialize(team_nodes.agg(F.bool_or("is_pivot").alias("is_pivot")))
    grids = team_nodes.groupBy("team").agg(
        F.ceil(F.sum(F.when(F.col("is_pivot"), F.col("load")))).alias("rows"),
        F.ceil(F.sum("load")).alias("columns"),
    )
    n_rows = F.col("rows")
    n_columns = F.col("columns")
    row, column = (F.pmod(F.xxhash64("node"), size) for size in (n_rows, n_columns))
    column_tiles = F.sequence(column, n_rows * n_columns - 1, n_columns)
    row_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    tile_ids = F.when(
        F.col("is_pivot"), F.array_union(column_tiles, row_tiles)
    ).otherwise(column_tiles)
    tiled = join_summary(team_nodes, grids, "team").withColumn(
        "tile", F.explode(tile_ids)
    )
    is_tile_pivot = F.col("is_pivot") & (F.expr("tile div columns") == row)
    return tiled.select("team", "tile", "node", "class", is_tile_pivot.alias("leads"))


def _compare(
    tiles: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the edges needed to merge each pivot's cluster with those of its near-duplicates."""

    def find_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = weighted_shingles(
            tile["text"].combine_chunks(), likeness.shingle_words
        )
        initial_labels = tile["class"].to_numpy()
        labels = initial_labels.copy()
        pivots = np.flatnonzero(tile["leads"].to_numpy())
        for pivot, similarities in zip(pivots, shingle_sets.similarities(pivots)):
            matched_labels = labels[similarities >= likeness.threshold - TOLERANCE]
            labels[np.isin(labels, matched_labels)] = labels[pivot]
            if (labels == labels[0]).all():
                break
        return pa.table({"node": initial_labels, "root": labels}).filter(
            initial_labels != labels
        )

    tile_texts = tiles.join(texts.select("node", "text"), "node")
    return tile_texts.groupBy("team", "tile").applyInArrow(
        find_edges, "node long, root long"
    )


def _prune_by_similarity_bound(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep only the members that could still match a text in another cluster.

    Let ``mass`` be a text's total shingle weight and ``own`` the weight of its shingles found in no
    other cluster. Cross-cluster similarity is at most
    ``(mass - own) / (mass + the other text's own)``.
    """

    def compute_shingles(batch: pa.Array) -> list[pa.Array]:
        shingle_sets = weighted_shingles(batch, likeness.shingle_words)
        weighted = struct_array(
            shingle=shingle_sets.elements.view(np.int64), weight=shingle_sets.weights
        )
        return [list_array(weighted, np.diff(shingle_sets.bounds))]

    member_texts = texts.join(members.select("node", "class").distinct(), "node")
    schema = "shingles array<struct<shingle: long, weight: double>>"
    key_cols = ["node", "class"]
    shingles = with_computed_columns(
        member_texts, F.col("text"), schema, compute_shingles, carried=key_cols
    )
    shingles = materialize(shingles).select(*key_cols, F.inline("shingles"))
    shingle_status = shingles.groupBy("shingle").agg(
        (F.min("class") != F.max("class")).alias("is_shared")
    )
    flagged = join_summary(
        shingles, shingle_status.filter("is_shared"), "shingle", "left"
    )
    exclusive_weight = F.when(F.col("is_shared"), 0.0).otherwise(F.col("weight"))
    node_weights = flagged.groupBy("node").agg(
        F.sum("weight").alias("mass"), F.sum(exclusive_weight).alias("own")
    )
    weighted_members = materialize(members.join(node_weights, "node"))
    bucket_minimums = weighted_members.groupBy("bucket").agg(
        F.min("own").alias("least_own")
    )
    can_match = (
        F.expr("(mass - own) / (mass + least_own)") >= likeness.threshold - TOLERANCE
    )
    return (
        join_summary(weighted_members, bucket_minimums, "bucket")
        .filter(can_match)
        .select(members.columns)
    )
