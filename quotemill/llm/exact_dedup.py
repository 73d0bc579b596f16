"""Skew-aware exact deduplication, using only built-in Spark functions.

Grouping by digest sends all copies of a text to one task, and a crawl has texts with millions of
copies. To avoid this skew, a Misra-Gries summary first identifies candidate heavy hitters. These
are counted exactly, and the id to keep for each is broadcast, so their copies need no shuffle.
Only the other digests are shuffled, and none of them exceeds ``1 / (max_counters + 1)`` of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.frames import unused_column_name, text_digest
from quotemill.session import materialize, materialize_as_parquet, task_count

MAX_COUNTERS = 10_000


def exact_duplicates(docs_df: DataFrame, max_counters: int = MAX_COUNTERS) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` and the text's SHA-256 ``digest`` for each row.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps its
    largest id, or a null id if it has no other. Rows with the same id and text all count towards
    the group size and get the same result. Other columns are ignored. Empty input produces empty
    output.
    """
    digests_df = _compute_digests(docs_df)
    heavy_hitters_df = F.broadcast(find_heavy_hitters(digests_df, max_counters))
    infrequent_df = digests_df.join(heavy_hitters_df, "digest", "left_anti")
    result_df = digests_df.join(heavy_hitters_df, "digest").unionByName(
        infrequent_df.join(_aggregate_by_digest(infrequent_df), "digest")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return result_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs_df: DataFrame, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Deduplicate documents using the rules of ``exact_duplicates``, preserving all columns.

    Exactly one row per text is returned, even if the retained row is itself duplicated. Copies of
    a heavy hitter with other ids are filtered out map-side and never shuffled.
    """
    digest_col, keep_id_col, rank_col = (
        unused_column_name(docs_df, name) for name in ("digest", "winner", "place")
    )
    heavy_hitters_df = find_heavy_hitters(
        _compute_digests(docs_df), max_counters
    ).select(F.col("digest").alias(digest_col), F.col("keep_id").alias(keep_id_col))
    dedup_window = Window.partitionBy(digest_col).orderBy(F.desc_nulls_last("doc_id"))
    return (
        docs_df.withColumn(digest_col, text_digest())
        .join(F.broadcast(heavy_hitters_df), digest_col, "left")
        .filter(F.col(keep_id_col).isNull() | (F.col("doc_id") == F.col(keep_id_col)))
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .drop(digest_col, keep_id_col, rank_col)
    )


def find_heavy_hitters(
    digests_df: DataFrame, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return the id to keep and exact count of digests in over ``1 / (max_counters + 1)`` of rows.

    There are at most ``max_counters`` such digests, regardless of table size.
    """
    candidates_df = F.broadcast(misra_gries(digests_df, "digest", max_counters))
    counts_df = _aggregate_by_digest(
        digests_df.join(candidates_df, "digest", "left_semi")
    )
    threshold = max(1, digests_df.count() // (max_counters + 1))
    return materialize(counts_df.filter(F.col("group_size") > threshold))


def misra_gries(df: DataFrame, key_col: str, max_counters: int) -> DataFrame:
    """Build a mergeable Misra-Gries summary: up to ``max_counters`` keys, each with a ``counter``.

    A counter never exceeds the true count and underestimates it by at most
    ``n / (max_counters + 1)``, so every key more frequent than that is included (Agarwal et al.,
    Mergeable Summaries, 2012). Each partition keeps its top counts minus the next largest count,
    which applies the classic "decrement all" step in bulk. Summaries are then merged by summing
    counters.
    """
    counter, rank = F.col("counter"), F.col("place")
    partition_window = Window.partitionBy("part")
    max_evicted_count = F.max(F.when(rank > max_counters, counter).otherwise(0)).over(
        partition_window
    )
    summaries_df = (
        df.select(key_col, F.spark_partition_id().alias("part"))
        .repartitionById(task_count(df.sparkSession), "part")
        .groupBy("part", key_col)
        .agg(F.count("*").alias("counter"))
        .withColumn(
            "place", F.row_number().over(partition_window.orderBy(counter.desc()))
        )
        .filter(rank <= max_counters + 1)
        .withColumn("counter", counter - max_evicted_count)
        .filter(counter > 0)
    )
    merged_df = summaries_df.groupBy(key_col).agg(F.sum(counter).alias("counter"))
    return merged_df.orderBy(counter.desc(), key_col).limit(max_counters)


def _compute_digests(docs_df: DataFrame) -> DataFrame:
    return materialize_as_parquet(
        docs_df.select("doc_id", text_digest().alias("digest")), "digests"
    )


def _aggregate_by_digest(digests_df: DataFrame) -> DataFrame:
    keep_id = F.max("doc_id").alias("keep_id")
    group_size = F.count("*").alias("group_size")
    return digests_df.groupBy("digest").agg(keep_id, group_size)
