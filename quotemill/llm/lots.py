"""Pseudorandom row keys that are stable across task retries and differ even for duplicate rows.

A row hash is deterministic across task attempts but identical for duplicates, so a row that makes
up a third of a table would skew a single partition. Duplicates are therefore numbered first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.frames import unused_column_name
from quotemill.operators.skew import broadcast_if_small
from quotemill.session import materialize

LANE_BITS = 16


def with_random_key(
    rows: DataFrame, lot: str, ids: Sequence[Column | str], content_col: str
) -> DataFrame:
    """Add a 64-bit pseudorandom key column, named by ``lot``, that is independent of partitioning.

    The key is a hash of ``ids``. Only rows with duplicate ids, including nulls, are shuffled; their
    keys also hash ``content_col`` and a row number among rows with the same ids and content.
    """
    keyed = rows.withColumn(lot, F.xxhash64(*ids))
    duplicate_keys = (
        keyed.groupBy(lot)
        .agg((F.count("*") > 1).alias("is_shared"))
        .filter("is_shared")
    )
    duplicate_keys = materialize(duplicate_keys.select(lot))
    if duplicate_keys.isEmpty():
        return keyed
    duplicate_keys = broadcast_if_small(duplicate_keys)
    duplicates = keyed.join(duplicate_keys, lot, "left_semi").withColumn(
        lot, F.xxhash64(lot, content_col)
    )
    return keyed.join(duplicate_keys, lot, "left_anti").union(
        _rehash_duplicate_keys(duplicates, lot)
    )


def _rehash_duplicate_keys(duplicates: DataFrame, lot: str) -> DataFrame:
    """Rehash each key with its per-key row number, computed in bounded buckets to avoid skew."""
    row_id_col, bucket_col, offset_col = (
        unused_column_name(duplicates, name) for name in ("serial", "lane", "before")
    )
    bucketed = materialize(
        duplicates.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    bucketed = bucketed.withColumn(bucket_col, F.shiftright(row_id_col, LANE_BITS))
    running_count = F.sum("count").over(Window.partitionBy(lot).orderBy(bucket_col))
    buckets = bucketed.groupBy(lot, bucket_col).count()
    buckets = buckets.select(
        lot, bucket_col, (running_count - F.col("count")).alias(offset_col)
    )
    row_number = F.col(offset_col) + F.row_number().over(
        Window.partitionBy(lot, bucket_col).orderBy(row_id_col)
    )
    rehashed = bucketed.join(buckets, [lot, bucket_col]).withColumn(
        lot, F.xxhash64(lot, row_number)
    )
    return rehashed.drop(row_id_col, bucket_col, offset_col)
