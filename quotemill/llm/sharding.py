"""Shuffle a corpus into training shards with a two-pass external shuffle.

The first pass partitions records into buckets by a seeded hash. The second loads one bucket at a
time and applies a Fisher-Yates shuffle. Concatenating the buckets gives a uniformly random
permutation of the corpus without a global sort. Shards are equal-sized ranges of that permutation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import sizes_to_offsets
from quotemill.llm.frames import (
    Batches,
    map_partitions_with_columns,
    unused_column_name,
    text_or_empty,
)
from quotemill.llm.lots import with_random_key

BUCKET_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 64
ROWS_PER_BATCH = 1024
# Spark's partition limit for a serialized shuffle. Also bounds the array of bucket sizes.
MAX_BUCKETS = 1 << 24


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` to the new directory ``path`` and read it back.

    Each shard is a ``shard=<n>`` partition of Parquet files, each holding a contiguous slot range.
    """
    shuffled_df = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    sorted_df = shuffled_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(shuffled_df.schema).parquet(path)


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard row counts differ by at most one. Assignments depend on the rows and parameters, not on
    the input partitioning. Duplicate texts, null ids or texts, and fully duplicate rows are
    distributed like any other rows, each to its own slot. All columns count towards the bucket
    size. With fewer rows than shards, some shards are empty. ``docs`` is scanned several times and
    must be deterministic. Only one count per bucket is collected to the driver.
    """
    if num_shards < 1:
        raise ValueError(f"shards must be at least 1, not {num_shards}")
    non_text_bytes = F.octet_length(F.struct("*").dropFields("text").cast("string"))
    row_bytes = (
        F.octet_length(text_or_empty()).cast("long")
        + non_text_bytes
        + ROW_OVERHEAD_BYTES
    )
    num_buckets = math.ceil((docs.agg(F.sum(row_bytes)).first()[0] or 1) / bucket_bytes)
    if num_buckets > MAX_BUCKETS:
        raise ValueError(
            f"{num_buckets} buckets are more than a shuffle can have; raise bucket_bytes"
        )

    key_col = unused_column_name(docs, "draw")
    keyed_df = with_random_key(docs, key_col, [F.lit(seed), "doc_id"], "text")
    bucket = F.pmod(key_col, F.lit(num_buckets)).cast("int")
    bucket_counts = keyed_df.groupBy(bucket.alias("bucket")).count().toArrow()
    sizes = np.zeros(num_buckets, np.int64)
    sizes[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    bucket_offsets = docs.sparkSession.sparkContext.broadcast(sizes_to_offsets(sizes))
    shard_starts = np.array(
        [shard * int(sizes.sum()) // num_shards for shard in range(num_shards)]
    )

    def shuffle_bucket(batches: Batches) -> Iterator[tuple[pa.RecordBatch, list]]:
        buffered = list(batches)
        if not buffered:
            return
        records = pa.concat_batches(buffered)
        del buffered
        random_keys = records.column(0).to_numpy()
        bucket_id = int(random_keys[0]) % num_buckets
        start, end = bucket_offsets.value[bucket_id : bucket_id + 2]
        if end - start != len(records):
            raise RuntimeError("the documents changed while they were being shuffled")
        # Sorting first makes the result independent of the order in which rows arrived.
        permutation = fisher_yates(
            np.argsort(random_keys), np.random.default_rng([seed % 2**64, bucket_id])
        )
        for offset in range(0, len(permutation), ROWS_PER_BATCH):
            row_indices = permutation[offset : offset + ROWS_PER_BATCH]
            positions = start + offset + np.arange(len(row_indices))
            shard = np.searchsorted(shard_starts, positions, "right") - 1
            yield records.take(row_indices), [
                shard.astype(np.int32),
                positions - shard_starts[shard],
            ]

    bucketed_df = keyed_df.repartitionById(num_buckets, bucket)
    sharded_df = map_partitions_with_columns(
        bucketed_df, F.col(key_col), "shard int, slot long", shuffle_bucket
    )
    return sharded_df.drop(key_col)


def fisher_yates(items: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return a uniformly random permutation by swapping each item with itself or a later one."""
    shuffled = items.tolist()
    swap_indices = rng.integers(np.arange(len(items)), len(items)).tolist()
    for i, j in enumerate(swap_indices):
        shuffled[i], shuffled[j] = shuffled[j], shuffled[i]
    return np.array(shuffled)
