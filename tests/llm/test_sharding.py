from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotemill.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    fail_tasks_once,
    make_edge_case_documents,
    records,
)
from tests.support import collect_sorted_rows, collect_sorted_values

ROWS = [(n, "copy" if n % 3 == 0 else f"text {n}") for n in range(1003)]


def test_every_permutation_is_equally_likely():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(
        tuple(fisher_yates(np.arange(4), rng)) for _ in range(12_000)
    )
    assert len(permutation_counts) == 24 and all(
        420 < count < 580 for count in permutation_counts.values()
    )


def test_shards_are_balanced_contiguous_shuffled_and_written_in_order(spark, tmp_path):
    docs = fail_tasks_once(documents(spark, ROWS))
    sharded_df = write_shards(docs, str(tmp_path / "out"), 5, bucket_bytes=6000)
    assert collect_sorted_rows(sharded_df, "doc_id", "text") == ROWS
    assignments = collect_sorted_rows(sharded_df, "shard", "slot", "doc_id")
    shard_sizes = Counter(shard for shard, _, _ in assignments)
    assert sorted(shard_sizes.values()) == [200, 200, 201, 201, 201]
    assert [row[:2] for row in assignments] == [
        (s, slot) for s in range(5) for slot in range(shard_sizes[s])
    ]

    shuffled_ids = np.array([doc_id for _, _, doc_id in assignments])
    assert abs(np.corrcoef(shuffled_ids, np.arange(len(shuffled_ids)))[0, 1]) < 0.1
    assert 0.45 < np.mean(np.diff(shuffled_ids) > 0) < 0.55
    duplicates_per_shard = Counter(
        shard for shard, _, doc_id in assignments if doc_id % 3 == 0
    )
    assert all(45 < duplicates_per_shard[shard] < 90 for shard in range(5))
    for file in tmp_path.rglob("*.parquet"):
        assert set(np.diff(pq.ParquetFile(file).read()["slot"])) <= {1}


def test_shard_assignments_depend_on_seed_not_partitioning(spark):
    def get_assignments(num_partitions: int, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            shuffle_into_shards(documents(spark, ROWS, num_partitions), 4, seed, 9000)
        )

    assert (
        get_assignments(1, seed=0)
        == get_assignments(5, seed=0)
        != get_assignments(1, seed=-1)
    )


def get_partition_sizes(df) -> list[int]:
    return collect_sorted_values(df.groupBy(F.spark_partition_id()).count(), "count")


def test_heavily_duplicated_rows_do_not_skew_buckets(spark):
    rows = ROWS + [(7, "text 7")] * 1000 + [(None, None)] * 1000
    sharded_df = shuffle_into_shards(
        fail_tasks_once(documents(spark, rows)), 3, bucket_bytes=20_000
    )
    assert max(get_partition_sizes(sharded_df)) < 350
    actual = collect_sorted_rows(sharded_df, "shard", "slot", "doc_id", "text")
    assert [row[:2] for row in actual] == [
        (s, slot) for s in range(3) for slot in range(1001)
    ]
    assert Counter(row[2:] for row in actual) == Counter(rows)


def test_wide_columns_count_towards_bucket_size(spark):
    docs = documents(spark, ROWS).selectExpr(
        "*", "map('ids', sequence(1, 500)) AS tokens"
    )
    assert (
        max(get_partition_sizes(shuffle_into_shards(docs, 2, bucket_bytes=400_000)))
        < 220
    )


def test_handles_edge_case_rows(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    sharded_rows = records(write_shards(docs, str(tmp_path / "odd"), 24))
    assert Counter((row["doc_id"], row["text"]) for row in sharded_rows) == Counter(
        EDGE_CASE_DOCUMENTS
    )
    assert len({row["shard"] for row in sharded_rows}) == len(EDGE_CASE_DOCUMENTS)
    assert {(row["slot"], row["bucket"], row["a.b c"]) for row in sharded_rows} == {
        (0, "mine", "mine")
    }
    assert write_shards(docs.limit(0), str(tmp_path / "none"), 24).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        shuffle_into_shards(docs, 0)
