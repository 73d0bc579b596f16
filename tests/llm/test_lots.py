from __future__ import annotations

from collections import Counter

from quotemill.llm import lots
from tests.llm.corpora import documents
from tests.support import collect_sorted_rows

ROWS = [(n, "own id") for n in range(50)] + [
    (7, "again"),
    (7, "other"),
    (None, None),
] * 40


def test_random_keys_are_unique_and_independent_of_partitioning(spark, monkeypatch):
    def collect_keyed_rows(partitions: int) -> list[tuple]:
        keyed_df = lots.with_random_key(
            documents(spark, ROWS, partitions), "lot", ["doc_id"], "text"
        )
        return collect_sorted_rows(keyed_df, "doc_id", "text", "lot")

    single_partition_rows = collect_keyed_rows(1)
    assert Counter(row[:2] for row in single_partition_rows) == Counter(ROWS)
    assert len({row[2] for row in single_partition_rows}) == len(ROWS)
    monkeypatch.setattr(lots, "LANE_BITS", 3)
    assert collect_keyed_rows(5) == single_partition_rows
