from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from quotemill.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    preserves_input_columns,
)
from tests.plan_checks import get_physical_plan
from tests.support import collect_sorted_rows, collect_sorted_values

TEXTS = (
    ["hot"] * 200
    + ["warm"] * 120
    + [f"text {n % 150}" for n in range(280)]
    + ["Hot", "hot "]
)
random.Random(1).shuffle(TEXTS)


@pytest.mark.parametrize("partitions", [1, 7])
def test_misra_gries_respects_size_and_error_bounds(spark, partitions):
    summary = dict(
        collect_sorted_rows(
            misra_gries(documents(spark, enumerate(TEXTS), partitions), "text", 5)
        )
    )
    assert {"hot", "warm"} <= set(summary) and len(summary) <= 5
    for text, count in Counter(TEXTS).items():
        assert count - len(TEXTS) / 6 <= summary.get(text, 0) <= count


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digests_df = documents(spark, enumerate(TEXTS)).withColumnRenamed("text", "digest")
    assert collect_sorted_rows(
        find_heavy_hitters(digests_df, 3), "digest", "group_size"
    ) == [("hot", 200)]


@pytest.mark.parametrize(
    "counters", [1, 5, 900], ids=["none heavy", "two heavy", "all heavy"]
)
def test_heavy_hitter_split_does_not_change_results(spark, counters):
    docs_df = documents(spark, enumerate(TEXTS))
    max_ids = {text: n for n, text in enumerate(TEXTS)}
    expected = [
        (n, max_ids[t], TEXTS.count(t), n == max_ids[t]) for n, t in enumerate(TEXTS)
    ]
    assert (
        collect_sorted_rows(exact_duplicates(docs_df, counters).drop("digest"))
        == expected
    )
    assert collect_sorted_values(
        drop_exact_duplicates(docs_df, counters), "doc_id"
    ) == sorted(max_ids.values())


def test_plan_filters_duplicates_before_shuffle_without_python_udfs(spark):
    plan = get_physical_plan(
        drop_exact_duplicates(documents(spark, enumerate(TEXTS)), 5)
    )
    assert re.search(
        r"Exchange hashpartitioning\(digest.*Filter.*BroadcastHashJoin", plan, re.S
    )
    assert not re.search("Python|Pandas|Arrow", plan)


def test_handles_edge_case_documents(spark):
    docs_df = make_edge_case_documents(spark)
    assert collect_sorted_rows(
        exact_duplicates(docs_df).where("group_size > 1").drop("digest")
    ) == [
        (None, 2, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (5, 6, 3, False),
        (5, 6, 3, False),
        (6, 6, 3, True),
    ]
    deduplicated_df = drop_exact_duplicates(docs_df.union(docs_df))
    assert collect_sorted_values(deduplicated_df, "doc_id") == [
        None,
        2,
        3,
        4,
        6,
        7,
        7,
        8,
        9,
    ]
    assert preserves_input_columns(deduplicated_df, docs_df)
    assert exact_duplicates(docs_df.limit(0)).isEmpty()
    assert drop_exact_duplicates(docs_df.limit(0)).isEmpty()
