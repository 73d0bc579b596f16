from __future__ import annotations

import random
from collections.abc import Iterator
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotemill.operators import skew
from quotemill.operators.ranking import percent_rank, quantile_group, with_rank
from quotemill.queries import prices, research
from tests.support import assert_same_table, collect_sorted_rows, run_sql, table


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so small test DataFrames keep multiple partitions."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


def get_max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "largest_group", [3_000, None], ids=["in a window", "in slices"]
)
def test_ranks_match_builtin_window_functions(spark, many_partitions, largest_group):
    rng = random.Random(1)
    groups = [None] * 2_000 + [size for size in range(1, 25) for _ in range(size)]
    values = [rng.choice([None, 0.0, -0.0, 0.0, round(rng.gauss(), 2)]) for _ in groups]
    rows = [
        (group, value, f"T{n}") for n, (group, value) in enumerate(zip(groups, values))
    ]
    df = table(spark, "g int, value double, ticker string", rows)

    ranked_df = with_rank(df, ["g"], "value", largest_group)
    window = Window.partitionBy("g", F.col("value").isNull())
    rank_exprs = {
        "decile": F.ntile(10).over(window.orderBy("value", "ticker")),
        "share": F.percent_rank().over(window.orderBy("value")),
    }
    has_value = F.col("value").isNotNull()
    assert_same_table(
        ranked_df.select(
            "ticker", quantile_group(10).alias("decile"), percent_rank().alias("share")
        ),
        df.select(
            "ticker",
            *(F.when(has_value, c).alias(name) for name, c in rank_exprs.items()),
        ),
    )


@pytest.mark.parametrize(
    ("module", "name"),
    [
        (research, "signal_deciles"),
        (research, "combined_signal"),
        (research, "conditional_signal"),
        (research, "gold_features"),
        (prices, "bar_revisions"),
    ],
)
def test_results_match_reference_sql_when_groups_exceed_window_limit(
    spark, many_partitions, monkeypatch, awkward_data, module, name
):
    monkeypatch.setattr("quotemill.operators.ranking.WINDOW_ROWS", 0)
    expected = run_sql(getattr(module, f"{name.upper()}_SQL"), awkward_data)
    assert_same_table(getattr(module, name)(spark, awkward_data), expected)


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts_df = table(
        spark, "name string, copies long", [("hot", 1_001), ("none", 0), ("one", 1)]
    )
    repeated_df = skew.repeat_rows(counts_df, chunk=10)
    assert collect_sorted_rows(repeated_df) == [
        *(("hot", n + 1) for n in range(1_001)),
        ("one", 1),
    ]
    assert get_max_partition_share(repeated_df) < 0.3


def test_salted_join_distributes_hot_key_across_partitions(spark):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(12)]
    tickers = ["HOT"] * 600 + ["COLD", "UNKNOWN"]
    requests = [
        (n, t, days[n % 7], [None, days[5]][n % 2]) for n, t in enumerate(tickers)
    ]
    ranges_df = table(
        spark,
        "request_id int, ticker string, fetch_start date, fetch_end date",
        requests,
    )
    bars_df = table(spark, "ticker string, date date", product(["HOT", "COLD"], days))

    joined_df = skew.join_date_ranges_salted(ranges_df, bars_df, "ticker", per_lane=8)
    assert_same_table(joined_df, skew.join_date_ranges(ranges_df, bars_df, ["ticker"]))
    assert get_max_partition_share(joined_df) < 0.3


def test_broadcast_hint_is_applied_only_within_row_limit(spark, capsys):
    for limit, expect_broadcast in [(10, True), (9, False)]:
        skew.broadcast_if_small(spark.range(10), limit).explain(extended=True)
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_broadcast
