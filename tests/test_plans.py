from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from quotemill.operators.versions import latest_pull
from quotemill.queries import backtests, features, fetching, prices, research, universe
from quotemill.queries.inputs import Inputs
from quotemill.sources.landing import PRICES
from tests.plan_checks import only_scalable_plans, get_physical_plan
from tests.support import make_bar, bars, collect_sorted_values


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the partition keys of each hash shuffle on the plan's main path, from the scan up."""
    main_path = plan.split("FileScan")[0]
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", main_path)
    return [re.sub(r"#\d+", "", key) for key in reversed(keys)]


def test_plan_check_rejects_cross_joins_and_unpartitioned_windows(spark):
    numbers_df = spark.range(9)
    for df in (
        numbers_df.join(numbers_df.toDF("other")),
        numbers_df.selectExpr("sum(id) OVER ()"),
    ):
        with only_scalable_plans(), pytest.raises(AssertionError):
            df.toArrow()


def test_partial_deduplication_and_column_pruning_precede_first_shuffle(
    spark, sample_data
):
    plan = get_physical_plan(features.trailing_returns(spark, sample_data))
    assert get_shuffle_keys(plan) == ["ticker, date", "ticker"]
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)
    scanned_columns = re.search(r"FileScan parquet \[(.*?)\]", plan).group(1)
    assert (
        re.sub(r"#\d+", "", scanned_columns)
        == "ticker,date,close,adj_close,pulled_at,provider,pull_id"
    )


def test_decile_spread_uses_three_shuffles(spark, sample_data):
    plan = get_physical_plan(research.decile_spread(spark, sample_data))
    assert get_shuffle_keys(plan) == ["ticker, date", "ticker", "signal, date"]


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is checkpointed or written to Parquet."""
    plans = []

    def with_plan_capture(method):
        def wrapper(instance, *args, **kwargs):
            plans.append(get_physical_plan(getattr(instance, "_df", instance)))
            return method(instance, *args, **kwargs)

        return wrapper

    for cls, method_name in ((DataFrame, "checkpoint"), (DataFrameWriter, "parquet")):
        monkeypatch.setattr(
            cls, method_name, with_plan_capture(getattr(cls, method_name))
        )
    return plans


def test_backtest_ranks_only_rebalance_dates(spark, sample_data, stored_plans):
    backtests.portfolio_returns(spark, sample_data)
    (ranking_plan,) = [
        plan for plan in stored_plans if re.search(r"Window .*signal_value", plan)
    ]
    pre_shuffle_plan = re.split(
        r"Exchange hashpartitioning\(signal#\d+, date", ranking_plan
    )[1]
    assert re.search(
        r"BroadcastHashJoin \[signal#\d+, date#\d+\].* LeftSemi", pre_shuffle_plan
    )


@pytest.mark.parametrize("query", [prices.dq_results, research.membership_bias])
def test_reused_raw_prices_are_scanned_once(spark, sample_data, stored_plans, query):
    plans = "\n".join([get_physical_plan(query(spark, sample_data)), *stored_plans])
    assert len(re.findall(r"FileScan parquet \[[^]]*close#[^]]*pull_id#", plans)) == 1


@pytest.mark.parametrize(
    "query", [prices.provider_comparison, universe.renamed_member_bars]
)
def test_tickers_are_filtered_before_deduplication_shuffle(spark, sample_data, query):
    plan = get_physical_plan(query(spark, sample_data))
    dedup_subplans = re.findall(
        r"WindowGroupLimit [^\n]* Partial.*?FileScan", plan, re.DOTALL
    )
    assert dedup_subplans and all("LeftSemi" in subplan for subplan in dedup_subplans)


def test_ticker_filter_on_aligned_prices_is_pushed_down(spark, sample_data):
    plan = get_physical_plan(
        Inputs(spark, sample_data).aligned.filter("ticker = 'BENCH'")
    )
    assert re.search(r"PushedFilters: .*EqualTo\(ticker,BENCH\)", plan)


@pytest.mark.parametrize("query", [fetching.flatten_wide, fetching.batch_coverage])
def test_wide_responses_are_reshaped_without_shuffle(spark, sample_data, query):
    assert "Exchange" not in get_physical_plan(query(spark, sample_data))


def test_latest_pull_skips_data_in_older_partitions(spark, zone):
    zone.land(PRICES, bars(spark, make_bar("NEW", "2024-01-03", "p2")))
    incompatible_schema_df = spark.range(1).toDF("ticker")
    incompatible_schema_df.write.parquet(
        str(Path(zone.path(PRICES), "provider=feed/pull_id=p1"))
    )
    assert collect_sorted_values(latest_pull(zone.read(PRICES)), "ticker") == ["NEW"]
