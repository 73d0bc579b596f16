from __future__ import annotations

from datetime import date

import pytest

from quotemill.operators import backtest
from quotemill.operators.backtest import FeesAndTaxes
from quotemill.operators.features import Signal
from quotemill.queries import backtests
from tests.support import collect_sorted_rows, run_sql, table

PICKS_SCHEMA = "signal string, date date, ticker string, label double"


def run(
    spark,
    picks: list[tuple],
    sessions: list[str],
    horizon: int,
    benchmark_prices: list[tuple],
):
    picks_df = table(spark, PICKS_SCHEMA, [("test", *pick) for pick in picks])
    schedule_df = backtest.rebalance_schedule(
        picks_df,
        table(spark, "date date", [(session,) for session in sessions]),
        [Signal("test", horizon, lookback=1)],
        until=date(2030, 1, 1),
    )
    holdings_df = backtest.equal_weight_holdings(picks_df, schedule_df)
    benchmark_df = table(spark, "date date, adj_close double", benchmark_prices)
    return (
        backtest.portfolio_returns(
            holdings_df, schedule_df, benchmark_df, cost_bps=100
        ),
        holdings_df,
    )


def test_portfolio_returns_with_turnover_costs_and_empty_period(spark):
    picks = [
        ("2020-01-02", "A", 0.2),
        ("2020-01-02", "B", None),
        ("2020-01-03", "UNUSED", 9.0),
        ("2020-01-04", "A", -0.1),
    ]
    sessions = [f"2020-01-0{n}" for n in range(1, 10)]
    benchmark_prices = [
        ("2020-01-02", 10.0),
        ("2020-01-04", 11.0),
        ("2020-01-06", 12.0),
    ]
    returns_df, _ = run(spark, picks, sessions, 2, benchmark_prices)
    actual = collect_sorted_rows(
        returns_df, "end_date", "holdings", "turnover", "equity", "benchmark_equity"
    )
    assert actual == [
        ("2020-01-04", 2, 1.0, pytest.approx(1.09), 1.1),
        ("2020-01-06", 1, 1.0, pytest.approx(1.09 * 0.89), 1.2),
        ("2020-01-08", 0, 1.0, pytest.approx(1.09 * 0.89 * 0.99), None),
    ]


@pytest.fixture(scope="module")
def three_years(spark):
    """Backtest one ticker whose price doubles, halves and then triples over three years."""
    sessions = [f"{year}-06-01" for year in range(2020, 2024)]
    return run(spark, list(zip(sessions, "AAA", [1.0, -0.5, 2.0])), sessions, 1, [])


def test_loss_carryforward_offsets_taxable_gains(three_years):
    charges = FeesAndTaxes(fee_bps=0, transaction_tax_bps=0, gains_tax_rate=0.5)
    result_df = backtest.after_tax_returns(*three_years, charges)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result_df, "date", "gains_tax", "after_tax_equity"
        )
    ] == [
        (0.5, 1.5),
        (0.0, 0.75),
        (0.5, 1.875),
    ]


@pytest.mark.parametrize(
    ("limits", "fee"), [({}, 1), ({"min_fee": 3}, 3), ({"max_fee": 0.5}, 0.5)]
)
def test_order_fee_is_clamped_to_limits(three_years, limits, fee):
    result_df = backtest.after_tax_returns(
        *three_years, FeesAndTaxes(capital=1_000, **limits)
    )
    actual = collect_sorted_rows(
        result_df, "date", "orders", "broker_fees", "transaction_tax"
    )
    assert [row[1:] for row in actual] == [
        (1, fee / 1_000, 0.001),
        (0, 0, 0),
        (0, 0, 0),
    ]


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_after_tax_returns_match_iterative_reference(spark, request, data):
    folder = request.getfixturevalue(data)
    returns_pdf = (
        run_sql(backtests.PORTFOLIO_RETURNS_SQL, folder).to_pandas().sort_values("date")
    )
    expected = {}
    for signal, periods in returns_pdf.groupby("signal"):
        year_ends = {end.year: end for end in periods.end_date}.values()
        equity = 1.0
        year_start_equity = 1.0
        loss_carryforward = 0.0
        invested = 0
        for period in periods.itertuples():
            buy_turnover = (period.turnover + min(period.holdings, 1) - invested) / 2
            prev_equity = equity
            invested = min(period.holdings, 1)
            equity *= (
                1 + period.gross_return - 0.001 * period.turnover - 0.001 * buy_turnover
            )
            if period.end_date in year_ends:
                taxable_gain = equity - year_start_equity - loss_carryforward
                loss_carryforward = max(-taxable_gain, 0)
                equity = year_start_equity = equity - 0.26 * max(taxable_gain, 0)
            expected[signal, str(period.date)] = pytest.approx(
                [equity / prev_equity - 1, equity]
            )
    result_df = backtests.after_tax_returns(spark, folder)
    rows = collect_sorted_rows(
        result_df, "signal", "date", "after_tax_return", "after_tax_equity"
    )
    assert (
        expected
        and {(signal, start_date): metrics for signal, start_date, *metrics in rows}
        == expected
    )
