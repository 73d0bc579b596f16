"""Backtest queries that measure signal performance after transaction costs and taxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import backtest
from quotemill.plans.backtest import Backtest, run_backtest
from quotemill.queries.features import HOLDOUT_GATE_SQL
from quotemill.queries.inputs import BENCHMARK, Inputs
from quotemill.queries.prices import ALIGN_CALENDAR_SQL, SESSIONS_SQL
from quotemill.queries.research import LABEL_SQL, SIGNAL_DECILES_SQL


def _backtest(spark: SparkSession, data_dir: str) -> Backtest:
    inputs = Inputs(spark, data_dir)
    return run_backtest(inputs.study, inputs.warehouse, BENCHMARK)


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each signal's top decile against the benchmark, at 10 basis points per trade."""
    return _backtest(spark, data_dir).returns


PORTFOLIO_RETURNS_SQL = f"""
WITH picks AS (
    SELECT signal, date, ticker, {LABEL_SQL} AS label,
        1 / count(*) OVER (PARTITION BY signal, date) AS weight
    FROM ({SIGNAL_DECILES_SQL}) JOIN ({HOLDOUT_GATE_SQL}) USING (ticker, date) WHERE decile = 10),
numbered AS (SELECT date, row_number() OVER (ORDER BY date) AS i FROM ({SESSIONS_SQL})),
starts AS (
    SELECT signal, min(i) AS first_i, min(date) AS first_date, if(signal = 'momentum', 21, 5) AS h
    FROM picks JOIN numbered USING (date) GROUP BY signal),
periods AS (
    SELECT signal, first_date, a.date, b.date AS end_date
    FROM starts JOIN numbered a ON a.i >= first_i AND (a.i - first_i) % h = 0
    JOIN numbered b ON b.i = a.i + h WHERE b.date < '2023-01-01'),
held AS (FROM periods JOIN picks USING (signal, date)),
rebalances AS (
    SELECT signal, date, count(weight) AS holdings, sum(weight * label) AS gross_return,
        sum(abs(coalesce(weight, 0) - coalesce(old_weight, 0))) AS turnover
    FROM held FULL JOIN (SELECT signal, end_date AS date, ticker, weight AS old_weight FROM held)
        USING (signal, date, ticker)
    GROUP BY signal, date),
series AS (
    SELECT periods.*, coalesce(holdings, 0) AS holdings, coalesce(gross_return, 0) AS gross_return,
        coalesce(turnover, 0) AS turnover
    FROM periods LEFT JOIN rebalances USING (signal, date)),
fund AS (SELECT date, adj_close FROM ({ALIGN_CALENDAR_SQL}) WHERE ticker = '{BENCHMARK}')
SELECT signal, s.date, end_date, holdings, gross_return, turnover,
    gross_return - 0.001 * turnover AS net_return,
    product(1 + net_return) OVER (PARTITION BY signal ORDER BY s.date) AS equity,
    closing.adj_close / opening.adj_close AS benchmark_equity
FROM series s
LEFT JOIN fund opening ON opening.date = first_date
LEFT JOIN fund closing ON closing.date = end_date
"""


def cost_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the backtest at costs from 0 to 100 basis points to find the break-even cost."""
    return backtest.cost_sensitivity(_backtest(spark, data_dir).returns)


COST_SENSITIVITY_SQL = f"""
WITH costed AS (
    SELECT *, gross_return - turnover * cost_bps / 10000 AS net,
        product(1 + net) OVER (PARTITION BY signal, cost_bps ORDER BY date) AS value
    FROM (SELECT *, unnest([0, 5, 10, 25, 50, 100]) AS cost_bps FROM ({PORTFOLIO_RETURNS_SQL}))),
peaked AS (
    SELECT *, greatest(1, max(value) OVER (PARTITION BY signal, cost_bps ORDER BY date)) AS peak
    FROM costed)
SELECT signal, cost_bps, count(*) AS periods, avg(turnover) AS mean_turnover,
    avg(net) AS mean_net_return, product(1 + net) AS final_equity,
    min(value / peak) - 1 AS max_drawdown,
    final_equity - last(benchmark_equity ORDER BY date) AS excess_equity
FROM peaked GROUP BY signal, cost_bps
"""


def after_tax_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backtest returns net of broker fees, purchase tax and annual capital gains tax."""
    result = _backtest(spark, data_dir)
    return backtest.after_tax_returns(
        result.returns, result.holdings, backtest.FeesAndTaxes()
    )
