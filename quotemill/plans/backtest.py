"""Backtest each signal's top-decile portfolio against a benchmark."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.backtest import (
    COST_BPS,
    equal_weight_holdings,
    portfolio_returns,
    rebalance_schedule,
)
from quotemill.operators.cross_section import DECILES, signal_deciles
from quotemill.plans.study import Study
from quotemill.session import materialize, materialize_as_parquet
from quotemill.sources.tables import Warehouse


class Backtest(NamedTuple):
    """Stored backtest results: holdings per position, and returns per signal and period."""

    holdings: DataFrame
    returns: DataFrame


def run_backtest(
    study: Study,
    warehouse: Warehouse,
    benchmark: str,
    cost_bps: float = COST_BPS,
    deciles: DataFrame | None = None,
) -> Backtest:
    """Rebalance into the top decile once per horizon up to the holdout, and store the results.

    A date needs at least ten members to have a top decile, so the schedule is derived from row
    counts and only rebalance dates are ranked. Pass the study's ``deciles`` if they already
    exist in the gold layer.
    """
    signal_rows = (
        materialize_as_parquet(study.signal_rows(), "signals")
        if deciles is None
        else deciles
    )
    eligible_dates = (
        signal_rows.groupBy("signal", "date").count().filter(F.col("count") >= DECILES)
    )
    schedule = materialize(
        rebalance_schedule(
            eligible_dates, study.sessions, study.signals, study.holdout_start
        )
    )
    # Safe to broadcast: the schedule has at most one row per signal and session.
    rebalance_rows = signal_rows.join(
        F.broadcast(schedule), ["signal", "date"], "left_semi"
    )
    ranked = (
        signal_deciles(rebalance_rows, study.universe_size)
        if deciles is None
        else rebalance_rows
    )
    top_decile = ranked.filter(F.col("decile") == DECILES)
    constituents = materialize(top_decile.select("signal", "date", "ticker", "label"))
    holdings = warehouse.table("research", "holdings").replace(
        equal_weight_holdings(constituents, schedule).hint("rebalance")
    )
    benchmark_prices = study.aligned.filter(F.col("ticker") == benchmark)
    returns = warehouse.table("research", "portfolio_returns").replace(
        portfolio_returns(holdings, schedule, benchmark_prices, cost_bps)
    )
    return Backtest(holdings, returns)
