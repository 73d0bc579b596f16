"""Backtest transformations: rebalance schedule, holdings, trades and compounded returns.

Holdings and trades scale with the ticker universe, so they are only joined and aggregated.
Time-ordered calculations run on one row per signal and rebalance.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.operators.calendar import filter_to_sessions
from quotemill.operators.features import Signal, signal_horizon

BASIS_POINTS = 10_000
COST_BPS = 10
COST_LEVELS_BPS = (0, 5, 10, 25, 50, 100)

_PERIOD_KEYS = ["signal", "date"]


def _cumulative_window(*keys: str) -> WindowSpec:
    date_window = Window.partitionBy("signal", *keys).orderBy("date")
    return date_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _net_return(cost_bps: Column | float) -> Column:
    return F.col("gross_return") - F.col("turnover") * cost_bps / BASIS_POINTS


def rebalance_schedule(
    picks: DataFrame, sessions: DataFrame, signals: Sequence[Signal], until: date
) -> DataFrame:
    """Build consecutive one-horizon periods from a signal's first pick to ``until`` (exclusive)."""
    date_window = Window.partitionBy("signal").orderBy("date")
    days = (
        picks.groupBy("signal")
        .agg(F.min("date").alias("first_pick"))
        .filter(F.col("first_pick") < F.lit(until))
        .select(
            "signal", F.explode(F.sequence("first_pick", F.lit(until))).alias("date")
        )
        .filter(F.col("date") < F.lit(until))
    )
    return (
        filter_to_sessions(days, sessions)
        .withColumn("elapsed", F.row_number().over(date_window) - 1)
        .groupBy("signal", F.floor(F.col("elapsed") / signal_horizon(signals)))
        .agg(F.min("date").alias("date"))
        .select(*_PERIOD_KEYS, F.lead("date").over(date_window).alias("end_date"))
        .filter(F.col("end_date").isNotNull())
    )


def equal_weight_holdings(picks: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return each rebalance date's picks with an equal ``weight`` and their return ``label``."""
    weights = picks.groupBy(*_PERIOD_KEYS).agg((1 / F.count("*")).alias("weight"))
    periods = schedule.join(weights, _PERIOD_KEYS)
    return picks.join(periods, _PERIOD_KEYS).select(
        *_PERIOD_KEYS, "end_date", "ticker", "weight", "label"
    )


def trades(holdings: DataFrame) -> DataFrame:
    """Compute each ticker's weight ``change`` per rebalance, ignoring drift between rebalances."""
    legs = F.array(
        F.struct("date", F.col("weight").alias("change")),
        F.struct(F.col("end_date").alias("date"), (-F.col("weight")).alias("change")),
    )
    return (
        holdings.select("signal", "ticker", F.inline(legs))
        .groupBy(*_PERIOD_KEYS, "ticker")
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )


def portfolio_returns(
    holdings: DataFrame,
    schedule: DataFrame,
    benchmark: DataFrame,
    cost_bps: float = COST_BPS,
) -> DataFrame:
    """Compute gross and net returns, equity and buy-and-hold benchmark equity per period.

    ``benchmark`` holds one ticker's calendar-aligned prices. A null label counts as a zero return.
    """
    gross_returns = holdings.groupBy(*_PERIOD_KEYS).agg(
        F.count("*").alias("holdings"),
        F.sum(F.col("weight") * F.col("label")).alias("gross_return"),
    )
    turnover = (
        trades(holdings)
        .groupBy(*_PERIOD_KEYS)
        .agg(F.sum(F.abs("change")).alias("turnover"))
    )
    benchmark_prices = benchmark.select("date", "adj_close")
    return (
        schedule.join(gross_returns, _PERIOD_KEYS, "left")
        .join(turnover, _PERIOD_KEYS, "left")
        .fillna(0, ["holdings", "gross_return", "turnover"])
        .join(benchmark_prices.toDF("date", "opening_level"), "date", "left")
        .join(benchmark_prices.toDF("end_date", "closing_level"), "end_date", "left")
        .withColumn("first_level", F.first("opening_level").over(_cumulative_window()))
        .select(
            *_PERIOD_KEYS,
            "end_date",
            "holdings",
            "gross_return",
            "turnover",
            _net_return(cost_bps).alias("net_return"),
            F.product(1 + _net_return(cost_bps))
            .over(_cumulative_window())
            .alias("equity"),
            (F.col("closing_level") / F.col("first_level")).alias("benchmark_equity"),
        )
    )


def cost_sensitivity(
    returns: DataFrame, levels_bps: Sequence[int] = COST_LEVELS_BPS
) -> DataFrame:
    """Summarize ``portfolio_returns`` against the benchmark at each transaction cost level."""
    window = _cumulative_window("cost_bps")
    final_equity = F.max_by("equity", "date")
    return (
        returns.withColumn("cost_bps", F.explode(F.lit(list(levels_bps))))
        .withColumn("net_return", _net_return(F.col("cost_bps")))
        .withColumn("equity", F.product(1 + F.col("net_return")).over(window))
        .withColumn("peak", F.greatest(F.max("equity").over(window), F.lit(1.0)))
        .groupBy("signal", "cost_bps")
        .agg(
            F.count("*").alias("periods"),
            F.avg("turnover").alias("mean_turnover"),
            F.avg("net_return").alias("mean_net_return"),
            final_equity.alias("final_equity"),
            F.min(F.col("equity") / F.col("peak") - 1).alias("max_drawdown"),
            (final_equity - F.max_by("benchmark_equity", "date")).alias(
                "excess_equity"
            ),
        )
    )


@dataclass(frozen=True)
class FeesAndTaxes:
    """Fee and tax settings for a retail investor. The defaults are examples; set your own.

    The broker charges ``fee_bps`` per order, clamped between ``min_fee`` and ``max_fee``, with
    orders sized for an account worth ``capital``. ``transaction_tax_bps`` applies to purchases.
    ``gains_tax_rate`` applies to each calendar year's increase in account value, net of losses
    carried forward from all earlier years.
    """

    capital: float = 1_000_000.0
    fee_bps: float = 10.0
    min_fee: float = 0.0
    max_fee: float = float("inf")
    transaction_tax_bps: float = 10.0
    gains_tax_rate: float = 0.26


def after_tax_returns(
    returns: DataFrame, holdings: DataFrame, charges: FeesAndTaxes
) -> DataFrame:
    """Restate ``portfolio_returns`` net of broker fees, transaction tax and capital gains tax.

    Each charge is a fraction of the period's starting equity, so ``after_tax_return`` is
    ``gross_return`` minus all three. Gains are taxed in the last period that ends in each year.
    """
    order_size = F.abs("change")
    order_fee = F.least(
        F.greatest(
            order_size * charges.capital * charges.fee_bps / BASIS_POINTS,
            F.lit(charges.min_fee),
        ),
        F.lit(charges.max_fee),
    )
    buy_turnover = F.sum(F.greatest("change", F.lit(0.0)))
    costs = trades(holdings).groupBy(*_PERIOD_KEYS)
    costs = costs.agg(
        F.count("*").alias("orders"),
        (F.sum(order_fee) / charges.capital).alias("broker_fees"),
        (buy_turnover * charges.transaction_tax_bps / BASIS_POINTS).alias(
            "transaction_tax"
        ),
    )
    date_window = Window.partitionBy("signal").orderBy("date")
    pre_tax_return = (
        F.col("gross_return") - F.col("broker_fees") - F.col("transaction_tax")
    )
    is_year_end = ~F.year("end_date").eqNullSafe(
        F.year(F.lead("end_date").over(date_window))
    )
    history = F.collect_list(F.struct("pre_tax_return", "ends_year")).over(
        _cumulative_window()
    )
    return (
        returns.join(costs, _PERIOD_KEYS, "left")
        .fillna(0, ["orders", "broker_fees", "transaction_tax"])
        .withColumns({"pre_tax_return": pre_tax_return, "ends_year": is_year_end})
        .withColumn("history", history)
        .withColumn(
            "account",
            _apply_capital_gains_tax(F.col("history"), charges.gains_tax_rate),
        )
        .select(
            *_PERIOD_KEYS,
            "end_date",
            "orders",
            "gross_return",
            "broker_fees",
            "transaction_tax",
            "account.gains_tax",
            (F.col("pre_tax_return") - F.col("account.gains_tax")).alias(
                "after_tax_return"
            ),
            F.product(1 + F.col("gross_return"))
            .over(_cumulative_window())
            .alias("gross_equity"),
            F.col("account.equity").alias("after_tax_equity"),
            "benchmark_equity",
        )
    )


def _apply_capital_gains_tax(periods: Column, rate: float) -> Column:
    """Reduce an array of periods to the final after-tax account state.

    Losses are carried forward by taxing only gains above the high-water mark of taxed equity.
    """

    def build_state(
        equity: Column, high_water_mark: Column, gains_tax: Column
    ) -> Column:
        return F.struct(
            equity.alias("equity"),
            high_water_mark.alias("taxed_up_to"),
            gains_tax.alias("gains_tax"),
        )

    def apply_period(state: Column, period: Column) -> Column:
        pre_tax_equity = state["equity"] * (1 + period["pre_tax_return"])
        gain = pre_tax_equity - state["taxed_up_to"]
        is_taxable = period["ends_year"] & (gain > 0)
        tax = F.when(is_taxable, rate * gain).otherwise(0.0)
        return build_state(
            pre_tax_equity - tax,
            F.when(is_taxable, pre_tax_equity - tax).otherwise(state["taxed_up_to"]),
            F.when(is_taxable, F.try_divide(tax, state["equity"])).otherwise(0.0),
        )

    return F.aggregate(
        periods, build_state(F.lit(1.0), F.lit(1.0), F.lit(0.0)), apply_period
    )
