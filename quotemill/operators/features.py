"""Signals, features and labels computed from calendar-aligned prices.

Each feature function returns named expressions for ``withColumns``. When added in a single call,
they share two window passes and reuse the partitioning from calendar alignment, avoiding a
shuffle. All prices are ``adj_close``, offsets are in trading sessions, and a value is null until
its full lookback window is available.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.calendar import ticker_window

SESSIONS_PER_YEAR = 252
RETURN_HORIZONS = (1, 5, 20, 60, 252)
LABEL_HORIZONS = (5, 21)
ROLLING_SESSIONS = 20
# First day of the holdout period, which must be excluded from research.
HOLDOUT_START = date(2023, 1, 1)


def _lagged_price(offset: int = 0) -> Column:
    price = F.col("adj_close")
    return F.lag(price, offset).over(ticker_window()) if offset else price


def _rolling(agg_expr: Column, window_size: int) -> Column:
    return agg_expr.over(
        ticker_window().rowsBetween(1 - window_size, Window.currentRow)
    )


def _require_min_periods(min_periods: int, value: Column) -> Column:
    return F.when(F.row_number().over(ticker_window()) >= min_periods, value)


@dataclass(frozen=True)
class Signal:
    """A trailing return used to predict the return over the next ``horizon`` sessions.

    The trailing return runs from ``lookback`` to ``skip`` sessions ago. A ``contrarian`` signal
    is negated, so that higher values always mean higher expected returns.
    """

    name: str
    horizon: int
    lookback: int
    skip: int = 0
    contrarian: bool = False

    @property
    def label(self) -> str:
        """Name of the forward return column that the signal is evaluated against."""
        return f"fwd_{self.horizon}"

    @property
    def label_end(self) -> str:
        """Name of the column holding the date on which the forward return becomes known."""
        return f"end_{self.horizon}"

    def value(self) -> Column:
        """Return the expression that computes the signal on calendar-aligned rows."""
        price_ratio = _lagged_price(self.skip) / _lagged_price(self.lookback)
        return 1 - price_ratio if self.contrarian else price_ratio - 1


# Twelve-month momentum, skipping the latest month (Jegadeesh and Titman, 1993).
MOMENTUM = Signal("momentum", horizon=21, lookback=252, skip=21)
REVERSAL = Signal("reversal", horizon=5, lookback=5, contrarian=True)
SIGNALS = (MOMENTUM, REVERSAL)


def signal_horizon(signals: Iterable[Signal]) -> Column:
    """Look up the horizon of the signal named in the ``signal`` column."""
    pairs = [
        F.lit(item) for signal in signals for item in (signal.name, signal.horizon)
    ]
    return F.create_map(*pairs)[F.col("signal")]


def trailing_returns(horizons: Iterable[int] = RETURN_HORIZONS) -> dict[str, Column]:
    """Compute ``ret_<h>``, the return over the past h sessions."""
    return {f"ret_{h}": _lagged_price() / _lagged_price(h) - 1 for h in horizons}


def volatility(
    window_size: int = ROLLING_SESSIONS, per_year: int = SESSIONS_PER_YEAR
) -> dict[str, Column]:
    """Compute ``volatility``, the annualised rolling sample standard deviation of daily returns."""
    stddev = _rolling(
        F.stddev_samp(_lagged_price() / _lagged_price(1) - 1), window_size
    )
    return {
        "volatility": _require_min_periods(
            window_size + 1, stddev * math.sqrt(per_year)
        )
    }


def volume_features(window_size: int = ROLLING_SESSIONS) -> dict[str, Column]:
    """Compute ``avg_volume`` and ``abnormal_volume``.

    The rolling average includes the current row. Abnormal volume is the current volume divided by
    the previous session's rolling average.
    """
    avg_volume = _rolling(F.avg("volume"), window_size)
    prev_avg = F.lag(avg_volume).over(ticker_window())
    return {
        "avg_volume": _require_min_periods(window_size, avg_volume),
        "abnormal_volume": _require_min_periods(
            window_size + 1, F.try_divide("volume", prev_avg)
        ),
    }


def distance_from_high(window_size: int = SESSIONS_PER_YEAR) -> dict[str, Column]:
    """Compute the rolling high, ``high_<window_size>``, and the relative ``distance_from_high``.

    Spark recomputes a sliding frame for every row. Splitting the frame into short blocks reduces
    the cost per row from n steps to about 2 * sqrt(n).
    """
    window = ticker_window()
    block_size = math.isqrt(window_size)
    block_high = _rolling(F.max(_lagged_price()), block_size)
    offsets = [
        *range(1, window_size - block_size, block_size),
        window_size - block_size,
    ]
    rolling_max = F.greatest(
        _lagged_price(), *(F.lag(block_high, n).over(window) for n in offsets)
    )
    high = _require_min_periods(window_size, rolling_max)
    return {
        f"high_{window_size}": high,
        "distance_from_high": _lagged_price() / high - 1,
    }


def drawdown() -> dict[str, Column]:
    """Compute the running ``peak``, the current ``drawdown`` and the ``max_drawdown`` to date."""
    window = ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.max(_lagged_price()).over(window)
    current_dd = _lagged_price() / peak - 1
    return {
        "peak": peak,
        "drawdown": current_dd,
        "max_drawdown": F.min(current_dd).over(window),
    }


def forward_returns(horizons: Iterable[int] = LABEL_HORIZONS) -> dict[str, Column]:
    """Compute each h-session forward return label, ``fwd_<h>``, and its end date, ``end_<h>``."""
    window, labels = ticker_window(), {}
    for h in horizons:
        labels[f"fwd_{h}"] = F.lead("adj_close", h).over(window) / _lagged_price() - 1
        labels[f"end_{h}"] = F.lead("date", h).over(window)
    return labels


def signals_and_labels(signals: Sequence[Signal] = SIGNALS) -> dict[str, Column]:
    """Return the expressions for the signals and their labels, keyed by column name."""
    signal_exprs = {signal.name: signal.value() for signal in signals}
    return signal_exprs | forward_returns(
        sorted({signal.horizon for signal in signals})
    )


def exclude_holdout(df: DataFrame, holdout_start: date = HOLDOUT_START) -> DataFrame:
    """Drop rows in the holdout period and null out earlier labels that end inside it.

    Each ``fwd_<h>`` column requires a matching ``end_<h>``, so every label is checked for leakage.
    """
    cutoff, masked = F.lit(holdout_start), {}
    for label in (name for name in df.columns if name.startswith("fwd_")):
        end_col = label.replace("fwd_", "end_", 1)
        masked |= {
            name: F.when(F.col(end_col) < cutoff, F.col(name))
            for name in (label, end_col)
        }
    return df.filter(F.col("date") < cutoff).withColumns(masked)
