"""Synthetic market data with a known momentum effect: each ticker has its own constant drift."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.membership import static_membership
from quotemill.plans.study import Study
from quotemill.session import materialize


def make_synthetic_prices(
    spark: SparkSession, ticker_prefix: str = "T", every_day: bool = False
) -> DataFrame:
    """Generate gap-free random-walk prices for 30 tickers from September 2020 to March 2023."""
    rng = np.random.default_rng(3)
    dates = pd.date_range(
        "2020-09-01", "2023-03-31", freq="D" if every_day else "B"
    ).date
    prices = pd.concat(
        pd.DataFrame(
            {
                "ticker": f"{ticker_prefix}{index}",
                "date": dates,
                "close": 50 * np.exp(rng.normal(drift, 0.01, len(dates)).cumsum()),
                "volume": rng.integers(100, 200, len(dates)),
            }
        )
        for index, drift in enumerate(np.linspace(-0.002, 0.002, 30))
    )
    return materialize(
        spark.createDataFrame(prices.assign(adj_close=prices.close, is_filled=False))
    )


def make_synthetic_study(spark: SparkSession) -> Study:
    prices_df = make_synthetic_prices(spark)
    return Study(
        prices_df, static_membership(prices_df), prices_df.select("date").distinct()
    )
