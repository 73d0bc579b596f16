"""Data quality checks for prices. Failing rows are counted but not removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.expressions import any_of
from quotemill.operators.calendar import broadcast_dates, ticker_window
from quotemill.schemas import PRICE_FIELDS, union_all

# Prices beyond these multiples of the previous session's price are flagged as extreme returns.
EXTREME_RISE, EXTREME_FALL = 1.5, 0.5


def _aggregate_checks(
    df: DataFrame, checks: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Evaluate the (failed, total) aggregates in a single pass, returning one row per check."""
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            failed.alias("failed"),
            total.alias("total"),
        )
        for name, (failed, total) in checks.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _failure_counts(condition: Column) -> tuple[Column, Column]:
    return F.count_if(condition), F.count("*")


def quality_results(
    raw_prices: DataFrame, prices: DataFrame, aligned: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return ``failed`` and ``total`` counts per check for the raw, current and aligned prices."""
    price_cols = [F.col(name) for name in PRICE_FIELDS]
    price = F.col("adj_close")
    prev_price = F.col("previous")
    is_invalid_ohlc = (F.col("high") < F.greatest("open", "low", "close")) | (
        F.col("low") > F.least("open", "close")
    )
    is_extreme_return = (price > EXTREME_RISE * prev_price) | (
        price < EXTREME_FALL * prev_price
    )
    # Current prices are unique per key, so duplicates = raw row count - current row count.
    raw_checks = {"duplicate_key": (F.count("*"), F.count("*"))}
    bar_checks = {
        "duplicate_key": (-F.count("*"), F.lit(0).cast("long")),
        "missing_price": _failure_counts(any_of(col.isNull() for col in price_cols)),
        "non_positive_price": _failure_counts(any_of(col <= 0 for col in price_cols)),
        "ohlc_order": _failure_counts(is_invalid_ohlc),
        "negative_volume": _failure_counts(F.col("volume") < 0),
        "off_calendar": _failure_counts(F.col("is_session").isNull()),
    }
    series_checks = {
        "calendar_gap": _failure_counts(F.col("is_filled")),
        "extreme_return": _failure_counts(is_extreme_return),
    }
    trading_days = broadcast_dates(sessions).withColumn("is_session", F.lit(True))
    check_results = [
        _aggregate_checks(raw_prices, raw_checks),
        _aggregate_checks(prices.join(trading_days, "date", "left"), bar_checks),
        _aggregate_checks(
            aligned.withColumn("previous", F.lag(price).over(ticker_window())),
            series_checks,
        ),
    ]
    return (
        union_all(check_results)
        .groupBy("check_name")
        .agg(F.sum("failed").alias("failed"), F.sum("total").alias("total"))
    )
