"""Convert source quotes to canonical bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import session_date, utc_date
from quotemill.functions.expressions import evaluate_once
from quotemill.functions.numbers import nan_to_null, round_volume
from quotemill.operators.skew import broadcast_if_small
from quotemill.schemas import OHLC, PRICE_FIELDS, QUOTE_VALUES
from quotemill.session import materialize


def has_price() -> Column:
    """Return whether a quote has any OHLC price. Sources pad responses with empty quotes."""
    return F.coalesce(*(nan_to_null(F.col(name)) for name in OHLC)).isNotNull()


def get_last_daily_quotes(quotes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the last quote with a price per ``source_symbol`` and exchange-local date.

    Quotes are filtered to the requested symbols, from their earliest ``fetch_start`` onward, before
    deduplication, so a one-week refresh shuffles only one week of quotes.
    """
    start_dates = requests.groupBy("source_symbol").agg(
        F.min("fetch_start").alias("since")
    )
    latest_first = Window.partitionBy("source_symbol", "date").orderBy(
        F.desc("bar_time")
    )
    return (
        quotes.withColumnRenamed("symbol", "source_symbol")
        .join(broadcast_if_small(materialize(start_dates)), "source_symbol")
        .filter(has_price() & (utc_date("bar_time") >= F.date_sub("since", 1)))
        .withColumn("date", evaluate_once(session_date("bar_time", "time_zone")))
        .filter(F.col("date") >= F.col("since"))
        .withColumn("quote_no", F.row_number().over(latest_first))
        .filter(F.col("quote_no") == 1)
        .select("source_symbol", "date", *QUOTE_VALUES.names)
    )


def normalize_quotes(quotes: DataFrame) -> DataFrame:
    """Normalize quote values, preserving all rows and all other columns.

    NaN becomes null and volume is rounded to an integer. ``dividends`` and ``stock_splits`` become
    ``dividend`` and ``split``, with null instead of 0 on days without a corporate action.
    """
    dividend = nan_to_null(F.col("dividends"))
    split_ratio = nan_to_null(F.col("stock_splits"))
    normalized_columns = {
        **{name: nan_to_null(F.col(name)) for name in PRICE_FIELDS},
        "volume": round_volume(F.col("volume")),
        "dividend": F.when(dividend > 0, dividend),
        "split": F.when(split_ratio != 0, split_ratio),
    }
    return quotes.withColumns(normalized_columns).drop("dividends", "stock_splits")
