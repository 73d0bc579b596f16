"""Trading calendar helpers and alignment of prices to trading sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date.

    Use it only on tables with one row per ticker and day. Partition size is then bounded by the
    calendar, regardless of ticker skew in the raw data.
    """
    return Window.partitionBy("ticker").orderBy("date")


def open_sessions(calendar: DataFrame) -> DataFrame:
    """Return every ``date`` on which the market is open."""
    return calendar.filter("is_open").select("date")


def observed_sessions(bars: DataFrame) -> DataFrame:
    """Infer sessions from distinct bar dates, for markets without a published calendar."""
    return bars.select("date").distinct()


def month_ends(sessions: DataFrame) -> DataFrame:
    """Return the last session of each calendar month."""
    by_month = sessions.groupBy(F.trunc("date", "month"))
    return by_month.agg(F.max("date").alias("date")).select("date")


def broadcast_dates(dates: DataFrame) -> DataFrame:
    """Broadcast the distinct dates. This is safe at any scale, with at most 366 rows per year."""
    return F.broadcast(dates.select("date").distinct())


def filter_to_sessions(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Keep rows whose ``date`` is a trading session."""
    return df.join(broadcast_dates(sessions), "date", "left_semi")


def filter_valid_bars(prices: DataFrame, sessions: DataFrame) -> DataFrame:
    """Keep bars valid for computing returns: on a session, with positive close and adj_close."""
    return filter_to_sessions(prices.filter("close > 0 AND adj_close > 0"), sessions)


def align_calendar(prices: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row per ticker and session, from the ticker's first to its last valid bar.

    Sessions without a valid bar get forward-filled prices, zero volume and the ``is_filled`` flag,
    so an offset of n rows is always n sessions. Each bar is exploded into the days up to the next
    bar, which avoids a ticker-by-session cross join and keeps the result partitioned by ticker.
    """
    day_before_next_bar = F.date_sub(F.lead("date").over(ticker_window()), 1)
    filled_bars = (
        filter_valid_bars(prices, sessions)
        .withColumn("until", F.coalesce(day_before_next_bar, "date"))
        .withColumnRenamed("date", "bar_date")
        .withColumn("date", F.explode(F.sequence("bar_date", "until")))
    )
    return filter_to_sessions(filled_bars, sessions).selectExpr(
        "ticker",
        "date",
        "close",
        "adj_close",
        "if(date = bar_date AND volume > 0, volume, 0) AS volume",
        "date != bar_date AS is_filled",
    )
