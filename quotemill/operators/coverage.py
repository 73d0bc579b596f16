"""Price history coverage metrics. Row counts include every record version in the input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.schemas import PULL_KEY

# 2**14 HyperLogLog registers give a standard error below 1%, using at most 16 KB per sketch.
SKETCH_BITS = 14


def date_range_aggregates() -> list[Column]:
    """Return aggregate expressions for ``first_date`` and ``last_date``."""
    return [F.min("date").alias("first_date"), F.max("date").alias("last_date")]


def latest_price_dates(prices: DataFrame) -> DataFrame:
    """Return the latest date per ticker across all pulls and providers."""
    return prices.groupBy("ticker").agg(F.max("date").alias("last_date"))


def _count_rows_and_days(prices: DataFrame) -> DataFrame:
    """Compute ``stored_rows``, exact distinct ``trading_days`` and the date range per ticker.

    Dates are packed into 64-bit bitmaps to shuffle one row per 64 days instead of one per day.
    """
    return (
        prices.groupBy("ticker", F.shiftright(F.unix_date("date"), 6))
        .agg(
            F.count("*").alias("rows"),
            F.expr("bit_or(shiftleft(1L, pmod(unix_date(date), 64)))").alias("days"),
            *date_range_aggregates(),
        )
        .groupBy("ticker")
        .agg(
            F.sum("rows").alias("stored_rows"),
            F.sum(F.bit_count("days")).alias("trading_days"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def history_coverage(prices: DataFrame) -> DataFrame:
    """Return the row count, distinct day count, date range and pull count per ticker."""
    pull_counts = prices.groupBy("ticker").agg(
        F.count_distinct("pull_id").alias("pulls")
    )
    return _count_rows_and_days(prices).join(pull_counts, "ticker")


def top_tickers_by_row_count(prices: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` tickers by row count, breaking ties by ascending ticker."""
    top_tickers = (
        prices.groupBy("ticker")
        .agg(F.count("*").alias("stored_rows"), *date_range_aggregates())
        .orderBy(F.desc("stored_rows"), "ticker")
        .limit(limit)
    )
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(-F.col("stored_rows"), *top_tickers.columns))
    )
    return (
        top_tickers.agg(sorted_rows.alias("leaders"))
        .select(F.posexplode("leaders").alias("index", "leader"))
        .select(
            (F.col("index") + 1).alias("position"),
            *(f"leader.{c}" for c in top_tickers.columns),
        )
    )


def pull_inventory(df: DataFrame) -> DataFrame:
    """Return the row count and fetch time range per provider and pull."""
    return df.groupBy(*PULL_KEY).agg(
        F.count("*").alias("row_count"),
        F.min("pulled_at").alias("first_pulled_at"),
        F.max("pulled_at").alias("last_pulled_at"),
    )


def sector_coverage(prices: DataFrame, constituents: DataFrame) -> DataFrame:
    """Count tickers with data, (price row, listing) pairs and distinct bars per sector.

    Both sides are pre-aggregated by ticker and their counts multiplied to avoid join fan-out.
    """
    listing_counts = constituents.groupBy("ticker", "gics_sector").agg(
        F.count("*").alias("listings")
    )
    return (
        _count_rows_and_days(prices)
        .join(listing_counts, "ticker")
        .groupBy("gics_sector")
        .agg(
            F.count("*").alias("tickers_with_data"),
            F.sum(F.col("stored_rows") * F.col("listings")).alias("row_pairs"),
            F.sum("trading_days").alias("bars"),
        )
    )


def bars_per_sector(bars: DataFrame, sectors: DataFrame) -> DataFrame:
    """Count tickers and bars per sector. ``sectors`` must have one row per ticker."""
    return (
        bars.groupBy("ticker")
        .count()
        .join(sectors, "ticker")
        .groupBy("gics_sector")
        .agg(F.count("*").alias("tickers_with_data"), F.sum("count").alias("bars"))
    )


def period_end_close(
    prices: DataFrame, units: Sequence[str] = ("month", "year")
) -> DataFrame:
    """Return each ticker's last bar per calendar period, for any units that ``trunc`` accepts."""
    periods = [
        F.struct(F.lit(unit).alias("unit"), F.trunc("date", unit).alias("period_start"))
        for unit in units
    ]
    return (
        prices.select("*", F.inline(F.array(*periods)))
        .groupBy("ticker", "unit", "period_start")
        .agg(
            F.max("date").alias("last_date"),
            F.max_by("close", "date").alias("close"),
            F.max_by("adj_close", "date").alias("adj_close"),
        )
    )


def first_month_end_closes(prices: DataFrame, months: int = 24) -> DataFrame:
    """Return the first ``months`` month-end closes per ticker, numbered chronologically."""
    month_number = F.row_number().over(Window.partitionBy("ticker").orderBy("month"))
    return (
        period_end_close(prices, ["month"])
        .withColumnRenamed("period_start", "month")
        .select("ticker", month_number.alias("month_no"), "month", "close", "adj_close")
        .filter(F.col("month_no") <= months)
    )


def approx_monthly_coverage(prices: DataFrame) -> DataFrame:
    """Estimate distinct ticker and bar counts per provider and month.

    Only fixed-size HyperLogLog sketches are shuffled, not the distinct values.
    """

    def estimate_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)
        )

    return prices.groupBy("provider", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("stored_rows"),
        estimate_distinct("ticker").alias("tickers"),
        estimate_distinct("ticker", "date").alias("bars"),
    )
