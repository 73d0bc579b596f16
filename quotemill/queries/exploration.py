"""Exploratory queries on landed data: history, sectors, period-end closes and the ingest log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import audit, coverage
from quotemill.operators.versions import month_end_prices
from quotemill.queries.inputs import Inputs
from quotemill.queries.prices import SILVER_PRICES_SQL


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stored price history per ticker."""
    return coverage.history_coverage(Inputs(spark, data_dir).raw_prices)


HISTORY_COVERAGE_SQL = """
SELECT ticker, count(*) AS stored_rows, count(DISTINCT date) AS trading_days,
    min(date) AS first_date, max(date) AS last_date, count(DISTINCT pull_id) AS pulls
FROM raw_prices GROUP BY ticker
"""


def latest_price_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest stored date, the high-water mark for planning a refresh."""
    return Inputs(spark, data_dir).marks


LATEST_PRICE_DATES_SQL = f"SELECT ticker, last_date FROM ({HISTORY_COVERAGE_SQL})"


def top_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 tickers with the most stored bars."""
    return coverage.top_tickers_by_row_count(Inputs(spark, data_dir).raw_prices)


TOP_HISTORY_SQL = f"""
SELECT row_number() OVER (ORDER BY stored_rows DESC, ticker)::INT AS position,
    ticker, stored_rows, first_date, last_date
FROM ({HISTORY_COVERAGE_SQL}) QUALIFY position <= 20
"""


def sector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise price coverage by sector, across all price and constituent pulls."""
    inputs = Inputs(spark, data_dir)
    return coverage.sector_coverage(
        inputs.raw_prices, inputs.table("index_constituents")
    )


SECTOR_COVERAGE_SQL = """
SELECT gics_sector, count(DISTINCT ticker) AS tickers_with_data, count(*) AS row_pairs,
    count(DISTINCT (ticker, date)) AS bars
FROM raw_prices JOIN index_constituents USING (ticker) GROUP BY gics_sector
"""


def period_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's month-end and year-end closes."""
    return coverage.period_end_close(
        month_end_prices(Inputs(spark, data_dir).raw_prices)
    )


PERIOD_END_CLOSE_SQL = f"""
SELECT ticker, unit, date_trunc(unit, date)::DATE AS period_start, date AS last_date,
    close, adj_close
FROM (SELECT *, unnest(['month', 'year']) AS unit FROM ({SILVER_PRICES_SQL}))
QUALIFY date = max(date) OVER (PARTITION BY ticker, unit, date_trunc(unit, date))
"""


def first_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's first 24 month-end closes."""
    return coverage.first_month_end_closes(
        month_end_prices(Inputs(spark, data_dir).raw_prices)
    )


FIRST_PERIODS_SQL = f"""
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY period_start)::INT AS month_no,
    period_start AS month, close, adj_close
FROM ({PERIOD_END_CLOSE_SQL}) WHERE unit = 'month' QUALIFY month_no <= 24
"""


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct ticker and bar counts per provider and month."""
    return coverage.approx_monthly_coverage(Inputs(spark, data_dir).raw_prices)


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, failed and empty price fetches."""
    return audit.status_counts(Inputs(spark, data_dir).table("pull_log"))


STATUS_COUNTS_SQL = """
SELECT status, count(*) AS log_rows, count(DISTINCT ticker) AS tickers
FROM pull_log WHERE dataset = 'prices' GROUP BY status
"""


def failing_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return currently failing tickers with their consecutive failure count and latest error."""
    return audit.failing_tickers(Inputs(spark, data_dir).table("pull_log"))


FAILING_TICKERS_SQL = """
WITH outcomes AS (
    SELECT *, max(pull_id) OVER (PARTITION BY ticker) AS last_pull,
        max(pull_id) FILTER (status = 'ok') OVER (PARTITION BY ticker) AS last_good_pull
    FROM pull_log WHERE dataset = 'prices' AND ticker IS NOT NULL)
SELECT ticker, last_pull, last_good_pull, count(DISTINCT pull_id) AS failed_pulls,
    min(message) FILTER (pull_id = last_pull) AS message
FROM outcomes WHERE last_good_pull IS NULL OR pull_id > last_good_pull
GROUP BY ticker, last_pull, last_good_pull
"""


def pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed bars against the ingest log to detect crashed pulls and missing files."""
    inputs = Inputs(spark, data_dir)
    return audit.reconcile_pulls(inputs.raw_prices, inputs.table("pull_log"))


PULL_AUDIT_SQL = """
WITH landed AS (SELECT provider, pull_id, ticker, count(*) AS n FROM raw_prices GROUP BY ALL),
logged AS (
    SELECT provider, pull_id, ticker, sum(if(status = 'ok', rows, 0)) AS n
    FROM pull_log WHERE dataset = 'prices' GROUP BY ALL)
SELECT provider, pull_id,
    coalesce(sum(landed.n), 0)::BIGINT AS landed_rows,
    coalesce(sum(logged.n), 0)::BIGINT AS logged_rows,
    count(ticker) FILTER (coalesce(landed.n, 0) <> coalesce(logged.n, 0)) AS mismatched_tickers,
    CASE WHEN count(logged.n) = 0 THEN 'unlogged'
        WHEN mismatched_tickers > 0 OR landed_rows <> logged_rows THEN 'mismatch'
        ELSE 'complete' END AS state
FROM landed FULL JOIN logged USING (provider, pull_id, ticker)
GROUP BY provider, pull_id
"""
