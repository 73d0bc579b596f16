"""Cleaned price queries: versioning, calendar alignment, adjustments and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import adjustments, audit, calendar, versions
from quotemill.plans.silver import SilverPrices, build_actions, check_quality
from quotemill.queries.inputs import MAIN_PROVIDER, SECOND_PROVIDER, Inputs
from quotemill.schemas import BAR_KEY, BAR_VALUES
from quotemill.session import materialize_as_parquet

STUDY_PULL_ID = "20230215T000000Z"


def current_prices_sql(condition: str = "true") -> str:
    """Build SQL selecting the latest version of each bar among raw rows matching ``condition``."""
    return f"""
    SELECT * REPLACE (
        if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
        if(isfinite(low), low, NULL) AS low, if(isfinite(close), close, NULL) AS close,
        if(isfinite(adj_close), adj_close, NULL) AS adj_close)
    FROM raw_prices WHERE {condition}
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY pull_id DESC, pulled_at DESC, provider) = 1
    """


def latest_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bars from the most recent pull."""
    return versions.latest_pull(Inputs(spark, data_dir).raw_prices)


LATEST_PULL_SQL = (
    "SELECT * FROM raw_prices WHERE pull_id = (SELECT max(pull_id) FROM raw_prices)"
)


def silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest bar per ticker and date to silver, with lineage, and return the table."""
    inputs = Inputs(spark, data_dir)
    return SilverPrices(inputs.warehouse).rebuild(inputs.raw_prices)


SILVER_PRICES_SQL = current_prices_sql()


def silver_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current dividends and splits, quarantine invalid rows, and return the table."""
    inputs = Inputs(spark, data_dir)
    return build_actions(inputs.warehouse, inputs.table("raw_actions"))


SILVER_ACTIONS_SQL = """
SELECT * FROM (
    SELECT * FROM raw_actions
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date, action_type ORDER BY pull_id DESC, pulled_at DESC, provider) = 1)
WHERE action_type IN ('dividend', 'split') AND isfinite(value) AND value > 0
"""


def prices_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned prices as of ``STUDY_PULL_ID``, flagging bars that have since changed."""
    return versions.prices_as_of(Inputs(spark, data_dir).raw_prices, STUDY_PULL_ID)


PRICES_AS_OF_SQL = f"""
SELECT old.*,
    old.close IS DISTINCT FROM new.close OR old.adj_close IS DISTINCT FROM new.adj_close
        OR old.volume IS DISTINCT FROM new.volume AS changed_since
FROM ({current_prices_sql(f"pull_id <= '{STUDY_PULL_ID}'")}) old
JOIN ({SILVER_PRICES_SQL}) new USING (ticker, date)
"""


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's revisions to a bar's close or volume between consecutive fetches."""
    return versions.bar_revisions(Inputs(spark, data_dir).raw_prices)


BAR_REVISIONS_SQL = """
WITH versions AS (
    SELECT DISTINCT provider, ticker, date, pull_id, pulled_at,
        if(isnan(close), NULL, close) AS close, volume
    FROM raw_prices)
SELECT *, lag(pull_id) OVER bar AS old_pull_id, lag(close) OVER bar AS old_close,
    lag(volume) OVER bar AS old_volume
FROM versions
WINDOW bar AS (PARTITION BY provider, ticker, date ORDER BY pull_id, pulled_at)
QUALIFY old_pull_id IS NOT NULL
    AND (close IS DISTINCT FROM old_close OR volume IS DISTINCT FROM old_volume)
"""


def provider_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare closing prices from the main and secondary providers for each ticker."""
    raw_prices = Inputs(spark, data_dir).raw_prices
    return audit.compare_providers(raw_prices, MAIN_PROVIDER, SECOND_PROVIDER)


PROVIDER_COMPARISON_SQL = f"""
SELECT ticker, count(*) AS common_days, count(*) FILTER (a.close <> b.close) AS differing_days,
    avg(abs(a.close - b.close) / a.close) AS mean_gap,
    max(abs(a.close - b.close) / a.close) AS max_gap
FROM ({current_prices_sql(f"provider = '{MAIN_PROVIDER}'")}) a
JOIN ({current_prices_sql(f"provider = '{SECOND_PROVIDER}'")}) b USING (ticker, date)
WHERE a.close > 0 AND b.close > 0
GROUP BY ticker
"""


def align_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each ticker's price history to the trading calendar, forward-filling gaps."""
    return Inputs(spark, data_dir).aligned


SESSIONS_SQL = "SELECT date FROM trading_calendar WHERE is_open"
ALIGN_CALENDAR_SQL = f"""
WITH usable AS (
    SELECT * FROM ({SILVER_PRICES_SQL})
    WHERE close > 0 AND adj_close > 0 AND date IN ({SESSIONS_SQL})),
spans AS (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM usable GROUP BY ticker),
grid AS (
    SELECT ticker, date FROM spans JOIN ({SESSIONS_SQL}) ON date BETWEEN first_date AND last_date)
SELECT g.ticker, g.date, u.close, u.adj_close,
    if(g.date = u.date AND u.volume > 0, u.volume, 0) AS volume, g.date <> u.date AS is_filled
FROM grid g ASOF JOIN usable u ON g.ticker = u.ticker AND g.date >= u.date
"""


def adjustment_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's cumulative dividend and split factors and the prices derived from them."""
    inputs = Inputs(spark, data_dir)
    return adjustments.adjustment_factors(inputs.prices, inputs.actions)


ADJUSTMENT_FACTORS_SQL = f"""
WITH bars AS (SELECT ticker, date, close FROM ({SILVER_PRICES_SQL}) WHERE close > 0),
multipliers AS (
    SELECT a.ticker, a.date,
        if(action_type = 'dividend' AND value < close, 1 - value / close, NULL) AS dividend,
        if(action_type = 'split', value, NULL) AS split
    FROM ({SILVER_ACTIONS_SQL}) a ASOF LEFT JOIN bars b ON a.ticker = b.ticker AND a.date > b.date)
SELECT b.ticker, b.date,
    coalesce(product(dividend), 1) AS dividend_factor, coalesce(product(split), 1) AS split_factor,
    close * dividend_factor AS derived_adj_close, close * split_factor AS unadjusted_close
FROM bars b LEFT JOIN multipliers m ON b.ticker = m.ticker AND m.date > b.date
GROUP BY b.ticker, b.date, close
"""


def adj_close_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose adjusted close differs from the dividend-derived value by more than 0.1%."""
    inputs = Inputs(spark, data_dir)
    return adjustments.find_adj_close_mismatches(inputs.prices, inputs.actions)


ADJ_CLOSE_CHECK_SQL = f"""
SELECT ticker, date, adj_close, derived_adj_close, adj_close / derived_adj_close - 1 AS gap, pull_id
FROM ({ADJUSTMENT_FACTORS_SQL}) JOIN ({SILVER_PRICES_SQL}) USING (ticker, date)
WHERE abs(gap) > 0.001
"""


def stale_split_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find splits with earlier bars that were never refetched and so are not split-adjusted."""
    inputs = Inputs(spark, data_dir)
    return adjustments.find_stale_split_history(inputs.prices, inputs.actions)


STALE_SPLIT_HISTORY_SQL = f"""
WITH earlier AS (
    SELECT s.ticker, s.date AS split_date, s.value AS ratio,
        if(timezone('UTC', b.pulled_at)::DATE < s.date, b.date, NULL) AS stale
    FROM ({SILVER_ACTIONS_SQL}) s
    JOIN ({SILVER_PRICES_SQL}) b ON s.ticker = b.ticker AND b.date < s.date
    WHERE action_type = 'split')
SELECT ticker, split_date, ratio, count(*) AS earlier_bars, count(stale) AS stale_bars,
    min(stale) AS first_stale, max(stale) AS last_stale
FROM earlier GROUP BY ALL HAVING count(stale) > 0
"""


def dq_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight data quality checks on prices, then store and return the counts."""
    inputs = Inputs(spark, data_dir)
    prices = materialize_as_parquet(
        inputs.prices.select(*BAR_KEY, *BAR_VALUES), "prices"
    )
    aligned = calendar.align_calendar(prices, inputs.sessions)
    return check_quality(
        inputs.warehouse, inputs.raw_prices, prices, aligned, inputs.sessions
    )


DQ_RESULTS_SQL = f"""
WITH bars AS ({SILVER_PRICES_SQL}),
series AS (
    SELECT *, lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) AS previous
    FROM ({ALIGN_CALENDAR_SQL}))
SELECT 'duplicate_key' AS check_name, count(*) - count(DISTINCT (ticker, date)) AS failed,
    count(*) AS total FROM raw_prices
UNION ALL SELECT 'missing_price',
    count(*) FILTER (list_count([open, high, low, close, adj_close]) < 5), count(*) FROM bars
UNION ALL SELECT 'non_positive_price',
    count(*) FILTER (least(open, high, low, close, adj_close) <= 0), count(*) FROM bars
UNION ALL SELECT 'ohlc_order',
    count(*) FILTER (high < open OR high < low OR high < close OR low > open OR low > close),
    count(*) FROM bars
UNION ALL SELECT 'negative_volume', count(*) FILTER (volume < 0), count(*) FROM bars
UNION ALL SELECT 'off_calendar', count(*) FILTER (date NOT IN ({SESSIONS_SQL})), count(*) FROM bars
UNION ALL SELECT 'calendar_gap', count(*) FILTER (is_filled), count(*) FROM series
UNION ALL SELECT 'extreme_return',
    count(*) FILTER (adj_close > 1.5 * previous OR adj_close < 0.5 * previous), count(*) FROM series
"""
