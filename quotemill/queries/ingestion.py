"""End-to-end ingestion runs, each writing to an isolated landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans import ingest_prices as price_job
from quotemill.plans import ingest_universe as universe_job
from quotemill.plans import upkeep
from quotemill.plans.ingest_prices import PriceRun
from quotemill.plans.ingest_requests import ingest_requests
from quotemill.plans.silver import SilverPrices
from quotemill.queries.exploration import LATEST_PRICE_DATES_SQL
from quotemill.queries.fetching import (
    DUE_TICKERS_SQL,
    FULL_FETCH_SQL,
    REQUESTED_TICKERS_SQL,
    SPLIT_REPULL_SET_SQL,
    fetch_results_sql,
)
from quotemill.queries.inputs import CLOCK, MAIN_PROVIDER, Inputs
from quotemill.queries.prices import SILVER_PRICES_SQL, STALE_SPLIT_HISTORY_SQL
from quotemill.schemas import OUTCOME, PULL_KEY
from quotemill.sources.landing import Pull
from quotemill.sources.providers import NO_DATA, ProviderRegistry

_LOG_COLUMNS = [*OUTCOME.names, *PULL_KEY]


def log_sql(results_sql: str) -> str:
    """Build SQL for the pull log from fetch results that include a ``phase`` column."""
    return f"""
    WITH answers AS ({results_sql})
    SELECT *, 'feed_a' AS provider, '20230331T223000Z' AS pull_id FROM (
        SELECT phase, 'prices' AS dataset, ticker, if(count(date) > 0, 'ok', 'error') AS status,
            count(date) AS rows, min(date) AS first_date, max(date) AS last_date,
            if(count(date) > 0, NULL, '{NO_DATA}') AS message
        FROM answers GROUP BY phase, ticker
        UNION ALL
        SELECT phase, 'corporate_actions', ticker, 'ok', count(dividend) + count(split),
            min(date), max(date), NULL
        FROM answers WHERE coalesce(dividend, split) IS NOT NULL GROUP BY phase, ticker)
    """


def ingest_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and parse the latest pages, land constituents and changes, and return membership."""
    inputs = Inputs(spark, data_dir)
    pull = Pull(universe_job.LIST_PROVIDER, CLOCK)
    return universe_job.ingest_universe(inputs.zone, inputs.table("index_pages"), pull)


def ingest_prices_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial full load of every constituent's history and return the pull log."""
    inputs = Inputs(spark, data_dir)
    run = PriceRun(MAIN_PROVIDER, CLOCK, "full")
    log = price_job.ingest_prices(inputs.zone, inputs.providers, inputs.universe, run)
    return log.select(_LOG_COLUMNS)


INGEST_PRICES_FULL_SQL = f"""
SELECT * EXCLUDE (phase) FROM ({log_sql(f"SELECT *, 'full' AS phase FROM ({FULL_FETCH_SQL})")})
"""


def ingest_prices_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load overlap windows, fully refetch tickers with splits, and return the pull log."""
    inputs = Inputs(spark, data_dir)
    run = PriceRun(MAIN_PROVIDER, CLOCK, "incremental")
    log = price_job.ingest_prices(
        inputs.zone, inputs.providers, inputs.universe, run, inputs.marks
    )
    return log.select("phase", *_LOG_COLUMNS)


_REFRESH_FETCH_SQL = fetch_results_sql(f"""
SELECT 'window' AS phase, ticker, fetch_start FROM ({DUE_TICKERS_SQL})
UNION ALL SELECT 'resplit', ticker, DATE '2004-01-01' FROM ({SPLIT_REPULL_SET_SQL})
""")
INGEST_PRICES_INCREMENTAL_SQL = log_sql(_REFRESH_FETCH_SQL)


def ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the universe and its full price history under one pull ID and return both logs."""
    inputs = Inputs(spark, data_dir)
    run = PriceRun(MAIN_PROVIDER, CLOCK, "full")
    log = price_job.ingest_all(
        inputs.zone, inputs.providers, run, inputs.table("index_pages")
    )
    return log.select(_LOG_COLUMNS)


def ingest_ticker_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process queued manual run requests and return the outcome per request and ticker."""
    inputs = Inputs(spark, data_dir)
    providers = ProviderRegistry(inputs.joined_source)
    run_requests = inputs.table("run_requests")
    return ingest_requests(inputs.zone, providers, run_requests, CLOCK, inputs.marks)


_BEFORE_END_SQL = "end_date IS NULL OR date < end_date"
INGEST_TICKER_LISTS_SQL = f"""
WITH planned AS (
    SELECT *, CASE WHEN run_mode = 'full' OR last_date IS NULL THEN start_date
        WHEN last_date < DATE '2023-03-31' THEN last_date - 7 END AS fetch_start
    FROM ({REQUESTED_TICKERS_SQL}) LEFT JOIN ({LATEST_PRICE_DATES_SQL}) USING (ticker)),
first_fetch AS (
    SELECT request_id, ticker, fetch_start, start_date, end_date, count(date) AS bars,
        count(dividend) + count(split) AS actions,
        run_mode = 'incremental' AND count(split) > 0 AS resplit
    FROM ({fetch_results_sql("FROM planned", _BEFORE_END_SQL)})
    GROUP BY request_id, ticker, fetch_start, start_date, end_date, run_mode),
again AS (
    SELECT request_id, ticker, start_date AS fetch_start, end_date FROM first_fetch WHERE resplit),
second_fetch AS (
    SELECT request_id, ticker, count(date) AS bars, count(dividend) + count(split) AS actions
    FROM ({fetch_results_sql("FROM again", _BEFORE_END_SQL)}) GROUP BY request_id, ticker)
SELECT request_id, ticker, fetch_start,
    CASE WHEN fetch_start IS NULL THEN 'skipped' WHEN f.bars > 0 THEN 'ok' ELSE 'error' END
        AS status,
    resplit, f.bars + coalesce(s.bars, 0) AS bars, f.actions + coalesce(s.actions, 0) AS actions
FROM first_fetch f LEFT JOIN second_fetch s USING (request_id, ticker)
"""


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver prices table, run the daily refresh, and return the merge counts."""
    inputs = Inputs(spark, data_dir)
    silver = SilverPrices(inputs.warehouse)
    silver.rebuild(inputs.raw_prices)
    return upkeep.daily_refresh(
        inputs.zone, silver, inputs.providers, inputs.universe, MAIN_PROVIDER, CLOCK
    )


def _merge_counts_sql(results_sql: str) -> str:
    """Build SQL counting a silver merge's inserted, restated and unchanged bars per ticker."""
    return f"""
    WITH fetched AS (
        SELECT DISTINCT ticker, date, volume,
            [if(isfinite(p), p, NULL) FOR p IN [open, high, low, close, adj_close]] AS prices
        FROM ({results_sql}) WHERE date IS NOT NULL),
    compared AS (
        SELECT ticker, date,
            CASE WHEN s.pull_id IS NULL THEN 'inserted'
                WHEN s.pull_id < '20230331T223000Z' AND (f.volume IS DISTINCT FROM s.volume
                    OR prices IS DISTINCT FROM [open, high, low, close, adj_close]) THEN 'restated'
                ELSE 'unchanged' END AS outcome
        FROM fetched f LEFT JOIN ({SILVER_PRICES_SQL}) s USING (ticker, date))
    SELECT ticker, count(*) FILTER (outcome = 'inserted') AS inserted,
        count(*) FILTER (outcome = 'restated') AS restated,
        count(*) FILTER (outcome = 'unchanged') AS unchanged, max(date) AS last_fetched
    FROM compared GROUP BY ticker
    """


DAILY_REFRESH_SQL = f"""
SELECT ticker, inserted, restated, unchanged, greatest(last_fetched, last_date) AS last_date
FROM ({_merge_counts_sql(_REFRESH_FETCH_SQL)}) LEFT JOIN ({LATEST_PRICE_DATES_SQL}) USING (ticker)
"""


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill tickers with stale split history or missing files and return the merge counts."""
    inputs = Inputs(spark, data_dir)
    silver = SilverPrices(inputs.warehouse)
    tickers_to_repair = upkeep.damaged_tickers(
        inputs, silver.rebuild(inputs.raw_prices)
    )
    return upkeep.repair_history(
        inputs.zone, silver, inputs.providers, tickers_to_repair, MAIN_PROVIDER, CLOCK
    )


REPAIR_HISTORY_SQL = f"""
WITH landed AS (SELECT provider, pull_id, ticker, count(*) AS n FROM raw_prices GROUP BY ALL),
fetches AS (
    SELECT pull_id, ticker, min(first_date) AS first_date, sum(rows) > coalesce(n, 0) AS is_short
    FROM pull_log LEFT JOIN landed USING (provider, pull_id, ticker)
    WHERE dataset = 'prices' AND status = 'ok' AND ticker IS NOT NULL
    GROUP BY provider, pull_id, ticker, n),
lost AS (
    SELECT ticker FROM fetches f
    WHERE is_short AND NOT EXISTS (
        FROM fetches later
        WHERE later.ticker = f.ticker AND later.pull_id > f.pull_id
            AND NOT later.is_short AND later.first_date <= f.first_date)),
stale AS (SELECT ticker FROM ({STALE_SPLIT_HISTORY_SQL})),
damaged AS (SELECT ticker, DATE '2004-01-01' AS fetch_start FROM (FROM stale UNION FROM lost))
SELECT ticker, ticker IN (FROM stale) AS stale_split, ticker IN (FROM lost) AS lost_bars,
    coalesce(inserted, 0) AS inserted, coalesce(restated, 0) AS restated,
    coalesce(unchanged, 0) AS unchanged
FROM damaged LEFT JOIN ({_merge_counts_sql(fetch_results_sql("FROM damaged"))}) USING (ticker)
"""
