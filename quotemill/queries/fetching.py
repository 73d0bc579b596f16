"""Price ingestion steps: request validation, refresh planning, fetching and reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import refresh, requests
from quotemill.queries.exploration import LATEST_PRICE_DATES_SQL
from quotemill.queries.inputs import MAIN_PROVIDER, Inputs
from quotemill.queries.prices import SILVER_PRICES_SQL
from quotemill.queries.universe import UNIVERSE_TICKERS_SQL, strip_sql
from quotemill.schemas import ACTION, BAR, QUOTE_VALUES
from quotemill.sources import wide
from quotemill.sources.providers import NO_DATA, FetchResult


def _iso_date_sql(expr: str) -> str:
    format_check = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'"
    )
    return f"if({format_check}, try_cast({expr} AS DATE), NULL)"


def _validated_requests(inputs: Inputs) -> DataFrame:
    return requests.validate_requests(inputs.table("run_requests"), [MAIN_PROVIDER])


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to each run request and add its pull ID and first validation error, if any."""
    return _validated_requests(Inputs(spark, data_dir)).drop("tickers")


VALIDATE_REQUESTS_SQL = f"""
WITH parsed AS (
    SELECT * REPLACE (
            coalesce(run_mode, 'full') AS run_mode, coalesce(provider, 'feed_a') AS provider),
        if(start_text IS NULL, DATE '2004-01-01', {_iso_date_sql("start_text")}) AS start_date,
        {_iso_date_sql("end_text")} AS end_date
    FROM run_requests)
SELECT request_id, strftime(timezone('UTC', requested_at), '%Y%m%dT%H%M%SZ') AS pull_id,
    run_mode, provider, start_date, end_date,
    CASE WHEN start_date IS NULL THEN 'bad_start'
        WHEN end_text IS NOT NULL AND end_date IS NULL THEN 'bad_end'
        WHEN run_mode NOT IN ('full', 'incremental') THEN 'bad_mode'
        WHEN coalesce(tickers, '') = '' THEN 'no_tickers'
        WHEN provider <> 'feed_a' THEN 'unknown_provider' END AS problem
FROM parsed
"""


def split_ticker_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode comma-separated ticker lists into one row per ticker, with its provider symbol."""
    return requests.split_ticker_lists(Inputs(spark, data_dir).table("run_requests"))


SPLIT_TICKER_LIST_SQL = f"""
SELECT request_id, position::INT AS position, upper({strip_sql("piece")}) AS ticker,
    replace(ticker, '.', '-') AS source_symbol
FROM (
    SELECT request_id, unnest(string_split(tickers, ',')) AS piece,
        generate_subscripts(string_split(tickers, ','), 1) AS position
    FROM run_requests WHERE tickers <> '')
"""
REQUESTED_TICKERS_SQL = f"""
SELECT DISTINCT request_id, ticker, run_mode, start_date, end_date
FROM ({VALIDATE_REQUESTS_SQL}) JOIN ({SPLIT_TICKER_LIST_SQL}) USING (request_id)
WHERE problem IS NULL AND ticker <> ''
"""


def slice_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars matching each valid request's tickers and date range."""
    inputs = Inputs(spark, data_dir)
    return requests.slice_bars(_validated_requests(inputs), inputs.prices)


SLICE_BARS_SQL = f"""
SELECT request_id, ticker, date, open, high, low, close, adj_close, volume
FROM ({REQUESTED_TICKERS_SQL}) JOIN ({SILVER_PRICES_SQL}) USING (ticker)
WHERE date >= start_date AND (end_date IS NULL OR date < end_date)
"""


def incremental_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refresh action and fetch start date for each current or former constituent."""
    return Inputs(spark, data_dir).refresh_plan


INCREMENTAL_STARTS_SQL = f"""
SELECT ticker, last_date,
    CASE WHEN last_date IS NULL THEN 'new' WHEN last_date >= DATE '2023-03-31' THEN 'skip'
        ELSE 'overlap' END AS action,
    CASE action WHEN 'new' THEN DATE '2004-01-01' WHEN 'overlap' THEN last_date - 7 END
        AS fetch_start
FROM ({UNIVERSE_TICKERS_SQL}) LEFT JOIN ({LATEST_PRICE_DATES_SQL}) USING (ticker)
"""
DUE_TICKERS_SQL = f"""
SELECT ticker, fetch_start FROM ({INCREMENTAL_STARTS_SQL}) WHERE action <> 'skip'
"""


def fetch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the refresh plan into provider calls of up to 100 tickers with the same start date."""
    return refresh.fetch_batches(Inputs(spark, data_dir).refresh_requests).drop(
        "fetch_end"
    )


FETCH_BATCHES_SQL = f"""
SELECT fetch_start, batch_no, count(*)::INT AS n_tickers, list(ticker ORDER BY ticker) AS tickers
FROM (
    SELECT *, ceil(row_number() OVER (PARTITION BY fetch_start ORDER BY ticker) / 100)::INT
        AS batch_no
    FROM ({DUE_TICKERS_SQL}))
GROUP BY fetch_start, batch_no
"""

_WHOLE_VOLUME_SQL = (
    "try_cast(if(abs(volume) < 1e15, round_even(volume, 0), volume) AS BIGINT)"
)
_SOURCE_BARS_SQL = f"""
WITH quotes AS (
    SELECT symbol, bar_time,
        (timezone(if(time_zone IN (SELECT name FROM pg_timezone_names()), time_zone, 'UTC'),
            bar_time) + if(time_zone SIMILAR TO '[+-](0[0-9]|1[0-7]):[0-5][0-9]',
            try_cast(ltrim(time_zone, '+') || ':00' AS INTERVAL), INTERVAL 0 HOUR))::DATE AS date,
        {", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in QUOTE_VALUES.names)}
    FROM provider_quotes)
SELECT symbol AS source_symbol, date, open, high, low, close, adj_close,
    {_WHOLE_VOLUME_SQL} AS volume,
    if(dividends > 0, dividends, NULL) AS dividend, nullif(stock_splits, 0) AS split
FROM quotes WHERE coalesce(open, high, low, close) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY bar_time DESC) = 1
"""


def fetch_results_sql(requests_sql: str, condition: str = "true") -> str:
    """Build SQL that left joins each request to its bars on or after ``fetch_start``."""
    return f"""
    SELECT * FROM ({requests_sql}) LEFT JOIN ({_SOURCE_BARS_SQL})
        ON source_symbol = replace(ticker, '.', '-') AND date >= fetch_start AND ({condition})
    """


FULL_FETCH_SQL = fetch_results_sql(
    f"SELECT ticker, DATE '2004-01-01' AS fetch_start FROM ({UNIVERSE_TICKERS_SQL})"
)


def _full_fetch(inputs: Inputs) -> FetchResult:
    return inputs.joined_source.fetch(refresh.full_requests(inputs.universe))


def fetch_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the universe's full price history in the canonical bar schema.

    Tickers with no bars are quarantined with a failure reason.
    """
    inputs = Inputs(spark, data_dir)
    fetch_result = _full_fetch(inputs).settled()
    inputs.warehouse.table("quarantine", "fetches").replace(fetch_result.failures())
    return fetch_result.bars().select(BAR.names)


FETCH_DAILY_SQL = f"""
SELECT ticker, source_symbol, date, open, high, low, close, adj_close, volume
FROM ({FULL_FETCH_SQL}) WHERE date IS NOT NULL
"""


def fetch_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the universe's full dividend and split history."""
    return _full_fetch(Inputs(spark, data_dir)).actions().select(ACTION.names)


FETCH_ACTIONS_SQL = f"""
SELECT ticker, source_symbol, date, action_type, value
FROM ({FULL_FETCH_SQL}) UNPIVOT (value FOR action_type IN (dividend, split))
"""


def missing_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current and former constituents that have no provider bars, with failure reasons."""
    failures = _full_fetch(Inputs(spark, data_dir)).failures()
    return failures.select("ticker", "source_symbol", "message")


MISSING_TICKERS_SQL = f"""
SELECT ticker, replace(ticker, '.', '-') AS source_symbol, '{NO_DATA}' AS message
FROM ({FULL_FETCH_SQL}) WHERE date IS NULL
"""


def split_repull_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickers that need a full refetch because of a split in their refresh window."""
    inputs = Inputs(spark, data_dir)
    splits = inputs.joined_source.fetch(inputs.refresh_requests).splits()
    return splits.select("ticker", "fetch_start", "splits", "last_split_date")


SPLIT_REPULL_SET_SQL = f"""
SELECT ticker, fetch_start, count(*) AS splits, max(date) AS last_split_date
FROM ({fetch_results_sql(DUE_TICKERS_SQL)}) WHERE split IS NOT NULL GROUP BY ticker, fetch_start
"""


def flatten_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot saved wide-format responses into long-format bars with dividends and splits."""
    return wide.flatten_wide(Inputs(spark, data_dir).table("wide_downloads"))


FLATTEN_WIDE_SQL = f"""
WITH asked AS (
    SELECT download_id, ticker, replace(ticker, '.', '-') AS source_symbol
    FROM (SELECT download_id, unnest(list_distinct(tickers)) AS ticker FROM wide_downloads)),
positions AS (
    SELECT download_id, coalesce(header.symbol, replace(first_ticker, '.', '-')) AS source_symbol,
        header.field AS field, min(position) AS position
    FROM (
        SELECT download_id, list_any_value(tickers) AS first_ticker, unnest(headers) AS header,
            generate_subscripts(headers, 1) AS position
        FROM wide_downloads)
    GROUP BY ALL),
cells AS (
    SELECT download_id, source_symbol, record_no, field,
        {_iso_date_sql("left(record.local_time, 10)")} AS date,
        if(isnan(record.cells[position]), NULL, record.cells[position]) AS cell
    FROM (
        SELECT download_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
        FROM wide_downloads)
    JOIN positions USING (download_id)),
quotes AS (
    SELECT download_id, source_symbol, date,
        max(cell) FILTER (field = 'Open') AS open, max(cell) FILTER (field = 'High') AS high,
        max(cell) FILTER (field = 'Low') AS low, max(cell) FILTER (field = 'Close') AS close,
        if(bool_or(field = 'Adj Close'), max(cell) FILTER (field = 'Adj Close'), close)
            AS adj_close,
        max(cell) FILTER (field = 'Volume') AS volume,
        max(cell) FILTER (field = 'Dividends' AND cell > 0) AS dividend,
        max(cell) FILTER (field = 'Stock Splits' AND cell <> 0) AS split
    FROM cells GROUP BY download_id, source_symbol, record_no, date)
SELECT download_id, ticker, source_symbol, date, open, high, low, close, adj_close,
    {_WHOLE_VOLUME_SQL} AS volume, dividend, split
FROM asked JOIN quotes USING (download_id, source_symbol)
WHERE date IS NOT NULL AND coalesce(open, high, low, close) IS NOT NULL
"""


def batch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requested tickers with data in each saved response and list the missing ones."""
    return wide.compute_batch_coverage(Inputs(spark, data_dir).table("wide_downloads"))


BATCH_COVERAGE_SQL = f"""
SELECT download_id, count(ticker) AS requested, count(found) AS with_data,
    requested - with_data AS missing,
    coalesce(list(ticker ORDER BY ticker) FILTER (ticker IS NOT NULL AND found IS NULL), [])
        AS missing_tickers
FROM (SELECT download_id FROM wide_downloads)
LEFT JOIN (SELECT download_id, unnest(list_distinct(tickers)) AS ticker FROM wide_downloads)
    USING (download_id)
LEFT JOIN (SELECT DISTINCT download_id, ticker, true AS found FROM ({FLATTEN_WIDE_SQL}))
    USING (download_id, ticker)
GROUP BY download_id
"""
