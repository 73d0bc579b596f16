"""Index universe queries: point-in-time membership, its uncertainty, and price coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import list_history, membership, universe
from quotemill.operators.calendar import month_ends
from quotemill.operators.coverage import bars_per_sector
from quotemill.plans import ingest_universe
from quotemill.queries.inputs import Inputs
from quotemill.queries.prices import SESSIONS_SQL, SILVER_PRICES_SQL
from quotemill.schemas import BAR, BAR_KEY

_SPACE = r"[\t-\r\x{85}\p{Z}]+"


def strip_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{_SPACE}|{_SPACE}$', '', 'g')"


def _ticker_sql(expr: str) -> str:
    without_footnotes = rf"regexp_replace({expr}, '\[.*?\]', '', 'g')"
    return f"nullif(upper({strip_sql(without_footnotes)}), '')"


NEWEST_CONSTITUENTS_SQL = """
SELECT * FROM index_constituents WHERE pull_id = (SELECT max(pull_id) FROM index_constituents)
"""
NEWEST_CHANGES_SQL = """
SELECT * FROM index_changes WHERE pull_id = (SELECT max(pull_id) FROM index_changes)
"""
CURRENT_SECTORS_SQL = f"""
SELECT ticker, min(gics_sector) AS gics_sector
FROM ({NEWEST_CONSTITUENTS_SQL}) WHERE ticker IS NOT NULL GROUP BY ticker
"""


def current_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers in the latest constituent snapshot."""
    return membership.current_tickers(Inputs(spark, data_dir).constituents)


CURRENT_TICKERS_SQL = f"SELECT ticker FROM ({CURRENT_SECTORS_SQL})"


def change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change log as separate add and remove events with normalized tickers."""
    return Inputs(spark, data_dir).events


CHANGE_EVENTS_SQL = f"""
SELECT * FROM (
    SELECT {_ticker_sql("added_ticker")} AS ticker, date, 'add' AS kind,
        added_security AS security, reason
    FROM ({NEWEST_CHANGES_SQL})
    UNION ALL
    SELECT {_ticker_sql("removed_ticker")}, date, 'remove', removed_security, reason
    FROM ({NEWEST_CHANGES_SQL}))
WHERE ticker IS NOT NULL
"""
_REPLAYED_EVENTS_SQL = f"""
WITH ordered AS (
    SELECT ticker, date, kind, row_number() OVER replay AS step,
        coalesce(lag(kind) OVER replay = 'add', false) AS was_member,
        lead(kind) OVER replay IS NULL AS is_last
    FROM ({CHANGE_EVENTS_SQL}) WINDOW replay AS (PARTITION BY ticker ORDER BY date, kind DESC))
SELECT *, max(date) FILTER (kind = 'add' AND NOT was_member)
    OVER (PARTITION BY ticker ORDER BY step) AS member_since
FROM ordered
"""


def membership_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time membership intervals, with a note on each uncertain interval."""
    inputs = Inputs(spark, data_dir)
    return membership.membership_intervals(inputs.constituents, inputs.events)


MEMBERSHIP_INTERVALS_SQL = f"""
WITH listed AS ({CURRENT_TICKERS_SQL}),
replayed AS (SELECT *, ticker IN (FROM listed) AS is_current FROM ({_REPLAYED_EVENTS_SQL})),
intervals AS (
    SELECT ticker, if(was_member, member_since, NULL) AS start_date, date AS end_date,
        if(was_member, 'closed', 'before_log') AS kind
    FROM replayed WHERE replayed.kind = 'remove'
    UNION ALL SELECT ticker, member_since, NULL, if(is_current, 'open', 'renamed')
    FROM replayed WHERE is_last AND kind = 'add'
    UNION ALL SELECT ticker, NULL, NULL, 'readded'
    FROM replayed WHERE is_last AND kind = 'remove' AND is_current
    UNION ALL SELECT ticker, NULL, NULL, 'unlogged' FROM listed ANTI JOIN replayed USING (ticker))
SELECT ticker,
    row_number() OVER (PARTITION BY ticker ORDER BY start_date NULLS FIRST, end_date NULLS LAST)
        ::INT AS interval_no,
    start_date, end_date, kind,
    CASE kind WHEN 'before_log' THEN '{membership.NOTES["before_log"]}'
        WHEN 'renamed' THEN '{membership.NOTES["renamed"]}'
        WHEN 'readded' THEN '{membership.NOTES["readded"]}' END AS note
FROM intervals
"""
_COVERS_SQL = "(start_date IS NULL OR start_date <= date) AND (end_date IS NULL OR end_date > date)"


def while_member_sql(source_sql: str) -> str:
    """Build SQL that filters ``source_sql`` to tickers that were members on each row's date."""
    return f"""
    SELECT * FROM ({source_sql}) r
    WHERE EXISTS (FROM ({MEMBERSHIP_INTERVALS_SQL}) m WHERE m.ticker = r.ticker AND {_COVERS_SQL})
    """


def redundant_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return add events logged while the ticker was already a member."""
    return membership.redundant_adds(Inputs(spark, data_dir).events)


REDUNDANT_ADDS_SQL = f"""
SELECT ticker, date, member_since FROM ({_REPLAYED_EVENTS_SQL}) WHERE kind = 'add' AND was_member
"""


def membership_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much reconstructed membership is uncertain due to gaps in the change log."""
    return membership.membership_uncertainty(Inputs(spark, data_dir).membership)


MEMBERSHIP_UNCERTAINTY_SQL = f"""
SELECT kind, kind IN ('before_log', 'renamed', 'readded') AS uncertain, count(*) AS intervals,
    count(DISTINCT ticker) AS tickers, count(*) / sum(count(*)) OVER () AS share
FROM ({MEMBERSHIP_INTERVALS_SQL}) GROUP BY kind
"""


def universe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest constituents, change log and membership in ingest log format."""
    inputs = Inputs(spark, data_dir)
    intervals = membership.membership_intervals(inputs.constituents, inputs.events)
    return ingest_universe.universe_summary(
        inputs.constituents, inputs.changes, intervals
    )


UNIVERSE_SUMMARY_SQL = f"""
SELECT 'reference/constituents' AS dataset, NULL::TEXT AS ticker, 'ok' AS status, count(*) AS rows,
    NULL AS first_date, NULL AS last_date, NULL AS message
FROM ({NEWEST_CONSTITUENTS_SQL})
UNION ALL SELECT 'reference/changes', NULL, 'ok', count(*), min(date), max(date), NULL
FROM ({NEWEST_CHANGES_SQL})
UNION ALL SELECT 'reference/membership', NULL, 'ok', count(*), NULL, NULL,
    count(DISTINCT ticker) || ' tickers, ' || count(note) || ' uncertain intervals'
FROM ({MEMBERSHIP_INTERVALS_SQL})
"""


def universe_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tickers in the index at any time since 2004; raise if membership is empty."""
    return universe.universe_tickers(Inputs(spark, data_dir).membership)


UNIVERSE_TICKERS_SQL = f"""
SELECT DISTINCT ticker, ticker IN ({CURRENT_TICKERS_SQL}) AS is_current
FROM ({MEMBERSHIP_INTERVALS_SQL}) WHERE end_date IS NULL OR end_date > DATE '2004-01-01'
"""


def members_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index members on the last trading session of each month."""
    inputs = Inputs(spark, data_dir)
    return universe.members_on(inputs.membership, month_ends(inputs.sessions))


_DAILY_MEMBERS_SQL = f"""
SELECT date, ticker, bool_or(note IS NULL) AS certain
FROM ({SESSIONS_SQL}) JOIN ({MEMBERSHIP_INTERVALS_SQL}) ON {_COVERS_SQL} GROUP BY date, ticker
"""
MEMBERS_ON_SQL = f"""
SELECT * FROM ({_DAILY_MEMBERS_SQL})
WHERE date IN (SELECT max(date) FROM ({SESSIONS_SQL}) GROUP BY date_trunc('month', date))
"""


def daily_member_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the member count and the share with a valid price for each trading session."""
    inputs = Inputs(spark, data_dir)
    return universe.daily_member_coverage(
        inputs.membership, inputs.prices, inputs.sessions
    )


DAILY_MEMBER_COVERAGE_SQL = f"""
SELECT date, count(ticker) AS members, count(*) FILTER (NOT certain) AS uncertain,
    count(*) FILTER (close > 0 AND adj_close > 0) AS priced,
    priced / nullif(members, 0) AS coverage
FROM ({SESSIONS_SQL})
LEFT JOIN ({_DAILY_MEMBERS_SQL}) USING (date)
LEFT JOIN ({SILVER_PRICES_SQL}) USING (ticker, date)
GROUP BY date
"""


def point_in_time_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bar whose ticker was an index member on that date."""
    inputs = Inputs(spark, data_dir)
    return universe.filter_by_membership(inputs.prices, inputs.membership).select(
        BAR.names
    )


POINT_IN_TIME_BARS_SQL = f"""
SELECT * EXCLUDE (pulled_at, provider, pull_id) FROM ({while_member_sql(SILVER_PRICES_SQL)})
"""


def member_sector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickers and bars per current sector, using only bars within membership intervals."""
    inputs = Inputs(spark, data_dir)
    bars = universe.filter_by_membership(
        inputs.raw_prices.select(BAR_KEY).distinct(), inputs.membership
    )
    return bars_per_sector(bars, membership.current_sectors(inputs.constituents))


MEMBER_SECTOR_COVERAGE_SQL = f"""
SELECT gics_sector, count(DISTINCT ticker) AS tickers_with_data, count(*) AS bars
FROM ({POINT_IN_TIME_BARS_SQL}) JOIN ({CURRENT_SECTORS_SQL}) USING (ticker) GROUP BY gics_sector
"""


def survivorship_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure residual survivorship bias by counting current and former members with no prices."""
    inputs = Inputs(spark, data_dir)
    return universe.survivorship_gap(inputs.universe, inputs.raw_prices)


SURVIVORSHIP_GAP_SQL = f"""
SELECT cohort, count(ticker) AS members,
    count(*) FILTER (ticker IN (SELECT ticker FROM raw_prices)) AS with_data,
    count(ticker) FILTER (ticker NOT IN (SELECT ticker FROM raw_prices)) AS without_data,
    avg((ticker NOT IN (SELECT ticker FROM raw_prices))::INT) FILTER (ticker IS NOT NULL)
        AS missing_share
FROM (VALUES ('current'), ('former'), ('all')) cohorts(cohort)
LEFT JOIN ({UNIVERSE_TICKERS_SQL}) ON cohort IN ('all', if(is_current, 'current', 'former'))
GROUP BY cohort
"""


def constituent_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive constituent snapshots and reconcile the changes with the change log."""
    inputs = Inputs(spark, data_dir)
    return list_history.snapshot_diff(inputs.table("index_constituents"), inputs.events)


CONSTITUENT_SNAPSHOT_DIFF_SQL = f"""
WITH snapshots AS (
    SELECT pull_id, max(snapshot_date) AS day, lag(pull_id) OVER (ORDER BY pull_id) AS old_pull,
        lag(max(snapshot_date)) OVER (ORDER BY pull_id) AS old_day
    FROM index_constituents GROUP BY pull_id QUALIFY old_pull IS NOT NULL),
listed AS (
    SELECT pull_id, ticker, min(gics_sector) AS sector
    FROM index_constituents WHERE ticker IS NOT NULL GROUP BY ALL),
earlier AS (
    SELECT s.pull_id, ticker, sector FROM snapshots s JOIN listed l ON l.pull_id = old_pull),
later AS (SELECT pull_id, ticker, sector FROM snapshots JOIN listed USING (pull_id)),
differences AS (
    SELECT pull_id, ticker, earlier.sector AS old_sector, later.sector AS new_sector,
        CASE WHEN earlier.ticker IS NULL THEN 'joined' WHEN later.ticker IS NULL THEN 'left'
            WHEN earlier.sector IS DISTINCT FROM later.sector THEN 'moved' END AS change
    FROM earlier FULL JOIN later USING (pull_id, ticker))
SELECT pull_id, ticker, change, old_sector, new_sector,
    if(change = 'moved', NULL, EXISTS (
        FROM ({CHANGE_EVENTS_SQL}) e
        WHERE e.ticker = d.ticker AND kind = if(change = 'joined', 'add', 'remove')
            AND e.date > old_day AND e.date <= day)) AS logged
FROM differences d JOIN snapshots USING (pull_id) WHERE change IS NOT NULL
"""


def ticker_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each renamed ticker to its final symbol and flag whether that symbol has prices."""
    inputs = Inputs(spark, data_dir)
    return list_history.rename_chains(inputs.changes, inputs.raw_prices)


TICKER_RENAME_CHAINS_SQL = f"""
WITH RECURSIVE renames AS (
    SELECT old, date, min(new) AS new
    FROM (
        SELECT {_ticker_sql("removed_ticker")} AS old, {_ticker_sql("added_ticker")} AS new, date
        FROM ({NEWEST_CHANGES_SQL}) WHERE reason ILIKE '%ticker change%')
    WHERE old <> new GROUP BY old, date),
walk AS (
    SELECT old AS ticker, arg_min(new, date) AS final_ticker, 1 AS hops, min(date) AS last_renamed
    FROM renames GROUP BY old
    UNION ALL
    SELECT ticker, arg_min(new, date), hops + 1, min(date)
    FROM walk JOIN renames ON old = final_ticker AND date > last_renamed GROUP BY ticker, hops)
SELECT *, final_ticker IN (SELECT ticker FROM raw_prices) AS final_has_prices
FROM walk QUALIFY hops = max(hops) OVER (PARTITION BY ticker)
"""


def renamed_member_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """For renamed tickers with no prices, backfill membership dates from the final symbol."""
    inputs = Inputs(spark, data_dir)
    chains = list_history.rename_chains(inputs.changes, inputs.raw_prices)
    backfilled_bars = list_history.backfill_renamed_bars(chains, inputs.raw_prices)
    return universe.filter_by_membership(backfilled_bars, inputs.membership)


RENAMED_MEMBER_BARS_SQL = while_member_sql(f"""
SELECT c.ticker, final_ticker, date, open, high, low, close, adj_close, volume
FROM ({TICKER_RENAME_CHAINS_SQL}) c
JOIN ({SILVER_PRICES_SQL}) p ON p.ticker = final_ticker AND date < last_renamed
WHERE c.ticker NOT IN (SELECT ticker FROM raw_prices)
""")
