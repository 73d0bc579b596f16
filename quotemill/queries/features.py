"""Signals, features and labels for every ticker and session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from quotemill.operators import features
from quotemill.queries.inputs import Inputs
from quotemill.queries.prices import ALIGN_CALENDAR_SQL


def _per_session(inputs: Inputs, columns: dict[str, Column]) -> DataFrame:
    return inputs.aligned.withColumns(columns).select("ticker", "date", *columns)


def _series_sql(columns: str) -> str:
    """Build SQL for ``columns`` using aligned price p and per-ticker row number n and window w."""
    return f"""
    SELECT ticker, date, {columns}
    FROM (
        SELECT ticker, date, volume, adj_close AS p, row_number() OVER history AS n,
            adj_close / lag(adj_close) OVER history - 1 AS daily,
            max(adj_close) OVER history AS peak
        FROM ({ALIGN_CALENDAR_SQL}) WINDOW history AS (PARTITION BY ticker ORDER BY date))
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
    """


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing returns over 1, 5, 20, 60 and 252 sessions."""
    return _per_session(Inputs(spark, data_dir), features.trailing_returns())


TRAILING_RETURNS_SQL = _series_sql(
    ", ".join(f"p / lag(p, {h}) OVER w - 1 AS ret_{h}" for h in (1, 5, 20, 60, 252))
)


def momentum_12_1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 12-month return, excluding the most recent month."""
    return _per_session(
        Inputs(spark, data_dir), {"momentum": features.MOMENTUM.value()}
    )


MOMENTUM_12_1_SQL = _series_sql(
    "lag(p, 21) OVER w / lag(p, 252) OVER w - 1 AS momentum"
)


def short_reversal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the negated one-week trailing return, so the worst performers score highest."""
    return _per_session(
        Inputs(spark, data_dir), {"reversal": features.REVERSAL.value()}
    )


SHORT_REVERSAL_SQL = _series_sql("1 - p / lag(p, 5) OVER w AS reversal")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised volatility over a rolling 20-session window."""
    return _per_session(Inputs(spark, data_dir), features.volatility())


ROLLING_VOLATILITY_SQL = _series_sql(
    "if(n > 20, stddev_samp(daily) OVER (w ROWS 19 PRECEDING) * sqrt(252), NULL) AS volatility"
)


def abnormal_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-session average volume and each day's ratio to the prior 20-session average."""
    return _per_session(Inputs(spark, data_dir), features.volume_features())


ABNORMAL_VOLUME_SQL = _series_sql("""
    if(n >= 20, avg(volume) OVER (w ROWS 19 PRECEDING), NULL) AS avg_volume,
    if(n > 20, volume, NULL)
        / nullif(avg(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING), 0)
        AS abnormal_volume
""")


def distance_from_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price's relative distance from its 52-week high."""
    return _per_session(Inputs(spark, data_dir), features.distance_from_high())


DISTANCE_FROM_HIGH_SQL = _series_sql("""
    if(n >= 252, max(p) OVER (w ROWS 251 PRECEDING), NULL) AS high_252,
    p / high_252 - 1 AS distance_from_high
""")


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's drawdown from its running peak and its maximum drawdown to date."""
    return _per_session(Inputs(spark, data_dir), features.drawdown())


DRAWDOWN_SQL = _series_sql(
    "peak, p / peak - 1 AS drawdown, min(p / peak - 1) OVER w AS max_drawdown"
)


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5- and 21-session forward returns and their end dates."""
    return _per_session(Inputs(spark, data_dir), features.forward_returns())


FORWARD_RETURNS_SQL = _series_sql("""
    lead(p, 5) OVER w / p - 1 AS fwd_5, lead(date, 5) OVER w AS end_5,
    lead(p, 21) OVER w / p - 1 AS fwd_21, lead(date, 21) OVER w AS end_21
""")


def holdout_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pre-holdout labels, nulling any whose horizon extends into the holdout period."""
    return features.exclude_holdout(forward_returns(spark, data_dir))


HOLDOUT_GATE_SQL = f"""
SELECT ticker, date,
    if(f.end_5 < '2023-01-01', fwd_5, NULL) AS fwd_5,
    if(f.end_5 < '2023-01-01', end_5, NULL) AS end_5,
    if(f.end_21 < '2023-01-01', fwd_21, NULL) AS fwd_21,
    if(f.end_21 < '2023-01-01', end_21, NULL) AS end_21
FROM ({FORWARD_RETURNS_SQL}) f WHERE date < '2023-01-01'
"""
