"""Plan fetch requests for a price source.

A *request* is a row with ``ticker``, ``fetch_start`` and an exclusive, nullable ``fetch_end``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.ranking import with_rank
from quotemill.operators.universe import HISTORY_START
from quotemill.session import materialize

MODES = ("full", "incremental")
# Calendar days to refetch on each refresh, to pick up late corrections.
OVERLAP_DAYS = 7
# Maximum number of tickers per source call.
BATCH_SIZE = 100


def overlap_start(last_date: Column, today: date) -> Column:
    """Return the refresh start date for the watermark ``last_date``, or null if up to date."""
    return F.when(last_date < F.lit(today), F.date_sub(last_date, OVERLAP_DAYS))


def incremental_starts(
    tickers: DataFrame,
    watermarks: DataFrame,
    today: date,
    start: date | Column = HISTORY_START,
) -> DataFrame:
    """Add ``last_date``, ``action`` and ``fetch_start`` from each ticker's latest stored date.

    The action is ``new`` for a ticker without a watermark (fetched from ``start``), ``overlap``
    for a stale ticker (refetched with an overlap), or ``skip`` for an up-to-date ticker.
    """
    last_date = F.col("last_date")
    action = (
        F.when(last_date.isNull(), "new")
        .when(last_date < F.lit(today), "overlap")
        .otherwise("skip")
    )
    fetch_start = F.when(last_date.isNull(), F.lit(start)).otherwise(
        overlap_start(last_date, today)
    )
    with_watermarks = tickers.join(
        watermarks.select("ticker", "last_date"), "ticker", "left"
    )
    return with_watermarks.withColumns({"action": action, "fetch_start": fetch_start})


def incremental_requests(fetch_starts: DataFrame, end: date | None = None) -> DataFrame:
    """Build requests for all tickers with a non-null ``fetch_start``."""
    to_fetch = fetch_starts.filter(F.col("fetch_start").isNotNull())
    return to_fetch.select(
        "ticker", "fetch_start", F.lit(end).cast("date").alias("fetch_end")
    )


def full_requests(
    tickers: DataFrame, start: date = HISTORY_START, end: date | None = None
) -> DataFrame:
    """Build full-history requests for all tickers."""
    return incremental_requests(tickers.withColumn("fetch_start", F.lit(start)), end)


def with_batch_numbers(requests: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add a 1-based ``batch_no``, batching each date range's sorted tickers by ``batch_size``."""
    requests = materialize(requests)
    date_range_cols = ["fetch_start", "fetch_end"]
    tie_breakers = [
        name for name in requests.columns if name not in ("ticker", *date_range_cols)
    ]
    ranked = with_rank(
        requests, date_range_cols, "ticker", requests.count(), ties=tie_breakers
    )
    batch_no = (F.floor(F.col("rank.position") / batch_size) + 1).cast("int")
    return ranked.withColumn("batch_no", batch_no).drop("rank")


def fetch_batches(requests: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return one row per source call, with its date range, batch number and sorted tickers."""
    return (
        with_batch_numbers(requests, batch_size)
        .groupBy("fetch_start", "fetch_end", "batch_no")
        .agg(
            F.count("*").cast("int").alias("n_tickers"),
            F.sort_array(F.collect_list("ticker")).alias("tickers"),
        )
    )
