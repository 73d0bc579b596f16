"""Validate manually entered price requests and parse their ticker lists."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import iso_date, pull_id
from quotemill.functions.text import dashed_symbol, empty_to_null, ticker_list
from quotemill.operators.refresh import MODES
from quotemill.operators.skew import join_date_ranges_salted
from quotemill.operators.universe import HISTORY_START
from quotemill.schemas import BAR_KEY, BAR_VALUES


def validate_requests(
    requests: DataFrame, providers: Sequence[str], default_start: date = HISTORY_START
) -> DataFrame:
    """Apply defaults, parse dates and set ``problem`` to the first validation error, or null.

    ``providers`` lists the allowed provider names; the first is the default.
    """
    start_text = F.col("start_text")
    end_text = F.col("end_text")
    parsed_cols = {
        "pull_id": pull_id("requested_at"),
        "run_mode": F.coalesce("run_mode", F.lit("full")),
        "provider": F.coalesce("provider", F.lit(providers[0])),
        "start_date": F.when(start_text.isNull(), F.lit(default_start)).otherwise(
            iso_date(start_text)
        ),
        "end_date": iso_date(end_text),
    }
    validation_error = (
        F.when(F.col("start_date").isNull(), "bad_start")
        .when(end_text.isNotNull() & F.col("end_date").isNull(), "bad_end")
        .when(~F.col("run_mode").isin(*MODES), "bad_mode")
        .when(empty_to_null("tickers").isNull(), "no_tickers")
        .when(~F.col("provider").isin(*providers), "unknown_provider")
    )
    parsed_requests = requests.withColumns(parsed_cols)
    return parsed_requests.select(
        "request_id", *parsed_cols, validation_error.alias("problem"), "tickers"
    )


def split_ticker_lists(requests: DataFrame) -> DataFrame:
    """Explode comma-separated tickers, keeping blanks and duplicates, and add source symbols."""
    exploded = requests.select(
        "request_id", F.posexplode(ticker_list("tickers")).alias("index", "ticker")
    )
    return exploded.select(
        "request_id",
        (F.col("index") + 1).alias("position"),
        "ticker",
        dashed_symbol("ticker").alias("source_symbol"),
    )


def requested_tickers(validated: DataFrame) -> DataFrame:
    """Explode each valid request into one row per distinct, non-empty ``ticker``."""
    tickers = F.array_remove(F.array_distinct(ticker_list("tickers")), "")
    valid_requests = validated.filter(F.col("problem").isNull())
    return valid_requests.withColumn("ticker", F.explode(tickers)).drop(
        "tickers", "problem"
    )


def slice_bars(validated: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the current bars matching the tickers and date range of every valid request."""
    ranges = requested_tickers(validated).select(
        "request_id",
        "ticker",
        F.col("start_date").alias("fetch_start"),
        F.col("end_date").alias("fetch_end"),
    )
    matched_bars = join_date_ranges_salted(
        ranges, prices.select(*BAR_KEY, *BAR_VALUES), "ticker"
    )
    return matched_bars.select("request_id", *BAR_KEY, *BAR_VALUES)
