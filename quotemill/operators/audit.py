"""Ingest log metrics, reconciliation against landed bars, and cross-provider comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import utc_date
from quotemill.operators.skew import broadcast_if_small
from quotemill.operators.versions import current_prices
from quotemill.schemas import BAR_KEY, PULL_KEY, union_all
from quotemill.session import materialize

STATUSES = ("ok", "error", "empty")


def _filter_price_fetches(log: DataFrame) -> DataFrame:
    return log.filter(F.col("dataset") == "prices")


def _rows_if_ok() -> Column:
    return F.when(F.col("status") == "ok", F.col("rows")).otherwise(0)


def status_counts(log: DataFrame) -> DataFrame:
    """Count price fetches and distinct tickers by status."""
    return (
        _filter_price_fetches(log)
        .groupBy("status")
        .agg(
            F.count("*").alias("log_rows"), F.count_distinct("ticker").alias("tickers")
        )
    )


def daily_health(log: DataFrame) -> DataFrame:
    """Aggregate price fetch outcomes by provider and UTC day. Supports streaming input."""
    status_aggs = [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in STATUSES
    ]
    return (
        _filter_price_fetches(log)
        .groupBy("provider", utc_date("pulled_at").alias("day"))
        .agg(
            F.count("*").alias("outcomes"),
            *status_aggs,
            F.sum(_rows_if_ok()).alias("bars"),
        )
        .withColumn("error_share", F.col("n_error") / F.col("outcomes"))
    )


def failing_tickers(log: DataFrame) -> DataFrame:
    """Return tickers whose latest pull has no ``ok`` outcome.

    Includes the last successful pull, the number of failed pulls since, and the latest message.
    """
    pulls = (
        _filter_price_fetches(log)
        .filter(F.col("ticker").isNotNull())
        .groupBy("ticker", "pull_id")
        .agg(
            F.bool_or(F.col("status") == "ok").alias("good"),
            F.min("message").alias("message"),
        )
    )
    last_success = (
        pulls.filter("good").groupBy("ticker").agg(F.max("pull_id").alias("last_good"))
    )
    return (
        pulls.filter(~F.col("good"))
        .join(last_success, "ticker", "left")
        .filter(F.col("last_good").isNull() | (F.col("pull_id") > F.col("last_good")))
        .groupBy("ticker")
        .agg(
            F.max("pull_id").alias("last_pull"),
            F.max("last_good").alias("last_good_pull"),
            F.count("*").alias("failed_pulls"),
            F.max_by("message", "pull_id").alias("message"),
        )
    )


def _audit_aggregates() -> list[Column]:
    return [
        F.sum(name).alias(name)
        for name in ("landed_rows", "logged_rows", "log_entries")
    ]


def _aggregate_landed_and_logged(raw_prices: DataFrame, log: DataFrame) -> DataFrame:
    """Compute ``_audit_aggregates`` and the logged ``first_date`` per pull and ticker."""
    group_keys = [*PULL_KEY, "ticker"]
    landed = raw_prices.select(*group_keys, F.lit(1).alias("landed_rows"))
    logged = _filter_price_fetches(log).select(
        *group_keys,
        _rows_if_ok().alias("logged_rows"),
        F.lit(1).alias("log_entries"),
        F.when(F.col("status") == "ok", F.col("first_date")).alias("first_date"),
    )
    combined = union_all([landed, logged]).fillna(0)
    return combined.groupBy(*group_keys).agg(
        *_audit_aggregates(), F.min("first_date").alias("first_date")
    )


def reconcile_pulls(raw_prices: DataFrame, log: DataFrame) -> DataFrame:
    """Reconcile each pull's landed row counts with the ingest log.

    The log is written last, so ``unlogged`` means the pull crashed. A ``mismatch`` indicates
    missing or duplicate files.
    """
    counts_differ = F.col("landed_rows") != F.col("logged_rows")
    mismatch_count = F.count_if(counts_differ & F.col("ticker").isNotNull())
    state = (
        F.when(F.col("log_entries") == 0, "unlogged")
        .when(counts_differ | (F.col("mismatched_tickers") > 0), "mismatch")
        .otherwise("complete")
    )
    return (
        _aggregate_landed_and_logged(raw_prices, log)
        .groupBy(*PULL_KEY)
        .agg(*_audit_aggregates(), mismatch_count.alias("mismatched_tickers"))
        .select(
            *PULL_KEY,
            "landed_rows",
            "logged_rows",
            "mismatched_tickers",
            state.alias("state"),
        )
    )


def find_tickers_with_missing_bars(raw_prices: DataFrame, log: DataFrame) -> DataFrame:
    """Return tickers for which a pull has fewer landed bars than it logged.

    An incomplete pull is ignored once a later, complete pull has backfilled at least as far.
    """
    is_incomplete = F.col("landed_rows") < F.col("logged_rows")
    first_date_window = Window.partitionBy("ticker").orderBy("first_date")
    is_backfilled = F.max("intact_pull").over(first_date_window) > F.col("short_pull")
    is_complete = ~is_incomplete & F.col("first_date").isNotNull()
    return (
        _aggregate_landed_and_logged(raw_prices, log)
        .filter(F.col("ticker").isNotNull())
        .groupBy("ticker", "first_date")
        .agg(
            F.max(F.when(is_incomplete, F.col("pull_id"))).alias("short_pull"),
            F.max(F.when(is_complete, F.col("pull_id"))).alias("intact_pull"),
        )
        .withColumn("mended", is_backfilled)
        .filter("short_pull IS NOT NULL AND mended IS NOT TRUE")
        .select("ticker")
        .distinct()
    )


def compare_providers(
    raw_prices: DataFrame, baseline: str, candidate: str
) -> DataFrame:
    """Compare two providers' closing prices per ticker on the dates they have in common."""
    candidate_tickers = (
        raw_prices.filter(F.col("provider") == candidate).select("ticker").distinct()
    )
    filtered_prices = raw_prices.join(
        broadcast_if_small(materialize(candidate_tickers)), "ticker", "left_semi"
    )

    def get_closes(provider: str, alias: str) -> DataFrame:
        bars = current_prices(filtered_prices.filter(F.col("provider") == provider))
        return bars.filter(F.col("close") > 0).select(
            *BAR_KEY, F.col("close").alias(alias)
        )

    relative_diff = F.abs(F.col("baseline") - F.col("candidate")) / F.col("baseline")
    return (
        get_closes(baseline, "baseline")
        .join(get_closes(candidate, "candidate"), BAR_KEY)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("common_days"),
            F.count_if(F.col("baseline") != F.col("candidate")).alias("differing_days"),
            F.avg(relative_diff).alias("mean_gap"),
            F.max(relative_diff).alias("max_gap"),
        )
    )
