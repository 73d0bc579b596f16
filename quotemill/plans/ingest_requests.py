"""Process a queue of manually entered price requests, each with its own tickers, mode and dates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.coverage import latest_price_dates
from quotemill.operators.refresh import incremental_starts
from quotemill.operators.requests import requested_tickers, validate_requests
from quotemill.plans.ingest_prices import (
    PRICE_DATASETS,
    fetch_with_resplits,
    land_fetch,
)
from quotemill.schemas import union_all
from quotemill.session import materialize
from quotemill.sources.landing import (
    ACTIONS,
    INGEST_LOG,
    PRICES,
    REQUEST_REJECTS,
    Dataset,
    LandingZone,
    Pull,
)
from quotemill.sources.providers import ProviderRegistry


def ingest_requests(
    landing_zone: LandingZone,
    providers: ProviderRegistry,
    requests: DataFrame,
    run_time: datetime,
    watermarks: DataFrame | None = None,
) -> DataFrame:
    """Process all valid requests in one batch and return a report per request and ticker.

    Invalid requests are quarantined. The rest are combined into one pull per provider, with every
    bar, action and log row tagged with its ``request_id``; a pull per request would create too
    many small files. All requests are planned from the same ``watermarks`` (by default derived
    from the landing zone), so they do not affect each other.
    """
    pulls = [Pull(name, run_time) for name in providers.names]
    for pull in pulls:
        landing_zone.require_new(pull, REQUEST_REJECTS, *PRICE_DATASETS)
    validated = validate_requests(requests, providers.names)
    invalid_requests = validated.filter(F.col("problem").isNotNull())
    landing_zone.land_pull(
        REQUEST_REJECTS, invalid_requests.hint("rebalance"), pulls[0]
    )

    watermarks = (
        latest_price_dates(landing_zone.read(PRICES))
        if watermarks is None
        else watermarks
    )
    plan = materialize(_build_fetch_plan(validated, watermarks, pulls[0]))
    for pull in pulls:
        provider_requests = plan.filter(F.col("provider") == pull.provider).drop(
            "provider"
        )
        if not provider_requests.isEmpty():
            to_fetch = provider_requests.filter(F.col("fetch_start").isNotNull())
            land_fetch(
                landing_zone,
                fetch_with_resplits(providers.get(pull.provider), to_fetch, run_time),
                pull,
            )
    return _build_report(
        plan, union_all(landing_zone.read_pull(INGEST_LOG, pull) for pull in pulls)
    )


def _build_fetch_plan(
    validated: DataFrame, watermarks: DataFrame, pull: Pull
) -> DataFrame:
    start_date = F.col("start_date")
    is_incremental = F.col("run_mode") == "incremental"
    return incremental_starts(
        requested_tickers(validated), watermarks, pull.day, start_date
    ).select(
        "provider",
        "request_id",
        "ticker",
        F.when(is_incremental, F.col("fetch_start"))
        .otherwise(start_date)
        .alias("fetch_start"),
        F.col("end_date").alias("fetch_end"),
        F.when(is_incremental, start_date).alias("restate_from"),
    )


def _build_report(plan: DataFrame, ingest_log: DataFrame) -> DataFrame:
    join_keys = ["request_id", "ticker"]
    is_resplit = F.col("phase") == "resplit"

    def sum_ingested_rows(dataset: Dataset) -> Column:
        return F.sum(F.when(F.col("dataset") == dataset.name, F.col("rows")))

    ingest_summary = ingest_log.groupBy(*join_keys).agg(
        F.max(F.when(~is_resplit, F.col("status"))).alias("status"),
        F.bool_or(is_resplit).alias("resplit"),
        sum_ingested_rows(PRICES).alias("bars"),
        sum_ingested_rows(ACTIONS).alias("actions"),
    )
    return (
        plan.select(*join_keys, "fetch_start")
        .join(ingest_summary, join_keys, "left")
        .fillna({"status": "skipped", "resplit": False, "bars": 0, "actions": 0})
    )
