"""Research queries across multiple indexes and asset classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.membership import change_events, distinct_intervals
from quotemill.operators.versions import latest_pull
from quotemill.plans.markets import AssetClass, Market, research_markets
from quotemill.queries.inputs import CLOCK, MAIN_PROVIDER, Inputs
from quotemill.sources.providers import ProviderRegistry, QuoteProvider

HOME_MARKET = "home_index"


def multi_market_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and backtest the home index and all configured markets, each on its own calendar.

    ``markets`` is a config table with one row per job. Tickers can collide across markets, so
    each market is ingested under a separate provider name.
    """
    inputs = Inputs(spark, data_dir)
    providers = ProviderRegistry(inputs.joined_source)
    market_config = inputs.table("markets")
    markets = [
        Market(HOME_MARKET, MAIN_PROVIDER, inputs.membership, sessions=inputs.sessions)
    ]
    for row in market_config.drop("open_dates").collect():
        market_filter, provider = (
            F.col("market") == row.market,
            f"{MAIN_PROVIDER}.{row.market}",
        )
        constituents, changes = (
            latest_pull(inputs.table(name).filter(market_filter))
            for name in ("market_constituents", "market_changes")
        )
        membership = distinct_intervals(constituents, change_events(changes))
        sessions = market_config.filter(market_filter).select(
            F.explode("open_dates").alias("date")
        )
        asset_class = AssetClass.of(
            row.asset_class, row.year_sessions, row.month_sessions
        )
        markets.append(Market(row.market, provider, membership, asset_class, sessions))
        quotes = inputs.table("market_quotes")
        providers.register(QuoteProvider(provider, quotes, row.symbol_suffix))
    return research_markets(inputs.zone, inputs.warehouse, providers, markets, CLOCK)
