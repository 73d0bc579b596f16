"""Run the same study across markets: different indexes, exchanges and asset classes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.calendar import align_calendar, observed_sessions
from quotemill.operators.cross_section import top_bottom_spread, signal_rows
from quotemill.operators.features import (
    MOMENTUM,
    REVERSAL,
    SESSIONS_PER_YEAR,
    Signal,
    volatility,
)
from quotemill.operators.statistics import spread_significance
from quotemill.operators.universe import active_since
from quotemill.operators.versions import current_prices
from quotemill.plans.ingest_prices import PriceRun, ingest_prices
from quotemill.plans.study import Study
from quotemill.schemas import union_all
from quotemill.session import materialize, run_concurrently
from quotemill.sources.landing import PRICES, LandingZone
from quotemill.sources.providers import ProviderRegistry
from quotemill.sources.tables import Warehouse

WEEKS_PER_YEAR = 52


@dataclass(frozen=True)
class AssetClass:
    """An asset class's sessions per year and its signals, with windows scaled to that calendar."""

    name: str
    sessions_per_year: int
    signals: Sequence[Signal]

    @classmethod
    def of(
        cls, name: str, sessions_per_year: int, sessions_per_month: int
    ) -> AssetClass:
        """Create an asset class with momentum and weekly reversal scaled to the session counts."""
        sessions_per_week = max(1, round(sessions_per_year / WEEKS_PER_YEAR))
        momentum = replace(
            MOMENTUM,
            horizon=sessions_per_month,
            lookback=sessions_per_year,
            skip=sessions_per_month,
        )
        return cls(
            name,
            sessions_per_year,
            (
                momentum,
                replace(
                    REVERSAL, horizon=sessions_per_week, lookback=sessions_per_week
                ),
            ),
        )


EQUITIES = AssetClass.of("equity", SESSIONS_PER_YEAR, 21)
CRYPTO = AssetClass.of("crypto", 365, 30)


@dataclass(frozen=True)
class Market:
    """A universe for cross-sectional ranking. ``sessions`` defaults to every date with a bar."""

    name: str
    provider: str
    membership: DataFrame
    asset_class: AssetClass = EQUITIES
    sessions: DataFrame | None = None


def ingest_markets(
    zone: LandingZone,
    providers: ProviderRegistry,
    markets: Sequence[Market],
    run_time: datetime,
    mode: str = "full",
) -> None:
    """Run one price ingestion per provider, fetching tickers shared by its markets only once."""

    def ingest_provider(provider: str) -> None:
        tickers = union_all(
            active_since(m.membership) for m in markets if m.provider == provider
        )
        ingest_prices(zone, providers, tickers, PriceRun(provider, run_time, mode))

    provider_names = sorted({market.provider for market in markets})
    run_concurrently(
        zone.spark, *(partial(ingest_provider, name) for name in provider_names)
    )


def research_market(
    zone: LandingZone, warehouse: Warehouse, market: Market
) -> DataFrame:
    """Write a market's pre-holdout features; return its profile and test statistics per signal."""
    asset_class = market.asset_class
    raw_prices = zone.read(PRICES).filter(F.col("provider") == market.provider)
    member_prices = current_prices(raw_prices).join(
        market.membership, "ticker", "left_semi"
    )
    prices = materialize(
        member_prices.select("ticker", "date", "close", "adj_close", "volume")
    )
    sessions = observed_sessions(prices) if market.sessions is None else market.sessions
    volatility_columns = volatility(per_year=asset_class.sessions_per_year)
    aligned = align_calendar(prices, sessions).withColumns(volatility_columns)
    study = Study(aligned, market.membership, sessions, asset_class.signals)
    panel = warehouse.table("markets", f"{market.name}/features").replace(study.panel())

    spreads = top_bottom_spread(
        signal_rows(panel, study.signals), universe_size=study.universe_size
    )
    return spread_significance(spreads, study.signals).select(
        F.lit(market.name).alias("market"),
        F.lit(asset_class.name).alias("asset_class"),
        panel.select(F.count_distinct("ticker")).scalar().alias("tickers"),
        panel.select(F.avg("volatility")).scalar().alias("mean_volatility"),
        "*",
    )


def research_markets(
    zone: LandingZone,
    warehouse: Warehouse,
    providers: ProviderRegistry,
    markets: Sequence[Market],
    run_time: datetime,
) -> DataFrame:
    """Ingest all markets, test each on its own calendar, and write and return the comparison.

    Markets too small for deciles use the spread between their top- and bottom-ranked members.
    """
    ingest_markets(zone, providers, markets, run_time)
    tasks = [partial(research_market, zone, warehouse, market) for market in markets]
    results = union_all(run_concurrently(zone.spark, *tasks))
    return warehouse.table("research", "market_comparison").replace(
        results.hint("rebalance")
    )
