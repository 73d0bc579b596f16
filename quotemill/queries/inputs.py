"""Shared query inputs: exported tables, common derived DataFrames and the as-of timestamp."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame

from quotemill.operators.calendar import align_calendar, open_sessions
from quotemill.operators.coverage import latest_price_dates
from quotemill.operators.membership import change_events, distinct_intervals
from quotemill.operators.refresh import incremental_requests, incremental_starts
from quotemill.operators.universe import active_since
from quotemill.operators.versions import current_actions, current_prices, latest_pull
from quotemill.plans.study import Study
from quotemill.session import new_scratch_path
from quotemill.sources.clients import RecordedProvider
from quotemill.sources.exports import ExportFolder
from quotemill.sources.landing import LandingZone
from quotemill.sources.providers import ProviderRegistry, QuoteProvider
from quotemill.sources.tables import Warehouse

# A fixed as-of timestamp keeps query results reproducible.
CLOCK = datetime(2023, 3, 31, 22, 30, tzinfo=UTC)
MAIN_PROVIDER = "feed_a"
SECOND_PROVIDER = "feed_b"
BENCHMARK = "BENCH"


class Inputs(ExportFolder):
    """Per-query view of an export folder. No state is shared between queries."""

    @cached_property
    def raw_prices(self) -> DataFrame:
        """Raw bars, including all historical versions."""
        return self.table("raw_prices")

    @property
    def prices(self) -> DataFrame:
        """The current version of every bar."""
        return current_prices(self.raw_prices)

    @property
    def actions(self) -> DataFrame:
        """The current, valid corporate actions."""
        return current_actions(self.table("raw_actions"))

    @cached_property
    def sessions(self) -> DataFrame:
        """The trading session dates."""
        return open_sessions(self.table("trading_calendar"))

    @property
    def aligned(self) -> DataFrame:
        """Current prices aligned to the trading calendar."""
        return align_calendar(self.prices, self.sessions)

    @property
    def constituents(self) -> DataFrame:
        """The latest snapshot of index constituents."""
        return latest_pull(self.table("index_constituents"))

    @property
    def changes(self) -> DataFrame:
        """The latest index change log."""
        return latest_pull(self.table("index_changes"))

    @property
    def events(self) -> DataFrame:
        """Addition and removal events from the latest change log."""
        return change_events(self.changes)

    @property
    def membership(self) -> DataFrame:
        """The distinct membership intervals."""
        return distinct_intervals(self.constituents, self.events)

    @property
    def universe(self) -> DataFrame:
        """All current and former index constituents."""
        return active_since(self.membership)

    @property
    def marks(self) -> DataFrame:
        """The high-water mark (latest stored date) for each ticker."""
        return latest_price_dates(self.raw_prices)

    @property
    def refresh_plan(self) -> DataFrame:
        """The refresh action and fetch start date for each ticker in the universe."""
        return incremental_starts(
            self.universe.select("ticker"), self.marks, CLOCK.date()
        )

    @property
    def refresh_requests(self) -> DataFrame:
        """Fetch requests derived from the refresh plan."""
        return incremental_requests(self.refresh_plan)

    @cached_property
    def study(self) -> Study:
        """The momentum and reversal study on point-in-time constituents."""
        return Study(self.aligned, self.membership, self.sessions)

    @property
    def joined_source(self) -> QuoteProvider:
        """The main provider's quote source, which resolves all requests with a single join."""
        return QuoteProvider(MAIN_PROVIDER, self.table("provider_quotes"))

    @property
    def providers(self) -> ProviderRegistry:
        """A registry that replays the main provider's quotes per call, like the live source."""
        return ProviderRegistry(
            RecordedProvider(MAIN_PROVIDER, self.table("provider_quotes"))
        )

    @cached_property
    def zone(self) -> LandingZone:
        """A scratch landing zone for this query, initially empty."""
        return LandingZone(self.spark, new_scratch_path(self.spark, "landing"))

    @cached_property
    def warehouse(self) -> Warehouse:
        """A scratch warehouse for this query, initially empty."""
        return Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))
