"""Test signals on one market's members, excluding the holdout period."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from quotemill.operators import cross_section, features
from quotemill.operators.features import HOLDOUT_START, SIGNALS, Signal
from quotemill.operators.statistics import (
    horizon_significance,
    membership_bias,
    spread_significance,
)
from quotemill.operators.universe import filter_by_membership
from quotemill.session import materialize, materialize_as_parquet
from quotemill.sources.tables import Warehouse

DECAY_HORIZONS = (1, 5, 10, 21, 63)


@dataclass(frozen=True)
class Study:
    """Research pipeline: compute signals and labels, exclude the holdout, filter members, rank.

    Signals are computed first so their lookback windows can include history from before a ticker
    joined the index. All study results exclude the holdout period.
    """

    aligned: DataFrame
    membership: DataFrame
    sessions: DataFrame
    signals: Sequence[Signal] = SIGNALS
    holdout_start: date = HOLDOUT_START

    @cached_property
    def intervals(self) -> DataFrame:
        """The membership intervals, computed once for the whole study."""
        return materialize(
            self.membership.select("ticker", "start_date", "end_date").distinct()
        )

    @cached_property
    def universe_size(self) -> int:
        """An upper bound on the member count per date, used to choose the ranking strategy."""
        return self.intervals.count()

    def panel(self) -> DataFrame:
        """Return one row per member and pre-holdout session, with all signals and labels."""
        return filter_by_membership(self._gated(), self.intervals)

    def signal_rows(self) -> DataFrame:
        """Unpivot the panel to one row per non-null signal value."""
        return cross_section.signal_rows(self.panel(), self.signals)

    def deciles(self) -> DataFrame:
        """Rank ``signal_rows`` into deciles within each date."""
        return cross_section.signal_deciles(self.signal_rows(), self.universe_size)

    def spreads(self) -> DataFrame:
        """Return the top decile's mean label minus the bottom decile's, per signal and date."""
        return cross_section.decile_spread(self.deciles())

    def decay(self, horizons: Sequence[int] = DECAY_HORIZONS) -> DataFrame:
        """Compute each signal's statistics at several horizons from a single ranking."""
        horizon_study = replace(
            self, aligned=self.aligned.withColumns(features.forward_returns(horizons))
        )
        labels = [f"fwd_{h}" for h in horizons]
        signals_df = cross_section.signal_rows(
            horizon_study.panel(), self.signals, *labels
        )
        deciles = cross_section.signal_deciles(signals_df, horizon_study.universe_size)
        return horizon_significance(
            cross_section.horizon_spreads(deciles, horizons), max(horizons)
        )

    def bias(self, other_membership: DataFrame) -> DataFrame:
        """Measure how ``other_membership`` changes each mean spread, computing signals once."""
        signals_df = materialize_as_parquet(
            cross_section.signal_rows(self._gated(), self.signals), "signals"
        )
        decile_dfs = (
            cross_section.signal_deciles(
                filter_by_membership(signals_df, study.intervals), study.universe_size
            )
            for study in (self, replace(self, membership=other_membership))
        )
        return membership_bias(*map(cross_section.decile_spread, decile_dfs))

    def _gated(self) -> DataFrame:
        labelled = self.aligned.withColumns(features.signals_and_labels(self.signals))
        return features.exclude_holdout(labelled, self.holdout_start)


def run_hypothesis_tests(
    study: Study, warehouse: Warehouse, deciles: DataFrame | None = None
) -> DataFrame:
    """Write each signal's spread series and test statistics, and return the statistics.

    Pass the study's ``deciles`` if they already exist in gold to reduce the job to a single scan.
    """
    series = cross_section.decile_spread(
        study.deciles() if deciles is None else deciles
    )
    spreads = warehouse.table("research", "spreads").replace(series.hint("rebalance"))
    statistics = spread_significance(spreads, study.signals)
    return warehouse.table("research", "statistics").replace(statistics)
