"""A resumable pipeline that builds the bronze, silver and gold tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.adjustments import adjustment_factors
from quotemill.operators.calendar import align_calendar
from quotemill.operators.coverage import date_range_aggregates
from quotemill.operators.membership import change_events, membership_intervals
from quotemill.plans.bronze import BronzeTable
from quotemill.plans.gold import Gold
from quotemill.plans.silver import SilverPrices, build_actions, check_quality
from quotemill.plans.study import Study
from quotemill.schemas import union_all
from quotemill.session import run_concurrently
from quotemill.sources.files import Folder
from quotemill.sources.landing import ACTIONS, CHANGES, CONSTITUENTS, PRICES, RawSource
from quotemill.sources.tables import VersionedTable, Warehouse

LAYERS = ("bronze", "silver", "gold")


def load_study(warehouse: Warehouse, sessions: DataFrame) -> Study:
    """Create a study from the silver tables built by a ``Workflow``."""
    aligned, membership = (
        warehouse.table("silver", name) for name in ("aligned", "membership")
    )
    return Study(aligned.read(), membership.read(), sessions)


class Workflow:
    """A named ``build`` of all layers that can be resumed across runs.

    A completion marker is written after each table is committed. Rerunning the same build skips
    tables with a marker, while a new build name refreshes all of them. On refresh, bronze tables
    and silver prices are loaded incrementally and the other tables are fully recomputed.
    """

    def __init__(
        self, source: RawSource, sessions: DataFrame, warehouse: Warehouse, build: str
    ) -> None:
        self.source = source
        self.sessions = sessions
        self.warehouse = warehouse
        self.bronze_prices = BronzeTable(warehouse, "prices", PRICES)
        self.bronze_actions = BronzeTable(warehouse, "actions", ACTIONS)
        self.prices = SilverPrices(warehouse)
        self.gold = Gold(warehouse)
        self._progress = Folder(
            warehouse.spark, warehouse.progress_path(f"workflow/{build}")
        )

    def run(self, run_time: datetime, through: str = "gold") -> int:
        """Build pending tables up to and including the ``through`` layer; return the run number."""
        if through not in LAYERS:
            raise ValueError(f"unknown layer {through!r}; choose from {list(LAYERS)}")
        layers = LAYERS[: LAYERS.index(through) + 1]
        finished = self.finished()
        run_number = len(self._progress.find("run=*")) + 1
        self._progress.mark(f"run={run_number}/started")

        def build_and_mark(layer: str, name: str, build: Callable[[], object]) -> None:
            if layer in layers and (layer, name) not in finished:
                build()
                self._progress.mark(f"run={run_number}/{layer}.{name}")

        for layer, builders in self._stages(run_time):
            tasks = (
                partial(build_and_mark, layer, *entry) for entry in builders.items()
            )
            run_concurrently(self.warehouse.spark, *tasks)
        return run_number

    def finished(self) -> dict[tuple[str, ...], int]:
        """Map each completed table's ``(layer, name)`` to the number of the run that built it."""
        markers = self._progress.find("run=*/[a-z]*.*")
        return {
            tuple(table.split(".")): int(run.removeprefix("run="))
            for run, table in markers
        }

    def report(self) -> DataFrame:
        """Return the stored row count and date range of each completed time series table."""
        readers = {
            ("bronze", "prices"): self.bronze_prices.read,
            ("bronze", "actions"): self.bronze_actions.read,
            ("silver", "prices"): self.prices.read,
            ("silver", "actions"): self._silver("actions").read,
            ("silver", "aligned"): self._silver("aligned").read,
            ("silver", "factors"): self._silver("factors").read,
            ("gold", "features"): self.gold.features,
            ("gold", "deciles"): self.gold.deciles,
        }
        finished = self.finished()
        if not finished:
            raise FileNotFoundError(
                f"no table of the build at {self._progress.path} is finished"
            )
        return union_all(
            read().agg(
                F.lit(layer).alias("layer"),
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.count_distinct("ticker").alias("tickers"),
                *date_range_aggregates(),
                F.lit(finished[layer, name]).alias("built_in_run"),
            )
            for (layer, name), read in readers.items()
            if (layer, name) in finished
        )

    def _stages(
        self, run_time: datetime
    ) -> list[tuple[str, dict[str, Callable[[], object]]]]:
        """Return table builders grouped by stage. Each table depends only on earlier stages."""
        bronze_builders = {
            "prices": partial(self.bronze_prices.load, self.source, run_time),
            "actions": partial(self.bronze_actions.load, self.source, run_time),
        }
        silver_builders = {
            "prices": self._build_prices,
            "actions": self._build_actions,
            "membership": self._build_membership,
        }
        return [
            ("bronze", bronze_builders),
            ("silver", silver_builders),
            (
                "silver",
                {"aligned": self._build_aligned, "factors": self._build_factors},
            ),
            ("silver", {"dq_results": self._check_quality}),
            ("gold", {"features": self._build_features}),
            ("gold", {"deciles": self.gold.build_deciles}),
        ]

    def _silver(self, name: str) -> VersionedTable:
        return self.warehouse.table("silver", name)

    def _build_prices(self) -> None:
        checkpoint_path = self.warehouse.progress_path("silver_prices")
        self.prices.follow(
            self.bronze_prices.stream(), checkpoint_path
        ).awaitTermination()

    def _build_actions(self) -> None:
        build_actions(self.warehouse, self.bronze_actions.read())

    def _build_aligned(self) -> None:
        self._silver("aligned").replace(
            align_calendar(self.prices.read(), self.sessions)
        )

    def _build_factors(self) -> None:
        factors = adjustment_factors(self.prices.read(), self._silver("actions").read())
        self._silver("factors").replace(factors)

    def _build_membership(self) -> None:
        constituents, changes = map(self.source.read_latest, (CONSTITUENTS, CHANGES))
        intervals = membership_intervals(constituents, change_events(changes))
        self._silver("membership").replace(intervals.hint("rebalance"))

    def _check_quality(self) -> None:
        raw = self.bronze_prices.read()
        aligned = self._silver("aligned").read()
        check_quality(self.warehouse, raw, self.prices.read(), aligned, self.sessions)

    def _build_features(self) -> None:
        self.gold.build_features(load_study(self.warehouse, self.sessions))
