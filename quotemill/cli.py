"""Command-line interface for the jobs. Each command prints a summary report."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill import schemas
from quotemill.functions.text import ticker_list
from quotemill.operators.backtest import cost_sensitivity
from quotemill.operators.calendar import open_sessions
from quotemill.operators.features import SIGNALS
from quotemill.operators.refresh import MODES
from quotemill.operators.sync import sync_summary
from quotemill.operators.universe import HISTORY_START
from quotemill.plans import maintenance
from quotemill.plans.backtest import run_backtest
from quotemill.plans.gold import Gold
from quotemill.plans.holdout import HoldoutLedger, evaluate_holdout
from quotemill.plans.ingest_prices import (
    PriceRun,
    ingest_all,
    ingest_prices,
    landed_universe,
)
from quotemill.plans.ingest_requests import ingest_requests
from quotemill.plans.ingest_universe import LIST_PROVIDER, ingest_universe
from quotemill.plans.report import report_hypotheses
from quotemill.plans.silver import SilverPrices
from quotemill.plans.study import Study, run_hypothesis_tests
from quotemill.plans.upkeep import (
    OUTCOMES,
    daily_refresh,
    damaged_tickers,
    refresh_gold,
    repair_history,
)
from quotemill.plans.workflow import LAYERS, Workflow, load_study
from quotemill.session import build_session
from quotemill.sources.clients import RecordedProvider
from quotemill.sources.index_pages import read_page_files
from quotemill.sources.landing import INGEST_LOG, PRICES, LandingZone, Pull
from quotemill.sources.providers import ProviderRegistry
from quotemill.sources.tables import Warehouse
from quotemill.streaming import jobs

STREAMS = {
    "corrections": jobs.apply_corrections,
    "marks": jobs.track_high_water_marks,
    "health": jobs.watch_ingest_health,
}
OPTIONS = {
    "--zone": {"required": True, "help": "root of the landing zone"},
    "--warehouse": {"required": True, "help": "root of the derived tables"},
    "--target": {"required": True, "help": "where to write"},
    "--calendar": {"required": True, "help": "Parquet table of date and is_open"},
    "--queue": {"required": True, "help": "Parquet table of hand-typed run requests"},
    "--benchmark": {"required": True, "help": "ticker to compare with"},
    "--signal": {"required": True, "choices": [signal.name for signal in SIGNALS]},
    "--pages": {"help": "Parquet table of the index's web pages"},
    "--page-files": {
        "help": "folder of constituents*.html and changes*.html, instead of --pages"
    },
    "--quotes": {"help": "Parquet table of recorded quotes to use as the price source"},
    "--providers": {
        "help": "module:function that returns the Providers for a Spark session"
    },
    "--provider": {"help": "name of the price source; by default the first one"},
    "--tickers": {"help": "comma list to fetch instead of the index members"},
    "--mode": {"choices": MODES, "default": "full"},
    "--start": {"type": date.fromisoformat, "default": HISTORY_START},
    "--end": {"type": date.fromisoformat, "help": "first date not to fetch"},
    "--build": {
        "help": "name of the build to start or resume; by default today's date"
    },
    "--through": {"choices": LAYERS, "default": "gold"},
    "--strict": {"action": "store_true", "help": "stop at an unreadable page"},
    "--dry-run": {"action": "store_true", "help": "report, but write nothing"},
    "--unlock": {
        "action": "store_true",
        "help": "use up this signal's one look at the holdout",
    },
    "--every": {"help": "keep watching at this interval, such as '1 minute'"},
    "--data": {"required": True, "help": "folder of exported tables"},
    "stream": {"choices": STREAMS},
    "name": {"help": "module and query, such as universe.survivorship_gap"},
    "statement": {"help": "SQL over views named after the datasets"},
}
_SOURCE_OPTIONS = "--quotes --providers --provider"
_RUN_OPTIONS = f"--zone {_SOURCE_OPTIONS} --tickers --mode --start --end"
COMMANDS = {
    "ingest_universe": "--zone --pages --page-files --strict",
    "ingest_prices": _RUN_OPTIONS,
    "ingest_all": f"{_RUN_OPTIONS} --pages --page-files",
    "ingest_requests": f"--zone --queue {_SOURCE_OPTIONS}",
    "refresh": f"--zone --warehouse {_SOURCE_OPTIONS} --tickers",
    "refresh_gold": f"--zone --warehouse --calendar --pages --page-files {_SOURCE_OPTIONS}",
    "repair": f"--zone --warehouse {_SOURCE_OPTIONS}",
    "build": "--zone --warehouse --calendar --build --through",
    "research": "--warehouse --calendar",
    "backtest": "--warehouse --calendar --benchmark",
    "holdout": "--warehouse --calendar --signal --unlock",
    "report": "--warehouse --calendar --benchmark",
    "mirror": "--zone --target --dry-run",
    "upload": "--zone --target --dry-run",
    "compact": "--zone --target",
    "compact_silver": "--warehouse",
    "follow": "stream --zone --warehouse --every",
    "sql": "--zone statement",
    "query": "name --data",
}


class Commands:
    """CLI command handlers. Each runs a job and returns its report as a DataFrame."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options
        self.clock = options.clock or datetime.now(UTC)

    def ingest_universe(self) -> DataFrame:
        """Parse the index pages and write point-in-time membership to the landing zone."""
        pull = Pull(LIST_PROVIDER, self.clock)
        ingest_universe(self._zone, self._pages(), pull, strict=self.options.strict)
        return _summarize_log(self._zone.read_pull(INGEST_LOG, pull))

    def ingest_prices(self) -> DataFrame:
        """Ingest price bars and corporate actions into the landing zone."""
        providers = self._providers()
        log_df = ingest_prices(
            self._zone, providers, self._tickers(), self._run(providers)
        )
        return _summarize_log(log_df)

    def ingest_all(self) -> DataFrame:
        """Ingest the universe, then prices for all current and former index members."""
        providers = self._providers()
        kwargs = (
            {"tickers": self._tickers()}
            if self.options.tickers
            else {"pages": self._pages()}
        )
        return _summarize_log(
            ingest_all(self._zone, providers, self._run(providers), **kwargs)
        )

    def ingest_requests(self) -> DataFrame:
        """Process a queue of manually entered price ingestion requests."""
        queue_df = self._table("queue", schemas.RUN_REQUESTS)
        report_df = ingest_requests(self._zone, self._providers(), queue_df, self.clock)
        return report_df.groupBy("status").agg(
            F.count("*").alias("tickers"), *_sum_columns("bars")
        )

    def refresh(self) -> DataFrame:
        """Fetch new prices incrementally and merge them into the silver table."""
        providers = self._providers()
        silver = SilverPrices(self._warehouse)
        name = self._provider_name(providers)
        report_df = daily_refresh(
            self._zone, silver, providers, self._tickers(), name, self.clock
        )
        return report_df.agg(F.count("*").alias("tickers"), *_sum_columns(*OUTCOMES))

    def refresh_gold(self) -> DataFrame:
        """Refresh the silver and gold tables from new index pages and prices."""
        providers = self._providers()
        sources = (
            providers,
            self._pages(),
            self._sessions(),
            self._provider_name(providers),
        )
        view_df = refresh_gold(self._zone, self._warehouse, *sources, self.clock)
        return view_df.agg(
            F.count("*").alias("rows"), F.count_if("is_new").alias("new_rows")
        )

    def repair(self) -> DataFrame:
        """Refetch and merge tickers with stale split adjustments or missing files."""
        providers = self._providers()
        silver = SilverPrices(self._warehouse)
        tickers = damaged_tickers(self._zone, silver.read())
        name = self._provider_name(providers)
        report_df = repair_history(
            self._zone, silver, providers, tickers, name, self.clock
        )
        return report_df.agg(F.count("*").alias("tickers"), *_sum_columns(*OUTCOMES))

    def build(self) -> DataFrame:
        """Build the bronze, silver and gold layers, or resume an interrupted build."""
        build_name = self.options.build or f"{self.clock:%Y%m%d}"
        workflow = Workflow(self._zone, self._sessions(), self._warehouse, build_name)
        workflow.run(self.clock, self.options.through)
        return workflow.report()

    def research(self) -> DataFrame:
        """Run the signal hypothesis tests on the warehouse tables."""
        deciles = Gold(self._warehouse).labelled_deciles()
        return run_hypothesis_tests(self._study(), self._warehouse, deciles)

    def backtest(self) -> DataFrame:
        """Backtest the signals on the warehouse tables at several transaction cost levels."""
        benchmark = self.options.benchmark
        deciles = Gold(self._warehouse).labelled_deciles()
        result = run_backtest(
            self._study(), self._warehouse, benchmark, deciles=deciles
        )
        return cost_sensitivity(result.returns).orderBy("signal", "cost_bps")

    def holdout(self) -> DataFrame:
        """Run a signal's one-time evaluation on the holdout period."""
        signal = next(
            signal for signal in SIGNALS if signal.name == self.options.signal
        )
        ledger = HoldoutLedger(self._warehouse)
        unlock = self.options.unlock
        return evaluate_holdout(
            self._study(), signal, ledger, self.clock, flagged=unlock
        )

    def report(self) -> DataFrame:
        """Report each signal's verdict. Signals still passing use their one holdout evaluation."""
        return report_hypotheses(
            self._study(), self._warehouse, self.options.benchmark, self.clock
        )

    def mirror(self) -> DataFrame:
        """Replicate missing data to a second landing zone."""
        target = LandingZone(self.spark, self.options.target)
        report_df = maintenance.mirror_zone(
            self._zone, target, dry_run=self.options.dry_run
        )
        return report_df.groupBy("dataset", "action").agg(F.count("*").alias("pulls"))

    def upload(self) -> DataFrame:
        """Upload landing zone files that are missing or truncated at the target."""
        plan_df = maintenance.upload(
            self._zone, self.options.target, dry_run=self.options.dry_run
        )
        return sync_summary(plan_df, self._zone.listing())

    def compact(self) -> DataFrame:
        """Write one deduplicated copy of the price pulls."""
        report_df = maintenance.compact_pulls(self._zone, PRICES, self.options.target)
        return report_df.agg(*_sum_columns("rows_before", "rows_after"))

    def compact_silver(self) -> DataFrame:
        """Compact the incremental merges of the silver price table into a single version."""
        return SilverPrices(self._warehouse).compact().agg(F.count("*").alias("bars"))

    def follow(self) -> DataFrame:
        """Run a streaming job that updates a table from the landing zone."""
        stream = STREAMS[self.options.stream](
            self._zone, self._warehouse, self.options.every
        )
        stream.awaitTermination()
        progress = stream.lastProgress
        batch_count = progress.batchId + (progress.numInputRows > 0) if progress else 0
        return self.spark.range(1).select(F.lit(batch_count).alias("batches_so_far"))

    def query(self) -> DataFrame:
        """Run a predefined query on exported tables."""
        query = pkgutil.resolve_name(f"quotemill.queries.{self.options.name}")
        return query(self.spark, self.options.data)

    def sql(self) -> DataFrame:
        """Run an ad hoc SQL statement against the landing zone."""
        self._zone.register_views()
        return self.spark.sql(self.options.statement)

    @property
    def _zone(self) -> LandingZone:
        return LandingZone(self.spark, self.options.zone)

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    def _table(self, option: str, schema: StructType) -> DataFrame:
        if (path := getattr(self.options, option)) is None:
            raise SystemExit(f"this command needs --{option}")
        return self.spark.read.schema(schema).parquet(path)

    def _pages(self) -> DataFrame:
        if self.options.page_files:
            return read_page_files(self.spark, self.options.page_files, self.clock)
        return self._table("pages", schemas.PAGES)

    def _sessions(self) -> DataFrame:
        return open_sessions(self._table("calendar", schemas.CALENDAR))

    def _study(self) -> Study:
        return load_study(self._warehouse, self._sessions())

    def _providers(self) -> ProviderRegistry:
        if self.options.providers:
            return pkgutil.resolve_name(self.options.providers)(self.spark)
        quotes_df = self._table("quotes", schemas.QUOTES)
        return ProviderRegistry(
            RecordedProvider(self.options.provider or "recorded", quotes_df)
        )

    def _provider_name(self, providers: ProviderRegistry) -> str:
        return self.options.provider or providers.names[0]

    def _run(self, providers: ProviderRegistry) -> PriceRun:
        name = self._provider_name(providers)
        options = self.options
        return PriceRun(name, self.clock, options.mode, options.start, options.end)

    def _tickers(self) -> DataFrame:
        if not self.options.tickers:
            return landed_universe(
                self._zone, getattr(self.options, "start", HISTORY_START)
            )
        tickers = F.array_remove(ticker_list(F.lit(self.options.tickers)), "")
        return self.spark.range(1).select(F.explode(tickers).alias("ticker"))


def _sum_columns(*columns: str) -> list[Column]:
    return [F.zeroifnull(F.sum(name)).alias(name) for name in columns]


def _summarize_log(log_df: DataFrame) -> DataFrame:
    totals_df = log_df.groupBy("dataset", "status").agg(
        F.count("*").alias("entries"), *_sum_columns("rows")
    )
    return totals_df.orderBy("dataset", "status")


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the subcommand and its options."""
    parser = argparse.ArgumentParser(prog="quotemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, options in COMMANDS.items():
        command = subparsers.add_parser(
            name.replace("_", "-"), help=getattr(Commands, name).__doc__
        )
        command.set_defaults(method=name)
        for option in options.split():
            command.add_argument(option, **OPTIONS[option])
        command.add_argument(
            "--clock",
            type=datetime.fromisoformat,
            help="ISO time with a zone; by default now",
        )
        command.add_argument(
            "--show", type=int, default=50, help="report rows to print"
        )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    getattr(Commands(spark, options), options.method)().show(
        options.show, truncate=False
    )
