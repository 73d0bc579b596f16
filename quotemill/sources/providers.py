"""Price providers and their fetch results.

Jobs look up a ``Provider`` by name, so adding a source requires no changes to them.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.text import dashed_symbol
from quotemill.operators.coverage import date_range_aggregates
from quotemill.operators.skew import (
    broadcast_if_small,
    join_date_ranges,
    join_date_ranges_salted,
)
from quotemill.operators.versions import ACTION_TYPES
from quotemill.schemas import BAR_VALUES, union_all
from quotemill.session import materialize, materialize_as_parquet
from quotemill.sources.quotes import normalize_quotes, get_last_daily_quotes

# Ingest log messages for tickers without bars.
NO_DATA = "no data returned (delisted or unknown symbol)"
NO_ROWS_SINCE = "no rows since "

_BAR_COLUMNS = ["date", *BAR_VALUES, *ACTION_TYPES]


@dataclass(frozen=True)
class FetchResult:
    """A provider's responses to a DataFrame of requests.

    ``answers`` has one row per request and bar, with the bar's ``dividend`` and ``split``. Each
    request also has a placeholder row with a null date, so requests without data are retained.
    """

    answers: DataFrame
    no_data_reason: str | None

    @property
    def request_columns(self) -> list[str]:
        """The request and call metadata columns, excluding bar columns and ``failure``."""
        return [
            name
            for name in self.answers.columns
            if name not in (*_BAR_COLUMNS, "failure")
        ]

    def settled(self) -> FetchResult:
        """Materialize the responses so that downstream steps do not query the source again."""
        return replace(self, answers=materialize_as_parquet(self.answers, "answers"))

    def bars(self) -> DataFrame:
        """Return one bar per request and date."""
        bars = self.answers.filter(F.col("date").isNotNull())
        return bars.select(*self.request_columns, "date", *BAR_VALUES)

    def actions(self) -> DataFrame:
        """Return one row per request and corporate action (dividend or split)."""
        action_bars = self.answers.filter(F.col("date").isNotNull()).dropna(
            "all", subset=ACTION_TYPES
        )
        keys = [*self.request_columns, "date"]
        actions = action_bars.unpivot(keys, list(ACTION_TYPES), "action_type", "value")
        return actions.filter(F.col("value").isNotNull())

    def splits(self) -> DataFrame:
        """Return the requests with a split, after which a source readjusts the full history."""
        return (
            self.answers.filter(F.col("split").isNotNull())
            .groupBy(*self.request_columns)
            .agg(F.count("*").alias("splits"), F.max("date").alias("last_split_date"))
        )

    def outcomes(self) -> DataFrame:
        """Return each request's ``status``, ``message``, row counts and date ranges."""
        action_date = F.when(F.coalesce(*ACTION_TYPES).isNotNull(), F.col("date"))
        no_bars = F.col("bars") == 0
        error_message = F.coalesce(
            "failure", F.when(no_bars, F.lit(self.no_data_reason))
        )
        empty_message = F.when(
            no_bars, F.concat(F.lit(NO_ROWS_SINCE), F.col("fetch_start"))
        )
        status = (
            F.when(error_message.isNotNull(), "error")
            .when(no_bars, "empty")
            .otherwise("ok")
        )
        return (
            self.answers.groupBy(*self.request_columns, "failure")
            .agg(
                F.count("date").alias("bars"),
                *date_range_aggregates(),
                (F.count("dividend") + F.count("split")).alias("actions"),
                F.min(action_date).alias("first_action"),
                F.max(action_date).alias("last_action"),
            )
            .withColumns(
                {"status": status, "message": F.coalesce(error_message, empty_message)}
            )
            .drop("failure")
        )

    def failures(self) -> DataFrame:
        """Return the failed requests with their error messages."""
        failed = self.outcomes().filter(F.col("status") == "error")
        return failed.select(*self.request_columns, "message")


class Provider(ABC):
    """A named source of daily bars.

    A ticker without bars is logged as an error with ``no_data_reason``. If that is None, empty
    responses are expected from the source and the ticker is logged as empty.
    """

    no_data_reason: str | None = NO_DATA

    def __init__(self, name: str) -> None:
        self.name = name

    def source_symbol(self, ticker: Column) -> Column:
        """Map a canonical ticker to the source's symbol. Several tickers may share one symbol."""
        return dashed_symbol(ticker)

    @abstractmethod
    def answer(self, requests: DataFrame) -> DataFrame:
        """Build ``FetchResult.answers`` for requests that have a ``source_symbol`` column."""

    def fetch(self, requests: DataFrame) -> FetchResult:
        """Fetch each row's ``ticker`` from ``fetch_start`` up to ``fetch_end``.

        A ticker may appear once, or once per ``request_id``. Other columns are passed through.
        """
        with_symbols = requests.withColumn(
            "source_symbol", self.source_symbol(F.col("ticker"))
        )
        return FetchResult(self.answer(with_symbols), self.no_data_reason)


class JoinedProvider(Provider):
    """Base class for table-backed providers, which resolve all requests with a single join."""

    @abstractmethod
    def bars_for(self, requests: DataFrame) -> DataFrame:
        """Return at least the requested bars, with actions, one per source symbol and date."""

    def answer(self, requests: DataFrame) -> DataFrame:
        requests = materialize(requests)
        bars = self.bars_for(requests).select("source_symbol", *_BAR_COLUMNS)
        if "request_id" in requests.columns:
            matched = join_date_ranges_salted(requests, bars, "source_symbol")
        else:
            matched = join_date_ranges(
                broadcast_if_small(requests), bars, ["source_symbol"]
            )
        return union_all([matched, requests]).withColumn(
            "failure", F.lit(None).cast("string")
        )


class TableProvider(JoinedProvider):
    """Reads a table of daily bars, e.g. a bulk export. ``dividend`` and ``split`` are optional."""

    def __init__(self, name: str, bars: DataFrame) -> None:
        super().__init__(name)
        self.bars = bars

    def bars_for(self, requests: DataFrame) -> DataFrame:
        missing_columns = [
            column for column in ACTION_TYPES if column not in self.bars.columns
        ]
        return self.bars.withColumns(
            dict.fromkeys(missing_columns, F.lit(None).cast("double"))
        )


class QuoteProvider(JoinedProvider):
    """Reads a table of timestamped quotes, using each day's last quote as the daily bar.

    ``suffix`` is the exchange suffix that the source appends to symbols, such as ``.MI``.
    """

    def __init__(self, name: str, quotes: DataFrame, suffix: str = "") -> None:
        super().__init__(name)
        self.quotes = quotes
        self.suffix = suffix

    def source_symbol(self, ticker: Column) -> Column:
        return F.concat(super().source_symbol(ticker), F.lit(self.suffix))

    def bars_for(self, requests: DataFrame) -> DataFrame:
        return normalize_quotes(get_last_daily_quotes(self.quotes, requests))


class ProviderRegistry:
    """The providers available to jobs. The first one registered is the default."""

    def __init__(self, *providers: Provider) -> None:
        self._by_name: dict[str, Provider] = {}
        for provider in providers:
            self.register(provider)

    @property
    def names(self) -> list[str]:
        """The provider names, in registration order."""
        return list(self._by_name)

    def register(self, provider: Provider) -> None:
        """Register a provider under its name, which must be unique."""
        if provider.name in self._by_name:
            raise ValueError(f"provider {provider.name!r} is registered already")
        self._by_name[provider.name] = provider

    def get(self, name: str) -> Provider:
        """Return the provider registered under ``name``."""
        if name not in self._by_name:
            raise ValueError(f"unknown provider {name!r}; choose from {self.names}")
        return self._by_name[name]
