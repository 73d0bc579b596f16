"""Providers that fetch quotes in batches on the executors.

A batch has at most ``batch_size`` tickers sharing one date range, so the response size is bounded
by the number of days. A batch that exhausts its retries fails without failing the job. Spark
reruns the tasks of a lost executor, so client calls must have no side effects.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill import schemas
from quotemill.functions.dates import in_date_range
from quotemill.operators.refresh import BATCH_SIZE, with_batch_numbers
from quotemill.operators.skew import join_date_ranges
from quotemill.session import register_pickle_by_value, task_count
from quotemill.sources.calls import RetryPolicy, Client, fetch_batch
from quotemill.sources.providers import Provider
from quotemill.sources.quotes import normalize_quotes, get_last_daily_quotes, has_price

register_pickle_by_value(__name__)

_BATCH_KEY = ["fetch_start", "fetch_end", "batch_no"]


class BatchedProvider(Provider):
    """Base class that batches requests and normalizes responses for client-based providers.

    ``parallel_calls`` caps concurrent calls, for sources with a concurrency limit.
    """

    def __init__(
        self,
        name: str,
        policy: RetryPolicy | None = None,
        batch_size: int = BATCH_SIZE,
        parallel_calls: int | None = None,
    ) -> None:
        super().__init__(name)
        self.policy = policy or RetryPolicy()
        self.batch_size = batch_size
        self.parallel_calls = parallel_calls

    def answer(self, requests: DataFrame) -> DataFrame:
        batched = with_batch_numbers(requests, self.batch_size)
        schema = schemas.combine(
            batched.schema.toNullable(),
            schemas.fields(
                attempts=schemas.INT, failure=schemas.STRING, date=schemas.DATE
            ),
            schemas.QUOTE_VALUES,
        )
        date = F.col("date")
        is_valid = has_price() & in_date_range(
            date, F.col("fetch_start"), F.col("fetch_end")
        )
        return normalize_quotes(
            self._serve(batched, schema).filter(date.isNull() | is_valid)
        )

    @abstractmethod
    def _serve(self, batched: DataFrame, schema: StructType) -> DataFrame:
        """Apply ``fetch_batch`` to every batch and return the combined results."""

    def _by_batch(self, df: DataFrame) -> GroupedData:
        num_partitions = self.parallel_calls or task_count(df.sparkSession)
        # toDF assigns new attribute IDs, so DataFrames with shared lineage can be cogrouped.
        return (
            df.toDF(*df.columns)
            .repartition(num_partitions, *_BATCH_KEY)
            .groupBy(*_BATCH_KEY)
        )


class ClientProvider(BatchedProvider):
    """A live provider backed by a Python function that maps a ``QuoteRequest`` to daily quotes."""

    def __init__(self, name: str, client: Client, **batch_options) -> None:
        super().__init__(name, **batch_options)
        self.client = client

    def _serve(self, batched: DataFrame, schema: StructType) -> DataFrame:
        client, policy = self.client, self.policy
        return self._by_batch(batched).applyInArrow(
            lambda requests: fetch_batch(requests, client, policy), schema
        )


def playback(recorded: pa.Table) -> Client:
    """Return a client that replays the quotes recorded for its batch."""
    return lambda request: recorded


class RecordedProvider(BatchedProvider):
    """A provider that simulates a live source by replaying a table of recorded quotes.

    Each batch receives only its own symbols and dates, so the table is scanned once regardless of
    the number of calls. ``connect`` builds a batch's client from those quotes.
    """

    def __init__(
        self,
        name: str,
        quotes: DataFrame,
        connect: Callable[[pa.Table], Client] = playback,
        **batch_options,
    ) -> None:
        super().__init__(name, **batch_options)
        self.quotes = quotes
        self.connect = connect

    def _serve(self, batched: DataFrame, schema: StructType) -> DataFrame:
        connect, policy = self.connect, self.policy
        ranges = batched.select("source_symbol", *_BATCH_KEY).distinct()
        quotes = join_date_ranges(
            ranges, get_last_daily_quotes(self.quotes, batched), ["source_symbol"]
        )
        cogrouped = self._by_batch(batched).cogroup(self._by_batch(quotes))
        return cogrouped.applyInArrow(
            lambda requests, recorded: fetch_batch(requests, connect(recorded), policy),
            schema,
        )
