"""One call to a price source, with retries. This is the part that runs inside a task."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa

from quotemill.schemas import OHLC, QUOTE_VALUES
from quotemill.session import register_pickle_by_value
from quotemill.sources.wide import FIELD_HEADERS

register_pickle_by_value(__name__)

# What the log says about every ticker of a batch whose attempts ran out.
RETRIES_EXHAUSTED_MESSAGE = "download failed after retries"

_QUOTE_FIELDS = [
    ("date", pa.date32()),
    *((name, pa.float64()) for name in QUOTE_VALUES.names),
]
_RESPONSE_SCHEMA = pa.schema([("source_symbol", pa.string()), *_QUOTE_FIELDS])


@dataclass(frozen=True)
class QuoteRequest:
    """What a source is asked for: some symbols from ``start`` up to but excluding ``end``."""

    symbols: list[str]
    start: date
    end: date | None
    batch_no: int


# A client answers with ``source_symbol``, ``date`` and any of the quote values, in time order.
Client = Callable[[QuoteRequest], pd.DataFrame | pa.Table | None]


@dataclass(frozen=True)
class RetryPolicy:
    """How patiently a source is called. Times are in seconds.

    A failed attempt is followed by ``pause``, which doubles each time. ``spacing`` follows every
    successful call, for sources with a rate limit.
    """

    attempts: int = 3
    pause: float = 1.0
    spacing: float = 0.0

    def call(self, client: Client, call: QuoteRequest) -> tuple[pa.Table | None, int]:
        """The quotes, or None if every attempt failed, and the number of attempts made."""
        pause = self.pause
        for attempt in range(1, self.attempts + 1):
            if attempt > 1:
                time.sleep(pause)
                pause *= 2
            try:
                quotes = _normalize_quotes(client(call))
            except Exception as error:
                logging.getLogger(__name__).warning(
                    "attempt %d at batch %d from %s: %r",
                    attempt,
                    call.batch_no,
                    call.start,
                    error,
                )
            else:
                time.sleep(self.spacing)
                return quotes, attempt
        return None, self.attempts


def adapt_wide_client(
    download: Callable[[QuoteRequest], pd.DataFrame | None],
) -> Client:
    """Adapt a library that answers with days down the index and (symbol, field) columns.

    Plain field columns, as such libraries give for a single symbol, belong to the first symbol.
    """
    names = {header: name for name, header in FIELD_HEADERS.items()}

    def client(call: QuoteRequest) -> pd.DataFrame | None:
        answer = download(call)
        if answer is None or answer.empty:
            return None
        if answer.columns.nlevels == 1:
            answer = pd.concat({call.symbols[0]: answer}, axis="columns")
        long = answer.stack(0, future_stack=True).rename(columns=names)
        return long.rename_axis(["date", "source_symbol"]).reset_index()

    return client


def fetch_batch(requests: pa.Table, client: Client, policy: RetryPolicy) -> pa.Table:
    """Call for one batch. Gives each request a row without a date, and then one per quote."""
    first = requests.slice(0, 1).to_pylist()[0]
    symbols = sorted(requests["source_symbol"].unique().to_pylist())
    quotes, attempts = policy.call(
        client,
        QuoteRequest(
            symbols, first["fetch_start"], first["fetch_end"], first["batch_no"]
        ),
    )
    failure = RETRIES_EXHAUSTED_MESSAGE if quotes is None else None
    receipts = requests.append_column(
        "attempts", pa.repeat(pa.scalar(attempts, pa.int32()), len(requests))
    ).append_column(
        "failure", pa.repeat(pa.scalar(failure, pa.string()), len(requests))
    )
    quotes = _RESPONSE_SCHEMA.empty_table() if quotes is None else quotes
    served = receipts.join(
        quotes, "source_symbol", join_type="inner", use_threads=False
    )
    return pa.concat_tables([receipts, served], promote_options="default")


def _normalize_quotes(answer: pd.DataFrame | pa.Table | None) -> pa.Table:
    """An answer's last priced quote per symbol and day; ``adj_close`` defaults to ``close``."""
    if answer is None or len(answer) == 0:
        return _RESPONSE_SCHEMA.empty_table()
    given = pa.table(answer)
    columns = {
        name: pa.nulls(len(given)) for name, _ in _QUOTE_FIELDS if name != "date"
    }
    if "close" in given.column_names:
        columns["adj_close"] = given["close"]
    columns |= dict(zip(given.column_names, given.columns))
    quotes = (
        pa.table(columns)
        .select(_RESPONSE_SCHEMA.names)
        .cast(_RESPONSE_SCHEMA, safe=False)
    )
    priced = ~np.isnan([quotes[name].to_numpy() for name in OHLC]).all(axis=0)
    numbered = quotes.append_column("row", pa.array(np.arange(len(quotes))))
    usable = numbered.filter(priced & quotes["date"].is_valid().to_numpy())
    days = usable.group_by(["source_symbol", "date"], use_threads=False)
    return quotes.take(days.aggregate([("row", "max")])["row_max"])
