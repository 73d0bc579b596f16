"""Fake price sources for tests."""

from __future__ import annotations

import json
import uuid
from datetime import date
from pathlib import Path

import pandas as pd

from quotemill.session import register_pickle_by_value
from quotemill.sources.calls import QuoteRequest

register_pickle_by_value(__name__)


class FakeClient:
    """Fake provider client that serves ``quotes`` and logs each request as a file.

    ``outages`` maps a symbol to the number of times a request for it fails before succeeding.
    """

    def __init__(
        self, log_dir: Path, quotes: list[dict], outages: dict | None = None
    ) -> None:
        self.journal = log_dir / uuid.uuid4().hex
        self.journal.mkdir()
        self.quotes = quotes
        self.outages = outages or {}

    def calls(self) -> list[tuple[str, list[str]]]:
        """Return the start date and symbols of every logged request, across all processes."""
        return sorted(
            tuple(json.loads(file.name)[:2]) for file in self.journal.iterdir()
        )

    def __call__(self, request: QuoteRequest) -> pd.DataFrame:
        entry = (str(request.start), request.symbols)
        (self.journal / json.dumps([*entry, uuid.uuid4().hex])).touch()
        if self.calls().count(entry) <= max(
            self.outages.get(s, 0) for s in request.symbols
        ):
            raise ConnectionError("the source is down")
        return pd.DataFrame(
            quote
            for quote in self.quotes
            if quote["source_symbol"] in request.symbols
            and request.start <= quote["date"] < (request.end or date.max)
        )


def make_january_quotes(
    symbol: str, last_day: int, close: float = 10.0, split_day: int = 0
) -> list[dict]:
    """Build one quote for each day of January 2024 through ``last_day``."""
    return [
        {
            "source_symbol": symbol,
            "date": date(2024, 1, day),
            "close": close,
            "volume": 100,
            "stock_splits": 2.0 if day == split_day else 0.0,
        }
        for day in range(1, last_day + 1)
    ]
