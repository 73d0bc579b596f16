"""A small market dataset with a high rate of edge cases and invalid records.

All data is synthetic, including the deliberately malformed text. Prices move in integer steps so
that signals tie, and events cluster on a few dates so that their order matters.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quotemill.schemas import PRICE_FIELDS
from quotemill.sources.exports import TABLES
from quotemill.sources.wide import FIELD_HEADERS
from tests.support import INF, NAN, moment

TICKERS = [
    "BENCH",
    "A.B",
    "A-B",
    "NA",
    "NULL",
    "lower",
    "",
    *(c * 2 for c in "CDEFGHIKLPQRSTUV"),
]
DAYS = [date(2021, 6, 1) + timedelta(n) for n in range(669)]
SESSIONS = [
    day for day in DAYS if day.weekday() < 5 and (day.month, day.day) != (12, 26)
]
PULL_TIMES = [
    "2023-01-13 22:10",
    "2023-02-15 00:00",
    "2023-02-20 23:59:59",
    "2023-03-24 22:10",
]
EARLY_DAYS = [date(1999, 5, 3), date(2004, 1, 1)]
EVENT_DAYS = [*EARLY_DAYS, *DAYS[30::61], date(2022, 1, 1), date(2023, 2, 15)]
INVALID_NUMBERS = [None, NAN, INF, -INF, 0.0, -3.0]


def write_edge_case_market(output_dir: Path, seed: int = 7) -> None:
    """Write every table of the home index to ``output_dir`` as Parquet."""
    generator = _EdgeCaseMarketGenerator(seed)
    for name in (name for name in TABLES if not name.startswith("market")):
        table = pa.Table.from_pylist(
            list(getattr(generator, name)()), to_arrow_schema(TABLES[name])
        )
        pq.write_table(table, output_dir / f"{name}.parquet", write_statistics=False)


def _make_lineage(
    pull_time: str, provider: str = "feed_a", offset_seconds: int = 0
) -> dict:
    started_at = moment(pull_time)
    return {
        "snapshot_date": started_at.date(),
        "pulled_at": started_at + timedelta(seconds=offset_seconds),
        "provider": provider,
        "pull_id": f"{started_at:%Y%m%dT%H%M%SZ}",
    }


class _EdgeCaseMarketGenerator(random.Random):
    """Seeded random row generator with one method per table."""

    def spoil(self, value: object, alternatives: list, probability: float) -> object:
        return self.choice(alternatives) if self.random() < probability else value

    def any_fetch(self) -> dict:
        provider = self.choice(["feed_a", "feed_a", "feed_b"])
        return _make_lineage(self.choice(PULL_TIMES), provider, self.randrange(2))

    def fetches(self) -> list[dict]:
        """Return lineage metadata for one to three distinct fetches."""
        samples = [self.any_fetch() for _ in range(self.randint(1, 3))]
        return list({str(lineage): lineage for lineage in samples}.values())

    def prices(self, price: float, error_rate: float = 0.02) -> dict:
        return {
            name: self.spoil(price, [*INVALID_NUMBERS, price * 3], error_rate)
            for name in PRICE_FIELDS
        }

    def typed_ticker(self) -> str | None:
        ticker = self.choice([*TICKERS[:12], "GONE", "OLD"])
        variants = [
            None,
            f"{ticker}[1]",
            f"\xa0{ticker.lower()}\t",
            f"[a]{ticker} [b]",
            "[x\ny]",
        ]
        return self.spoil(ticker, variants, 0.4)

    def trading_calendar(self):
        return ({"date": day, "is_open": day in SESSIONS} for day in DAYS)

    def raw_prices(self):
        for ticker in TICKERS:
            price = 40.0
            start = self.spoil(0, [200, 600], 0.2)
            end = self.spoil(669, [450, 660, 664], 0.6)
            for day in DAYS[start:end]:
                price = max(5.0, price + self.choice([-1, 0, 0, 1]))
                if self.random() < (0.93 if day in SESSIONS else 0.03):
                    for lineage in self.fetches():
                        symbol = ticker.lower().replace(".", "_")
                        volume = self.spoil(
                            100 * (day.month % 3), [None, -5, 2**40], 0.01
                        )
                        bar = {"ticker": ticker, "source_symbol": symbol, "date": day}
                        row = bar | self.prices(price) | {"volume": volume} | lineage
                        yield from [row] * self.spoil(1, [2, 5], 0.05)

    def raw_actions(self):
        for ticker in [*TICKERS, "GONE"]:
            for day in [
                DAYS[0],
                DAYS[-1],
                *self.sample(DAYS[1:560], 3),
                *DAYS[591:640:33],
            ]:
                for action_type in self.sample(["dividend", "split", "Split"], 2):
                    for lineage in self.fetches():
                        value = self.spoil(
                            self.choice([0.5, 2.0]), [*INVALID_NUMBERS, 500.0], 0.3
                        )
                        action = {
                            "date": day,
                            "action_type": action_type,
                            "value": value,
                        }
                        yield {
                            "ticker": ticker,
                            "source_symbol": ticker,
                        } | action | lineage

    def pull_log(self):
        for _ in range(150):
            yield self.spoil(
                self.any_fetch(), [_make_lineage("2023-03-30 01:00")], 0.1
            ) | {
                "dataset": self.spoil("prices", ["Prices", "corporate_actions"], 0.2),
                "ticker": self.choice([*TICKERS, None]),
                "status": self.choice(["ok", "ok", "error", "empty", "OK"]),
                "rows": self.randrange(3),
                "message": self.choice([None, "timed out", "", "no such symbol"]),
            }

    def index_constituents(self):
        for pull_time in PULL_TIMES:
            for ticker in self.choices([*TICKERS[1:], "UNPRICED", None], k=70):
                sector = self.spoil(
                    "Fuel" if str(ticker) < "R" else "Retail", [None, "Zinc"], 0.3
                )
                yield {"ticker": ticker, "gics_sector": sector} | _make_lineage(
                    pull_time, "list_site"
                )

    def index_changes(self):
        for pull_time in PULL_TIMES[-2:]:
            for _ in range(110):
                row = _make_lineage(
                    pull_time, self.choice(["list_site", "other_site"])
                ) | {
                    "date": self.choice(EVENT_DAYS),
                    "added_ticker": self.typed_ticker(),
                    "added_security": self.choice([None, " New Co "]),
                    "removed_ticker": self.typed_ticker(),
                    "reason": self.choice(
                        [None, "Merged.", "A TICKER Change.", "ticker change"]
                    ),
                }
                yield from [row] * self.spoil(1, [3], 0.15)

    def index_pages(self):
        pages = [
            None,
            "",
            "<p>café\r\n&amp;</p>",
            "<table><tr><td>cut sho",
            "\ufeff\x00",
        ]
        for page_id, html in enumerate(pages * 2):
            yield {
                "page_id": page_id,
                "page_name": self.choice(["constituents", "changes", "../a b"]),
                "url": "https://lists.example/",
                "fetched_at": moment(self.choice(PULL_TIMES))
                + timedelta(microseconds=999_999),
                "html": html,
            }

    def provider_quotes(self):
        time_zones = [
            "America/New_York",
            "Asia/Tokyo",
            "Pacific/Kiritimati",
            "Nowhere/Land",
            "",
        ]
        time_zones += ["+09:00", "-03:30", "+19:00"]
        volumes = [None, NAN, INF, 0.5, 1.5, 2.5, -2.5, 2.0**63, 2.0**62]
        for symbol in ["A.B", "STRAY", "GONE", "BENCH", *TICKERS[2:-2]]:
            time_zone = self.choice(time_zones)
            for day in [date(2003, 12, 31), date(2004, 1, 1), *DAYS[-30:]]:
                for hour in self.sample(range(24), self.randint(1, 2)):
                    row = self.prices(40.0, self.choice([0.05, 0.05, 0.9])) | {
                        "symbol": symbol,
                        "bar_time": datetime.combine(day, time(hour), UTC),
                        "time_zone": time_zone,
                        "volume": self.spoil(0.0, volumes, 0.5),
                        "dividends": self.spoil(0.0, [*INVALID_NUMBERS, 0.25], 0.2),
                        "stock_splits": self.spoil(0.0, [None, NAN, -1.0, 2.0], 0.08),
                    }
                    missing_prices = dict.fromkeys(
                        PRICE_FIELDS[:4], self.choice([None, NAN])
                    )
                    yield from [
                        row | self.spoil({}, [missing_prices], 0.1)
                    ] * self.spoil(1, [2], 0.1)

    def wide_downloads(self):
        symbols = ["A-B", "A.B", "CC", None]
        fields = [*FIELD_HEADERS.values(), "close", None]
        timestamps = ["2023-03-01T23:30:00-05:00", "2023-03-02"]
        timestamps += ["2023-02-30T00:00", "3/1/2023", "", None]
        for download_id in range(80):
            width = self.randrange(25)
            headers = [
                {"symbol": self.choice(symbols), "field": self.choice(fields)}
                for _ in range(width)
            ]
            records = [
                {
                    "local_time": self.choice(timestamps),
                    "cells": self.spoil(
                        self.choices([*INVALID_NUMBERS, 1.5, 2.5], k=18), [None], 0.1
                    ),
                }
                for _ in range(self.randrange(6))
            ]
            yield {
                "download_id": download_id,
                "tickers": self.choices(
                    ["A.B", "A-B", "CC", "cc", None], k=self.randrange(5)
                ),
                "headers": self.spoil(headers, [None, [None, *headers]], 0.2),
                "records": self.spoil(
                    records, [None, records * 2, [None, *records]], 0.3
                ),
            }

    def run_requests(self):
        dates = [None, None, "2023-03-10", "2023-03-28", "2003-01-01"]
        invalid_dates = [
            "",
            "2023-3-1",
            "2023-02-30",
            " 2023-03-01",
            "2023-03-01\n",
            "0000-01-01",
        ]
        for request_id in range(260):
            tickers = ",".join(
                ["bench", *(self.typed_ticker() or "" for _ in range(3))]
            )
            yield {
                "request_id": request_id,
                "requested_at": moment("2022-09-24 12:00")
                + timedelta(seconds=199.9 * request_id),
                "run_mode": self.spoil(
                    self.choice([None, "incremental"]), ["Full", ""], 0.1
                ),
                "provider": self.spoil(None, ["feed_a", "feed_b", "feed_a "], 0.2),
                "tickers": self.spoil(tickers, [None, "", ",", " "], 0.1),
                "start_text": self.spoil(self.choice(dates), invalid_dates, 0.1),
                "end_text": self.spoil(self.choice(dates), invalid_dates, 0.1),
            }

    def _files(self, prefix: str, sizes: list):
        names = ["a", "a.b", "a b", "A", ".x", "é", "e\u0301", "\U0001f4c8", "\uff5e"]
        for path in [
            *names,
            *(f"{folder}/{name}" for folder in names[:3] for name in names),
        ]:
            size = self.choice(sizes)
            modified_at = moment("2023-03-20 00:00")
            yield {
                "file_path": prefix + path,
                "size_bytes": size,
                "modified_at": modified_at,
            }

    def local_files(self):
        return self._files("", [0, 5 * 2**30])

    def volume_files(self):
        files = list(
            self._files("/Volumes/workspace/default/raw/raw/", [0, 5 * 2**30, None])
        )
        return self.sample(files, 28)
