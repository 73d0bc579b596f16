from __future__ import annotations

from datetime import date
from unittest.mock import Mock

import pandas as pd
import pytest

from quotemill import schemas
from quotemill.operators.refresh import fetch_batches, full_requests
from quotemill.sources import wide
from quotemill.sources.calls import (
    RETRIES_EXHAUSTED_MESSAGE,
    QuoteRequest,
    RetryPolicy,
    adapt_wide_client,
)
from quotemill.sources.clients import ClientProvider
from quotemill.sources.providers import NO_DATA, ProviderRegistry
from tests.fake_sources import FakeClient, make_january_quotes
from tests.support import NAN, collect_sorted_rows, table

CALL = QuoteRequest(["AAA"], date(2024, 1, 1), None, 1)
NO_WAIT = RetryPolicy(pause=0)


def make_requests(spark, *tickers: str):
    return full_requests(
        table(spark, "ticker string", [(ticker,) for ticker in tickers])
    )


@pytest.fixture
def waits(monkeypatch) -> list[float]:
    sleep_durations: list[float] = []
    monkeypatch.setattr(
        "quotemill.sources.calls.time", Mock(sleep=sleep_durations.append)
    )
    return sleep_durations


def test_retry_backs_off_exponentially_without_sleeping_after_last_failure(waits):
    client = Mock(side_effect=TimeoutError)
    assert RetryPolicy(attempts=4, pause=1.5).call(client, CALL) == (None, 4)
    assert (client.call_count, waits) == (4, [1.5, 3.0, 6.0])


def test_retries_malformed_response_and_stops_on_success(waits):
    client = Mock(
        side_effect=[
            pd.DataFrame({"error": ["busy"]}),
            pd.DataFrame(make_january_quotes("AAA", 2)),
        ]
    )
    quotes, attempts = RetryPolicy(spacing=0.25).call(client, CALL)
    assert (quotes["adj_close"].to_pylist(), attempts, waits) == (
        [10.0, 10.0],
        2,
        [1.0, 0.25],
    )


def test_tz_aware_quotes_keep_local_date_and_null_dates_are_dropped(waits):
    timestamps = pd.to_datetime(["2024-01-02 00:00", None]).tz_localize("Asia/Tokyo")
    response = pd.DataFrame(
        {"source_symbol": "AAA", "date": timestamps, "close": 1, "note": "extra"}
    )
    quotes, _ = RetryPolicy().call(lambda request: response, CALL)
    assert quotes["date"].to_pylist() == [date(2024, 1, 2)]


def test_same_day_quotes_deduplicate_to_last_valid_close(spark):
    response = pd.DataFrame(
        {"source_symbol": "A", "date": date(2024, 1, 2), "close": [10, 11, NAN]}
    )
    fetch = ClientProvider("feed", lambda request: response).fetch(
        make_requests(spark, "A")
    )
    assert collect_sorted_rows(fetch.bars(), "date", "close") == [("2024-01-02", 11.0)]


def test_batches_retry_and_fail_independently(spark, tmp_path):
    quotes = [quote for symbol in "ABCDE" for quote in make_january_quotes(symbol, 3)]
    client = FakeClient(tmp_path, quotes, outages={"A": 2, "C": 3})
    provider = ClientProvider("feed", client, policy=NO_WAIT, batch_size=2)
    fetch = provider.fetch(make_requests(spark, *"FEDCBA")).settled()
    assert collect_sorted_rows(
        fetch.outcomes(), "ticker", "attempts", "status", "bars", "message"
    ) == [
        ("A", 3, "ok", 3, None),
        ("B", 3, "ok", 3, None),
        ("C", 3, "error", 0, RETRIES_EXHAUSTED_MESSAGE),
        ("D", 3, "error", 0, RETRIES_EXHAUSTED_MESSAGE),
        ("E", 1, "ok", 3, None),
        ("F", 1, "error", 0, NO_DATA),
    ]
    assert (fetch.bars().count(), fetch.failures().count()) == (9, 3)
    assert ["".join(symbols) for _, symbols in client.calls()] == [
        *["AB"] * 3,
        *["CD"] * 3,
        "EF",
    ]


def test_responses_are_cleaned_and_shared_by_tickers_with_same_source_symbol(
    spark, tmp_path
):
    first, second, third = make_january_quotes("A-B", 3)
    quotes = [
        first | {"volume": 2.5, "dividends": 0.25, "stock_splits": 2.0},
        second | {"volume": NAN, "dividends": -1.0, "stock_splits": NAN},
        third | {"close": NAN, "dividends": 0.5},
    ]
    client = FakeClient(tmp_path, quotes)
    fetch = (
        ClientProvider("feed", client)
        .fetch(make_requests(spark, "A.B", "A-B"))
        .settled()
    )
    assert client.calls() == [("2004-01-01", ["A-B"])]
    assert collect_sorted_rows(fetch.bars(), "date", "volume", "ticker") == [
        (day, volume, ticker)
        for day, volume in [("2024-01-01", 2), ("2024-01-02", None)]
        for ticker in ("A-B", "A.B")
    ]
    actions = collect_sorted_rows(
        fetch.actions().where("ticker = 'A.B'"), "date", "action_type", "value"
    )
    assert actions == [("2024-01-01", "dividend", 0.25), ("2024-01-01", "split", 2.0)]


def test_provider_supports_adapted_wide_format_client(spark):
    def download(request):
        days = pd.date_range("2024-01-02", periods=2, tz="Asia/Tokyo")
        quotes_pdf = pd.DataFrame(
            {"Close": [10.0, 5.0], "Stock Splits": [0, 2]}, index=days
        )
        by_symbol = {
            s: quotes_pdf * NAN if s == "DEAD" else quotes_pdf for s in request.symbols
        }
        return (
            quotes_pdf
            if len(request.symbols) == 1
            else pd.concat(by_symbol, axis="columns")
        )

    provider = ClientProvider(
        "feed", adapt_wide_client(download), policy=NO_WAIT, batch_size=2
    )
    fetch = provider.fetch(make_requests(spark, "A.B", "DEAD", "SOLO")).settled()
    assert collect_sorted_rows(
        fetch.outcomes(), "ticker", "bars", "first_date", "last_action", "message"
    ) == [
        ("A.B", 2, "2024-01-02", "2024-01-03", None),
        ("DEAD", 0, None, None, NO_DATA),
        ("SOLO", 2, "2024-01-02", "2024-01-03", None),
    ]


@pytest.mark.parametrize(
    "window_rows", [1_000_000, 0], ids=["in a window", "in slices"]
)
def test_batches_are_contiguous_chunks_of_sorted_tickers(
    spark, monkeypatch, window_rows
):
    monkeypatch.setattr("quotemill.operators.ranking.WINDOW_ROWS", window_rows)
    tickers = sorted(f"T{n}" for n in range(201))
    batches = collect_sorted_rows(
        fetch_batches(make_requests(spark, *reversed(tickers))), "batch_no", "tickers"
    )
    assert batches == [
        (n + 1, tuple(tickers[100 * n : 100 * n + 100])) for n in range(3)
    ]


def test_registry_looks_up_providers_and_rejects_unknown_or_duplicate_names():
    provider = ClientProvider("feed", Mock())
    registry = ProviderRegistry(provider)
    assert registry.get("feed") is provider
    with pytest.raises(ValueError, match="unknown provider 'Feed'"):
        registry.get("Feed")
    with pytest.raises(ValueError, match="registered already"):
        registry.register(provider)


def test_flatten_wide_returns_bars_for_requested_tickers_only(spark):
    def make_download(batch_no, tickers, headers, *rows):
        records = [
            (f"2024-01-0{n}T00:00:00+09:00", row) for n, row in enumerate(rows, start=2)
        ]
        return batch_no, tickers, headers, records

    columns = [
        ("A-B", "Close"),
        ("A-B", "Adj Close"),
        ("A-B", "Stock Splits"),
        ("DEAD", "Close"),
    ]
    responses = [
        make_download(
            1,
            ["A.B", "DEAD", "ABSENT"],
            columns,
            [10.0, NAN, 2.0, NAN],
            [11.0, 9.0, 0.0],
        ),
        make_download(
            2, ["FLAT", "SECOND"], [(None, "Close"), ("STRAY", "Close")], [5.0, 6.0]
        ),
        make_download(3, ["B", "A", "A"], None),
    ]
    downloads_df = table(spark, schemas.WIDE_DOWNLOADS, responses)
    assert collect_sorted_rows(
        wide.flatten_wide(downloads_df), "ticker", "date", "adj_close", "split"
    ) == [
        ("A.B", "2024-01-02", None, 2.0),
        ("A.B", "2024-01-03", 9.0, None),
        ("FLAT", "2024-01-02", 5.0, None),
    ]
    assert collect_sorted_rows(wide.compute_batch_coverage(downloads_df)) == [
        (1, 3, 1, 2, ("ABSENT", "DEAD")),
        (2, 2, 1, 1, ("SECOND",)),
        (3, 2, 0, 2, ("A", "B")),
    ]
