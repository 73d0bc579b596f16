from __future__ import annotations

import pytest
from quotemill.operators.adjustments import adjustment_factors
from quotemill.operators.calendar import align_calendar, observed_sessions
from quotemill.operators.versions import current_prices
from tests.support import (
    INF,
    make_bar,
    bars,
    collect_sorted_rows,
    table,
    collect_sorted_values,
)

DAY = "2024-01-02"
ACTIONS_SCHEMA = "ticker string, date date, action_type string, value double"


def test_current_prices_selects_whole_row_by_pull_id_then_timestamp_then_provider(
    spark,
):
    raw_df = bars(
        spark,
        make_bar("PULL", DAY, "p1", 1.0, pulled_at="2030-01-01"),
        make_bar("PULL", DAY, "p2", 2.0),
        make_bar("TIME", DAY, "p1", 1.0, provider="a"),
        make_bar("TIME", DAY, "p1", 2.0, provider="b", pulled_at="2030-01-01"),
        make_bar("PROVIDER", DAY, "p1", 1.0, provider="b"),
        make_bar("PROVIDER", DAY, "p1", 2.0, provider="a"),
        make_bar("WHOLE", DAY, "p1", 1.0),
        make_bar("WHOLE", DAY, "p2", INF),
    )
    expected = [("PROVIDER", 2.0), ("PULL", 2.0), ("TIME", 2.0), ("WHOLE", None)]
    assert (
        collect_sorted_rows(current_prices(raw_df.union(raw_df)), "ticker", "close")
        == expected
    )


def test_align_calendar_forward_fills_invalid_and_missing_prices(spark):
    sessions_df = table(
        spark, "date date", [(f"2024-01-{n:02}",) for n in (2, 3, 4, 5, 8, 9)]
    )
    prices_df = bars(
        spark,
        make_bar("A", "2024-01-03", close=10.0),
        make_bar("A", "2024-01-04", close=0.0),
        make_bar("A", "2024-01-06", close=99.0),
        make_bar("A", "2024-01-08", close=12.0, volume=-1),
    )
    assert collect_sorted_rows(
        align_calendar(prices_df, sessions_df), "date", "close", "volume", "is_filled"
    ) == [
        ("2024-01-03", 10.0, 100, False),
        ("2024-01-04", 10.0, 0, True),
        ("2024-01-05", 10.0, 0, True),
        ("2024-01-08", 12.0, 0, False),
    ]


def test_inferred_calendar_keeps_all_bars_when_universe_more_than_doubles(spark):
    days = [f"2024-01-{n:02}" for n in range(1, 11)]
    initial_bars = [make_bar(ticker, day) for ticker in "AB" for day in days]
    prices_df = bars(
        spark, *initial_bars, *(make_bar(ticker, days[-1]) for ticker in "CDE")
    )
    assert collect_sorted_values(observed_sessions(prices_df), "date") == days
    assert align_calendar(prices_df, observed_sessions(prices_df)).count() == 23


def test_corporate_actions_adjust_only_earlier_bars(spark):
    prices_df = bars(
        spark,
        make_bar("A", "2024-01-02"),
        make_bar("A", "2024-01-03"),
        make_bar("A", "2024-01-05"),
    )
    actions = [
        ("A", "2024-01-02", "dividend", 1.0),
        ("A", "2024-01-03", "dividend", 2.5),
        ("A", "2024-01-04", "split", 2.0),
        ("A", "2024-01-05", "dividend", 10.0),
    ]
    assert collect_sorted_rows(
        adjustment_factors(prices_df, table(spark, ACTIONS_SCHEMA, actions)).drop(
            "ticker"
        )
    ) == [
        ("2024-01-02", 0.75, 2.0, 7.5, 20.0),
        ("2024-01-03", 1.0, 2.0, 10.0, 20.0),
        ("2024-01-05", 1.0, 1.0, 10.0, 10.0),
    ]
