from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from itertools import combinations_with_replacement, product

import pytest

from quotemill import schemas
from quotemill.operators import membership, universe
from quotemill.operators.list_history import backfill_renamed_bars, rename_chains
from tests.brute_force import replay_membership_events
from tests.support import (
    make_bar,
    bars,
    collect_sorted_rows,
    has_same_rows,
    table,
    collect_sorted_values,
)


def changes(spark, *rows: tuple):
    columns = ["date", "added_ticker", "removed_ticker", "reason"]
    return table(spark, schemas.CHANGES, [dict(zip(columns, row)) for row in rows])


def intervals(spark, current_tickers: list[str], *change_rows: tuple):
    constituents_df = table(
        spark, "ticker string", [(ticker,) for ticker in current_tickers]
    )
    events_df = membership.change_events(changes(spark, *change_rows))
    return membership.membership_intervals(constituents_df, events_df)


@pytest.fixture
def swapped(spark):
    """Intervals where OLD is replaced by NEW, re-added and removed again; STAY has no events."""
    change_rows = [
        ("2020-01-10", "NEW", "OLD"),
        ("2021-06-01", "OLD"),
        ("2022-03-15", None, "OLD"),
    ]
    return intervals(spark, ["NEW", "STAY"], *change_rows)


def test_builds_intervals_for_replaced_and_readded_tickers(swapped):
    assert collect_sorted_rows(swapped) == [
        ("NEW", 1, "2020-01-10", None, "open", None),
        (
            "OLD",
            1,
            None,
            "2020-01-10",
            "before_log",
            "member before the change log begins",
        ),
        ("OLD", 2, "2021-06-01", "2022-03-15", "closed", None),
        ("STAY", 1, None, None, "unlogged", None),
    ]


def test_membership_includes_start_date_and_excludes_end_date(spark, swapped):
    expected = {
        "2019-12-31": ["OLD", "STAY"],
        "2020-01-10": ["NEW", "STAY"],
        "2021-12-01": ["NEW", "OLD", "STAY"],
        "2022-03-15": ["NEW", "STAY"],
        "2026-01-01": ["NEW", "STAY"],
    }
    members_df = universe.members_on(
        swapped, table(spark, "date date", [(day,) for day in expected])
    )
    assert collect_sorted_rows(members_df, "date", "ticker") == [
        (day, t) for day in expected for t in expected[day]
    ]


def test_active_since_excludes_tickers_removed_by_cutoff(swapped):
    assert (
        len(collect_sorted_rows(universe.active_since(swapped, date(2022, 3, 14)))) == 3
    )
    active_df = universe.active_since(swapped, date(2022, 3, 15))
    assert collect_sorted_rows(active_df) == [("NEW", True), ("STAY", True)]


def test_unlisted_ticker_without_removal_is_flagged_as_possible_rename(spark):
    intervals_df = intervals(spark, [], ("2021-01-01", "GONE"))
    assert "rename" in collect_sorted_values(intervals_df, "note")[0]
    assert collect_sorted_rows(universe.universe_tickers(intervals_df)) == [
        ("GONE", False)
    ]


def test_universe_tickers_raises_on_empty_membership(spark):
    with pytest.raises(universe.NoMembershipError, match="ingest the universe first"):
        universe.universe_tickers(intervals(spark, []))


def test_overlapping_intervals_do_not_duplicate_bars(spark):
    overlapping_df = intervals(
        spark, ["A"], ("2021-01-01", None, "A"), ("2022-01-01", None, "A")
    )
    assert overlapping_df.count() == 3
    assert (
        universe.filter_by_membership(
            bars(spark, make_bar("A", "2020-01-02")), overlapping_df
        ).count()
        == 1
    )


def test_intervals_match_brute_force_for_all_logs_up_to_six_events(spark):
    possible_events = list(
        product([date(2020, 1, n) for n in (1, 2, 3)], ["add", "remove"])
    )
    logs = [
        log
        for n in range(7)
        for log in combinations_with_replacement(possible_events, n)
    ]
    cases = {f"T{n}": case for n, case in enumerate(product(logs, [False, True]))}
    events_df = table(
        spark,
        "ticker string, date date, kind string",
        [(ticker, *event) for ticker, (log, _) in cases.items() for event in log],
    )
    constituents_df = table(
        spark,
        "ticker string",
        [(t,) for t, (_, is_member) in cases.items() if is_member] * 2,
    )
    expected = {
        ticker: replay_membership_events(*case) for ticker, case in cases.items()
    }

    actual = collect_sorted_rows(
        membership.membership_intervals(constituents_df, events_df).drop("note")
    )
    assert has_same_rows(
        [(ticker, *rest) for ticker, _, *rest in actual],
        [(ticker, *row) for ticker in cases for row in expected[ticker][0]],
    )
    counts = Counter(row[0] for row in actual)
    assert [row[:2] for row in actual] == [
        (t, n + 1) for t in counts for n in range(counts[t])
    ]
    assert has_same_rows(
        collect_sorted_rows(membership.redundant_adds(events_df)),
        [(ticker, *row) for ticker in cases for row in expected[ticker][1]],
    )


def test_rename_chains_handle_cycles_and_do_not_chain_same_day_renames(spark):
    days = [date(2000, 1, 1) + timedelta(n) for n in range(100)]
    cyclic_renames = [
        (day, "ABC"[(n + 1) % 3], "ABC"[n % 3], "Ticker change")
        for n, day in enumerate(days)
    ]
    same_day_renames = [
        (days[0], new, old, "ticker change") for new, old in ("YX", "ZX", "ZY")
    ]
    changes_df = changes(
        spark, *cyclic_renames, *same_day_renames, (days[5], "Q", "Z", "merger")
    )
    assert collect_sorted_rows(
        rename_chains(changes_df, bars(spark, make_bar("B", "2024-01-02")))
    ) == [
        ("A", "B", 100, "2000-04-09", True),
        ("B", "B", 99, "2000-04-09", True),
        ("C", "B", 98, "2000-04-09", True),
        ("X", "Y", 1, "2000-01-01", False),
        ("Y", "Z", 1, "2000-01-01", False),
    ]


def test_backfills_only_pre_rename_bars_for_tickers_without_prices(spark):
    changes_df = changes(
        spark, *(("2024-01-03", "NEW", old, "ticker change") for old in ("BARE", "OWN"))
    )
    pre_rename_bars = [
        make_bar("NEW", "2024-01-02"),
        make_bar("NEW", "2024-01-02", "p2", 11.0),
    ]
    raw_df = bars(
        spark,
        *pre_rename_bars,
        make_bar("NEW", "2024-01-03"),
        make_bar("OWN", "2020-01-02"),
    )
    backfilled_df = backfill_renamed_bars(rename_chains(changes_df, raw_df), raw_df)
    assert collect_sorted_rows(backfilled_df, "ticker", "date", "close") == [
        ("BARE", "2024-01-02", 11.0)
    ]
