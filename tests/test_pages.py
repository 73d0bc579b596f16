from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from quotemill.operators.membership import NOTES
from quotemill.queries import ingestion
from quotemill.queries import pages as page_queries
from quotemill.queries.fetching import fetch_results_sql
from quotemill.sources import landing
from tests import brute_force
from tests.sample_pages import pages
from tests.support import moment, collect_sorted_rows, run_sql, has_same_rows

PULL = landing.Pull("list_site", moment("2024-03-01 22:30"))


@pytest.fixture(scope="module")
def sample_pages(sample_data) -> list[dict]:
    return pq.read_table(f"{sample_data}/index_pages.parquet").to_pylist()


def parse_reference_rows(all_pages: list[dict], page_name: str) -> list[tuple]:
    matching_pages = [page for page in all_pages if page["page_name"] == page_name]
    return [
        row for page in matching_pages for row in brute_force.parse_index_page(page)[0]
    ]


def test_html_table_cells_match_brute_force(spark, sample_data, sample_pages):
    expected = [
        (
            page["page_id"],
            table_no,
            row_no,
            col_idx + 1,
            [row[col_idx] for row in header_rows],
            text or None,
        )
        for page in sample_pages
        for table_no, (header_rows, body_rows) in enumerate(
            brute_force.parse_tables(page["html"]), start=1
        )
        for row_no, cells in enumerate(body_rows, start=1)
        for col_idx, text in enumerate(cells)
    ]
    actual = collect_sorted_rows(page_queries.html_table_cells(spark, sample_data))
    assert expected and has_same_rows(actual, expected)


def test_parsed_and_rejected_rows_match_brute_force(spark, sample_data, sample_pages):
    for query, expected in [
        (
            page_queries.parse_constituents,
            parse_reference_rows(sample_pages, "constituents"),
        ),
        (page_queries.parse_changes, parse_reference_rows(sample_pages, "changes")),
        (
            page_queries.page_rejects,
            [r for p in sample_pages for r in brute_force.parse_index_page(p)[1]],
        ),
    ]:
        assert expected and has_same_rows(
            collect_sorted_rows(query(spark, sample_data)), expected
        )


@pytest.fixture(scope="module")
def last_visit(sample_pages) -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Compute constituents, changes and membership from the latest sample pages by brute force."""
    latest_fetched_at = max(page["fetched_at"] for page in sample_pages)
    latest_pages = [
        page for page in sample_pages if page["fetched_at"] == latest_fetched_at
    ]
    constituents = parse_reference_rows(latest_pages, "constituents")
    changes = parse_reference_rows(latest_pages, "changes")
    current_tickers = {row[2] for row in constituents}
    events = defaultdict(list)
    for _, _, change_date, added, _, removed, *_ in changes:
        events[added].append((change_date, "add"))
        events[removed].append((change_date, "remove"))
    membership = [
        (ticker, start, end, NOTES.get(kind))
        for ticker in (current_tickers | set(events)) - {None}
        for start, end, kind in brute_force.replay_membership_events(
            events[ticker], ticker in current_tickers
        )[0]
    ]
    return constituents, changes, membership


def test_ingest_universe_matches_brute_force(spark, sample_data, last_visit):
    lineage = ("2023-03-31", "2023-03-31 22:30:00", "list_site", "20230331T223000Z")
    expected = [(*interval, *lineage) for interval in last_visit[2]]
    assert expected and has_same_rows(
        collect_sorted_rows(ingestion.ingest_universe(spark, sample_data)), expected
    )


def test_ingest_all_matches_brute_force(spark, sample_data, last_visit):
    constituents, changes, membership = last_visit
    active_tickers = sorted(
        {t for t, _, end, _ in membership if end is None or str(end) > "2004-01-01"}
    )
    requests_sql = f"SELECT unnest({active_tickers}) AS ticker, DATE '2004-01-01' AS fetch_start, 'full' AS phase"
    price_log = run_sql(
        ingestion.log_sql(fetch_results_sql(requests_sql)), sample_data
    ).drop_columns("phase")
    dates = [row[2] for row in changes]
    tickers = {row[0] for row in membership}
    summary = f"{len(tickers)} tickers, {sum(bool(r[3]) for r in membership)} uncertain intervals"
    universe_log = [
        ("reference/constituents", None, "ok", len(constituents), None, None, None),
        ("reference/changes", None, "ok", len(changes), min(dates), max(dates), None),
        ("reference/membership", None, "ok", len(membership), None, None, summary),
    ]
    expected = [(*row, "list_site", "20230331T223000Z") for row in universe_log]
    expected += [tuple(row.values()) for row in price_log.to_pylist()]
    assert has_same_rows(
        collect_sorted_rows(ingestion.ingest_all(spark, sample_data)), expected
    )
