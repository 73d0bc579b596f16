"""Synthetic web pages listing stock index constituents and membership changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from tests.support import table

MEMBER_HEADER_HTML = """<tr><th>Symbol</th><th>Security</th><th>GICS Sector</th><th>GICS Sub-Industry</th>
    <th>Headquarters Location</th><th>Date added</th><th>CIK</th><th>Founded</th></tr>"""
CHANGE_HEADER_HTML = """<tr><th rowspan=2>Effective Date</th><th colspan=2>Added</th>
    <th colspan=2>Removed</th></tr>
    <tr><th>Ticker</th><th>Security</th><th>Ticker</th><th>Security</th></tr>"""


def render_html_table(header_html: str, *rows: list[str]) -> str:
    body = "".join(f"<tr><td>{'</td><td>'.join(row)}</td></tr>" for row in rows)
    return f"<table>{header_html}{body}</table>"


def pages(spark: SparkSession, *named_pages: tuple[str, str | None]) -> DataFrame:
    """Build a DataFrame for a single crawl from (page name, HTML) pairs, with IDs starting at 1."""
    rows = [
        (page_id, name, "https://lists.example/", "2024-03-01 22:20", html)
        for page_id, (name, html) in enumerate(named_pages, start=1)
    ]
    return table(spark, schemas.PAGES, rows)


def make_sample_index_pages(spark: SparkSession) -> DataFrame:
    """Build pages for two current and two former members, with a duplicate add, an invalid date and an empty page."""
    changes = [
        ["January 10, 2020", "AAA", "A Co", "GONE", "Gone Co"],
        ["2021-01-04", "AAA"],
        ["1999-01-04", "", "", "PAST"],
        ["to be announced", "SOON"],
    ]
    return pages(
        spark,
        (
            "constituents",
            render_html_table(
                MEMBER_HEADER_HTML, ["AAA", "A Co"], ["B.B", "Bé Co\r\n"]
            ),
        ),
        ("changes", render_html_table(CHANGE_HEADER_HTML, *changes)),
        ("changes", ""),
    )
