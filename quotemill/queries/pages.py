"""Queries that archive index web pages and parse them into constituent and change lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.plans.ingest_universe import (
    ParsedPages,
    archive_pages,
    archived_pages,
    parse_pages,
)
from quotemill.queries.inputs import Inputs
from quotemill.sources import html_tables, index_pages
from quotemill.sources.index_pages import CHANGES, CONSTITUENTS


def archive_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each fetched page, read it back, and return its size and checksum."""
    inputs = Inputs(spark, data_dir)
    archive_pages(inputs.zone, inputs.table("index_pages"))
    return archived_pages(inputs.zone).select(
        "page_id",
        "dataset",
        "pull_id",
        F.octet_length("html").cast("long").alias("n_bytes"),
        F.sha2("html", 256).alias("sha256"),
    )


ARCHIVE_DOCUMENTS_SQL = """
SELECT page_id, 'reference/' || page_name || '_page' AS dataset,
    strftime(timezone('UTC', fetched_at), '%Y%m%dT%H%M%SZ') AS pull_id,
    strlen(html) AS n_bytes, sha256(html) AS sha256
FROM index_pages WHERE html IS NOT NULL
"""


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all HTML table cells and their column headers from each page."""
    return html_tables.table_cells(Inputs(spark, data_dir).table("index_pages"))


def _parsed_pages(inputs: Inputs, *page_names: str) -> ParsedPages:
    pages = inputs.table("index_pages").filter(F.col("page_name").isin(*page_names))
    return parse_pages(pages, inputs.warehouse.table("quarantine", "pages").replace)


def parse_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each constituents page into rows, quarantining pages that fail to parse."""
    return index_pages.constituent_rows(
        _parsed_pages(Inputs(spark, data_dir), CONSTITUENTS).lists
    )


def parse_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse additions and removals from changes pages, quarantining invalid pages and dates."""
    return index_pages.change_rows(
        _parsed_pages(Inputs(spark, data_dir), CHANGES).lists
    )


def page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable pages and change rows, and return them with rejection reasons."""
    return _parsed_pages(Inputs(spark, data_dir), CONSTITUENTS, CHANGES).rejects
