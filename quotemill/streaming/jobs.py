"""Streaming jobs that update downstream tables as new pulls arrive in the landing zone.

No job uses an event-time watermark. A stock split restates a ticker's whole history and a backlog
can arrive weeks late, so late rows must never be dropped. State still stays small: one entry per
ticker, or per provider and day. Price bars are stored in a table, not in streaming state.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.audit import daily_health
from quotemill.plans.silver import SilverPrices
from quotemill.schemas import DATE, DOUBLE, LONG, PULL_KEY, STRING, fields
from quotemill.sources.landing import (
    INGEST_LOG,
    PRICES,
    Dataset,
    LandingZone,
    RawSource,
)
from quotemill.sources.tables import VersionedTable, Warehouse
from quotemill.streaming.sinks import append_to_files, keep_totals

_WATERMARK_FIELDS = fields(
    ticker=STRING, last_date=DATE, last_pull=STRING, rows_seen=LONG
)
_PROVIDER_HEALTH_FIELDS = fields(
    provider=STRING,
    day=DATE,
    outcomes=LONG,
    n_ok=LONG,
    n_error=LONG,
    n_empty=LONG,
    bars=LONG,
    error_share=DOUBLE,
)


def forward_new_pulls(
    source: LandingZone,
    target: LandingZone,
    dataset: Dataset,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stream each new landing file to ``target`` exactly once, with the same partition layout.

    The stream must be the only writer of that dataset in the target.
    """
    stream_df = source.stream(dataset, traced=True)
    return append_to_files(
        stream_df, target.path(dataset), checkpoint_path, every, PULL_KEY
    )


def apply_corrections(
    source: RawSource, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming bars into the silver table, replacing a bar only with a newer version."""
    checkpoint_path = warehouse.progress_path("corrections")
    return SilverPrices(warehouse).follow(source.stream(PRICES), checkpoint_path, every)


def high_water_marks(warehouse: Warehouse) -> VersionedTable:
    """Return the table of each ticker's latest date and pull, to plan refreshes without a scan."""
    return warehouse.table("monitoring", "high_water_marks", _WATERMARK_FIELDS)


def track_high_water_marks(
    source: RawSource, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep ``high_water_marks`` up to date. Late rows are counted but never move a mark back."""
    marks = source.stream(PRICES).groupBy("ticker")
    marks = marks.agg(
        F.max("date").alias("last_date"),
        F.max("pull_id").alias("last_pull"),
        F.count("*").alias("rows_seen"),
    )
    checkpoint_path = warehouse.progress_path("high_water_marks")
    return keep_totals(
        marks, high_water_marks(warehouse), ["ticker"], checkpoint_path, every
    )


def ingest_health(warehouse: Warehouse) -> VersionedTable:
    """Return the table of price fetch outcomes per provider and day.

    A rising error rate indicates a broken source.
    """
    return warehouse.table("monitoring", "ingest_health", _PROVIDER_HEALTH_FIELDS)


def watch_ingest_health(
    source: RawSource, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep ``ingest_health`` up to date. Late log rows count toward their event date."""
    health_df = daily_health(source.stream(INGEST_LOG))
    checkpoint_path = warehouse.progress_path("ingest_health")
    return keep_totals(
        health_df, ingest_health(warehouse), ["provider", "day"], checkpoint_path, every
    )
