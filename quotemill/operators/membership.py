"""Point-in-time index membership, rebuilt from the current constituents and the change log.

Backtesting on current members alone introduces survivorship bias, because failed companies are
missing. Membership is therefore stored as intervals ``[start_date, end_date)``, where a null
bound is unknown or open-ended. Gaps in the log are flagged in the interval's ``note``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.text import normalize_ticker
from quotemill.operators.skew import repeat_rows
from quotemill.schemas import union_all

# Notes for uncertain intervals, keyed by kind. Kinds 'closed', 'open' and 'unlogged' have none.
NOTES = {
    "before_log": "member before the change log begins",
    "renamed": (
        "added, never removed, yet not in the current list — likely a ticker rename; "
        "end date unknown"
    ),
    "readded": (
        "in the current list but the last logged event is a removal — re-addition not logged; "
        "start date unknown"
    ),
}

# SQL expressions (start, end, copies) per interval kind, applied to ``_daily_event_states`` rows.
_INTERVAL_RULES = {
    "closed": ("was_member_since", "date", "leaves"),
    "before_log": ("NULL", "date", "removes - int(leaves)"),
    "open": ("member_since", "NULL", "is_last AND is_member AND is_listed"),
    "renamed": ("member_since", "NULL", "is_last AND is_member AND NOT is_listed"),
    "readded": (
        "NULL",
        "NULL",
        "is_last AND NOT is_member AND removes > 0 AND is_listed",
    ),
    "unlogged": ("NULL", "NULL", "is_last AND date IS NULL"),
}


def current_tickers(constituents: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers in a constituent snapshot."""
    return constituents.select("ticker").dropna().distinct()


def current_sectors(constituents: DataFrame) -> DataFrame:
    """Return one sector per ticker in a snapshot, taking the minimum if there are several."""
    valid_rows = constituents.filter(F.col("ticker").isNotNull())
    return valid_rows.groupBy("ticker").agg(F.min("gics_sector").alias("gics_sector"))


def change_events(changes: DataFrame) -> DataFrame:
    """Unpivot the change log into ``add`` and ``remove`` events, dropping null tickers."""
    event_structs = [
        F.struct(
            normalize_ticker(f"{prefix}_ticker").alias("ticker"),
            F.lit(kind).alias("kind"),
            F.col(f"{prefix}_security").alias("security"),
        )
        for prefix, kind in (("added", "add"), ("removed", "remove"))
    ]
    return (
        changes.select("date", "reason", F.inline(F.array(*event_structs)))
        .filter(F.col("ticker").isNotNull())
        .select("ticker", "date", "kind", "security", "reason")
    )


def _daily_event_states(events: DataFrame) -> DataFrame:
    """Aggregate events per ticker and date, with the membership state before and after each date.

    Removes are applied before adds, so a ticker ends an event date as a member if and only if that
    date has an add. This reduces event replay to lookups of the previous row, and allows duplicate
    events to be aggregated before the window. An undated event of kind ``listed`` marks a ticker
    as a current constituent.
    """
    over_clause = "OVER (PARTITION BY ticker ORDER BY date)"
    return (
        events.groupBy("ticker", "date")
        .agg(
            F.expr("count_if(kind = 'add') AS adds"),
            F.expr("count_if(kind = 'remove') AS removes"),
        )
        .selectExpr(
            "*",
            "adds > 0 AS is_member",
            f"lag(adds > 0, 1, false) {over_clause} AS was_member",
            f"lead(date) {over_clause} IS NULL AS is_last",
            f"bool_or(date IS NULL) {over_clause} AS is_listed",
        )
        .selectExpr(
            "*",
            "was_member AND removes > 0 AS leaves",
            "is_member AND (removes > 0 OR NOT was_member) AS joins",
        )
        .selectExpr("*", f"max(if(joins, date, NULL)) {over_clause} AS member_since")
        .selectExpr("*", f"lag(member_since) {over_clause} AS was_member_since")
    )


def distinct_intervals(constituents: DataFrame, events: DataFrame) -> DataFrame:
    """Build distinct membership intervals, with the number of ``copies`` implied by the log.

    Use this form for joins: a ticker has at most a few rows per event date.
    A ticker's intervals can overlap when their start date is unknown.
    """
    listed = constituents.filter("ticker IS NOT NULL").selectExpr(
        "ticker", "'listed' AS kind"
    )
    stack_args = ", ".join(
        f"date({start}), date({end}), '{kind}', bigint({copies})"
        for kind, (start, end, copies) in _INTERVAL_RULES.items()
    )
    notes_map = F.create_map(
        *(F.lit(text) for entry in NOTES.items() for text in entry)
    )
    return (
        _daily_event_states(union_all([events, listed]))
        .selectExpr(
            "ticker",
            f"stack({len(_INTERVAL_RULES)}, {stack_args}) AS (start_date, end_date, kind, copies)",
        )
        .filter("copies > 0")
        .withColumn("note", notes_map[F.col("kind")])
    )


def membership_intervals(constituents: DataFrame, events: DataFrame) -> DataFrame:
    """Build all membership intervals, including duplicates, numbered chronologically per ticker."""
    window = Window.partitionBy("ticker").orderBy(
        F.asc_nulls_first("start_date"), F.asc_nulls_last("end_date")
    )
    intervals = distinct_intervals(constituents, events).withColumn(
        "earlier", F.sum("copies").over(window) - F.col("copies")
    )
    seq_no = (F.col("earlier") + F.col("copy_no")).cast("int").alias("interval_no")
    return repeat_rows(intervals).select(
        "ticker", seq_no, "start_date", "end_date", "kind", "note"
    )


def static_membership(tickers: DataFrame) -> DataFrame:
    """Build unbounded intervals for a fixed universe, so every ticker is a member on every date."""
    return current_tickers(tickers).selectExpr(
        "ticker",
        "date(NULL) AS start_date",
        "date(NULL) AS end_date",
        "string(NULL) AS note",
    )


def redundant_adds(events: DataFrame) -> DataFrame:
    """Find add events ignored because the ticker was already a member, a sign of ticker reuse."""
    n_ignored = "adds - int(joins) AS copies"
    states = _daily_event_states(events).selectExpr(
        "ticker", "date", "member_since", n_ignored
    )
    return repeat_rows(states).drop("copy_no")


def membership_uncertainty(intervals: DataFrame) -> DataFrame:
    """Compute the count and share of ``distinct_intervals`` by kind, including duplicates."""
    total = intervals.select(F.sum("copies")).scalar()
    return (
        intervals.groupBy("kind", F.col("note").isNotNull().alias("uncertain"))
        .agg(
            F.sum("copies").alias("intervals"),
            F.count_distinct("ticker").alias("tickers"),
        )
        .withColumn("share", F.col("intervals") / total)
    )
