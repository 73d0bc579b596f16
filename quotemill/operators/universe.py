"""Query point-in-time index membership and the price coverage of index members."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import in_date_range
from quotemill.operators.calendar import broadcast_dates, filter_valid_bars
from quotemill.operators.membership import NOTES
from quotemill.schemas import union_all
from quotemill.session import materialize

# Default start date for price history; a run can override it.
HISTORY_START = date(2004, 1, 1)


class NoMembershipError(LookupError):
    """Raised when a job requires index membership but the table is empty."""


def _covers_date() -> Column:
    return in_date_range(F.col("date"), F.col("start_date"), F.col("end_date"))


def active_since(membership: DataFrame, since: date = HISTORY_START) -> DataFrame:
    """Return tickers that were members at any time after ``since``, with an ``is_current`` flag."""
    is_open = F.col("end_date").isNull()
    is_current = is_open & ~F.col("note").eqNullSafe(NOTES["renamed"])
    return (
        membership.filter(is_open | (F.col("end_date") > F.lit(since)))
        .groupBy("ticker")
        .agg(F.bool_or(is_current).alias("is_current"))
    )


def universe_tickers(membership: DataFrame, since: date = HISTORY_START) -> DataFrame:
    """Return the tickers to fetch. Like ``active_since``, but raises if membership is empty."""
    membership = materialize(membership.select("ticker", "end_date", "note"))
    if membership.isEmpty():
        raise NoMembershipError(
            "there is no index membership yet; ingest the universe first"
        )
    return active_since(membership, since)


def filter_by_membership(df: DataFrame, membership: DataFrame) -> DataFrame:
    """Keep rows whose ticker was a member on that date. Overlapping intervals add no duplicates."""
    intervals = membership.select(
        F.col("ticker").alias("member"), "start_date", "end_date"
    )
    return df.join(
        intervals, (F.col("ticker") == F.col("member")) & _covers_date(), "left_semi"
    )


def _split_intervals_by_year(intervals: DataFrame, dates: DataFrame) -> DataFrame:
    """Split each interval into one bounded interval per ``year``, within the years of ``dates``."""
    years = dates.select(F.year("date").alias("year"))
    first_year = F.greatest(F.year("start_date"), years.select(F.min("year")).scalar())
    last_year = F.least(F.year("end_date"), years.select(F.max("year")).scalar())
    year_start = F.make_date("year", F.lit(1), F.lit(1))
    return (
        intervals.withColumns({"first_year": first_year, "last_year": last_year})
        .filter(F.col("first_year") <= F.col("last_year"))
        .select(
            *intervals.columns,
            F.explode(F.sequence("first_year", "last_year")).alias("year"),
        )
        .withColumn("start_date", F.greatest("start_date", year_start))
        .withColumn("end_date", F.least("end_date", F.add_months(year_start, 12)))
    )


def members_on(membership: DataFrame, dates: DataFrame) -> DataFrame:
    """Return each date's members, flagged ``certain`` if a covering interval has no note."""
    yearly_intervals = _split_intervals_by_year(
        membership.select("ticker", "start_date", "end_date", "note"), dates
    )
    return (
        yearly_intervals.join(
            broadcast_dates(dates), (F.col("year") == F.year("date")) & _covers_date()
        )
        .groupBy("date", "ticker")
        .agg(F.bool_or(F.col("note").isNull()).alias("certain"))
    )


def _member_count_deltas(membership: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return ``members`` and ``certain`` deltas (+1 entry, -1 exit) per year, ticker and date."""
    boundary_events = F.array(
        F.struct(F.col("start_date").alias("date"), F.lit(1).alias("step")),
        F.struct(F.col("end_date").alias("date"), F.lit(-1).alias("step")),
    )
    ticker_year_window = Window.partitionBy("ticker", "year").orderBy("date")

    def membership_delta(col_name: str) -> Column:
        active_intervals = F.sum(col_name).over(ticker_year_window)
        return (
            (active_intervals > 0).cast("int")
            - (active_intervals > F.col(col_name)).cast("int")
        ).alias(col_name)

    return (
        _split_intervals_by_year(
            membership.select("ticker", "start_date", "end_date", "note"), sessions
        )
        .select("ticker", "year", "note", F.inline(boundary_events))
        .groupBy("ticker", "year", "date")
        .agg(
            F.sum("step").alias("members"),
            F.sum(F.when(F.col("note").isNull(), F.col("step")).otherwise(0)).alias(
                "certain"
            ),
        )
        .select(
            "year", "date", membership_delta("members"), membership_delta("certain")
        )
    )


def daily_member_coverage(
    membership: DataFrame, prices: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Count index members, uncertain members and members with a valid price per session.

    Member counts are a running sum of entries and exits, which avoids exploding intervals by day.
    """
    date_cols = [F.year("date").alias("year"), "date"]
    member_bars = filter_by_membership(filter_valid_bars(prices, sessions), membership)
    count_inputs = [
        _member_count_deltas(membership, sessions),
        member_bars.select(*date_cols, F.lit(1).alias("priced")),
        sessions.select(*date_cols, F.lit(1).alias("session")),
    ]
    year_window = Window.partitionBy("year").orderBy("date")
    return (
        union_all(count_inputs)
        .fillna(0)
        .groupBy("year", "date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("members", "certain", "priced", "session")
            )
        )
        .withColumns(
            {name: F.sum(name).over(year_window) for name in ("members", "certain")}
        )
        .filter(F.col("session") > 0)
        .select(
            "date",
            "members",
            (F.col("members") - F.col("certain")).alias("uncertain"),
            "priced",
            F.try_divide("priced", "members").alias("coverage"),
        )
    )


def survivorship_gap(universe: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Count ``active_since`` members without price data, by cohort: current, former and all."""
    priced_tickers = (
        raw_prices.select("ticker").distinct().withColumn("held", F.lit(True))
    )
    cohorts = {
        "current": F.col("is_current"),
        "former": ~F.col("is_current"),
        "all": F.lit(True),
    }
    counts = [
        F.struct(
            F.lit(cohort).alias("cohort"),
            F.count_if(in_cohort).alias("members"),
            F.count_if(in_cohort & F.col("held")).alias("with_data"),
        )
        for cohort, in_cohort in cohorts.items()
    ]
    return (
        universe.join(priced_tickers, "ticker", "left")
        .agg(F.array(*counts).alias("cohorts"))
        .select(F.inline("cohorts"))
        .withColumn("without_data", F.col("members") - F.col("with_data"))
        .withColumn("missing_share", F.try_divide("without_data", "members"))
    )
