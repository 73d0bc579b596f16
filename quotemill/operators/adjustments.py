"""Dividend and split adjustments for historical prices.

Bars and corporate actions are unioned into one timeline per ticker and processed with running
aggregates, which avoids joining each bar to all of its ticker's actions. Inputs must contain only
current record versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import utc_date
from quotemill.schemas import BAR_KEY, union_all
from quotemill.session import task_count

ADJ_CLOSE_TOLERANCE = 0.001


def _with_factors(prices: DataFrame, actions: DataFrame) -> DataFrame:
    bars = prices.filter(F.col("close") > 0).withColumn("is_bar", F.lit(True))
    events = actions.select(
        *BAR_KEY, "action_type", "value", F.lit(False).alias("is_bar")
    )
    # In descending order, an action sorts just after its same-day bar, so it uses only earlier
    # closes and adjusts only earlier bars. Both window computations share one sort.
    desc_window = Window.partitionBy("ticker").orderBy(F.desc("date"), F.desc("is_bar"))
    cumulative_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    action_type = F.col("action_type")
    value = F.col("value")
    prev_close = F.col("previous_close")
    multipliers = {
        "dividend_factor": F.when(
            (action_type == "dividend") & (value < prev_close), 1 - value / prev_close
        ),
        "split_factor": F.when(action_type == "split", value),
    }
    factors = {
        name: F.coalesce(F.product(multiplier).over(cumulative_window), F.lit(1.0))
        for name, multiplier in multipliers.items()
    }
    return (
        union_all([bars, events])
        # This data compresses so well that size-based partitions would hold millions of rows.
        .repartition(task_count(prices.sparkSession), "ticker")
        .withColumn(
            "previous_close", F.expr("lead(close) IGNORE NULLS").over(desc_window)
        )
        .withColumns(factors)
        .filter("is_bar")
        .withColumn("derived_adj_close", F.col("close") * F.col("dividend_factor"))
    )


def adjustment_factors(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute cumulative factors from all later actions for each bar with a positive close.

    The input ``close`` is already split-adjusted. The dividend factor converts it to a total-return
    price, and the split factor converts it back to the originally quoted price.
    """
    return _with_factors(prices, actions).select(
        *BAR_KEY,
        "dividend_factor",
        "split_factor",
        "derived_adj_close",
        (F.col("close") * F.col("split_factor")).alias("unadjusted_close"),
    )


def find_adj_close_mismatches(
    prices: DataFrame, actions: DataFrame, tolerance: float = ADJ_CLOSE_TOLERANCE
) -> DataFrame:
    """Return bars whose ``adj_close`` differs from the value derived from known dividends."""
    relative_diff = (F.try_divide("adj_close", "derived_adj_close") - 1).alias("gap")
    return (
        _with_factors(prices, actions)
        .select(*BAR_KEY, "adj_close", "derived_adj_close", relative_diff, "pull_id")
        .filter(F.abs("gap") > tolerance)
    )


def find_stale_split_history(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Return splits with earlier bars last fetched before the split, and so not adjusted for it."""
    splits = actions.filter(F.col("action_type") == "split").select(
        *BAR_KEY, F.col("value").alias("ratio")
    )
    # Emit two events per bar: one counts it as earlier for any split after its date, the other
    # as stale for any split after both its date and its fetch date.
    bar_events = F.array(
        F.struct(
            "date", F.lit(1).alias("earlier"), F.lit(None).cast("date").alias("stale")
        ),
        F.struct(
            F.greatest("date", utc_date("pulled_at")).alias("date"),
            F.lit(0).alias("earlier"),
            F.col("date").alias("stale"),
        ),
    )
    bars = prices.join(splits, "ticker", "left_semi").select(
        "ticker", F.inline(bar_events)
    )
    splits_first_window = Window.partitionBy("ticker").orderBy(
        "date", F.asc_nulls_last("ratio")
    )
    cumulative_window = splits_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        union_all([bars, splits])
        .select(
            "ticker",
            F.col("date").alias("split_date"),
            "ratio",
            F.sum("earlier").over(cumulative_window).alias("earlier_bars"),
            F.count("stale").over(cumulative_window).alias("stale_bars"),
            F.min("stale").over(cumulative_window).alias("first_stale"),
            F.max("stale").over(cumulative_window).alias("last_stale"),
        )
        .filter(F.col("ratio").isNotNull() & (F.col("stale_bars") > 0))
    )
