"""Statistics for spread time series.

A series has one row per session regardless of universe size, so the cost of exact medians and
full-series windows is bounded by the number of trading sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.expressions import sum_of
from quotemill.operators.features import SESSIONS_PER_YEAR, Signal, signal_horizon

SESSIONS_PER_QUARTER = 63


def _hit_rate(spread: Column) -> Column:
    return F.avg((spread > 0).cast("double"))


def _summary_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_dates"),
        F.avg("spread").alias("mean_spread"),
        F.median("spread").alias("median_spread"),
        _hit_rate(F.col("spread")).alias("hit_rate"),
    ]


def spread_summary(spreads: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute count, mean, median and hit rate (spread > 0) per signal and ``group_cols``."""
    return spreads.groupBy("signal", *group_cols).agg(*_summary_aggregates())


def yearly_stability(spreads: DataFrame) -> DataFrame:
    """Compute ``spread_summary`` per calendar year of the formation date."""
    return spread_summary(spreads, F.year("date").alias("year"))


def spread_significance(spreads: DataFrame, signals: Sequence[Signal]) -> DataFrame:
    """Compute ``horizon_significance`` for spreads measured over each signal's own horizon."""
    max_horizon = max(signal.horizon for signal in signals)
    return horizon_significance(
        spreads.withColumn("horizon", signal_horizon(signals)), max_horizon
    )


def horizon_significance(spreads: DataFrame, max_horizon: int) -> DataFrame:
    """Compute ``spread_summary`` per ``horizon``, plus t-statistics (null for a constant series).

    Labels of nearby dates overlap, which inflates ``naive_t``. ``newey_west_t`` corrects for this
    autocorrelation with Bartlett weights over ``horizon - 1`` lags (Newey and West, 1987).
    """
    series_window = Window.partitionBy("signal", "horizon")
    deviation = F.col("deviation")
    weighted_lags = [
        F.expr(
            f"2 * greatest(1 - {lag} / horizon, 0)"
            f" * lag(deviation, {lag}, 0) OVER (PARTITION BY signal, horizon ORDER BY date)"
        )
        for lag in range(1, max_horizon)
    ]

    def t_statistic(variance_term: Column) -> Column:
        standard_error = F.sqrt(F.avg(variance_term) / F.count("*"))
        return F.when(
            F.min("spread") < F.max("spread"),
            F.try_divide(F.avg("spread"), standard_error),
        )

    return (
        spreads.withColumn(
            "deviation", F.col("spread") - F.avg("spread").over(series_window)
        )
        .withColumn("with_echoes", sum_of([deviation, *weighted_lags]))
        .groupBy("signal", "horizon")
        .agg(
            *_summary_aggregates(),
            t_statistic(deviation * deviation).alias("naive_t"),
            t_statistic(deviation * F.col("with_echoes")).alias("newey_west_t"),
        )
    )


def walk_forward(
    spreads: DataFrame,
    signals: Sequence[Signal],
    train_size: int = SESSIONS_PER_YEAR,
    test_size: int = SESSIONS_PER_QUARTER,
) -> DataFrame:
    """Compare rolling windows of ``train_size`` spreads with the next ``test_size`` spreads.

    A gap of one horizon separates the two, so training labels cannot leak into the test window.
    """
    row_index = F.row_number().over(Window.partitionBy("signal").orderBy("date")) - 1
    last_fold = (F.floor(F.col("index") / test_size) + 1).cast("int")
    fold_offset = F.col("index") - (F.col("fold") - 1) * test_size
    in_train = fold_offset < train_size
    in_test = (fold_offset - train_size - signal_horizon(signals)).between(
        0, test_size - 1
    )
    train_date = F.when(in_train, F.col("date"))
    test_date = F.when(in_test, F.col("date"))
    test_spread = F.when(in_test, F.col("spread"))
    return (
        spreads.withColumn("index", row_index)
        .withColumn("fold", F.explode(F.sequence(F.lit(1), last_fold)))
        .groupBy("signal", "fold")
        .agg(
            F.min(train_date).alias("train_start"),
            F.max(train_date).alias("train_end"),
            F.min(test_date).alias("test_start"),
            F.max(test_date).alias("test_end"),
            F.count(test_date).alias("n_test"),
            F.avg(F.when(in_train, F.col("spread"))).alias("train_mean"),
            F.avg(test_spread).alias("test_mean"),
            F.median(test_spread).alias("test_median"),
            _hit_rate(test_spread).alias("test_hit_rate"),
        )
        .filter(F.col("n_test") > 0)
    )


def membership_bias(point_in_time: DataFrame, current_list: DataFrame) -> DataFrame:
    """Measure the bias in mean spread from using current instead of point-in-time membership."""
    current_spreads = current_list.select(
        "signal", "date", F.col("spread").alias("current_list_spread")
    )
    return (
        point_in_time.join(current_spreads, ["signal", "date"])
        .groupBy("signal")
        .agg(
            F.count("*").alias("n_dates"),
            F.avg("spread").alias("point_in_time_mean"),
            F.avg("current_list_spread").alias("current_list_mean"),
        )
        .withColumn("bias", F.col("current_list_mean") - F.col("point_in_time_mean"))
    )
