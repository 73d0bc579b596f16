"""Cross-sectional ranks, decile spreads and portfolio sorts.

A *panel* has one row per member and date, with a column per signal and its label. Wherever a
function takes ``universe_size``, that is an upper bound on the number of tickers per date;
without it the ranking assumes that a date may be too large for one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.calendar import ticker_window
from quotemill.operators.features import Signal
from quotemill.operators.ranking import percent_rank, quantile_group, with_rank
from quotemill.session import task_count

DECILES = 10


def _unpivot_signals(
    panel: DataFrame,
    signals: Sequence[Signal],
    shared: Sequence[str],
    suffixes: Sequence[str],
) -> DataFrame:
    structs = [
        F.struct(
            F.lit(signal.name).alias("signal"),
            "date",
            "ticker",
            F.col(signal.name).alias("signal_value"),
            F.col(signal.label).alias("label"),
            *(F.col(f"{signal.name}_{suffix}").alias(suffix) for suffix in suffixes),
        )
        for signal in signals
    ]
    return panel.select(F.inline(F.array(*structs)), *shared).filter(
        "signal_value IS NOT NULL"
    )


def signal_rows(
    panel: DataFrame, signals: Sequence[Signal], *keep_cols: str
) -> DataFrame:
    """Unpivot a panel to ``signal``, ``signal_value`` and ``label``, dropping null signals."""
    return _unpivot_signals(panel, signals, shared=keep_cols, suffixes=())


def signal_deciles(df: DataFrame, universe_size: int | None = None) -> DataFrame:
    """Add ``decile`` and ``pct_rank`` per signal and date to the output of ``signal_rows``."""
    ranked = with_rank(df, ["signal", "date"], "signal_value", universe_size)
    rank_exprs = {"decile": quantile_group(DECILES), "pct_rank": percent_rank()}
    return ranked.withColumns(rank_exprs).drop("rank")


def with_signal_ranks(
    panel: DataFrame,
    signals: Sequence[Signal],
    universe_size: int | None = None,
    *,
    ties: Sequence[str] = ("ticker",),
    by_ticker: bool = False,
) -> DataFrame:
    """Add ``<signal>_decile`` and ``<signal>_pct_rank`` to a panel; null signals get null ranks.

    Set ``by_ticker`` to avoid shuffling a wide panel that is partitioned by ticker: only the
    signal columns are shuffled for ranking, and the ranks are joined back.
    """
    signal_names = [signal.name for signal in signals]
    fields = {field: F.col("rank")[field] for field in ("below", "size")}
    fields["decile"] = quantile_group(DECILES)
    rank_cols = [f"_{name}_{field}" for name in signal_names for field in fields]
    ranked = panel
    for name in signal_names:
        ranked = with_rank(ranked, ["date"], name, universe_size, ties)
        ranked = ranked.withColumns(
            {f"_{name}_{field}": value for field, value in fields.items()}
        )
    if by_ticker:
        ranked = _attach_columns_by_ticker(panel, ranked, rank_cols)
    for name in signal_names:
        rank = F.struct(*(F.col(f"_{name}_{field}").alias(field) for field in fields))
        ranked = ranked.withColumn("rank", rank).withColumns(
            {f"{name}_decile": F.col("rank.decile"), f"{name}_pct_rank": percent_rank()}
        )
    return ranked.drop("rank", *rank_cols)


def _attach_columns_by_ticker(
    panel: DataFrame, source: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` to the panel from ``source``, which must have the same tickers and dates.

    Joining on both keys would shuffle the panel. Instead, the values are collected into one array
    per ticker, bounded by the calendar length, and looked up by row number.
    """
    repartitioned = source.repartition(task_count(panel.sparkSession), "ticker")
    history = F.sort_array(F.collect_list(F.struct("date", *columns))).alias("_history")
    return (
        panel.withColumn("_row", F.row_number().over(ticker_window()))
        .join(repartitioned.groupBy("ticker").agg(history).hint("merge"), "ticker")
        .withColumn("_own", F.element_at("_history", F.col("_row")))
        .select(*panel.columns, *(F.col("_own")[name].alias(name) for name in columns))
    )


def unpivot_signal_ranks(panel: DataFrame, signals: Sequence[Signal]) -> DataFrame:
    """Unpivot an already ranked panel to the ``signal_deciles`` format without a shuffle."""
    return _unpivot_signals(panel, signals, shared=(), suffixes=("decile", "pct_rank"))


def _compute_spread(
    df: DataFrame, group_cols: Sequence[str], top_decile: Column
) -> DataFrame:
    top_label = F.when(F.col("decile") == top_decile, F.col("label"))
    bottom_label = F.when(F.col("decile") == 1, F.col("label"))
    return (
        df.groupBy(*group_cols)
        .agg(
            F.count(top_label).alias("n_top"),
            F.count(bottom_label).alias("n_bottom"),
            F.avg(top_label).alias("top_return"),
            F.avg(bottom_label).alias("bottom_return"),
        )
        .withColumn("spread", F.col("top_return") - F.col("bottom_return"))
        .filter(F.col("spread").isNotNull())
    )


def decile_spread(deciles: DataFrame) -> DataFrame:
    """Compute the top decile's mean label minus the bottom decile's, per signal and date.

    The difference cancels out the market return. Dates where either decile has no labels are
    dropped.
    """
    return _compute_spread(deciles, ["signal", "date"], F.lit(DECILES))


def decile_returns(deciles: DataFrame) -> DataFrame:
    """Compute each decile's mean label, weighting dates equally.

    A real effect increases across the deciles. One that appears only in the extreme deciles may
    be driven by a few outliers.
    """
    return (
        deciles.filter(F.col("label").isNotNull())
        .groupBy("signal", "decile", "date")
        .agg(F.count("*").alias("labels"), F.avg("label").alias("mean_label"))
        .groupBy("signal", "decile")
        .agg(*_mean_over_dates())
    )


def _mean_over_dates() -> list[Column]:
    return [
        F.count("*").alias("n_dates"),
        F.sum("labels").alias("n_labels"),
        F.avg("mean_label").alias("mean_return"),
    ]


def horizon_spreads(deciles: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Compute ``decile_spread`` per ``horizon``. Each horizon requires a ``fwd_<h>`` column."""
    labels = [F.expr(f"struct({h} AS horizon, fwd_{h} AS label)") for h in horizons]
    extreme_deciles = deciles.filter(F.col("decile").isin(1, DECILES))
    unpivoted = extreme_deciles.select(
        "signal", "date", "decile", F.inline(F.array(*labels))
    )
    return _compute_spread(unpivoted, ["signal", "horizon", "date"], F.lit(DECILES))


def top_bottom_spread(
    df: DataFrame, *group_cols: str, universe_size: int | None = None
) -> DataFrame:
    """Compute ``decile_spread`` from the output of ``signal_rows``, allowing for small groups.

    Deciles are assigned per signal, date and ``group_cols``. For groups of two to nine tickers,
    the spread compares the highest-ranked ticker with the lowest-ranked.
    """
    partition_cols = ["signal", "date", *group_cols]
    deciles = (
        with_rank(df, partition_cols, "signal_value", universe_size)
        .filter(F.col("rank.size") >= 2)
        .withColumn("decile", quantile_group(DECILES))
    )
    return _compute_spread(
        deciles, partition_cols, F.least("rank.size", F.lit(DECILES))
    )


def sector_spread(
    df: DataFrame, sectors: DataFrame, universe_size: int | None = None
) -> DataFrame:
    """Compute ``top_bottom_spread`` within each sector, excluding tickers without a sector."""
    with_sector = df.join(sectors.dropna(subset="gics_sector"), "ticker")
    return top_bottom_spread(with_sector, "gics_sector", universe_size=universe_size)


def combined_signal(
    panel: DataFrame, signals: Sequence[Signal], universe_size: int | None = None
) -> DataFrame:
    """Return the mean percent rank across signals as ``score``, along with its ``decile``.

    Ranks are summed as integers so that floating-point error cannot break ties.
    """
    df = panel.dropna(subset=[signal.name for signal in signals]).withColumn(
        "beaten", F.lit(0)
    )
    for signal in signals:
        ranked = with_rank(df, ["date"], signal.name, universe_size)
        df = ranked.withColumn("beaten", F.col("beaten") + F.col("rank.below"))
    max_rank_sum = len(signals) * F.greatest(F.col("rank.size") - 1, F.lit(1))
    return with_rank(df, ["date"], "beaten", universe_size).select(
        "date",
        "ticker",
        (F.col("beaten") / max_rank_sum).alias("score"),
        quantile_group(DECILES).alias("decile"),
    )


def double_sort_returns(
    panel: DataFrame,
    given: Signal,
    tested: Signal,
    n_groups: int = 3,
    universe_size: int | None = None,
) -> DataFrame:
    """Compute the mean label of ``tested`` for each cell of a dependent double sort.

    Tickers are sorted by ``given``, then by ``tested`` within each group. Only dates with enough
    tickers to fill every cell are included, and those dates are weighted equally.
    """
    outer_col = f"{given.name}_group"
    inner_col = f"{tested.name}_group"
    complete_rows = panel.dropna(subset=[given.name, tested.name])
    first_sort = (
        with_rank(complete_rows, ["date"], given.name, universe_size)
        .filter(F.col("rank.size") >= n_groups * n_groups)
        .withColumn(outer_col, quantile_group(n_groups))
    )
    return (
        with_rank(first_sort, ["date", outer_col], tested.name, universe_size)
        .filter(F.col(tested.label).isNotNull())
        .groupBy("date", outer_col, quantile_group(n_groups).alias(inner_col))
        .agg(F.count("*").alias("labels"), F.avg(tested.label).alias("mean_label"))
        .groupBy(outer_col, inner_col)
        .agg(*_mean_over_dates())
    )


def approx_decile_breakpoints(df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the nine decile breakpoints per signal and date from the output of ``signal_rows``.

    The relative rank error is at most ``1 / accuracy``. Each task emits one small quantile sketch
    per signal and date, which avoids sorting or ranking the rows.
    """
    quantiles = [k / DECILES for k in range(1, DECILES)]
    boundaries = F.percentile_approx("signal_value", quantiles, accuracy)
    return (
        df.groupBy("signal", "date")
        .agg(F.count("*").alias("n"), boundaries.alias("boundaries"))
        .select(
            "signal",
            "date",
            "n",
            F.posexplode("boundaries").alias("index", "breakpoint"),
        )
        .select("signal", "date", (F.col("index") + 1).alias("k"), "n", "breakpoint")
    )
