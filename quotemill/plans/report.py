"""End-to-end study report: significance tests, backtest, and holdout for qualifying signals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.backtest import FeesAndTaxes, after_tax_returns
from quotemill.operators.placebo import placebo_test
from quotemill.operators.statistics import yearly_stability
from quotemill.plans.backtest import run_backtest
from quotemill.plans.holdout import HoldoutLedger, evaluate_holdout
from quotemill.plans.study import Study, run_hypothesis_tests
from quotemill.session import run_concurrently, materialize_as_parquet
from quotemill.sources.tables import Warehouse

SIGNIFICANT_T = 1.96


def report_hypotheses(
    study: Study,
    warehouse: Warehouse,
    benchmark: str,
    run_time: datetime,
    costs: FeesAndTaxes = FeesAndTaxes(),
) -> DataFrame:
    """Assign each signal a ``verdict`` and write it with the supporting series and statistics.

    The verdict is the first failed check (``not_significant``, ``fails_costs`` or
    ``fails_holdout``), or ``survives`` if all pass. Only signals that pass the first two checks are
    evaluated on the holdout, and only once: later runs reuse the result recorded in the ledger.
    """
    metrics = _pre_holdout_metrics(study, warehouse, benchmark, costs)
    is_significant = F.col("newey_west_t") > SIGNIFICANT_T
    beats_benchmark = F.col("final_equity") > F.col("benchmark_equity")
    candidates = {
        row.signal for row in metrics.filter(is_significant & beats_benchmark).collect()
    }
    ledger = HoldoutLedger(warehouse)
    for signal in study.signals:
        if signal.name in candidates:
            evaluate_holdout(study, signal, ledger, run_time, flagged=True)

    holdout_results = ledger.read().filter(F.col("signal").isin(list(candidates)))
    holdout_results = holdout_results.selectExpr(
        "signal",
        "n_dates AS holdout_dates",
        "mean_spread AS holdout_mean",
        "newey_west_t AS holdout_t",
    )
    verdict = (
        F.when(_fails(is_significant), "not_significant")
        .when(_fails(beats_benchmark), "fails_costs")
        .when(_fails(F.col("holdout_mean") > 0), "fails_holdout")
        .otherwise("survives")
    )
    verdicts = metrics.join(holdout_results, "signal", "left").withColumn(
        "verdict", verdict
    )
    return warehouse.table("research", "verdicts").replace(verdicts)


def _fails(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def _pre_holdout_metrics(
    study: Study, warehouse: Warehouse, benchmark: str, costs: FeesAndTaxes
) -> DataFrame:
    """Compute and write the pre-holdout results, returning one row of metrics per signal."""

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return warehouse.table("research", name).replace(df.hint("rebalance"))

    deciles = materialize_as_parquet(study.deciles(), "deciles")
    statistics, placebos, backtest = run_concurrently(
        warehouse.spark,
        lambda: run_hypothesis_tests(study, warehouse, deciles),
        lambda: write_table("placebos", placebo_test(deciles, study.universe_size)),
        lambda: run_backtest(study, warehouse, benchmark, deciles=deciles),
    )
    yearly_stats = write_table(
        "years", yearly_stability(warehouse.table("research", "spreads").read())
    )
    after_tax = write_table(
        "after_tax", after_tax_returns(backtest.returns, backtest.holdings, costs)
    )
    summaries = [
        statistics.select("signal", "n_dates", "mean_spread", "newey_west_t"),
        yearly_stats.groupBy("signal").agg(
            F.count("*").alias("years"),
            F.count_if(F.col("mean_spread") > 0).alias("positive_years"),
        ),
        placebos.groupBy("signal").agg(F.max("p_value").alias("p_value")),
        after_tax.groupBy("signal").agg(
            F.max_by("after_tax_equity", "date").alias("final_equity"),
            F.max_by("benchmark_equity", "date").alias("benchmark_equity"),
        ),
    ]
    signal_names = F.explode(F.lit([signal.name for signal in study.signals]))
    metrics = warehouse.spark.range(1).select(signal_names.alias("signal"))
    for summary in summaries:
        metrics = metrics.join(summary, "signal", "left")
    return write_table(
        "evidence", metrics.fillna(0, ["n_dates", "years", "positive_years"])
    )
