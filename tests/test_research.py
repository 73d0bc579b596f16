from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from quotemill.operators.features import MOMENTUM, REVERSAL, Signal, exclude_holdout
from quotemill.operators.placebo import placebo_test
from quotemill.operators.statistics import spread_significance
from quotemill.plans.holdout import HoldoutLedger, evaluate_holdout
from quotemill.plans.study import Study, run_hypothesis_tests
from quotemill.queries import exploration, research
from quotemill.queries.features import HOLDOUT_GATE_SQL
from quotemill.queries.inputs import Inputs
from quotemill.session import materialize
from tests.planted_market import make_synthetic_study
from tests.support import (
    assert_same_table,
    with_failing_column,
    moment,
    collect_sorted_rows,
    run_sql,
    table,
)

FIXED_NOW = moment("2023-04-01 09:00")


@pytest.fixture(scope="module")
def study(spark) -> Study:
    return make_synthetic_study(spark)


def test_detects_synthetic_effect_and_overlap_correction_lowers_t_stat(
    study, warehouse
):
    stats_df = run_hypothesis_tests(study, warehouse)
    momentum = stats_df.where("signal = 'momentum'").first()
    assert momentum.hit_rate > 0.9
    assert 4 < momentum.newey_west_t < momentum.naive_t / 2
    spreads_df = warehouse.table("research", "spreads").read()
    assert spreads_df.where("signal = 'momentum'").count() == momentum.n_dates


def test_t_stats_match_manual_calculation_and_are_null_for_constant_series(spark):
    series = {"short": [1.0, 2.0, 6.0], "flat": [0.1] * 7}
    rows = [
        (name, date(2020, 1, 1) + timedelta(n * n), spread)
        for name, spreads in series.items()
        for n, spread in enumerate(spreads)
    ]
    signals = [
        Signal("short", horizon=2, lookback=1),
        Signal("flat", horizon=30, lookback=1),
    ]
    spreads_df = table(spark, "signal string, date date, spread double", rows)
    flat, short = collect_sorted_rows(
        spread_significance(spreads_df, signals), "signal", "naive_t", "newey_west_t"
    )
    assert flat == ("flat", None, None)
    assert short[1:] == pytest.approx((9 / 14**0.5, 9 / 13**0.5))


def test_exclude_holdout_masks_labels_ending_on_cutoff_and_requires_end_column(spark):
    labels = [("2022-12-29", 0.1, "2022-12-31"), ("2022-12-30", 0.2, "2023-01-01")]
    df = table(
        spark,
        "date date, fwd_2 double, end_2 date",
        [*labels, ("2023-01-01", 0.3, None)],
    )
    assert collect_sorted_rows(exclude_holdout(df)) == [
        labels[0],
        ("2022-12-30", None, None),
    ]
    with pytest.raises(AnalysisException, match="end_2"):
        exclude_holdout(df.drop("end_2"))


def test_holdout_is_evaluated_once_per_signal_and_rejected_runs_read_no_prices(
    study, warehouse
):
    def evaluate(target_study: Study, signal: Signal, flagged: bool = True):
        ledger = HoldoutLedger(warehouse)
        return evaluate_holdout(
            target_study, signal, ledger, FIXED_NOW, flagged=flagged
        ).first()

    failing_study = replace(
        study, aligned=with_failing_column(study.aligned, "adj_close")
    )
    assert evaluate(failing_study, MOMENTUM, flagged=False).outcome == "not_flagged"
    with pytest.raises(Exception, match="broken on purpose"):
        evaluate(failing_study, MOMENTUM)
    assert HoldoutLedger(warehouse).read().count() == 0

    result = evaluate(study, MOMENTUM)
    assert (result.outcome, result.n_dates) == ("evaluated", 65 - 21)
    assert evaluate(failing_study, replace(MOMENTUM, lookback=200))[1:] == (
        "already_used",
        *[None] * 5,
    )
    empty_holdout_study = replace(study, holdout_start=date(2030, 1, 1))
    assert evaluate(empty_holdout_study, REVERSAL)[1:] == ("evaluated", 0, *[None] * 4)
    entries = collect_sorted_rows(
        HoldoutLedger(warehouse).read(), "signal", "mean_spread"
    )
    assert entries == [("momentum", result.mean_spread), ("reversal", None)]


def test_synthetic_effect_exceeds_all_placebos_and_permutations_are_reproducible(study):
    deciles_df = materialize(study.deciles().where("signal = 'momentum'"))
    result = collect_sorted_rows(placebo_test(deciles_df, 30, shuffles=19))
    assert {row[-1] for row in result} == {0.05}
    assert (
        collect_sorted_rows(placebo_test(deciles_df.repartition(5), 30, shuffles=19))
        == result
    )
    assert (
        collect_sorted_rows(placebo_test(deciles_df, 30, shuffles=19, seed=1)) != result
    )


@pytest.mark.parametrize(
    "in_blocks", [False, True], ids=["whole dates", "dates in blocks"]
)
def test_placebo_means_match_uniform_permutation_distribution(
    spark, sample_data, in_blocks
):
    if in_blocks:
        study = Inputs(spark, sample_data).study
        placebo_df = placebo_test(study.deciles(), study.universe_size, block_rows=15)
    else:
        placebo_df = research.placebo_test(spark, sample_data)
    expected_pdf = run_sql(
        f"""
        SELECT signal, count(*) AS n_dates, avg(spread) AS observed,
            sqrt(sum(variance * (1 / n_top + 1 / n_bottom))) / count(*) AS scatter
        FROM ({research.DECILE_SPREAD_SQL}) JOIN (
            SELECT signal, date, var_samp({research.LABEL_SQL}) AS variance
            FROM ({research.SIGNAL_DECILES_SQL}) JOIN ({HOLDOUT_GATE_SQL}) USING (ticker, date)
            GROUP BY signal, date) USING (signal, date)
        GROUP BY signal""",
        sample_data,
    ).to_pandas()
    placebos_by_signal = dict(list(placebo_df.toPandas().groupby("signal")))
    assert (
        set(placebos_by_signal) == set(expected_pdf.signal) == {"momentum", "reversal"}
    )
    for expected in expected_pdf.itertuples():
        actual = placebos_by_signal[expected.signal]
        assert sorted(actual.shuffle_no) == list(range(1, 100))
        assert set(actual.n_dates) == {expected.n_dates}
        np.testing.assert_allclose(actual.observed_mean, expected.observed)
        assert abs(actual.placebo_mean.mean()) < 0.5 * expected.scatter
        assert 0.65 < actual.placebo_mean.std() / expected.scatter < 1.35
        extreme_count = (actual.placebo_mean.abs() >= abs(expected.observed)).sum()
        assert set(actual.p_value) == {(1 + extreme_count) / 100}


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_approx_breakpoints_have_rank_error_within_one_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_pdf = run_sql(research.SIGNAL_DECILES_SQL, data_dir).to_pandas()
    values = {
        key: np.sort(group)
        for key, group in exact_pdf.groupby(["signal", "date"]).signal_value
    }
    approx_pdf = (
        research.approx_decile_breakpoints(spark, data_dir).toPandas().sort_values("k")
    )
    assert len(approx_pdf) == 9 * len(values)
    for key, group in approx_pdf.groupby(["signal", "date"]):
        n = len(values[key])
        quantiles = group.k.to_numpy() / 10
        estimates = group.breakpoint.to_numpy()
        assert set(group.n) == {n} and group.breakpoint.is_monotonic_increasing
        assert np.all(
            values[key].searchsorted(estimates, "left") <= (quantiles + 0.01) * n + 1
        )
        assert np.all(
            values[key].searchsorted(estimates, "right") >= (quantiles - 0.01) * n - 1
        )


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_approx_coverage_is_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(
        """
        SELECT provider, date_trunc('month', date)::DATE AS month, count(*) AS stored_rows,
            count(DISTINCT ticker) AS tickers, count(DISTINCT (ticker, date)) AS bars
        FROM raw_prices GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    approx_df = exploration.approx_monthly_coverage(spark, data_dir)
    actual = approx_df.orderBy("provider", "month").toArrow()
    assert_same_table(actual.select([0, 1, 2]), expected.select([0, 1, 2]))
    for column in ("tickers", "bars"):
        exact_counts = expected[column].to_numpy()
        assert np.all(
            abs(actual[column].to_numpy() - exact_counts)
            <= np.maximum(2, 0.05 * exact_counts)
        )
