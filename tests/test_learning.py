from __future__ import annotations

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest

from quotemill.operators.features import MOMENTUM, REVERSAL
from quotemill.operators.learning import fit_monthly_weights, within_date_covariance
from quotemill.queries import research
from quotemill.queries.features import HOLDOUT_GATE_SQL
from tests.support import assert_same_table, collect_sorted_rows, run_sql, table

START = date(2022, 7, 1)


def mean_rank_correlation(pdf: pd.DataFrame, column: str) -> float:
    labelled_pdf = pdf.dropna(subset="fwd_5")
    date_groups = [
        group for _, group in labelled_pdf.groupby("date") if len(group) >= 10
    ]
    return np.mean(
        [group[column].rank().corr(group.fwd_5.rank()) for group in date_groups]
    )


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_monthly_weights_match_per_month_least_squares_fit(spark, request, data):
    folder = request.getfixturevalue(data)
    examples_pdf = run_sql(
        f"""
        SELECT date_trunc('month', date)::DATE AS month, end_5, 1 AS one,
            momentum_rank, reversal_rank, fwd_5 - avg(fwd_5) OVER (PARTITION BY date) AS target
        FROM ({research.BOTH_SIGNALS_SQL}) JOIN ({HOLDOUT_GATE_SQL}) USING (ticker, date)
        WHERE fwd_5 IS NOT NULL""",
        folder,
    ).to_pandas()
    feature_cols = ["one", "momentum_rank", "reversal_rank"]
    expected = {}
    for month, test in examples_pdf.groupby("month"):
        if len(train := examples_pdf[examples_pdf.end_5 < month]) >= 100:
            weights = np.linalg.lstsq(train[feature_cols], train.target)[0]
            rmse = np.sqrt(np.mean((test[feature_cols] @ weights - test.target) ** 2))
            expected[str(month)] = pytest.approx(
                [len(train), len(test), *weights, rmse], rel=1e-8
            )
    actual = collect_sorted_rows(research.learned_signal_weights(spark, folder))
    assert expected and {month: fit_stats for month, *fit_stats in actual} == expected


def test_identical_signals_get_equal_weights(spark):
    rows = [
        (date(2022, month, 3), date(2022, month, 10), n / 100, n / 100, n / 50)
        for month in (1, 2)
        for n in range(101)
    ]
    rank_ddl = "momentum_pct_rank double, reversal_pct_rank double"
    panel_df = table(spark, f"date date, end_5 date, {rank_ddl}, fwd_5 double", rows)
    ((month, *fit_stats),) = collect_sorted_rows(
        fit_monthly_weights(panel_df, MOMENTUM, REVERSAL, date(2023, 1, 1))
    )
    assert (month, fit_stats) == (
        "2022-02-01",
        pytest.approx([101, 101, -1, 1, 1, 0], abs=1e-6),
    )


def test_covariance_demeans_values_by_date(spark):
    rows = zip(["2022-01-03"] * 2 + ["2022-01-04"] * 2, [1, 3, 50, 54], [2, 0, 7, 7])
    count, covariance = within_date_covariance(
        table(spark, "date date, x int, y int", rows), "xy"
    )
    assert (count, covariance.tolist()) == (4, [[2.5, -0.5], [-0.5, 0.5]])


def test_out_of_sample_rank_correlation_is_at_least_reversal_baseline(
    spark, sample_data
):
    scores = research.learned_signal_scores(spark, sample_data).toArrow()
    test_features = run_sql(
        f"FROM ({research.GOLD_FEATURES_SQL}) WHERE date >= '{START}' AND reversal IS NOT NULL",
        sample_data,
    )
    assert_same_table(
        scores.drop_columns("score"), test_features.select(["ticker", "date", "fwd_5"])
    )
    assert np.isfinite(scores["score"].to_numpy()).all()
    baseline = mean_rank_correlation(test_features.to_pandas(), "reversal")
    assert mean_rank_correlation(scores.to_pandas(), "score") >= baseline
