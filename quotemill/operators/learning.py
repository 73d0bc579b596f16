"""Signal weight estimation, using only labels known at the time to avoid look-ahead bias."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.expressions import sum_of
from quotemill.functions.numbers import nan_to_null
from quotemill.operators.features import Signal

MIN_TRAINING_ROWS = 100
RIDGE_PENALTY = 0.1
# Labels much larger than this are soft-clipped with tanh, so outliers cannot dominate the fit.
LABEL_SCALE = 0.1

# The (centre, scale) used to normalise each continuous feature of the scoring model.
FEATURE_SCALES = {
    "ret_1": (0.0, 0.03),
    "ret_20": (0.0, 0.15),
    "ret_60": (0.0, 0.25),
    "volatility": (0.3, 0.3),
    "abnormal_volume": (1.0, 1.0),
    "distance_from_high": (-0.2, 0.3),
}
DECILE_FEATURES = ("momentum_decile", "reversal_decile")

_SUMS = ("n", "a", "b", "aa", "ab", "bb", "ay", "by", "yy")


def fit_monthly_weights(
    panel: DataFrame,
    signal_a: Signal,
    signal_b: Signal,
    end_date: date,
    min_rows: int = MIN_TRAINING_ROWS,
) -> DataFrame:
    """Fit and evaluate a regression on two signals' percent ranks per month before ``end_date``.

    The target is the label of ``signal_b``, demeaned per date. Each month's model is trained on
    all labels that ended before the month began. Least squares needs only sums of products, which
    are additive over time, so all months are fitted and evaluated in a single pass over the
    ranked panel.
    """
    monthly_sums = _sums_per_month(panel, signal_a, signal_b)
    month = F.explode(F.sequence("formed", F.lit(end_date), F.expr("interval 1 month")))
    splits = {
        "train": F.col("known") < F.col("month"),
        "test": F.col("formed") == F.col("month"),
    }
    split_sums = [
        F.struct(
            *(F.sum(F.when(in_split, F.col(name))).alias(name) for name in _SUMS)
        ).alias(split)
        for split, in_split in splits.items()
    ]
    return (
        monthly_sums.withColumn("month", month)
        .groupBy("month")
        .agg(*split_sums)
        .filter((F.col("train.n") >= min_rows) & (F.col("test.n") > 0))
        .withColumn("fit", _solve_least_squares(F.col("train")))
        .select(
            "month",
            F.col("train.n").alias("n_train"),
            F.col("test.n").alias("n_test"),
            "fit.intercept",
            F.col("fit.a").alias(f"{signal_a.name}_weight"),
            F.col("fit.b").alias(f"{signal_b.name}_weight"),
            _rmse(F.col("test"), F.col("fit")).alias("test_rmse"),
        )
    )


def _sums_per_month(panel: DataFrame, signal_a: Signal, signal_b: Signal) -> DataFrame:
    """Sum the sufficient statistics of inputs a, b and target y by label start and end month."""
    a = F.col(f"{signal_a.name}_pct_rank")
    b = F.col(f"{signal_b.name}_pct_rank")
    y, n = F.col(signal_b.label), F.count("*")
    products = {"a": a, "b": b, "aa": a * a, "ab": a * b, "bb": b * b}
    daily_sums = (
        panel.filter(a.isNotNull() & b.isNotNull() & y.isNotNull())
        .groupBy("date", signal_b.label_end)
        .agg(
            n.alias("n"),
            *(F.sum(product).alias(name) for name, product in products.items()),
            *(
                (n * F.covar_pop(x, y)).alias(name)
                for name, x in (("ay", a), ("by", b), ("yy", y))
            ),
        )
    )
    return daily_sums.groupBy(
        F.trunc("date", "month").alias("formed"),
        F.trunc(signal_b.label_end, "month").alias("known"),
    ).agg(*(F.sum(name).alias(name) for name in _SUMS))


def _solve_least_squares(sums: Column) -> Column:
    """Solve the normal equations for a zero-mean target. Collinear inputs share the weight."""
    aa, ab, bb = (
        sums[u + v] - sums[u] * sums[v] / sums["n"] for u, v in ("aa", "ab", "bb")
    )
    determinant = aa * bb - ab * ab

    def solve_weight(numerator: Column, covariance: Column) -> Column:
        fallback = F.coalesce(F.try_divide(covariance, aa + bb), F.lit(0.0))
        return F.when(determinant > 1e-10 * aa * bb, numerator / determinant).otherwise(
            fallback
        )

    a = solve_weight(bb * sums["ay"] - ab * sums["by"], sums["ay"])
    b = solve_weight(aa * sums["by"] - ab * sums["ay"], sums["by"])
    intercept = -(a * sums["a"] + b * sums["b"]) / sums["n"]
    return F.struct(intercept.alias("intercept"), a.alias("a"), b.alias("b"))


def _rmse(sums: Column, coefficients: Column) -> Column:
    c = coefficients["intercept"]
    a = coefficients["a"]
    b = coefficients["b"]
    sum_sq_predictions = (
        c * (c * sums["n"] + 2 * (a * sums["a"] + b * sums["b"]))
        + a * a * sums["aa"]
        + 2 * a * b * sums["ab"]
        + b * b * sums["bb"]
    )
    sum_sq_errors = (
        sums["yy"] - 2 * (a * sums["ay"] + b * sums["by"]) + sum_sq_predictions
    )
    return F.sqrt(F.greatest(sum_sq_errors, F.lit(0.0)) / sums["n"])


def model_inputs() -> dict[str, Column]:
    """Scale the gold features to [-1, 1], filling missing values with 0.

    The scales are fixed, so a score depends on its own row only and a price spike cannot dominate.
    """
    inputs = {name: (F.col(name) - 5.5) / 4.5 for name in DECILE_FEATURES}
    for name, (centre, scale) in FEATURE_SCALES.items():
        inputs[name] = F.tanh((F.col(name) - centre) / scale)
    return {
        name: F.coalesce(nan_to_null(value), F.lit(0.0))
        for name, value in inputs.items()
    }


def within_date_covariance(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, np.ndarray]:
    """Return the row count and the covariance matrix of ``columns``, demeaned per date.

    Spark aggregates the rows in one pass; only the matrix entries are collected to the driver.
    """
    pairs = [(columns[i], columns[j]) for i, j in zip(*np.triu_indices(len(columns)))]
    comoments = [
        f"sum({u} * {v}) - sum({u}) * sum({v}) / count(*) AS {u}_x_{v}"
        for u, v in pairs
    ]
    daily_sums = df.groupBy("date").agg(
        F.count("*").alias("n"), *map(F.expr, comoments)
    )
    count, *sums = daily_sums.drop("date").groupBy().sum().fillna(0).first()
    upper = np.zeros((len(columns), len(columns)))
    upper[np.triu_indices(len(columns))] = sums
    return count, (upper + np.triu(upper, 1).T) / max(count, 1)


def fit_score_weights(
    features: DataFrame, target: Signal, cutoff_date: date
) -> dict[str, float]:
    """Fit a ridge regression on ``model_inputs`` using labels that ended before ``cutoff_date``.

    Only the ranking within a date matters, so labels are soft-clipped and the data is demeaned
    per date. Weights are rounded to make them reproducible regardless of partitioning. The ridge
    penalty keeps the system solvable for any number of labels; with none, all weights are 0.
    """
    inputs = model_inputs()
    columns = inputs | {target.label: F.tanh(F.col(target.label) / LABEL_SCALE)}
    train_df = features.filter(
        F.col(target.label_end) < F.lit(cutoff_date)
    ).withColumns(columns)
    _, covariance = within_date_covariance(train_df, list(columns))
    regularised_cov = covariance[:-1, :-1] + RIDGE_PENALTY * np.eye(len(inputs))
    weights = np.linalg.solve(regularised_cov, covariance[:-1, -1])
    return dict(zip(inputs, weights.round(7).tolist()))


def score(weights: Mapping[str, float]) -> Column:
    """Compute the model's prediction from a row of gold features; higher is better."""
    inputs = model_inputs()
    return sum_of(weight * inputs[name] for name, weight in sorted(weights.items()))
