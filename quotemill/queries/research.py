"""Signal research queries: decile ranks, return spreads, statistics and robustness checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators import cross_section, placebo, statistics
from quotemill.operators.features import MOMENTUM, RETURN_HORIZONS, REVERSAL
from quotemill.operators.membership import current_sectors, static_membership
from quotemill.plans.gold import Gold
from quotemill.plans.holdout import HoldoutLedger, evaluate_holdout
from quotemill.plans.models import ScoreModel, learn_monthly_weights
from quotemill.plans.report import report_hypotheses
from quotemill.plans.silver import SilverPrices
from quotemill.plans.study import run_hypothesis_tests
from quotemill.plans.upkeep import refresh_gold
from quotemill.queries import features
from quotemill.queries.features import FORWARD_RETURNS_SQL, HOLDOUT_GATE_SQL
from quotemill.queries.inputs import BENCHMARK, CLOCK, MAIN_PROVIDER, Inputs
from quotemill.queries.prices import ALIGN_CALENDAR_SQL
from quotemill.queries.universe import (
    CURRENT_SECTORS_SQL,
    CURRENT_TICKERS_SQL,
    while_member_sql,
)
from quotemill.schemas import union_all

SCORING_START = date(2022, 7, 1)
GOLD_COLUMNS = [
    "ticker",
    "date",
    *(f"ret_{h}" for h in RETURN_HORIZONS),
    "momentum",
    "reversal",
    "volatility",
    "avg_volume",
    "abnormal_volume",
    "distance_from_high",
    "drawdown",
    "fwd_5",
    "fwd_21",
    "momentum_decile",
    "reversal_decile",
]

_SIGNAL_VALUES_SQL = f"""
SELECT signal, date, ticker, signal_value
FROM (FROM ({features.MOMENTUM_12_1_SQL}) JOIN ({features.SHORT_REVERSAL_SQL}) USING (ticker, date))
UNPIVOT (signal_value FOR signal IN (momentum, reversal))
"""
_MEMBER_SIGNALS_SQL = while_member_sql(_SIGNAL_VALUES_SQL)
_HORIZON_SQL = "if(signal = 'momentum', 21, 5)"
LABEL_SQL = "if(signal = 'momentum', fwd_21, fwd_5)"


def _deciles_sql(signal_values: str, date_filter: str = "date < '2023-01-01'") -> str:
    return f"""
    SELECT *,
        ntile(10) OVER (PARTITION BY signal, date ORDER BY signal_value, ticker)::INT AS decile,
        percent_rank() OVER (PARTITION BY signal, date ORDER BY signal_value) AS pct_rank
    FROM ({signal_values}) WHERE {date_filter}
    """


def _spread_sql(deciles: str, labels: str = HOLDOUT_GATE_SQL) -> str:
    return f"""
    SELECT signal, date,
        count(label) FILTER (decile = 10) AS n_top, count(label) FILTER (decile = 1) AS n_bottom,
        avg(label) FILTER (decile = 10) AS top_return,
        avg(label) FILTER (decile = 1) AS bottom_return, top_return - bottom_return AS spread
    FROM (SELECT *, {LABEL_SQL} AS label FROM ({deciles}) JOIN ({labels}) USING (ticker, date))
    GROUP BY signal, date HAVING n_top > 0 AND n_bottom > 0
    """


def _statistics_sql(spreads: str, horizon: str = _HORIZON_SQL) -> str:
    return f"""
    WITH series AS (
        SELECT *, row_number() OVER (PARTITION BY signal, horizon ORDER BY date) AS i,
            spread - avg(spread) OVER (PARTITION BY signal, horizon) AS deviation
        FROM (SELECT signal, {horizon} AS horizon, date, spread FROM ({spreads}))),
    weighted AS (
        SELECT signal, horizon,
            sum((1 - abs(a.i - b.i) / horizon) * a.deviation * b.deviation) AS total
        FROM series a JOIN series b USING (signal, horizon) WHERE abs(a.i - b.i) < horizon
        GROUP BY signal, horizon)
    SELECT signal, horizon, count(*) AS n_dates, avg(spread) AS mean_spread,
        median(spread) AS median_spread, avg((spread > 0)::INT) AS hit_rate,
        if(min(spread) < max(spread), mean_spread / sqrt(var_pop(spread) / n_dates), NULL)
            AS naive_t,
        if(min(spread) < max(spread), mean_spread * n_dates / sqrt(total), NULL) AS newey_west_t
    FROM series JOIN weighted USING (signal, horizon) GROUP BY signal, horizon, total
    """


def signal_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank index members into deciles for each signal and date before the holdout period."""
    return Inputs(spark, data_dir).study.deciles().drop("label")


SIGNAL_DECILES_SQL = _deciles_sql(_MEMBER_SIGNALS_SQL)


def approx_decile_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate decile breakpoints per signal and date without ranking rows."""
    return cross_section.approx_decile_breakpoints(
        Inputs(spark, data_dir).study.signal_rows()
    )


def _build_gold(inputs: Inputs) -> Gold:
    gold = Gold(inputs.warehouse)
    gold.build_features(inputs.study)
    return gold


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold feature table and return its default view, which excludes holdout dates."""
    return _build_gold(Inputs(spark, data_dir)).features().select(GOLD_COLUMNS)


GOLD_FEATURES_SQL = f"""
SELECT ticker, date, ret_1, ret_5, ret_20, ret_60, ret_252, momentum, reversal, volatility,
    avg_volume, abnormal_volume, distance_from_high, drawdown, fwd_5, fwd_21,
    momentum_decile, reversal_decile
FROM ({while_member_sql(HOLDOUT_GATE_SQL)})
JOIN ({features.TRAILING_RETURNS_SQL}) USING (ticker, date)
JOIN ({features.MOMENTUM_12_1_SQL}) USING (ticker, date)
JOIN ({features.SHORT_REVERSAL_SQL}) USING (ticker, date)
JOIN ({features.ROLLING_VOLATILITY_SQL}) USING (ticker, date)
JOIN ({features.ABNORMAL_VOLUME_SQL}) USING (ticker, date)
JOIN ({features.DISTANCE_FROM_HIGH_SQL}) USING (ticker, date)
JOIN ({features.DRAWDOWN_SQL}) USING (ticker, date)
LEFT JOIN (
    SELECT ticker, date, max(decile) FILTER (signal = 'momentum') AS momentum_decile,
        max(decile) FILTER (signal = 'reversal') AS reversal_decile
    FROM ({SIGNAL_DECILES_SQL}) GROUP BY ticker, date) USING (ticker, date)
"""


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, refresh both with new index pages and quotes, and return gold."""
    inputs = Inputs(spark, data_dir)
    silver_prices = SilverPrices(inputs.warehouse).rebuild(inputs.raw_prices)
    Gold(inputs.warehouse).refresh(
        silver_prices, inputs.membership, inputs.sessions, "first build"
    )
    sources = (inputs.providers, inputs.table("index_pages"), inputs.sessions)
    gold_df = refresh_gold(
        inputs.zone, inputs.warehouse, *sources, MAIN_PROVIDER, CLOCK
    )
    return gold_df.select(*GOLD_COLUMNS, "is_new")


def decile_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-minus-bottom decile spread in mean forward return per signal and date."""
    return Inputs(spark, data_dir).study.spreads()


DECILE_SPREAD_SQL = _spread_sql(SIGNAL_DECILES_SQL)


def hypothesis_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store each signal's mean spread, hit rate and t-statistics from raw data."""
    inputs = Inputs(spark, data_dir)
    return run_hypothesis_tests(inputs.study, inputs.warehouse)


HYPOTHESIS_TEST_SQL = _statistics_sql(DECILE_SPREAD_SQL)


def hypothesis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hypothesis test outcome for each signal.

    Only signals that are significant and cover their trading costs are evaluated on the holdout.
    """
    inputs = Inputs(spark, data_dir)
    return report_hypotheses(inputs.study, inputs.warehouse, BENCHMARK, CLOCK)


def decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean forward return per decile to check whether it rises with the signal."""
    return cross_section.decile_returns(Inputs(spark, data_dir).study.deciles())


DECILE_RETURNS_SQL = f"""
WITH daily AS (
    SELECT signal, decile, date, count(*) AS labels, avg({LABEL_SQL}) AS mean_label
    FROM ({SIGNAL_DECILES_SQL}) JOIN ({HOLDOUT_GATE_SQL}) USING (ticker, date)
    WHERE {LABEL_SQL} IS NOT NULL GROUP BY ALL)
SELECT signal, decile, count(*) AS n_dates, sum(labels)::BIGINT AS n_labels,
    avg(mean_label) AS mean_return
FROM daily GROUP BY ALL
"""


def signal_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure signal decay using spread statistics at horizons from one session to one quarter."""
    return Inputs(spark, data_dir).study.decay()


_HORIZON_SPREADS_SQL = f"""
WITH labels AS (
    SELECT ticker, date, h, lead(adj_close, h) OVER history / adj_close - 1 AS label
    FROM (SELECT *, unnest([1, 5, 10, 21, 63]) AS h FROM ({ALIGN_CALENDAR_SQL}))
    WHERE date < '2023-01-01' WINDOW history AS (PARTITION BY ticker, h ORDER BY date))
SELECT signal, h, date, avg(label) FILTER (decile = 10) - avg(label) FILTER (decile = 1) AS spread
FROM ({SIGNAL_DECILES_SQL}) JOIN labels USING (ticker, date)
GROUP BY signal, h, date HAVING spread IS NOT NULL
"""
SIGNAL_DECAY_SQL = _statistics_sql(_HORIZON_SPREADS_SQL, "h")


def yearly_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each signal's spread by year to check its stability."""
    return statistics.yearly_stability(Inputs(spark, data_dir).study.spreads())


YEARLY_STABILITY_SQL = f"""
SELECT signal, year(date)::INT AS year, count(*) AS n_dates, avg(spread) AS mean_spread,
    median(spread) AS median_spread, avg((spread > 0)::INT) AS hit_rate
FROM ({DECILE_SPREAD_SQL}) GROUP BY ALL
"""


def placebo_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often 99 random decile permutations give a mean spread as large as observed."""
    study = Inputs(spark, data_dir).study
    return placebo.placebo_test(study.deciles(), study.universe_size)


def walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each signal's spread over rolling training years and subsequent test quarters."""
    study = Inputs(spark, data_dir).study
    return statistics.walk_forward(study.spreads(), study.signals)


WALK_FORWARD_SQL = f"""
WITH series AS (
    SELECT *, row_number() OVER (PARTITION BY signal ORDER BY date) AS i
    FROM ({DECILE_SPREAD_SQL})),
folds AS (SELECT signal, i::INT AS fold, 63 * (i - 1) AS skipped FROM series),
trained AS (
    SELECT signal, fold, min(date) AS train_start, max(date) AS train_end, avg(spread) AS train_mean
    FROM folds JOIN series USING (signal) WHERE i - skipped BETWEEN 1 AND 252 GROUP BY ALL),
tested AS (
    SELECT signal, fold, min(date) AS test_start, max(date) AS test_end, count(*) AS n_test,
        avg(spread) AS test_mean, median(spread) AS test_median,
        avg((spread > 0)::INT) AS test_hit_rate
    FROM folds JOIN series USING (signal)
    WHERE i - skipped - 252 - {_HORIZON_SQL} BETWEEN 1 AND 63 GROUP BY ALL)
SELECT signal, fold, train_start, train_end, test_start, test_end, n_test, train_mean, test_mean,
    test_median, test_hit_rate
FROM trained JOIN tested USING (signal, fold)
"""


def sector_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each signal's spread by current GICS sector."""
    inputs = Inputs(spark, data_dir)
    study = inputs.study
    sectors = current_sectors(inputs.constituents)
    spreads = cross_section.sector_spread(
        study.signal_rows(), sectors, study.universe_size
    )
    return statistics.spread_summary(spreads, "gics_sector").drop("median_spread")


SECTOR_SPREAD_SQL = f"""
WITH ranked AS (
    SELECT signal, date, gics_sector, {LABEL_SQL} AS label, count(*) OVER sector AS n,
        ntile(10) OVER (sector ORDER BY signal_value, ticker) AS decile
    FROM ({_MEMBER_SIGNALS_SQL}) JOIN ({HOLDOUT_GATE_SQL}) USING (ticker, date)
    JOIN ({CURRENT_SECTORS_SQL}) USING (ticker)
    WHERE gics_sector IS NOT NULL WINDOW sector AS (PARTITION BY signal, date, gics_sector)),
spreads AS (
    SELECT signal, gics_sector,
        avg(label) FILTER (decile = least(n, 10)) - avg(label) FILTER (decile = 1) AS spread
    FROM ranked WHERE n >= 2 GROUP BY signal, date, gics_sector)
SELECT signal, gics_sector, count(*) AS n_dates, avg(spread) AS mean_spread,
    avg((spread > 0)::INT) AS hit_rate
FROM spreads WHERE spread IS NOT NULL GROUP BY ALL
"""


def membership_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias in mean spread from using current instead of point-in-time membership."""
    inputs = Inputs(spark, data_dir)
    return inputs.study.bias(static_membership(inputs.constituents))


_CURRENT_SIGNALS_SQL = (
    f"FROM ({_SIGNAL_VALUES_SQL}) WHERE ticker IN ({CURRENT_TICKERS_SQL})"
)
MEMBERSHIP_BIAS_SQL = f"""
SELECT signal, count(*) AS n_dates, avg(a.spread) AS point_in_time_mean,
    avg(b.spread) AS current_list_mean, current_list_mean - point_in_time_mean AS bias
FROM ({DECILE_SPREAD_SQL}) a
JOIN ({_spread_sql(_deciles_sql(_CURRENT_SIGNALS_SQL))}) b USING (signal, date)
GROUP BY signal
"""


def combined_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the momentum and reversal ranks into one score and bucket it into deciles."""
    study = Inputs(spark, data_dir).study
    return cross_section.combined_signal(
        study.panel(), study.signals, study.universe_size
    )


BOTH_SIGNALS_SQL = f"""
SELECT date, ticker,
    max(signal_value) FILTER (signal = 'momentum') AS momentum,
    max(signal_value) FILTER (signal = 'reversal') AS reversal,
    max(pct_rank) FILTER (signal = 'momentum') AS momentum_rank,
    max(pct_rank) FILTER (signal = 'reversal') AS reversal_rank
FROM ({SIGNAL_DECILES_SQL}) GROUP BY date, ticker HAVING count(*) = 2
"""
COMBINED_SIGNAL_SQL = f"""
SELECT date, ticker, if(n = 1, 0, beaten / (2 * (n - 1))) AS score,
    ntile(10) OVER (PARTITION BY date ORDER BY beaten, ticker)::INT AS decile
FROM (
    SELECT date, ticker, count(*) OVER (PARTITION BY date) AS n,
        rank() OVER (PARTITION BY date ORDER BY momentum)
            + rank() OVER (PARTITION BY date ORDER BY reversal) - 2 AS beaten
    FROM ({BOTH_SIGNALS_SQL}))
"""


def conditional_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean 5-session forward return by reversal tercile in each momentum tercile."""
    study = Inputs(spark, data_dir).study
    return cross_section.double_sort_returns(
        study.panel(),
        given=MOMENTUM,
        tested=REVERSAL,
        universe_size=study.universe_size,
    )


CONDITIONAL_SIGNAL_SQL = f"""
WITH by_momentum AS (
    SELECT *, ntile(3) OVER (PARTITION BY date ORDER BY momentum, ticker)::INT AS momentum_group
    FROM ({BOTH_SIGNALS_SQL}) QUALIFY count(*) OVER (PARTITION BY date) >= 9),
by_both AS (
    SELECT *, ntile(3) OVER (PARTITION BY date, momentum_group ORDER BY reversal, ticker)::INT
        AS reversal_group
    FROM by_momentum),
daily AS (
    SELECT momentum_group, reversal_group, date, count(*) AS labels, avg(fwd_5) AS mean_label
    FROM by_both JOIN ({HOLDOUT_GATE_SQL}) USING (ticker, date)
    WHERE fwd_5 IS NOT NULL GROUP BY ALL)
SELECT momentum_group, reversal_group, count(*) AS n_dates, sum(labels)::BIGINT AS n_labels,
    avg(mean_label) AS mean_return
FROM daily GROUP BY ALL
"""


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt four holdout evaluations: unflagged, flagged, repeated, and with another signal.

    Each attempt reopens the ledger to simulate a separate job run.
    """
    inputs = Inputs(spark, data_dir)
    attempts = [(MOMENTUM, False), (MOMENTUM, True), (MOMENTUM, True), (REVERSAL, True)]
    return union_all(
        evaluate_holdout(
            inputs.study,
            signal,
            HoldoutLedger(inputs.warehouse),
            CLOCK,
            flagged=flagged,
        ).select(F.lit(attempt_number).alias("attempt"), "*")
        for attempt_number, (signal, flagged) in enumerate(attempts, start=1)
    )


_HOLDOUT_DECILES_SQL = _deciles_sql(_MEMBER_SIGNALS_SQL, "date >= '2023-01-01'")
HOLDOUT_EVALUATION_SQL = f"""
SELECT attempt, a.signal, outcome, if(outcome = 'evaluated', coalesce(n_dates, 0), NULL) AS n_dates,
    mean_spread, median_spread, hit_rate, newey_west_t
FROM (VALUES (1, 'momentum', 'not_flagged'), (2, 'momentum', 'evaluated'),
    (3, 'momentum', 'already_used'), (4, 'reversal', 'evaluated')) a(attempt, signal, outcome)
LEFT JOIN ({_statistics_sql(_spread_sql(_HOLDOUT_DECILES_SQL, FORWARD_RETURNS_SQL))}) s
    ON a.signal = s.signal AND outcome = 'evaluated'
"""


def learned_signal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit monthly least-squares weights for momentum and reversal and test them out of sample."""
    inputs = Inputs(spark, data_dir)
    return learn_monthly_weights(inputs.study, inputs.warehouse)


def learned_signal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the gold features up to mid-2022, store it, and score the later dates."""
    inputs = Inputs(spark, data_dir)
    gold = _build_gold(inputs)
    model = ScoreModel(inputs.warehouse)
    model.train(gold, SCORING_START)
    return model.scores(gold)
