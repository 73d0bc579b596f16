"""Train, persist and apply models that combine signals."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.cross_section import with_signal_ranks
from quotemill.operators.features import MOMENTUM, REVERSAL, Signal
from quotemill.operators.learning import fit_score_weights, fit_monthly_weights, score
from quotemill.plans.gold import Gold
from quotemill.plans.study import Study
from quotemill.schemas import DATE, DOUBLE, STRING, fields
from quotemill.sources.tables import Warehouse

_MODEL_SCHEMA = fields(feature=STRING, weight=DOUBLE, valid_from=DATE)


def learn_monthly_weights(
    study: Study,
    warehouse: Warehouse,
    first: Signal = MOMENTUM,
    second: Signal = REVERSAL,
) -> DataFrame:
    """Fit and save monthly walk-forward weights for two of the study's signals."""
    ranked = with_signal_ranks(study.panel(), (first, second), study.universe_size)
    weights = fit_monthly_weights(ranked, first, second, study.holdout_start)
    return warehouse.table("research", "signal_weights").replace(weights)


class ScoreModel:
    """A persisted model that combines the gold features into a single signal.

    It predicts the ``target`` signal's label for rows where that signal is not null.
    """

    def __init__(self, warehouse: Warehouse, target: Signal = REVERSAL) -> None:
        self.target = target
        self.table = warehouse.table("research", "score_model", _MODEL_SCHEMA)

    def train(self, gold: Gold, valid_from: date) -> None:
        """Fit on labels whose horizon ends before ``valid_from`` and save the weights."""
        train_df = self._covered(gold.features(end=valid_from))
        weights = fit_score_weights(train_df, self.target, valid_from)
        model = pa.table({"feature": list(weights), "weight": list(weights.values())})
        model_df = self.table.spark.createDataFrame(model).withColumn(
            "valid_from", F.lit(valid_from)
        )
        self.table.replace(model_df.hint("rebalance"))

    def scores(self, gold: Gold) -> DataFrame:
        """Return the saved model's ``score`` and the label for out-of-sample dates."""
        model_rows = self.table.read().collect()
        prediction = score({row.feature: row.weight for row in model_rows}).alias(
            "score"
        )
        out_of_sample = self._covered(gold.features(start=model_rows[0].valid_from))
        return out_of_sample.select("ticker", "date", prediction, self.target.label)

    def _covered(self, features: DataFrame) -> DataFrame:
        return features.filter(F.col(self.target.name).isNotNull())
