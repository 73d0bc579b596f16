"""Evaluate each hypothesis once on the holdout period. No other job may access that period.

Reusing a holdout after every adjustment turns it into training data. The ledger records each
evaluation and prevents repeats.
"""

from __future__ import annotations

from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.operators.cross_section import decile_spread, signal_deciles, signal_rows
from quotemill.operators.features import Signal, signals_and_labels
from quotemill.operators.statistics import spread_significance
from quotemill.operators.universe import filter_by_membership
from quotemill.plans.study import Study
from quotemill.session import materialize
from quotemill.sources.files import Folder
from quotemill.sources.tables import Warehouse

_METRICS = ("mean_spread", "median_spread", "hit_rate", "newey_west_t")
_RESULT_SCHEMA = schemas.fields(
    n_dates=schemas.LONG, **dict.fromkeys(_METRICS, schemas.DOUBLE)
)
_LEDGER_SCHEMA = schemas.combine(
    schemas.fields(
        signal=schemas.STRING, definition=schemas.STRING, used_at=schemas.TIMESTAMP
    ),
    _RESULT_SCHEMA,
)


class HoldoutLedger:
    """An append-only audit log of hypotheses evaluated on the holdout and their results."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        path = warehouse.path("research", "holdout_ledger")
        self._claims = Folder(self.spark, f"{path}/claims")
        self._entries = Folder(self.spark, f"{path}/entries")

    def is_used(self, signal: Signal) -> bool:
        """Return whether the signal has already been evaluated on the holdout."""
        return bool(self._claims.find(_claim_name(signal)))

    def record(self, signal: Signal, result: DataFrame, run_time: datetime) -> bool:
        """Claim the signal and append its result. Return False if another run claimed it first."""
        if not self._claims.mark(_claim_name(signal)):
            return False
        metadata = {
            "signal": signal.name,
            "definition": repr(signal),
            "used_at": run_time,
        }
        entry = result.withColumns(
            {name: F.lit(value) for name, value in metadata.items()}
        )
        schemas.conform(entry, _LEDGER_SCHEMA).write.parquet(
            self._entries.path, mode="append"
        )
        return True

    def read(self) -> DataFrame:
        """Read all ledger entries."""
        if not self._entries.exists():
            return schemas.empty(self.spark, _LEDGER_SCHEMA)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self._entries.path)


def _claim_name(signal: Signal) -> str:
    return f"signal={quote(signal.name, safe='')}"


def evaluate_holdout(
    study: Study,
    signal: Signal,
    ledger: HoldoutLedger,
    run_time: datetime,
    *,
    flagged: bool = False,
) -> DataFrame:
    """Evaluate a signal on the holdout period. Return one row with the ``outcome`` and metrics.

    The outcome is ``not_flagged`` or ``already_used`` (both checked before reading any prices),
    or else ``evaluated``. The result is computed, recorded and returned in that order, so a failed
    computation does not consume the signal's evaluation and unrecorded metrics are never exposed.
    """

    def build_outcome(outcome: str, result: DataFrame | None = None) -> DataFrame:
        if result is None:
            result = ledger.spark.range(1).withColumns(
                dict.fromkeys(_RESULT_SCHEMA.names, F.lit(None))
            )
        outcome_cols = [
            F.lit(signal.name).alias("signal"),
            F.lit(outcome).alias("outcome"),
        ]
        return schemas.conform(result, _RESULT_SCHEMA).select(*outcome_cols, "*")

    if not flagged:
        return build_outcome("not_flagged")
    if ledger.is_used(signal):
        return build_outcome("already_used")
    result = materialize(_holdout_result(study, signal))
    if not ledger.record(signal, result, run_time):
        return build_outcome("already_used")
    return build_outcome("evaluated", result)


def _holdout_result(study: Study, signal: Signal) -> DataFrame:
    """Return exactly one row of metrics, even if the holdout period has no spreads."""
    labelled = study.aligned.withColumns(signals_and_labels([signal]))
    holdout = labelled.filter(F.col("date") >= F.lit(study.holdout_start))
    holdout_signals = signal_rows(
        filter_by_membership(holdout, study.intervals), [signal]
    )
    spreads = decile_spread(signal_deciles(holdout_signals, study.universe_size))
    return spread_significance(spreads, [signal]).agg(
        F.coalesce(F.max("n_dates"), F.lit(0)).alias("n_dates"),
        *(F.max(name).alias(name) for name in _METRICS),
    )
