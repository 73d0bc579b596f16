"""Check physical plans for operations that work on sample data but do not scale."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

UNSCALABLE_PLAN_PATTERNS = {
    "a join without a key": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a row-at-a-time Python function": r"BatchEvalPython",
    "a window over a whole table": r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition",
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def only_scalable_plans() -> Iterator[None]:
    """Fail any checkpoint, ``toArrow`` or Parquet write whose plan matches ``UNSCALABLE_PLAN_PATTERNS``."""

    def with_plan_check(action):
        def wrapper(df_or_writer, *args, **kwargs):
            plan = get_physical_plan(
                df_or_writer
                if isinstance(df_or_writer, DataFrame)
                else df_or_writer._df
            )
            for description, pattern in UNSCALABLE_PLAN_PATTERNS.items():
                assert not re.search(pattern, plan), f"{description} in\n{plan}"
            return action(df_or_writer, *args, **kwargs)

        return wrapper

    actions = [
        (DataFrame, "checkpoint"),
        (DataFrame, "toArrow"),
        (DataFrameWriter, "parquet"),
    ]
    with ExitStack() as patches:
        for cls, method_name in actions:
            patches.enter_context(
                patch.object(
                    cls, method_name, with_plan_check(getattr(cls, method_name))
                )
            )
        yield
