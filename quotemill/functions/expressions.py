"""Helpers for composing column expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions)


def sum_of(columns: Iterable[Column]) -> Column:
    """Sum the columns row-wise, in the order given."""
    return reduce(add, columns)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that ``withColumn`` evaluates it only once per row.

    The optimizer inlines a regular column's expression into the filters and array lambdas that
    reference it, but does not inline the output of a generator.
    """
    return F.explode(F.array(expr))
