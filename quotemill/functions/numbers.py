"""Floating-point cleanup. Spark sorts NaN above every number, so remove it before comparing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_LIMIT = 2.0**63


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, preserving infinities."""
    return F.when(~F.isnan(number), number)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(F.abs(number) < float("inf"), number)


def round_volume(volume: Column) -> Column:
    """Round a share count half to even, returning null on NaN or 64-bit overflow."""
    rounded = F.rint(volume)
    return F.when(
        (rounded >= -_LONG_LIMIT) & (rounded < _LONG_LIMIT), rounded.cast("long")
    )
