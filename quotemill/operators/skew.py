"""Skew handling for high fan-out operations, so that a hot key cannot overload a single task.

Adaptive query execution detects skew from partition input sizes, so it misses output skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import in_date_range
from quotemill.session import task_count

COPIES_PER_CHUNK = 100_000
RANGES_PER_SALT = 64
BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Count a narrow, materialized DataFrame and broadcast it if it has at most ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df


def repeat_rows(df: DataFrame, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Replicate each row ``copies`` times, replacing that column with a 1-based ``copy_no``.

    Large counts are split into chunks and repartitioned, so they are exploded in parallel.
    """
    copies = F.col("copies")
    first_copy = F.col("_first_copy")
    return (
        df.filter(copies > 0)
        .withColumn(
            "_first_copy", F.explode(F.sequence(F.lit(1), copies, F.lit(chunk)))
        )
        .repartition(task_count(df.sparkSession), *df.columns, first_copy)
        .withColumn(
            "copy_no",
            F.explode(F.sequence(first_copy, F.least(first_copy + chunk - 1, copies))),
        )
        .drop("copies", "_first_copy")
    )


def join_date_ranges(
    ranges: DataFrame, bars: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join ranges to bars on ``join_keys``, keeping dates in ``[fetch_start, fetch_end)``."""
    in_range = in_date_range(F.col("date"), F.col("fetch_start"), F.col("fetch_end"))
    return ranges.join(bars, join_keys).filter(in_range)


def join_date_ranges_salted(
    ranges: DataFrame, bars: DataFrame, join_key: str, per_lane: int = RANGES_PER_SALT
) -> DataFrame:
    """Run ``join_date_ranges`` as a salted join, for keys with arbitrarily many ranges.

    Each key gets one salt bucket per ``per_lane`` ranges, and its bars are replicated to every
    bucket. With one bar per key and day, the output per bucket is bounded even for hot keys, and
    keys with few ranges are not replicated.
    """
    salt_counts = ranges.groupBy(join_key).agg(
        F.ceil(F.count("*") / per_lane).alias("_lanes")
    )
    salted_ranges = ranges.join(salt_counts, join_key).withColumn(
        "_lane", F.pmod(F.xxhash64(*ranges.columns), "_lanes")
    )
    salted_bars = bars.join(salt_counts, join_key).withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    )
    num_partitions = task_count(ranges.sparkSession)
    salted_ranges, salted_bars = (
        df.drop("_lanes").repartition(num_partitions, join_key, "_lane")
        for df in (salted_ranges, salted_bars)
    )
    return join_date_ranges(
        salted_ranges, salted_bars.hint("merge"), [join_key, "_lane"]
    ).drop("_lane")
