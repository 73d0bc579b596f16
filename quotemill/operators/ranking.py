"""Exact ranking and lag within groups of any size.

A window function sorts an entire group in one task. That is fastest for groups known to be small,
but a daily cross-section grows with the universe. All other groups are range-partitioned and
numbered in parallel. Both strategies produce the same ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.skew import broadcast_if_small
from quotemill.session import materialize

WINDOW_ROWS = 1_000_000


def with_rank(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    max_group_size: int | None = None,
    ties: Sequence[str] = ("ticker",),
) -> DataFrame:
    """Set the struct column ``rank`` to each row's rank in its group, ascending by ``value``.

    ``rank.position`` is the zero-based row number, using ``ties`` as tie-breakers; ``rank.below``
    counts the rows with a strictly smaller value; ``rank.size`` is the group size. Rows with a
    null value are excluded from the counts and get a null rank. ``max_group_size`` is an upper
    bound on the rows per group, if known.
    """
    order = [F.asc_nulls_last(value), *map(F.asc, ties)]
    ranked = (
        _rank_with_window
        if _fits_single_task(max_group_size)
        else _rank_with_range_partitions
    )(rows, by, value, order)
    rank_fields = [
        F.col(f"_{name}").cast("long").alias(name)
        for name in ("position", "below", "size")
    ]
    rank = F.when(F.col(value).isNotNull(), F.struct(*rank_fields))
    return ranked.select(
        *(name for name in rows.columns if name != "rank"), rank.alias("rank")
    )


def with_previous(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    max_group_size: int | None = None,
) -> DataFrame:
    """Add the group's preceding row as struct ``previous``. ``order`` columns must be non-null."""
    row_struct = F.struct(*(name for name in rows.columns if name not in by))
    if _fits_single_task(max_group_size):
        return rows.withColumn(
            "previous", F.lag(row_struct).over(Window.partitionBy(*by).orderBy(*order))
        )
    ranked = with_rank(rows, by, order[0], ties=order[1:])
    position = F.col("rank.position")
    current_key, next_key = (
        F.struct(*by, (position + offset).alias("position")) for offset in (0, 1)
    )
    lagged = ranked.select(next_key.alias("_place"), row_struct.alias("previous"))
    return (
        ranked.withColumn("_place", current_key)
        .join(lagged, "_place", "left")
        .drop("_place", "rank")
    )


def quantile_group(num_buckets: int) -> Column:
    """Return the 1-based quantile bucket of ``rank``. Sizes differ by at most one, larger first."""
    base_size = f"(rank.size div {num_buckets})"
    remainder = f"(rank.size % {num_buckets})"
    return F.expr(f"""
        int(1 + CASE WHEN rank.position < {remainder} * ({base_size} + 1)
            THEN rank.position div ({base_size} + 1)
            ELSE (rank.position - {remainder}) div {base_size} END)
    """)


def percent_rank() -> Column:
    """Return the fraction of other rows strictly below ``rank``, or 0 for a single-row group."""
    return F.expr("rank.below / greatest(rank.size - 1, 1)")


def _fits_single_task(max_group_size: int | None) -> bool:
    return max_group_size is not None and max_group_size <= WINDOW_ROWS


def _rank_with_window(
    rows: DataFrame, by: Sequence[str], value: str, order: list[Column]
) -> DataFrame:
    group_window = Window.partitionBy(*by).orderBy(*order)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "_position": F.row_number().over(group_window) - 1,
            "_below": F.rank().over(Window.partitionBy(*by).orderBy(order[0])) - 1,
            "_size": F.count(value).over(unbounded_window),
        }
    )


def _rank_with_range_partitions(
    rows: DataFrame, by: Sequence[str], value: str, order: list[Column]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the partitions before counting their rows.
    # The range key includes the tie-breakers, so even equal values can be split across partitions.
    partitioned = materialize(
        rows.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    # Use a struct as the join key to make the joins null-safe.
    partitioned = partitioned.withColumn("_group", F.struct(*by))
    group_window = Window.partitionBy("_group")
    rows_before = F.sum("rows").over(group_window.orderBy("_slice")) - F.col("rows")
    offsets = materialize(
        partitioned.groupBy("_group", "_slice")
        .agg(F.count(value).alias("rows"), F.min("_id").alias("first_id"))
        .select(
            "_group",
            "_slice",
            (rows_before - F.col("first_id")).alias("_offset"),
            F.sum("rows").over(group_window).alias("_size"),
        )
    )
    numbered = partitioned.join(
        broadcast_if_small(offsets), ["_group", "_slice"]
    ).withColumn("_position", F.col("_id") + F.col("_offset"))
    tied_values = materialize(
        numbered.groupBy("_group", value)
        .agg(F.min("_position").alias("_below"), F.count(value).alias("_sharing"))
        .filter(F.col("_sharing") > 1)
    )
    return numbered.join(
        broadcast_if_small(tied_values), ["_group", value], "left"
    ).withColumn("_below", F.coalesce("_below", "_position"))
