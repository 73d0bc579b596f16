"""Placebo (permutation) test: the distribution of spreads under random decile assignment.

Replicating every row per permutation would multiply the data a hundredfold. Instead, each date's
labels are grouped into blocks of bounded size, and each block is reused for all permutations. A
hypergeometric draw, which every block of the date repeats with the same seed, determines how many
top- and bottom-decile labels each block contributes; the block then samples them locally. This is
exactly equivalent to a uniform random assignment over the whole date.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.cross_section import DECILES
from quotemill.session import materialize, register_pickle_by_value, task_count

register_pickle_by_value(__name__)

SHUFFLES = 99
MIN_BLOCK_ROWS = 20_000


def placebo_test(
    deciles: DataFrame,
    universe_size: int,
    shuffles: int = SHUFFLES,
    seed: int = 0,
    block_rows: int | None = None,
) -> DataFrame:
    """Return the placebo and observed mean spreads per signal and permutation, with the p-value.

    ``universe_size`` is an upper bound on the number of tickers per date. Results are
    deterministic for a given input and seed, regardless of partitioning.
    """

    def permute_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            contribs = [
                _block_spread_contributions(row, shuffles) for row in batch.itertuples()
            ]
            yield batch[["signal", "date", "observed"]].assign(shares=contribs)

    # Each block stores the sizes of all blocks for its date, so the block count must stay small
    # relative to the block size.
    block_rows = block_rows or max(MIN_BLOCK_ROWS, 4 * math.isqrt(universe_size))
    blocks = _label_blocks(deciles, max(1, math.ceil(universe_size / block_rows)), seed)
    permuted = blocks.mapInPandas(
        permute_batches,
        "signal string, date date, observed double, shares array<double>",
    )
    is_as_extreme = F.abs("placebo_mean") >= F.abs("observed_mean")
    p_value = (1 + F.count_if(is_as_extreme).over(Window.partitionBy("signal"))) / (
        1 + shuffles
    )
    return (
        permuted.select("*", F.posexplode("shares").alias("index", "share"))
        .groupBy("signal", (F.col("index") + 1).alias("shuffle_no"))
        .agg(
            F.count_distinct("date").alias("n_dates"),
            (_exact_sum(F.col("observed")) / F.count_distinct("date")).alias(
                "observed_mean"
            ),
            (_exact_sum(F.col("share")) / F.count_distinct("date")).alias(
                "placebo_mean"
            ),
        )
        .withColumn("p_value", p_value)
    )


def _exact_sum(value: Column) -> Column:
    """Sum values as decimals so that the result is independent of row order.

    Values of magnitude 1e9 or more are summed as doubles and lose this guarantee.
    """
    in_range = F.abs(value) < 1e9
    decimal_sum = F.sum(F.when(in_range, value).otherwise(0.0).cast("decimal(28, 18)"))
    return decimal_sum.cast("double") + F.sum(F.when(~in_range, value).otherwise(0.0))


def _label_blocks(deciles: DataFrame, blocks_per_date: int, seed: int) -> DataFrame:
    """Return each block's labels, observed spread contribution and its date's block sizes."""
    sides = {"top": F.col("decile") == DECILES, "bottom": F.col("decile") == 1}
    block_id = F.pmod(F.xxhash64("ticker"), F.lit(blocks_per_date)).alias("block")

    def collect_labels(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("label"))))

    def sum_labels(side: str) -> Column:
        return F.aggregate(side, F.lit(0.0), lambda acc, label: acc + label)

    blocks = materialize(
        deciles.where(F.col("label").isNotNull())
        .groupBy("signal", "date", block_id)
        .agg(
            collect_labels(F.lit(True)).alias("labels"),
            *(
                collect_labels(condition).alias(side)
                for side, condition in sides.items()
            ),
        )
    )
    block_size = F.struct("block", F.size("labels").alias("size"))
    date_stats = (
        blocks.groupBy("signal", "date")
        .agg(
            F.sort_array(F.collect_list(block_size)).alias("layout"),
            *(F.sum(F.size(side)).alias(f"n_{side}") for side in sides),
        )
        .where((F.col("n_top") > 0) & (F.col("n_bottom") > 0))
    )
    return (
        blocks.join(date_stats, ["signal", "date"])
        .select(
            "signal",
            "date",
            "labels",
            "n_top",
            "n_bottom",
            (
                sum_labels("top") / F.col("n_top")
                - sum_labels("bottom") / F.col("n_bottom")
            ).alias("observed"),
            F.col("layout.size").alias("sizes"),
            (F.array_position("layout.block", F.col("block")) - 1).alias("place"),
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "signal", "date"), 1).alias(
                "seed"
            ),
        )
        .repartition(task_count(deciles.sparkSession), "seed", "place")
    )


def _block_spread_contributions(block: tuple, shuffles: int) -> np.ndarray:
    """Compute a ``_label_blocks`` row's contribution to its date's spread in each permutation."""
    date_rng = np.random.default_rng([block.seed, 0])
    top_counts = date_rng.multivariate_hypergeometric(
        block.sizes, block.n_top, size=shuffles
    )
    bottom_counts = np.array(
        [
            date_rng.multivariate_hypergeometric(block.sizes - n, block.n_bottom)
            for n in top_counts
        ]
    )
    block_rng = np.random.default_rng([block.seed, block.place + 1])
    contribs = np.empty(shuffles)
    for i, (top, bottom) in enumerate(
        zip(top_counts[:, block.place], bottom_counts[:, block.place])
    ):
        sample = block_rng.choice(block.labels, top + bottom, replace=False)
        contribs[i] = (
            sample[:top].sum() / block.n_top - sample[top:].sum() / block.n_bottom
        )
    return contribs
