"""Constituent list history: snapshot diffs and ticker rename chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.text import normalize_ticker
from quotemill.operators.ranking import with_previous
from quotemill.operators.skew import broadcast_if_small, join_date_ranges_salted
from quotemill.operators.versions import current_prices
from quotemill.schemas import BAR_VALUES
from quotemill.session import materialize

# Phrase in the change log's ``reason`` column that identifies a ticker rename.
RENAME_PHRASE = "ticker change"


def _consecutive_snapshots(constituents: DataFrame) -> DataFrame:
    """Pair each snapshot after the first with the previous snapshot."""
    snapshots = constituents.groupBy("pull_id").agg(F.max("snapshot_date").alias("day"))
    lagged = with_previous(
        snapshots.withColumn("list", F.lit(0)), ["list"], ["pull_id"]
    )
    pairs = lagged.select(
        F.col("previous").alias("old"), F.struct("pull_id", "day").alias("new")
    )
    return materialize(pairs.filter(F.col("old").isNotNull()))


def snapshot_diff(constituents: DataFrame, events: DataFrame) -> DataFrame:
    """Find tickers that ``joined``, ``left`` or ``moved`` sector between consecutive snapshots.

    ``logged`` indicates whether the change log has a matching event between the two snapshots.
    """
    exploded_pairs = _consecutive_snapshots(constituents).withColumn(
        "pull_id", F.explode(F.array("old.pull_id", "new.pull_id"))
    )
    is_new = F.col("pull_id") == F.col("new.pull_id")
    change = (
        F.when(~F.col("in_old"), "joined")
        .when(~F.col("in_new"), "left")
        .when(~F.equal_null("old_sector", "new_sector"), "moved")
    )
    differences = (
        constituents.filter(F.col("ticker").isNotNull())
        .join(broadcast_if_small(exploded_pairs), "pull_id")
        .groupBy("old", "new", "ticker")
        .agg(
            F.bool_or(~is_new).alias("in_old"),
            F.bool_or(is_new).alias("in_new"),
            F.min(F.when(~is_new, F.col("gics_sector"))).alias("old_sector"),
            F.min(F.when(is_new, F.col("gics_sector"))).alias("new_sector"),
        )
        .withColumns(
            {
                "change": change,
                "kind": F.when(F.col("in_new"), "add").otherwise("remove"),
            }
        )
        .filter(F.col("change").isNotNull())
    )
    event_dates = events.groupBy("ticker", "kind").agg(
        F.collect_set("date").alias("days")
    )
    has_event = F.exists(
        "days", lambda day: (day > F.col("old.day")) & (day <= F.col("new.day"))
    )
    return differences.join(event_dates, ["ticker", "kind"], "left").select(
        "new.pull_id",
        "ticker",
        "change",
        "old_sector",
        "new_sector",
        F.when(F.col("change") != "moved", F.coalesce(has_event, F.lit(False))).alias(
            "logged"
        ),
    )


def extract_renames(changes: DataFrame) -> DataFrame:
    """Extract one ``new_ticker`` per ticker and date, taking the minimum if the log has several."""
    return (
        changes.filter(F.col("reason").rlike(f"(?iu){RENAME_PHRASE}"))
        .select(
            normalize_ticker("removed_ticker").alias("ticker"),
            "date",
            normalize_ticker("added_ticker").alias("new_ticker"),
        )
        .filter(F.col("ticker") != F.col("new_ticker"))
        .groupBy("ticker", "date")
        .agg(F.min("new_ticker").alias("new_ticker"))
    )


def _single_hops(renames: DataFrame) -> DataFrame:
    """Convert each rename to a one-hop path with the date of the next rename, if any."""
    rename_dates = renames.groupBy(F.col("ticker").alias("new_ticker")).agg(
        F.collect_set("date").alias("days")
    )
    return renames.join(rename_dates, "new_ticker", "left").select(
        "ticker",
        "date",
        F.lit(1).alias("hops"),
        F.struct(
            F.col("new_ticker").alias("final_ticker"),
            F.col("date").alias("last_renamed"),
            F.array_min(F.filter("days", lambda day: day > F.col("date"))).alias(
                "next_date"
            ),
        ).alias("end"),
    )


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each incomplete path with the path that starts at its endpoint."""
    has_next = F.col("end.next_date").isNotNull()
    next_paths = paths.select(
        [F.col(name).alias(f"onward_{name}") for name in paths.columns]
    )
    join_condition = [
        F.col("end.final_ticker") == F.col("onward_ticker"),
        F.col("end.next_date") == F.col("onward_date"),
    ]
    extended = (
        paths.filter(has_next)
        .join(next_paths, join_condition)
        .withColumns(
            {"hops": F.col("hops") + F.col("onward_hops"), "end": F.col("onward_end")}
        )
    )
    return (
        paths.filter(~has_next)
        .unionByName(extended.select(paths.columns))
        .hint("rebalance")
    )


def rename_chains(changes: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Resolve each renamed ticker to its final symbol, under which its prices may be stored.

    Hop dates are strictly increasing, so a chain terminates even if its tickers form a cycle.
    Paths double in length on each iteration, so n hops take about log2(n) joins.
    """
    paths = materialize(_single_hops(materialize(extract_renames(changes))))
    while not paths.filter(F.col("end.next_date").isNotNull()).isEmpty():
        paths = materialize(_extend_paths(paths))
    priced_tickers = raw_prices.select(F.col("ticker").alias("held")).distinct()
    return (
        paths.groupBy("ticker")
        .agg(F.min_by(F.struct("hops", "end.*"), "date").alias("chain"))
        .select("ticker", "chain.final_ticker", "chain.hops", "chain.last_renamed")
        .join(priced_tickers, F.col("final_ticker") == F.col("held"), "left")
        .withColumn("final_has_prices", F.col("held").isNotNull())
        .drop("held")
    )


def backfill_renamed_bars(chains: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Backfill renamed tickers that have no bars from ``final_ticker`` bars before the last rename.

    Data sources store a company's full history under its current symbol. Mapping it back to the
    old symbol reduces survivorship bias.
    """
    unpriced_chains = chains.join(
        raw_prices.select("ticker").distinct(), "ticker", "left_anti"
    )
    date_ranges = materialize(
        unpriced_chains.selectExpr(
            "ticker",
            "final_ticker",
            "date(NULL) AS fetch_start",
            "last_renamed AS fetch_end",
        )
    )
    final_tickers = broadcast_if_small(
        date_ranges.select(F.col("final_ticker").alias("ticker"))
    )
    successor_prices = current_prices(
        raw_prices.join(final_tickers, "ticker", "left_semi")
    )
    successor_prices = successor_prices.withColumnRenamed("ticker", "final_ticker")
    backfilled = join_date_ranges_salted(date_ranges, successor_prices, "final_ticker")
    return backfilled.select("ticker", "final_ticker", "date", *BAR_VALUES)
