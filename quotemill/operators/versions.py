"""Deduplicate and compare the row versions produced by overlapping pulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.expressions import any_of
from quotemill.functions.numbers import finite_or_null, nan_to_null
from quotemill.operators.ranking import with_previous
from quotemill.schemas import ACTION_KEY, BAR_KEY, BAR_VALUES, PRICE_FIELDS

ACTION_TYPES = ("dividend", "split")


def latest_pull(df: DataFrame) -> DataFrame:
    """Return all rows from the table's latest pull, regardless of provider.

    Spark evaluates the subquery first, then prunes the other pulls' partitions and row groups.
    """
    return df.filter(F.col("pull_id") == df.select(F.max("pull_id")).scalar())


def _newest_first() -> list[Column]:
    return [F.desc("pull_id"), F.desc("pulled_at"), F.asc("provider")]


def _first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: list[Column]
) -> DataFrame:
    """Keep the first row per key. Spark applies the limit map-side, reducing shuffle skew."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order))
    return df.withColumn("_no", row_number).filter("_no = 1").drop("_no")


def _with_finite_prices(bars: DataFrame) -> DataFrame:
    return bars.withColumns(
        {name: finite_or_null(F.col(name)) for name in PRICE_FIELDS}
    )


def latest_versions(
    df: DataFrame,
    key_cols: Sequence[str] = BAR_KEY,
    tie_breakers: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate by key: highest ``pull_id``, then latest ``pulled_at``, then lowest provider."""
    return _first_per_key(df, key_cols, [*_newest_first(), *tie_breakers])


def compare_with_stored(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Join each incoming bar to its stored version (``old``) and add ``wins`` and ``outcome``.

    ``wins`` is true if the bar is new or takes precedence under the ``latest_versions`` ordering.
    ``outcome`` is ``inserted`` for a new bar, ``restated`` if it supersedes the stored bar with
    different values, and ``unchanged`` otherwise.
    """
    existing = stored.select(
        *BAR_KEY, F.struct(stored.drop(*BAR_KEY).columns).alias("old")
    )
    is_new = F.col("old").isNull()
    # The provider operands are swapped to prefer the later pull and time but the lower provider.
    supersedes = F.expr(
        "(pull_id, pulled_at, old.provider) > (old.pull_id, old.pulled_at, provider)"
    )
    has_changed = any_of(~F.equal_null(name, f"old.{name}") for name in BAR_VALUES)
    outcome = (
        F.when(is_new, "inserted")
        .when(supersedes & has_changed, "restated")
        .otherwise("unchanged")
    )
    joined = incoming.join(existing, BAR_KEY, "left")
    return joined.withColumns({"wins": is_new | supersedes, "outcome": outcome})


def current_prices(
    raw_prices: DataFrame, key_cols: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Return the latest version of each bar, replacing NaN and infinite prices with null.

    Implausible values are kept: quality checks report them and the calendar step ignores them.
    ``key_cols`` may include columns derived from the bar key, if the data is partitioned by them.
    """
    return _with_finite_prices(latest_versions(raw_prices, key_cols))


def month_end_prices(raw_prices: DataFrame) -> DataFrame:
    """Return the last ``current_prices`` row per ticker and month, without shuffling other days."""
    with_month = raw_prices.withColumn("_month", F.trunc("date", "month"))
    month_end_bars = _first_per_key(
        with_month, ["ticker", "_month"], [F.desc("date"), *_newest_first()]
    )
    return _with_finite_prices(month_end_bars.drop("_month"))


def validate_actions(raw_actions: DataFrame) -> DataFrame:
    """Return each corporate action's latest version, with a rejection ``reason`` or null."""
    value = F.col("value")
    reason = (
        F.when(~F.col("action_type").isin(*ACTION_TYPES), "unknown_type")
        .when(value.isNull(), "missing_value")
        .when(finite_or_null(value).isNull(), "not_finite")
        .when(value <= 0, "not_positive")
    )
    return latest_versions(raw_actions, ACTION_KEY).withColumn("reason", reason)


def current_actions(raw_actions: DataFrame) -> DataFrame:
    """Return the valid actions. An invalid latest version does not fall back to an older one."""
    return validate_actions(raw_actions).filter(F.col("reason").isNull()).drop("reason")


def prices_as_of(raw_prices: DataFrame, last_pull_id: str) -> DataFrame:
    """Return a snapshot of prices as of the given pull, with a ``changed_since`` flag."""
    in_snapshot = F.col("pull_id") <= last_pull_id
    tracked_values = F.struct("close", "adj_close", "volume")
    later_versions = current_prices(raw_prices.filter(~in_snapshot)).select(
        *BAR_KEY, tracked_values.alias("now")
    )
    has_changed = F.col("now").isNotNull() & ~F.col("now").eqNullSafe(tracked_values)
    return (
        current_prices(raw_prices.filter(in_snapshot))
        .join(later_versions, BAR_KEY, "left")
        .select(*raw_prices.columns, has_changed.alias("changed_since"))
    )


def bar_revisions(raw_prices: DataFrame) -> DataFrame:
    """Return each provider's revisions to a bar's close or volume, with the previous values.

    After deduplication, a bar has at most one version per fetch. The fetch count therefore
    determines whether its versions can be sorted in a single task.
    """
    provider_bar_key = ["provider", *BAR_KEY]
    fetch_key = ["pull_id", "pulled_at"]
    versions = raw_prices.select(
        *provider_bar_key,
        *fetch_key,
        nan_to_null(F.col("close")).alias("close"),
        "volume",
    )
    fetch_count = raw_prices.select(fetch_key).distinct().count()
    previous_cols = {
        f"old_{name}": F.col("previous")[name]
        for name in ("pull_id", "close", "volume")
    }
    is_unchanged = F.equal_null("close", "old_close") & F.equal_null(
        "volume", "old_volume"
    )
    return (
        with_previous(versions.distinct(), provider_bar_key, fetch_key, fetch_count)
        .withColumns(previous_cols)
        .filter(F.col("old_pull_id").isNotNull() & ~is_unchanged)
        .drop("previous")
    )
