from __future__ import annotations

from datetime import date
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotemill.operators.membership import static_membership
from quotemill.plans.markets import CRYPTO, Market, research_markets
from quotemill.queries.fetching import FULL_FETCH_SQL
from quotemill.queries.markets import multi_market_research
from quotemill.queries.prices import ALIGN_CALENDAR_SQL
from quotemill.queries.universe import while_member_sql
from quotemill.sources.providers import ProviderRegistry, TableProvider
from tests.plan_checks import only_scalable_plans
from tests.planted_market import make_synthetic_prices
from tests.support import moment, run_sql


def source(name: str, prices_df) -> TableProvider:
    price_cols = dict.fromkeys(["open", "high", "low"], F.col("close"))
    return TableProvider(
        name, prices_df.withColumns({"source_symbol": F.col("ticker"), **price_cols})
    )


def compute_momentum_spreads(
    prices_df, year_sessions: int, month_sessions: int
) -> pd.Series:
    """Compute top-minus-bottom momentum decile returns in pandas, excluding the holdout period."""
    pre_holdout_pdf = prices_df.where("date < '2023-01-01'").toPandas()
    closes_pdf = pre_holdout_pdf.pivot(index="date", columns="ticker").close
    ticker_count = len(closes_pdf.columns)
    decile_size = max(1, len(closes_pdf.columns) // 10)
    rank = (closes_pdf.shift(month_sessions) / closes_pdf.shift(year_sessions)).rank(
        axis=1
    )
    forward_returns = closes_pdf.shift(-month_sessions) / closes_pdf - 1
    return (
        forward_returns[rank > ticker_count - decile_size].mean(axis=1)
        - forward_returns[rank <= decile_size].mean(axis=1)
    ).dropna()


def test_research_uses_market_specific_calendar_and_windows(spark, zone, warehouse):
    equities_df = make_synthetic_prices(spark)
    crypto_df = make_synthetic_prices(spark, every_day=True)
    small_market_df = equities_df.where("ticker > 'T5'")
    markets = [
        Market("abroad", "exchange", static_membership(equities_df)),
        Market("coins", "coin_feed", static_membership(crypto_df), CRYPTO),
        Market("small", "exchange", static_membership(small_market_df)),
    ]
    providers = ProviderRegistry(
        source("exchange", equities_df), source("coin_feed", crypto_df)
    )
    result_df = research_markets(
        zone, warehouse, providers, markets, moment("2023-04-01 00:00")
    )
    actual = {
        row.market: row for row in result_df.where("signal = 'momentum'").collect()
    }

    cases = {
        "abroad": (equities_df, 30, 252, 21),
        "coins": (crypto_df, 30, 365, 30),
        "small": (small_market_df, 4, 252, 21),
    }
    assert set(actual) == set(cases)
    for name, (prices_df, ticker_count, year_sessions, month_sessions) in cases.items():
        expected, row = (
            compute_momentum_spreads(prices_df, year_sessions, month_sessions),
            actual[name],
        )
        assert (row.tickers, row.horizon, row.n_dates) == (
            ticker_count,
            month_sessions,
            len(expected),
        )
        assert row.mean_spread == pytest.approx(expected.mean())
        assert row.mean_volatility == pytest.approx(0.01 * year_sessions**0.5, rel=0.05)


def write_as_home_index(
    market: str, source_folder: str, output_folder: Path
) -> tuple[int, int]:
    """Export a market using the home index table names; return its sessions per year and month."""
    output_folder.mkdir()
    market_subquery = f"(FROM markets WHERE market = '{market}')"
    table_queries = {
        "index_constituents": f"""
            SELECT *, '' AS gics_sector FROM market_constituents WHERE market = '{market}'""",
        "index_changes": f"FROM market_changes WHERE market = '{market}'",
        "trading_calendar": f"SELECT unnest(open_dates) AS date, true AS is_open FROM {market_subquery}",
        "provider_quotes": f"""
            SELECT q.* REPLACE (left(symbol, -len(symbol_suffix)) AS symbol)
            FROM market_quotes q JOIN {market_subquery} ON ends_with(symbol, symbol_suffix)""",
    }
    for name, sql in table_queries.items():
        pq.write_table(
            run_sql(sql, source_folder),
            output_folder / f"{name}.parquet",
            write_statistics=False,
        )
    raw_prices_sql = f"""
        SELECT ticker, source_symbol, date, open, high, low, close, adj_close, volume,
            now() AS pulled_at, 'feed' AS provider, 'p' AS pull_id
        FROM ({FULL_FETCH_SQL}) WHERE date IS NOT NULL"""
    pq.write_table(
        run_sql(raw_prices_sql, output_folder),
        output_folder / "raw_prices.parquet",
        write_statistics=False,
    )
    (session_counts,) = run_sql(
        f"SELECT year_sessions, month_sessions FROM {market_subquery}", source_folder
    ).to_pylist()
    return tuple(session_counts.values())


def test_multi_market_research_matches_pandas_reference(spark, sample_data, tmp_path):
    with only_scalable_plans():
        results = multi_market_research(spark, sample_data).toArrow().to_pylist()
    actual = {(row["market"], row["signal"]): row for row in results}
    assert len(actual) == 8
    for market, week_sessions in (("south_index", 5), ("east_index", 5), ("coins", 7)):
        year_sessions, month_sessions = write_as_home_index(
            market, sample_data, folder := tmp_path / market
        )
        prices_pdf, member_prices_pdf = (
            run_sql(sql, folder)
            .to_pandas()
            .pivot(index="date", columns="ticker")
            .adj_close
            for sql in (ALIGN_CALENDAR_SQL, while_member_sql(ALIGN_CALENDAR_SQL))
        )
        prices_pdf = prices_pdf[prices_pdf.index < date(2023, 1, 1)]
        signals = {
            "momentum": (
                prices_pdf.shift(month_sessions) / prices_pdf.shift(year_sessions) - 1,
                month_sessions,
            ),
            "reversal": (
                1 - prices_pdf / prices_pdf.shift(week_sessions),
                week_sessions,
            ),
        }
        for name, (values, horizon) in signals.items():
            rank = values.where(member_prices_pdf.notna()).rank(axis=1, method="first")
            ticker_count = rank.count(axis=1)
            forward_returns = prices_pdf.shift(-horizon) / prices_pdf - 1
            in_top_decile = rank.gt(
                ticker_count - (ticker_count // 10).clip(lower=1), axis=0
            )
            in_bottom_decile = rank.le(-(-ticker_count // 10), axis=0)
            spread = (
                forward_returns[in_top_decile].mean(axis=1)
                - forward_returns[in_bottom_decile].mean(axis=1)
            )[ticker_count > 1].dropna()
            row = actual[market, name]
            assert (row["horizon"], row["n_dates"]) == (horizon, len(spread)) and len(
                spread
            ) > 100
            assert row["mean_spread"] == pytest.approx(spread.mean())
