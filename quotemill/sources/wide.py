"""Parse saved wide-format responses: one record per day, one column per symbol and field.

Each response is stored as a single row, so array functions can reshape it without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import iso_date
from quotemill.functions.expressions import evaluate_once
from quotemill.functions.numbers import nan_to_null
from quotemill.functions.text import dashed_symbol
from quotemill.schemas import OHLC
from quotemill.sources.quotes import normalize_quotes, has_price

# Maps each quote column to its header in the source.
FIELD_HEADERS = {
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
    "dividends": "Dividends",
    "stock_splits": "Stock Splits",
}

SymbolMapper = Callable[[Column], Column]


def _with_field_indices(downloads: DataFrame, symbol_mapper: SymbolMapper) -> DataFrame:
    """Add ``layouts``: each field's cell index per requested ticker, or null if it is missing."""
    tickers = F.array_distinct(F.array_compact("tickers"))

    def annotate_header(header: Column, index: Column) -> Column:
        symbol = F.coalesce(header["symbol"], "first_symbol")
        return header.withField("symbol", symbol).withField("index", index)

    def filter_headers(symbol: Column) -> Column:
        return F.filter("headers", lambda header: header["symbol"] == symbol)

    def build_layout(ticker: Column, headers: Column) -> Column:
        def find_index(field: str) -> Column:
            return F.array_min(
                F.filter(headers, lambda header: header["field"] == field)["index"]
            )

        indices = [
            find_index(field).alias(name) for name, field in FIELD_HEADERS.items()
        ]
        return F.struct(ticker.alias("ticker"), *indices)

    symbols = F.transform(tickers, symbol_mapper)
    return (
        downloads.withColumn("first_symbol", evaluate_once(F.get(symbols, 0)))
        .withColumn("headers", evaluate_once(F.transform("headers", annotate_header)))
        .withColumn(
            "layouts",
            F.zip_with(tickers, F.transform(symbols, filter_headers), build_layout),
        )
    )


def _parse_local_date(record: Column) -> Column:
    """Parse the exchange-local date from the start of a record's ISO timestamp."""
    return iso_date(F.substring(record["local_time"], 1, len("yyyy-mm-dd")))


def flatten_wide(
    downloads: DataFrame, symbol_mapper: SymbolMapper = dashed_symbol
) -> DataFrame:
    """Return one bar per download, requested ticker and record, with ``dividend`` and ``split``.

    Headers without a symbol belong to the first ticker, as in a single-symbol response.
    ``adj_close`` falls back to ``close`` only if the column is missing from the response.
    """
    layout, record = F.col("layout"), F.col("record")
    indices = {name: layout[name] for name in FIELD_HEADERS}
    indices["adj_close"] = F.coalesce(layout["adj_close"], layout["close"])
    quotes = (
        _with_field_indices(downloads, symbol_mapper)
        .select("download_id", "layouts", F.explode("records").alias("record"))
        .select("download_id", "record", F.explode_outer("layouts").alias("layout"))
        .select(
            "download_id",
            "layout.ticker",
            symbol_mapper(layout["ticker"]).alias("source_symbol"),
            _parse_local_date(record).alias("date"),
            *(
                F.get(record["cells"], index).alias(name)
                for name, index in indices.items()
            ),
        )
    )
    return normalize_quotes(quotes.filter(F.col("date").isNotNull() & has_price()))


def compute_batch_coverage(
    downloads: DataFrame, symbol_mapper: SymbolMapper = dashed_symbol
) -> DataFrame:
    """Count the requested tickers with bars in each download and list those without any."""

    def is_valid_bar(record: Column, layout: Column) -> Column:
        prices = [nan_to_null(F.get(record["cells"], layout[name])) for name in OHLC]
        return F.coalesce(*prices).isNotNull() & _parse_local_date(record).isNotNull()

    def is_missing(layout: Column) -> Column:
        return ~F.exists(
            "records", lambda record: is_valid_bar(record, layout)
        ).eqNullSafe(True)

    num_requested = F.size("layouts").cast("long")
    num_missing = F.size("missing_tickers").cast("long")
    return (
        _with_field_indices(downloads, symbol_mapper)
        .withColumn(
            "missing_tickers", F.sort_array(F.filter("layouts", is_missing)["ticker"])
        )
        .select(
            "download_id",
            num_requested.alias("requested"),
            (num_requested - num_missing).alias("with_data"),
            num_missing.alias("missing"),
            "missing_tickers",
        )
    )
