"""Explicit schemas. Nothing is inferred, so empty tables and all-null columns keep their types."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def fields(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def combine(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas into one schema."""
    return StructType([field for schema in schemas for field in schema])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the columns in ``schema``, in order, and cast them to the declared types."""
    return df.selectExpr([_cast(f"`{field.name}`", field) for field in schema])


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    return (
        spark.range(1).selectExpr([_cast("NULL", field) for field in schema]).limit(0)
    )


def _cast(expr: str, field: StructField) -> str:
    return f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


BAR_KEY = ["ticker", "date"]
ACTION_KEY = ["ticker", "date", "action_type"]
PULL_KEY = ["provider", "pull_id"]
OHLC = ["open", "high", "low", "close"]
PRICE_FIELDS = [*OHLC, "adj_close"]
BAR_VALUES = [*PRICE_FIELDS, "volume"]

_PRICES = fields(**dict.fromkeys(PRICE_FIELDS, DOUBLE))
_DATED_TICKER = fields(ticker=STRING, source_symbol=STRING, date=DATE)
_SNAPSHOT = fields(snapshot_date=DATE)

LINEAGE = fields(pulled_at=TIMESTAMP, provider=STRING, pull_id=STRING)
BAR = combine(_DATED_TICKER, _PRICES, fields(volume=LONG))
ACTION = combine(_DATED_TICKER, fields(action_type=STRING, value=DOUBLE))
QUOTE_VALUES = combine(
    _PRICES, fields(volume=DOUBLE, dividends=DOUBLE, stock_splits=DOUBLE)
)
OUTCOME = fields(
    dataset=STRING,
    ticker=STRING,
    status=STRING,
    rows=LONG,
    first_date=DATE,
    last_date=DATE,
    message=STRING,
)

PRICES = combine(BAR, LINEAGE)
ACTIONS = combine(ACTION, LINEAGE)
INGEST_LOG = combine(OUTCOME, LINEAGE)
CONSTITUENTS = combine(
    fields(
        ticker=STRING,
        security=STRING,
        gics_sector=STRING,
        gics_sub_industry=STRING,
        headquarters=STRING,
        date_added=STRING,
        cik=STRING,
        founded=STRING,
    ),
    _SNAPSHOT,
    LINEAGE,
)
CHANGES = combine(
    fields(
        date=DATE,
        added_ticker=STRING,
        added_security=STRING,
        removed_ticker=STRING,
        removed_security=STRING,
        reason=STRING,
    ),
    _SNAPSHOT,
    LINEAGE,
)
MEMBERSHIP = combine(
    fields(ticker=STRING, start_date=DATE, end_date=DATE, note=STRING),
    _SNAPSHOT,
    LINEAGE,
)
IGNORED_ADDS = combine(
    fields(ticker=STRING, date=DATE, member_since=DATE), _SNAPSHOT, LINEAGE
)
PAGE_REJECTS = combine(
    fields(page_id=LONG, row_no=INT, page_name=STRING, reason=STRING, detail=STRING),
    _SNAPSHOT,
    LINEAGE,
)
PAGES = fields(
    page_id=LONG, page_name=STRING, url=STRING, fetched_at=TIMESTAMP, html=STRING
)
ARCHIVED_PAGES = combine(PAGES, LINEAGE)
QUOTES = combine(
    fields(symbol=STRING, bar_time=TIMESTAMP, time_zone=STRING), QUOTE_VALUES
)
WIDE_DOWNLOADS = fields(
    download_id=LONG,
    tickers=ArrayType(STRING),
    headers=ArrayType(fields(symbol=STRING, field=STRING)),
    records=ArrayType(fields(local_time=STRING, cells=ArrayType(DOUBLE))),
)
RUN_REQUESTS = fields(
    request_id=LONG,
    requested_at=TIMESTAMP,
    run_mode=STRING,
    provider=STRING,
    tickers=STRING,
    start_text=STRING,
    end_text=STRING,
)
REQUEST_REJECTS = combine(fields(request_id=LONG, problem=STRING), LINEAGE)
FILE_LISTING = fields(file_path=STRING, size_bytes=LONG, modified_at=TIMESTAMP)
CALENDAR = fields(date=DATE, is_open=BOOLEAN, closed_for=STRING)
MARKETS = fields(
    market=STRING,
    asset_class=STRING,
    symbol_suffix=STRING,
    year_sessions=LONG,
    month_sessions=LONG,
    open_dates=ArrayType(DATE),
)
MARKET_CONSTITUENTS = combine(
    fields(market=STRING, ticker=STRING, security=STRING), _SNAPSHOT, LINEAGE
)
MARKET_CHANGES = combine(fields(market=STRING), CHANGES)
