"""Helpers for building test DataFrames and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill import schemas

NAN, INF = float("nan"), float("inf")


def get_data_folder(name: str) -> str:
    """Return the path of the named data folder under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def day(text: str) -> date:
    return date.fromisoformat(text)


def moment(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame. Dates and timestamps may be ISO strings; missing dict keys are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsers = {schemas.DATE: day, schemas.TIMESTAMP: moment}

    def parse_row(row: dict | tuple) -> dict:
        raw_values = (
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        )
        values = {name: raw_values.get(name) for name in schema.names}
        for name, value in values.items():
            if isinstance(value, str) and schema[name].dataType in parsers:
                values[name] = parsers[schema[name].dataType](value)
        return values

    rows = pa.Table.from_pylist(
        [parse_row(row) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(rows, schema)


def _normalize_value(value: object) -> object:
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None).isoformat(" ")
    if isinstance(value, date):
        return value.isoformat()
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with ISO date strings and NaN as ``"NaN"``."""
    selected_df = df.select(*columns) if columns else df
    sorted_table = selected_df.orderBy(selected_df.columns).toArrow()
    return [
        tuple(map(_normalize_value, row.values())) for row in sorted_table.to_pylist()
    ]


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect the values of one column in sorted order."""
    return [value for (value,) in collect_sorted_rows(df, column)]


def has_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> bool:
    """Return whether both inputs contain the same rows, counting duplicates and ignoring order."""
    return Counter(actual) == Counter(
        tuple(map(_normalize_value, row)) for row in expected
    )


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against a folder of exported Parquet tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_table(arrow_table: pa.Table) -> pa.Table:
    """Convert nested values to strings and timestamps to integers; sort with float keys last."""
    columns = {}
    for name, column in zip(arrow_table.column_names, arrow_table.columns):
        if pa.types.is_nested(column.type):
            column = pa.array(map(repr, column.to_pylist()), pa.string())
        elif pa.types.is_timestamp(column.type):
            column = column.cast(pa.int64())
        columns[name] = column
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing a float tolerance."""
    actual_table, expected_table = (
        _normalize_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert (
        actual_table.schema == expected_table.schema
    ), f"{actual_table.schema}\nis not\n{expected_table.schema}"
    assert len(actual_table) == len(
        expected_table
    ), f"{len(actual_table)} rows instead of {len(expected_table)}"
    for name in actual_table.column_names:
        np.testing.assert_array_equal(
            actual_table[name].is_null(), expected_table[name].is_null(), f"null {name}"
        )
        actual_col = actual_table[name].drop_null()
        expected_col = expected_table[name].drop_null()
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, name)


def make_bar(
    ticker: str,
    bar_date: str,
    pull_id: str = "p1",
    close: float | None = 10.0,
    **overrides,
) -> dict:
    """Build a raw price row, using plausible defaults for unspecified fields."""
    return {
        **dict.fromkeys(schemas.PRICE_FIELDS, close),
        "ticker": ticker,
        "source_symbol": ticker,
        "date": bar_date,
        "volume": 100,
        "pulled_at": "2024-02-01 00:00",
        "provider": "feed",
        "pull_id": pull_id,
    } | overrides


def bars(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame from raw price rows."""
    return table(spark, schemas.PRICES, rows)


def snapshot_file_stats(folder: str) -> dict[str, tuple[int, int]]:
    """Return each file's size and modification time, for asserting that files are unchanged."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path): (path.stat().st_size, path.stat().st_mtime_ns) for path in files}


@contextmanager
def dated_back(folder: Path, days: int) -> Iterator[None]:
    """Backdate the modification time of Parquet files created inside the block by ``days``."""
    existing_files = set(Path(folder).rglob("*.parquet"))
    yield
    for file in set(Path(folder).rglob("*.parquet")) - existing_files:
        os.utime(file, (file.stat().st_mtime - days * 86_400,) * 2)


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Return a DataFrame that fails the job when a non-null value of ``column`` is evaluated."""
    error_expr = F.when(F.col(column).isNotNull(), F.raise_error("broken on purpose"))
    return df.withColumn(column, error_expr.otherwise(F.col(column)))
