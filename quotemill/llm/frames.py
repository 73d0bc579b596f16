"""Helpers for adding columns to a DataFrame while preserving its existing columns."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.llm.arrays import iter_balanced_slices
from quotemill.operators.skew import broadcast_if_small
from quotemill.session import materialize

SLICE_BYTES = 4 << 20
SUMMARY_ROWS = 100_000

Batches = Iterator[pa.RecordBatch]


def text_or_empty(text_col: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(text_col), F.lit(""))


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of a document's UTF-8 text."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow summary with one row per ``join_key`` to a potentially skewed DataFrame.

    The summary is materialized first, because adaptive query execution cannot split a skewed key
    in a join that directly follows an aggregation. A small summary is broadcast instead.
    """
    return df.join(
        broadcast_if_small(materialize(summary_df), SUMMARY_ROWS), join_key, how
    )


def map_partitions_with_columns(
    df: DataFrame,
    source: Column,
    added_ddl: str,
    partition_fn: Callable[[Batches], Iterator[tuple[pa.RecordBatch, Sequence]]],
    carried: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return the ``carried`` pass-through columns plus the new columns declared in ``added_ddl``.

    New columns replace existing ones of the same name. ``partition_fn`` receives a partition's
    batches, with ``source`` as the first column. It may rebatch and reorder the rows, and yields
    each batch paired with the arrays to append to it.
    """
    added_schema = StructType.fromDDL(added_ddl)
    input_df = df.select(
        source.alias(unused_column_name(df, "_source")), *carried
    ).drop(*added_schema.names)
    # Rename columns by position to support duplicate names and names that need quoting.
    renamed_df = input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns))))
    output_names = renamed_df.columns[1:] + added_schema.names

    def process_partition(batches: Batches) -> Batches:
        for batch, arrays in partition_fn(batches):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], *arrays], output_names
            )

    schema = StructType(renamed_df.schema.fields[1:] + added_schema.fields)
    return renamed_df.mapInArrow(process_partition, schema).toDF(
        *input_df.columns[1:], *added_schema.names
    )


def with_computed_columns(
    df: DataFrame,
    source: Column,
    added_ddl: str,
    compute_fn: Callable[[pa.Array], Sequence],
    slice_size: int = SLICE_BYTES,
    carried: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Add the columns that ``compute_fn`` derives from ``source``, one bounded slice at a time."""

    def compute_batches(batches: Batches) -> Iterator[tuple[pa.RecordBatch, Sequence]]:
        for batch in split_batches(batches, slice_size):
            yield batch, compute_fn(batch.column(0))

    return map_partitions_with_columns(df, source, added_ddl, compute_batches, carried)


def split_batches(batches: Batches, slice_size: int = SLICE_BYTES) -> Batches:
    """Split batches by row so the first column holds about ``slice_size`` bytes or elements."""
    for batch in batches:
        column = batch.column(0)
        length_fn = (
            pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        )
        sizes = length_fn(column).fill_null(0).to_numpy().astype(np.int64)
        for row_slice in iter_balanced_slices(sizes, slice_size):
            yield batch[row_slice]


def coalesce_batches(batches: Batches, target_rows: int) -> Batches:
    """Concatenate small batches into batches of about ``target_rows`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size with its class definitions, which executors may lack."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
