"""Bulk shuffle of numeric records, packed into compressed cells.

One Spark row per token costs about 50 bytes and a microsecond at each step, several times the
size of the text itself. A cell stores all records that one task sends to one target in a columnar
format, which takes about five bytes per token.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.arrays import run_start_mask, stable_argsort
from quotemill.llm.frames import Batches
from quotemill.session import new_scratch_path

CELL_SCHEMA = "target long, kind long, origin long, data binary"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Cell(NamedTuple):
    """A block of compressed columns shuffled from ``origin`` to ``target``."""

    target: int
    kind: int
    origin: int
    data: bytes


def pack(*columns: np.ndarray) -> bytes:
    """Compress arrays by byte plane, since the high bytes of small numbers compress well."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    header = [
        (column.dtype.str, len(column), _min_byte_width(column)) for column in columns
    ]
    chunks = [compressor.compress(f"{json.dumps(header)}\n".encode())]
    for column, (_, _, byte_width) in zip(columns, header):
        for plane in _to_byte_planes(np.ascontiguousarray(column), byte_width):
            chunks.append(compressor.compress(plane.tobytes()))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(data: bytes) -> list[np.ndarray]:
    """Decompress arrays serialized by ``pack``."""
    payload = zstandard.ZstdDecompressor().decompressobj().decompress(data)
    offset, columns = payload.index(b"\n") + 1, []
    for dtype, size, *byte_width in json.loads(payload[:offset]):
        columns.append(np.zeros(size, dtype))
        for plane in _to_byte_planes(columns[-1], *byte_width):
            plane[:] = np.frombuffer(payload, np.uint8, size, offset)
            offset += size
    return columns


def _to_byte_planes(column: np.ndarray, byte_width: int | None = None) -> np.ndarray:
    return column.view(np.uint8).reshape(-1, column.itemsize).T[:byte_width]


def _min_byte_width(column: np.ndarray) -> int:
    """Return the bytes needed per value, excluding high bytes that are zero in every row."""
    return (
        int(column.view(f"<u{column.itemsize}").max(initial=0)).bit_length() + 7
    ) // 8


def unpack_in_chunks(cells: Iterable[Cell], rows: int) -> Iterator[list[np.ndarray]]:
    """Unpack cells with the same schema and concatenate them into chunks of about ``rows`` rows."""
    buffer, n_rows = [], 0
    for cell in cells:
        buffer.append(unpack(cell.data))
        n_rows += len(buffer[-1][0])
        if n_rows >= rows:
            yield list(map(np.concatenate, zip(*buffer)))
            buffer, n_rows = [], 0
    if buffer:
        yield list(map(np.concatenate, zip(*buffer)))


def group_indices_by_target(targets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct target with its row indices, in ascending order."""
    order = stable_argsort(targets)
    for indices in np.split(order, np.flatnonzero(run_start_mask(targets[order])))[1:]:
        yield int(targets[indices[0]]), indices


def partition_into_cells(
    targets: np.ndarray, kind: int, origin: int, *columns: np.ndarray
) -> Iterator[Cell]:
    """Partition rows by target and yield one packed cell per target."""
    for target, indices in group_indices_by_target(targets):
        yield Cell(target, kind, origin, pack(*(column[indices] for column in columns)))


def spread(target_col: str, n_partitions: int) -> Column:
    """Assign partition ids round-robin to plain integers or ``monotonically_increasing_id``s."""
    return F.pmod(
        F.shiftright(target_col, 33) + F.col(target_col) % (1 << 33),
        F.lit(n_partitions),
    ).cast("int")


def gather(cells_df: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition cells by target and sort each partition by target, kind and origin."""
    partitioned_df = cells_df.repartitionById(
        max(n_tasks, 1), spread("target", max(n_tasks, 1))
    )
    return partitioned_df.sortWithinPartitions("target", "kind", "origin")


def map_cell_groups(
    cells_df: DataFrame, group_fn: Callable[[int, Iterator[Cell]], Iterable[Cell]]
) -> DataFrame:
    """Apply ``group_fn`` to each group of consecutive cells with the same target."""

    def process_partition(batches: Batches) -> Batches:
        for target, group in groupby(read_cells(batches), lambda cell: cell.target):
            yield from cells_to_batches(group_fn(target, group))

    return cells_df.mapInArrow(process_partition, CELL_SCHEMA)


def read_cells(batches: Batches) -> Iterator[Cell]:
    """Iterate over the rows of Arrow record batches as cells."""
    return (
        Cell(*(value.as_py() for value in row))
        for b in batches
        for row in zip(*b.columns)
    )


def cells_to_batches(cells: Iterable[Cell]) -> Batches:
    """Convert cells to Arrow record batches; the inverse of ``read_cells``."""
    return (pa.RecordBatch.from_pylist([cell._asdict()]) for cell in cells)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage rows as Parquet in a new shared scratch directory, which is deleted on exit."""
    spark = rows.sparkSession
    staging_dir = new_scratch_path(spark, "staged")
    rows.write.parquet(staging_dir, compression="zstd")
    try:
        yield spark.read.schema(rows.schema).parquet(staging_dir)
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(staging_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each action rather than on garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
