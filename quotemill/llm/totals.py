"""Exact sums and quantiles over all rows of a table, for iterative model fitting."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import binary_array, to_bytes_and_offsets
from quotemill.llm.frames import Batches

# Collect up to this many packed rows to the driver to avoid a job per pass. The sums are the same.
FETCHED_ROWS = 1_000_000
ROWS_AT_ONCE = 1 << 14
BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def sum_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``batch_fn`` to each record batch and sum the resulting vectors of length ``size``."""

    def sum_partition(batches: Batches) -> Batches:
        sums = sum((batch_fn(batch) for batch in batches if len(batch)), np.zeros(size))
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"place": indices, "part": sums[indices]})

    partial_sums = df.mapInArrow(sum_partition, "place long, part double")
    indices, sums = partial_sums.groupBy("place").agg(F.sum("part")).toArrow().columns
    return np.bincount(indices.to_numpy(), sums.to_numpy(), size)


def exact_quantiles(
    df: DataFrame, width: int, probabilities: Sequence[float]
) -> np.ndarray:
    """Compute ``np.quantile`` across the rows of one column of ``width`` non-negative doubles each.

    Uses radix selection: non-negative doubles sort in the same order as their bit patterns, so each
    pass resolves one more byte of the target values.
    """
    positions = np.array(probabilities) * (df.count() - 1)
    ranks = np.tile(np.append(np.floor(positions), np.ceil(positions)), (width, 1))
    value_bits = np.zeros(ranks.shape, np.int64)

    def compute_byte_histograms(prefixes: np.ndarray, shift: int) -> np.ndarray:
        def count_bytes(batch: pa.RecordBatch) -> np.ndarray:
            values = pc.list_flatten(batch.column(0)).to_numpy().reshape(-1, width)
            counts = []
            for column, targets in zip(values.view(np.int64).T, prefixes):
                high_bits, digits = np.divmod(column >> shift, 256)
                counts += [
                    np.bincount(digits[high_bits == prefix], minlength=256)
                    for prefix in targets
                ]
            return np.concatenate(counts)

        return sum_batches(df, count_bytes, prefixes.size * 256).reshape(
            *prefixes.shape, 256
        )

    for shift in range(56, -1, -8):
        counts = compute_byte_histograms(value_bits, shift)
        below = counts.cumsum(axis=2) <= ranks[:, :, None]
        value_bits = value_bits << 8 | below.sum(axis=2)
        ranks = ranks - (counts * below).sum(axis=2)
    low, high = np.split(value_bits.view(float).T, 2)
    return low + (high - low) * (positions % 1)[:, None]


@dataclass(frozen=True)
class BitRows:
    """An in-memory bit matrix of ``width`` columns. ``planes[i]`` holds byte ``i`` of every row."""

    planes: np.ndarray
    width: int

    @classmethod
    def of(cls, matrix: np.ndarray) -> BitRows:
        """Bit-pack a matrix, treating non-zero values as 1."""
        return cls(np.packbits(matrix != 0, axis=1).T.copy(), matrix.shape[1])

    @classmethod
    def from_arrow(cls, rows: pa.Array, width: int) -> BitRows:
        """Deserialise rows produced by ``to_arrow``."""
        data = np.frombuffer(to_bytes_and_offsets(rows)[0], np.uint8)
        return cls(data.reshape(-1, (width + 7) // 8).T.copy(), width)

    def __len__(self) -> int:
        return self.planes.shape[1]

    def to_arrow(self) -> pa.Array:
        """Serialise to an Arrow array with one binary value per row."""
        return binary_array(
            self.planes.T.tobytes(), np.arange(len(self) + 1) * len(self.planes)
        )

    def matrix(self) -> np.ndarray:
        """Unpack to a dense 0/1 matrix; the inverse of ``of``."""
        return np.unpackbits(self.planes.T.copy(), axis=1, count=self.width)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``matrix() @ weights``. Identical rows give exactly equal results."""
        lookup_tables = (
            np.pad(weights, (0, -self.width % 8)).reshape(-1, 8) @ BYTE_TO_BITS.T
        )
        return sum(
            table.take(plane) for table, plane in zip(lookup_tables, self.planes)
        )

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        """Compute ``row_weights @ matrix()``."""
        sums_by_byte = np.array(
            [np.bincount(plane, row_weights, 256) for plane in self.planes]
        )
        return (sums_by_byte @ BYTE_TO_BITS).ravel()[: self.width]

    def total(self, batch_fn: Callable[[BitRows], np.ndarray], size: int) -> np.ndarray:
        """Apply ``batch_fn`` to each row batch and sum the resulting vectors of length ``size``."""
        starts = range(0, len(self), ROWS_AT_ONCE)
        batches = (
            BitRows(self.planes[:, i : i + ROWS_AT_ONCE], self.width) for i in starts
        )
        return sum(map(batch_fn, batches), np.zeros(size))


@dataclass(frozen=True)
class StoredBitRows:
    """Bit-packed rows backed by a DataFrame and aggregated on the executors."""

    table: DataFrame
    width: int
    count: int

    def __len__(self) -> int:
        return self.count

    def total(self, batch_fn: Callable[[BitRows], np.ndarray], size: int) -> np.ndarray:
        """Compute the same sum as ``BitRows.total`` in one pass over the table."""
        width = self.width
        return sum_batches(
            self.table,
            lambda batch: batch_fn(BitRows.from_arrow(batch[0], width)),
            size,
        )


def read_bit_rows(df: DataFrame, width: int) -> BitRows | StoredBitRows:
    """Load a stored single-column table of ``BitRows.to_arrow`` values, collecting it if small."""
    row_count = df.count()
    if row_count > FETCHED_ROWS:
        return StoredBitRows(df, width, row_count)
    return BitRows.from_arrow(df.toArrow().column(0).combine_chunks().sort(), width)
