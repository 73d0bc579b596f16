"""Small numpy and Arrow idioms for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that each output bit looks random."""
    values = values + GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these sizes, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each pair, joined."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable argsort of non-negative integers; much quicker if key and index fit one word."""
    shift = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + shift > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64)
    packed <<= shift
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << shift) - 1
    return packed


def iter_balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into slices of alike total size, above ``limit`` by less than their last item."""
    bounds = sizes_to_offsets(sizes)
    parts = max(1, -(-int(bounds[-1]) // limit))
    cuts = np.searchsorted(bounds, np.arange(parts) * (bounds[-1] / parts))
    cuts = np.unique(np.append(cuts, len(sizes))).tolist()
    return map(slice, cuts, cuts[1:])


def to_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """The joined bytes of strings or binaries, null as empty, and the bounds of each."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def binary_array(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``raw_bytes``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values`` as lists."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Columns of equal length as one column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
