"""NumPy helpers for ragged arrays: many short sequences stored contiguously in a flat array.

*Bounds* are the offsets that delimit them: sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to bounds."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def places(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its sequence."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def sequence_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segmented_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty sequence."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    totals = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.diff(bounds) > 0
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return totals


def runs(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them.

    A stable sort runs in linear time for dtypes of up to 16 bits.
    """
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group small non-negative integer keys, yielding each key with its ascending indices."""
    compact_keys = downcast_unsigned(keys)
    order = np.argsort(compact_keys, kind="stable")
    for start, end in pairwise(runs(compact_keys[order]).tolist()):
        yield int(compact_keys[order[start]]), order[start:end]


def segmented_unique(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each sequence, and their bounds."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    return values[is_first[:-1]], lengths_to_bounds(
        segmented_sum(is_first[:-1], bounds)
    )


def search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in sorted ``keys``, and the matching key indices."""
    indices = np.searchsorted(keys, queries)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == queries[found]
    return found, indices[found]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unsorted distinct values and each input value's index into them."""
    codes, uniques = pd.factorize(values)
    return uniques, codes


def factorize_rows(codes: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Encode non-negative integer columns as one code per row, with equal rows sharing a code."""
    for column in other_columns:
        _, codes = factorize(codes * (column.max(initial=0) + 1) + column)
    return codes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values bijectively with one SplitMix64 step."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of an Arrow list array, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_bounds(lengths)
