"""NumPy and Arrow helpers for vectorised batch processing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio: an odd multiplier that disperses consecutive integers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. The segments must cover all of `values`."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first row and any row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = np.flatnonzero(starts[1:] > stops[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(stops[gaps], stops[-1:])


class KeyIndex:
    """Lookup index over a sorted array of hashes, bucketed by their leading bits."""

    def __init__(self, sorted_keys: np.ndarray):
        prefix_bits = max(len(sorted_keys).bit_length(), 16)
        self._shift = np.uint64(64 - prefix_bits)
        bucket_bounds = np.arange(1 << prefix_bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(sorted_keys, bucket_bounds).astype(np.int32)
        self._keys = np.append(sorted_keys, ~np.uint64(0))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is not found."""
        indices = self._directory[(keys >> self._shift).view(np.int64)].astype(np.int64)
        pending = np.flatnonzero(self._keys[indices] < keys)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._keys[indices[pending]] < keys[pending]]
        return np.where(
            (self._keys[indices] == keys) & (indices < len(self._keys) - 1), indices, -1
        )


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_span_lists(
    row_indices: np.ndarray, n_rows: int, **fields: np.ndarray
) -> pa.ListArray:
    """Build a list of structs for each of `n_rows` rows. Input must be sorted by `row_indices`."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(np.searchsorted(row_indices, np.arange(n_rows + 1)), structs)


def collect_by_key(key_name: str, keys: np.ndarray, **columns) -> pa.Table:
    """Group by key and collect each column's values into a list, giving one row per key.

    This is much cheaper for Spark to transfer than one row per element.
    """
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(keys[order])
    lists = {
        name: to_list_array(offsets, pc.take(column, order))
        for name, column in columns.items()
    }
    return pa.table({key_name: keys[order[offsets[:-1]]].astype(np.int64), **lists})


def flat(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return np.asarray(pc.list_value_length(lists).fill_null(0), np.int64)
