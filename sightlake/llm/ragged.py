"""Utilities for ragged arrays (variable-length lists), processed as flat NumPy arrays in a task."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

Span = tuple[int, int]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def gather_lists(indices: pa.ListArray, lookup: pa.ListArray) -> pa.ListArray:
    """For each row of ``indices``, concatenate the lists at those indices in ``lookup``."""
    gathered = lookup.take(indices.values)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(indices.offsets), gathered.values
    )


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort half-open spans and merge those that overlap or are adjacent."""
    merged: list[Span] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged
