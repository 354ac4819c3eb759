"""Ragged array utilities: variable-length segments stored as a flat array plus start offsets."""

from __future__ import annotations

import numpy as np


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals


def get_time_major_order(
    offsets: np.ndarray, backwards: bool = False
) -> tuple[np.ndarray, list[slice]]:
    """Return a time-major permutation and per-step slices for batching a recurrence.

    Step t holds the t-th element of every sequence that has one, longest sequence first. The
    sequences active at each step are therefore a prefix of those active at the previous step.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    sequence_ids = longest_first[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
    steps = offsets_to_segment_ids(step_offsets)
    order = (
        offsets[sequence_ids + 1] - 1 - steps
        if backwards
        else offsets[sequence_ids] + steps
    )
    return order, list(
        map(slice, step_offsets[:-1].tolist(), step_offsets[1:].tolist())
    )
