"""NumPy helpers for ragged arrays stored as flat values plus offsets.

Segment ``i`` of a flat array is ``flat[offsets[i]:offsets[i + 1]]``. Spans are half-open.
"""

import numpy as np

HASH_BASE = 0x9E3779B97F4A7C15
HASH_BASE_INVERSE = pow(HASH_BASE, -1, 2**64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges into a single index array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every window of ``width`` elements that fits in one segment."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment, or 0 for empty segments."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def sorted_union(*arrays: np.ndarray) -> np.ndarray:
    """Return the union like ``np.union1d``, using a sort that is much faster on sorted inputs."""
    values = np.sort(np.concatenate(arrays), kind="stable")
    return values[run_start_mask(values)]


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each segment.

    Returns the segment IDs and the segment-relative starts and ends of the merged spans.
    """
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    ids = segment_ids_at(offsets, starts)
    is_start = run_start_mask(ids)
    is_start[1:] |= starts[1:] > max_ends[:-1]
    ids = ids[is_start]
    return (
        ids,
        starts[is_start] - offsets[ids],
        max_ends[np.roll(is_start, -1)] - offsets[ids],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64) + np.uint64(HASH_BASE)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each sliding window of ``width`` unsigned symbols."""
    n_windows = len(symbols) - width + 1
    if n_windows <= 0:
        return np.empty(0, np.uint64)
    cumsum = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _powers(HASH_BASE, len(symbols)), out=cumsum[1:])
    return mix64(
        (cumsum[width:] - cumsum[:-width]) * _powers(HASH_BASE_INVERSE, n_windows)
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
