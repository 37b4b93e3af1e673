"""NumPy helpers for ragged data stored as contiguous runs, such as the words of several texts."""

from collections.abc import Callable

import numpy as np

_CHUNK_SIZE = 2**14


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which every key is constant."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each run, with 0 for empty runs."""
    sums = np.zeros(len(bounds) - 1, dtype=np.result_type(values, np.int64))
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def apply_in_chunks(func: Callable[..., np.ndarray], *arrays: np.ndarray) -> np.ndarray:
    """Apply an element-wise function in chunks that fit in the CPU cache."""
    starts = range(0, max(len(arrays[0]), 1), _CHUNK_SIZE)
    chunks = (
        [array[start : start + _CHUNK_SIZE] for array in arrays] for start in starts
    )
    return np.concatenate([func(*chunk) for chunk in chunks])


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the stable ``argsort`` of 64-bit integers; fastest when their high bits are distinct.

    ``sort`` is much faster than ``argsort``, so each value's index is packed into its low bits.
    This gives a nearly sorted order, which a merge sort finishes in about one pass.
    """
    index_mask = 2 ** len(hashes).bit_length() - 1
    order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    return order[np.argsort(hashes[order], kind="stable")]


def radix_argsort(*keys: np.ndarray) -> np.ndarray:
    """Return the stable ``argsort`` by non-negative integer keys, most significant key first.

    This is a radix sort. The keys' bits are concatenated and split into digits that leave room for
    an index, so each pass is a plain value sort. Three word ids typically take two passes.
    """
    indices = np.arange(len(keys[0]))
    index_bits = len(indices).bit_length()
    digits, used_bits = [indices.copy()], index_bits
    for key in reversed(keys):
        key, key_bits = (
            key.astype(np.int64, copy=False),
            int(key.max(initial=0)).bit_length(),
        )
        digits[-1] |= key << used_bits
        while used_bits + key_bits > 64:
            key = key >> (64 - used_bits)
            key_bits = used_bits + key_bits - 64
            used_bits = index_bits
            digits.append(key << used_bits | indices)
        used_bits += key_bits
    order, index_mask = None, 2**index_bits - 1
    for digit in digits:
        if order is not None:
            digit = digit[order] & ~index_mask | indices
        digit.view(np.uint64).sort()
        digit &= index_mask
        order = digit if order is None else order[digit]
    return order


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values, which must be well-mixed hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.full(num_windows, window_size, dtype=np.int64)
    for offset in range(window_size):
        combined *= 0x2545F4914F6CDD1D
        combined += hashes[offset : offset + num_windows]
    return mix(combined)
