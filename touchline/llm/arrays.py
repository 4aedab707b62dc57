"""NumPy idioms for hashes, sorted runs and lists of lists held as flat arrays."""

import numpy as np
import pandas as pd
import pyarrow as pa

# 2**64 divided by the golden ratio, and the multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_XXHASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64-bit hashes, one to one."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def xxhash64(values: np.ndarray, seed: int = 42) -> np.ndarray:
    """Return the signed XXH64 of 64-bit integers, as the SQL function of that name does."""
    first, second, third, fourth, fifth = _XXHASH_PRIMES
    state = values.astype(np.uint64) * second
    state = ((state << 31 | state >> 33) * first) ^ (seed + fifth + 8)
    state = (state << 27 | state >> 37) * first + fourth
    state = (state ^ state >> 33) * second
    state = (state ^ state >> 29) * third
    return (state ^ state >> 32).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return where lists of these sizes begin when laid end to end, and where the last ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the number of the list that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def list_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each list in the type of its values. An empty list sums to zero."""
    sums = np.zeros(len(sizes), values.dtype)
    filled = sizes > 0
    sums[filled] = np.add.reduceat(values, sizes_to_offsets(sizes)[:-1][filled])
    return sums


def pack_lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return the bytes of each list as one large binary value, without a copy."""
    buffers = map(pa.py_buffer, (sizes_to_offsets(sizes) * values.itemsize, values))
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, *buffers])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the rows that differ from the row before them in any column."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def reduce_over_runs(
    reducer: np.ufunc, values: np.ndarray, heads: np.ndarray
) -> np.ndarray:
    """Give every row the reduction of the values of its run."""
    starts = np.flatnonzero(heads)
    return np.repeat(
        reducer.reduceat(values, starts), np.diff(starts, append=len(values))
    )


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct values in order, one place of each, and every value's rank among them."""
    order = np.argsort(values)
    ordered = values[order]
    heads = mark_run_starts(ordered)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(heads) - 1
    return ordered[heads], order[heads], ranks


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Do as ``distinct`` does, in order of appearance. With many repeats this beats sorting."""
    numbers, found = pd.factorize(values, size_hint=len(values) // 4)
    examples = np.empty(len(found), np.int64)
    examples[numbers] = np.arange(len(numbers))
    return found, examples, numbers
