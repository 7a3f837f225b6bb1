"""NumPy idioms that several operators use inside their tasks."""

import numpy as np


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each start and length, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first does."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of numbers from 0 to 2^31, ascending, and how often each occurs."""
    packed = np.sort(left.astype(np.int64) << 32 | right)
    heads = np.flatnonzero(run_start_mask(packed))
    distinct = packed[heads]
    return distinct >> 32, distinct & 0xFFFFFFFF, np.diff(heads, append=len(packed))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Probabilities from log odds of any size."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
