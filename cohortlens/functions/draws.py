"""Repeatable random draws for use inside tasks.

A draw depends only on its keys, never on row order or partitioning, so a task that is run again
after an executor is lost draws the same numbers.
"""

from __future__ import annotations

import math

import numpy as np

_UINT64_MASK = 2**64 - 1
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])
_POISSON_QUANTILES = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.int8)


def uniform(*keys: np.ndarray | int) -> np.ndarray:
    """One number in [0, 1) per combination of the integer keys, which are broadcast together."""
    return (_hash_keys(keys) >> 11) * 2.0**-53


def bootstrap_counts(*keys: np.ndarray | int) -> np.ndarray:
    """How often each row occurs in a resample: a Poisson count of mean 1."""
    return _POISSON_QUANTILES.take((_hash_keys(keys) >> 48).view(np.int64))


def _hash_keys(keys: tuple[np.ndarray | int, ...]) -> np.ndarray:
    state = 0
    for key in keys:
        wrapped = (
            key.astype(np.uint64)
            if isinstance(key, np.ndarray)
            else int(key) & _UINT64_MASK
        )
        state = _splitmix64(state + wrapped)
    return state


def _splitmix64(state: np.ndarray | int) -> np.ndarray | int:
    state = (state + 0x9E3779B97F4A7C15) & _UINT64_MASK
    state = ((state ^ (state >> 30)) * 0xBF58476D1CE4E5B9) & _UINT64_MASK
    state = ((state ^ (state >> 27)) * 0x94D049BB133111EB) & _UINT64_MASK
    return state ^ (state >> 31)
