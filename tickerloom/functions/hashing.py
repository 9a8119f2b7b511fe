"""Vectorized NumPy hashing for deterministic sampling that is independent of row order."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to well-distributed uint64s with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    """Map each 64-bit key to a uniform value in [0, 1). Each `salt` gives a different draw."""
    return (
        mix64(keys.view(np.uint64) ^ mix64(np.array([salt], np.int64))) >> 11
    ) * 2.0**-53
