"""Hash functions for NumPy integer arrays and Arrow string arrays."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# The increment and the multipliers of the SplitMix64 generator.
_MIX_CONSTANTS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    increment, multiplier1, multiplier2 = map(np.uint64, _MIX_CONSTANTS)
    values = values + increment
    values = (values ^ (values >> 30)) * multiplier1
    values = (values ^ (values >> 27)) * multiplier2
    return values ^ (values >> 31)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across tasks."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))
