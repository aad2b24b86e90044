"""Word shingles and their HyperMinHash sketches (Yu and Weber, IEEE TKDE 2020).

Each shingle is hashed into one of 256 buckets. Each bucket stores its minimum hash as a small floating-point number in
a 16-bit register:

    bit 15       set if the bucket is empty and its register was copied from another bucket (densified)
    bits 14-10   the number of leading zeros in the hash, plus one
    bits 9-0     the mantissa: the ten bits after the leading 1 bit

Densification (Shrivastava, ICML 2017) makes LSH banding work for short texts too. Estimates ignore densified registers.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortloom.llm.hashing import mix64, hash_words
from cohortloom.llm.ragged import Ragged, dictionary_encode_words

N_BUCKETS = 256
REGISTER_DTYPE = np.dtype("<u2")

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_MAX_ZEROS = 30
_DENSIFIED_FLAG = 1 << 15
# Resolution of the expected-collision lookup table, which covers set sizes up to 2 ** 32 on a log scale.
_STEPS_PER_DOUBLING = 4


def compute_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words produces a single shingle, and a text without words produces none.
    """
    words, vocabulary = dictionary_encode_words(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles do not cross text boundaries.
    row_ids = words.owners()
    positions = np.arange(len(row_ids)) + row_ids * (width - 1)
    padded = np.zeros(len(row_ids) + (len(texts) + 1) * (width - 1), np.uint64)
    padded[positions] = hash_words(vocabulary)[words.values]
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = mix64(hashes ^ padded[offset : offset + len(hashes)])

    index_in_text = np.arange(len(row_ids)) - words.offsets[row_ids]
    shingles = Ragged(hashes[positions], words.offsets).keep(
        index_in_text <= (words.lengths - width).clip(0)[row_ids]
    )
    for row in shingles.rows():
        row.sort()
    is_first_occurrence = np.ones(len(shingles.values) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets] = True
    return shingles.keep(is_first_occurrence[:-1])


@cache
def _densification_probe_order() -> np.ndarray:
    """Return each bucket's fixed pseudorandom probe sequence for finding a register to copy."""
    return np.argsort(
        mix64(np.arange(N_BUCKETS**2, dtype=np.uint64)).reshape(N_BUCKETS, N_BUCKETS),
        axis=1,
    )


def sketch(hash_sets: Ragged) -> np.ndarray:
    """Build a HyperMinHash sketch (one row of registers) for each sorted set of hashes."""
    flat_indices = hash_sets.owners() * N_BUCKETS + (
        hash_sets.values >> (64 - _BUCKET_BITS)
    ).astype(np.int64)
    is_bucket_min = np.diff(flat_indices, prepend=-1) != 0
    # Convert the bits after the bucket prefix to a fraction, so frexp can extract the leading zeros and mantissa.
    fractions = ((hash_sets.values[is_bucket_min] << _BUCKET_BITS) >> 11) * 2.0**-53
    significands, exponents = np.frexp(fractions.clip(2.0 ** -(_MAX_ZEROS + 1)))
    mantissas = ((2 * significands - 1) * 2**_MANTISSA_BITS).astype(np.int32)
    raw_registers = np.zeros(hash_sets.n_rows * N_BUCKETS, REGISTER_DTYPE)
    raw_registers[flat_indices[is_bucket_min]] = (
        1 - exponents
    ) << _MANTISSA_BITS | mantissas

    registers = np.where(raw_registers > 0, raw_registers, _DENSIFIED_FLAG).astype(
        REGISTER_DTYPE
    )
    empty_indices = np.flatnonzero(
        (raw_registers == 0) & np.repeat(hash_sets.lengths > 0, N_BUCKETS)
    )
    for probe_buckets in _densification_probe_order().T:
        if not len(empty_indices):
            break
        buckets = empty_indices % N_BUCKETS
        probed_registers = raw_registers[
            empty_indices - buckets + probe_buckets[buckets]
        ]
        registers[empty_indices] |= probed_registers
        empty_indices = empty_indices[probed_registers == 0]
    return registers.reshape(-1, N_BUCKETS)


@cache
def _collision_table() -> np.ndarray:
    """Build a lookup table of expected register collisions between two disjoint sets, indexed by log-scaled sizes."""
    sizes = 2.0 ** (np.arange(32 * _STEPS_PER_DOUBLING + 1) / _STEPS_PER_DOUBLING)
    mantissas = 1 + np.arange(1, 2**_MANTISSA_BITS + 1) / 2**_MANTISSA_BITS
    table = np.zeros((len(sizes), len(sizes)))
    prev_cdf = np.zeros((len(sizes), 1))
    for leading_zeros in range(_MAX_ZEROS, -1, -1):
        upper_bounds = mantissas * 2.0 ** -(leading_zeros + 1)
        cdf = -np.expm1(sizes[:, None] * np.log1p(-upper_bounds / N_BUCKETS))
        probabilities = np.diff(cdf, axis=1, prepend=prev_cdf)
        table += N_BUCKETS * probabilities @ probabilities.T
        prev_cdf = cdf[:, -1:]
    return table


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    indices = (
        np.rint(_STEPS_PER_DOUBLING * np.log2(set_sizes)).astype(int)
        for set_sizes in (sizes, other_sizes)
    )
    return _collision_table()[tuple(indices)]


def _count_buckets(mask: np.ndarray) -> np.ndarray:
    return np.bitwise_count(mask.view(np.uint64)).sum(axis=-1, dtype=np.int64)


def estimate_jaccard(
    registers: np.ndarray,
    sizes: np.ndarray,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate for non-empty sets, and the number of buckets it is based on."""
    is_occupied = registers < _DENSIFIED_FLAG
    n_occupied = _count_buckets(is_occupied | (other_registers < _DENSIFIED_FLAG))
    n_matches = _count_buckets(is_occupied & (registers == other_registers))
    return (n_matches - expected_collisions(sizes, other_sizes)).clip(
        0
    ) / n_occupied, n_occupied
