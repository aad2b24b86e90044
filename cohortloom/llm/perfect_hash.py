"""Minimal perfect hashing of 128-bit digests with levels of shrinking bit arrays (BBHash; Limasset et al., SEA 2017)."""

import numpy as np

from cohortloom.llm.hashing import mix64

ABSENT = -1

# Bits allocated in each level per digest that has not been assigned a slot yet.
_BITS_PER_DIGEST = 2


def _hash_to_cells(digests: np.ndarray, level: int, n_cells: int) -> np.ndarray:
    return (
        mix64(mix64(digests[:, 0] + np.uint64(level)) ^ digests[:, 1])
        % np.uint64(n_cells)
    ).astype(np.int64)


class PerfectHash:
    """Maps each of n distinct digests (rows of two uint64 values) to a unique slot from 0 to n - 1.

    A digest that hashes to a cell without a collision sets that cell's bit. Colliding digests move to the next level.
    A digest's slot is the rank of its bit, i.e. the number of set bits before it.
    """

    def __init__(self, digests: np.ndarray):
        distinct = (
            np.unique(np.ascontiguousarray(digests).view("V16"))
            .view(np.uint64)
            .reshape(-1, 2)
        )
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        remaining = distinct
        while len(remaining):
            n_cells = 64 * (_BITS_PER_DIGEST * len(remaining) // 64 + 1)
            cells = _hash_to_cells(remaining, len(self._levels), n_cells)
            is_singleton = np.bincount(cells, minlength=n_cells) == 1
            words = np.packbits(is_singleton, bitorder="little").view("<u8")
            popcounts = np.bitwise_count(words).astype(np.int64)
            self._levels.append(
                (
                    words,
                    len(distinct) - len(remaining) + np.cumsum(popcounts) - popcounts,
                )
            )
            remaining = remaining[~is_singleton[cells]]
        self.digests = np.empty_like(distinct)
        """The digests, indexed by slot."""
        self.digests[self._probe(distinct)] = distinct

    def __len__(self) -> int:
        return len(self.digests)

    def _probe(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), ABSENT)
        remaining = np.arange(len(digests))
        for level, (words, ranks) in enumerate(self._levels):
            word_index, bit_index = np.divmod(
                _hash_to_cells(digests[remaining], level, 64 * len(words)), 64
            )
            mask = np.uint64(1) << bit_index.astype(np.uint64)
            is_set = (words[word_index] & mask) > 0
            slots[remaining[is_set]] = (
                ranks[word_index]
                + np.bitwise_count(words[word_index] & (mask - np.uint64(1)))
            )[is_set]
            remaining = remaining[~is_set]
        return slots

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot, or `ABSENT`. Unknown digests can hit a slot, so the stored digest is checked."""
        slots = self._probe(digests)
        hits = np.flatnonzero(slots != ABSENT)
        slots[hits[(self.digests[slots[hits]] != digests[hits]).any(axis=1)]] = ABSENT
        return slots
