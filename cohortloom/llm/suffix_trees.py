"""Suffix sampling and repeat detection with word-level sparse suffix trees.

Suffixes are sampled by winnowing: of the suffixes starting in each window, select the one whose leading words have the
minimum hash (Schleimer et al., SIGMOD 2003). Identical windows select the same relative offset, and adjacent windows
usually select the same suffix. A tree holding one suffix in thirteen therefore still has a deep node for every repeat,
which is then extended to the left (Khan et al., Bioinformatics 2009).
"""

from typing import NamedTuple

import numpy as np

from cohortloom.llm.hashing import mix64
from cohortloom.llm.ragged import Ragged, concat_ranges

# A suffix's path is encoded as a leading 1 bit followed by a few hash bits for each of its first words.
PATH_WORDS = 10
BITS_PER_WORD = 6

_POSITION_BITS = 32


class Suffixes(NamedTuple):
    """Selected suffixes. Each represents ``n_windows`` windows starting at ``first``, ``lead`` words before it."""

    row: np.ndarray
    path: np.ndarray
    first: np.ndarray
    lead: np.ndarray
    n_windows: np.ndarray


def get_path_depth(window_size: int) -> int:
    return min(PATH_WORDS, window_size)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def select_suffixes(hashes: Ragged, window_size: int) -> Suffixes:
    """Select the minimum-hash suffix of every window in each row of word ``hashes``, returned in text order."""
    depth = get_path_depth(window_size)
    symbols = hashes.values >> (64 - BITS_PER_WORD)
    paths = np.ones(max(len(symbols) - depth + 1, 0), np.uint64)
    for word_offset in range(depth):
        paths <<= BITS_PER_WORD
        paths |= symbols[word_offset : word_offset + len(paths)]
    # Store the position in the low bits so the minimum rank identifies the leftmost of equal paths.
    ranks = mix64(paths) << _POSITION_BITS | np.arange(len(paths), dtype=np.uint64)
    window_starts = concat_ranges(
        hashes.offsets[:-1], (hashes.lengths - window_size + 1).clip(0)
    )
    minimizers = (
        _sliding_min(ranks, window_size - depth + 1)[window_starts]
        .astype(np.uint32)
        .astype(np.int64)
    )
    run_starts = np.flatnonzero(np.diff(minimizers, prepend=-1))
    suffix_starts = minimizers[run_starts]
    first_windows = window_starts[run_starts]
    rows = np.searchsorted(hashes.offsets, first_windows, side="right") - 1
    n_windows = np.diff(run_starts, append=len(minimizers))
    return Suffixes(
        rows,
        paths[suffix_starts].view(np.int64),
        first_windows - hashes.offsets[rows],
        suffix_starts - first_windows,
        n_windows,
    )


class SuffixTree(NamedTuple):
    """A compacted trie stored as a suffix array (``leaves``) and a longest common prefix array (``fork_depths``).

    An internal node of depth d is a maximal run of leaves sharing at least d leading words (Abouelhoda et al., 2004).
    """

    leaves: np.ndarray
    fork_depths: np.ndarray

    @classmethod
    def build(
        cls,
        word_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        step: int = 1,
    ) -> "SuffixTree":
        """Build a tree of the ``word_ids`` slices given by ``starts`` and ``lengths``, read backwards if ``step`` is -1."""
        depths = np.arange(lengths.max() + 1)
        # Zero is the string terminator, and big-endian encoding makes bytewise sorting match numeric order.
        strings = (
            word_ids.take(starts[:, None] + step * depths, mode="clip") + 1
        ).astype(">u4")
        strings[depths >= lengths[:, None]] = 0
        leaves = np.argsort(strings.view(f"S{strings[0].nbytes}").ravel())
        strings = strings.view(np.uint32)[leaves]
        matches_previous = (strings[1:] == strings[:-1]) & (strings[1:] != 0)
        return cls(leaves, np.concatenate([[0], matches_previous.argmin(axis=1)]))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return an id for each string's shallowest ancestor at ``depth`` or deeper, falling back to its leaf."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = np.cumsum(self.fork_depths < depth)
        return node_ids


def find_repeated_windows(
    passages: Ragged, suffix_offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's first and last window that also occurs in another passage; the last is -1 if none does.

    A passage contains the windows of one suffix, which starts ``suffix_offsets`` words into it. If an internal node is
    n words short of a full window, its leaves form a repeat when they also match on the n preceding words.
    """
    starts = passages.offsets[:-1] + suffix_offsets
    forward_tree = SuffixTree.build(
        passages.values, starts, passages.lengths - suffix_offsets
    )
    reverse_tree = SuffixTree.build(
        passages.values, starts - 1, suffix_offsets, step=-1
    )
    first, last = np.full((2, passages.n_rows), -1)
    for left_extension in range(suffix_offsets.max() + 1):
        node_ids = forward_tree.nodes_at(window_size - left_extension)
        candidates = np.flatnonzero(np.bincount(node_ids)[node_ids] > 1)
        window_keys = (
            node_ids[candidates] * (passages.n_rows + 1)
            + reverse_tree.nodes_at(left_extension)[candidates]
        )
        _, inverse, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        matched_rows = candidates[counts[inverse] > 1]
        first[matched_rows] = suffix_offsets[matched_rows] - left_extension
        last[matched_rows] = np.maximum(last[matched_rows], first[matched_rows])
    return first, last
