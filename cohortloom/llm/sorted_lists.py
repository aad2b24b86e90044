"""Top-k inner product search within score windows, using the threshold algorithm (Fagin, Lotem and Naor, PODS 2001)."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_INT64_MAX = np.iinfo(np.int64).max
# Floating-point sums of integers are exact up to this value.
_MAX_EXACT_FLOAT_INT = 2**53
# The scan depth grows by this factor each round.
_DEPTH_GROWTH_FACTOR = 4


class Found(NamedTuple):
    """Matching rows and scores, sorted by window and then descending score. Window ids are unique across anchors."""

    window: np.ndarray
    row: np.ndarray
    score: np.ndarray

    def merged(self, other: "Found", k: int) -> tuple["Found", np.ndarray]:
        """Return the merged top ``k`` per window and a mask of each window's kth result. Lower row indices win ties."""
        window, row, score = map(np.concatenate, zip(self, other))
        order = np.lexsort((row, -score, window))
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(
            window[order], window[order]
        )
        top_k = order[ranks <= k]
        return Found(window[top_k], row[top_k], score[top_k]), ranks[ranks <= k] == k


def _max_abs_value(vectors: np.ndarray) -> int:
    return max(int(vectors.max()), -int(vectors.min()))


class SortedLists:
    """A shard of integer vectors, with row indices sorted by descending value in each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lists = np.argsort(vectors.T, axis=1)[:, ::-1]
        self.values = np.take_along_axis(vectors.T, self.lists, axis=1)
        self.n_accessed = 0
        """Number of rows visited, and therefore scored, summed over all anchors and searches."""

    def _score_type(self, anchors: np.ndarray) -> type:
        bound = (
            _max_abs_value(anchors)
            * _max_abs_value(self.values[:, [0, -1]])
            * anchors.shape[1]
        )
        if bound >= _INT64_MAX:
            raise OverflowError(
                "The vectors are too large for 64-bit scores; choose a smaller scale."
            )
        return np.float64 if bound < _MAX_EXACT_FLOAT_INT else np.int64

    def _sorted_access(
        self, from_top: np.ndarray, depths: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows at ``depths`` from either end of the lists, and a mask of the rows each anchor accesses."""
        entries = np.concatenate(
            [self.lists[:, depths], self.lists[:, ::-1][:, depths]]
        )
        row_mask = np.zeros((len(entries), len(self.vectors)), bool)
        np.put_along_axis(row_mask, entries, True, axis=1)
        rows = np.flatnonzero(row_mask.any(axis=0))
        direction_mask = np.concatenate([from_top, ~from_top], axis=1)
        return (
            rows,
            direction_mask.astype(np.float32) @ row_mask[:, rows].astype(np.float32)
            > 0,
        )

    def search(
        self,
        anchors: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        k: int,
        is_eligible: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Found:
        """Return the top ``k`` eligible rows for each anchor and each score window ``[min_scores, max_scores]``.

        A list is scanned from the top where the anchor's component is positive, and from the bottom where it is
        negative. The score of the last values read is then a threshold that no unvisited row can exceed. An anchor's
        scan stops once the threshold is strictly below every window's kth score, since a row with an equal score could
        win the tie. A window with fewer than ``k`` rows uses its lower bound as its kth score.
        """
        n_rows = len(self.vectors)
        n_windows = min_scores.shape[1]
        score_type = self._score_type(anchors)
        kth_scores = np.where(min_scores <= max_scores, min_scores, _INT64_MAX)
        visited = np.zeros((len(anchors), n_rows), bool)
        results = Found(*np.zeros((3, 0), np.int64))
        active = np.arange(len(anchors))
        depth = 0
        while len(active):
            depths = slice(
                depth, depth := min(max(_DEPTH_GROWTH_FACTOR * depth, 1), n_rows)
            )
            active_anchors = anchors[active]
            from_top = anchors[active] >= 0
            rows, access_mask = self._sorted_access(from_top, depths)
            is_new = access_mask & ~visited[:, rows]
            visited[:, rows] |= access_mask
            self.n_accessed += np.count_nonzero(is_new)

            scores = (
                active_anchors.astype(score_type)
                @ self.vectors[rows].astype(score_type).T
            )
            anchor, position = np.nonzero(
                is_new & (scores >= kth_scores[active].min(axis=1, keepdims=True))
            )
            anchor, row, score = (
                active[anchor],
                rows[position],
                scores[anchor, position].astype(np.int64),
            )
            in_range = (kth_scores[anchor] <= score[:, None]) & (
                score[:, None] <= max_scores[anchor]
            )
            hit, window = np.nonzero(in_range & is_eligible(anchor, row)[:, None])
            results, is_kth = results.merged(
                Found(anchor[hit] * n_windows + window, row[hit], score[hit]), k
            )
            kth_scores.flat[results.window[is_kth]] = results.score[is_kth]

            thresholds = (
                active_anchors
                * np.where(from_top, self.values[:, depth - 1], self.values[:, -depth])
            ).sum(axis=1)
            still_active = (
                thresholds >= kth_scores[active].min(axis=1)
            ) & ~visited.all(axis=1)
            active = active[still_active]
            visited = visited[still_active]
        return results
