"""Per-worker cache of encoded words, with vectorized lookups over a chunk of words at a time."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from cohortloom.llm.ragged import Ragged

# Longer words rarely repeat, so they are not cached.
_MAX_WORD_BYTES = 64
# Assumed average string length, used to size a buffer's offsets array.
_BYTES_PER_WORD = 14


class _AppendOnlyBuffer:
    """Byte strings appended to a single buffer, so existing entries never move. Entry 0 is the empty string."""

    def __init__(self, n_bytes: int):
        self._data = np.zeros(n_bytes, np.uint8)
        self._offsets = np.zeros(n_bytes // _BYTES_PER_WORD + 2, np.int32)

    def first(self, count: int) -> pa.BinaryArray:
        return pa.Array.from_buffers(
            pa.binary(),
            count,
            [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)],
        )

    def put_after(self, count: int, strings: pa.Array) -> int:
        """Write as many ``strings`` as fit after the first ``count`` entries, and return the number written."""
        (data, offsets), start = Ragged.from_binary(strings), int(self._offsets[count])
        n = min(
            np.count_nonzero(offsets[1:] <= len(self._data) - start),
            len(self._offsets) - count - 1,
        )
        self._data[start : start + offsets[n]] = data[: offsets[n]]
        self._offsets[count : count + n + 1] = start + offsets[: n + 1]
        return n


class WordCache:
    """Cache of token ids by word, limited to about ``max_bytes``, with constant-time lookups.

    Each word hashes to two slots that may hold its entry index. Lookups compare the words themselves, so hash
    collisions are safe.
    """

    def __init__(self, max_bytes: int):
        self._words = _AppendOnlyBuffer(max_bytes // 4)
        self._ids = _AppendOnlyBuffer(max_bytes // 3)
        self._numbers = np.zeros(max_bytes // 16, np.int32)
        self._count = 1

    def _slots(self, words: pa.BinaryArray) -> np.ndarray:
        hashes = np.fromiter(
            map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
            np.uint64,
            len(words),
        )
        return hashes.view(np.uint32).reshape(-1, 2).T % len(self._numbers)

    def recall(self, words: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each word, or null on a cache miss."""
        words, indices = words.cast(pa.binary()), np.full(len(words), -1)
        for candidates in self._numbers[self._slots(words)]:
            is_match = pc.equal(self._words.first(self._count).take(candidates), words)
            indices = np.where(
                is_match.to_numpy(zero_copy_only=False), candidates, indices
            )
        return self._ids.first(self._count).take(pa.array(indices, mask=indices < 0))

    def learn(self, words: pa.Array, ids: pa.BinaryArray) -> None:
        """Cache new words, skipping any that are too long or have no free slot."""
        primary_slots, secondary_slots = self._slots(words.cast(pa.binary()))
        slots = np.where(
            self._numbers[primary_slots] == 0, primary_slots, secondary_slots
        )
        is_cacheable = (self._numbers[slots] == 0) & (
            pc.binary_length(words).to_numpy() <= _MAX_WORD_BYTES
        )
        writes = ((self._words, words), (self._ids, ids))
        n_written = min(
            buffer.put_after(self._count, strings.filter(is_cacheable))
            for buffer, strings in writes
        )
        self._numbers[slots[is_cacheable][:n_written]] = self._count + np.arange(
            n_written
        )
        self._count += n_written
        if n_written < is_cacheable.sum():
            # Evict the newest entries, since common words tend to be cached first.
            self._count -= self._count // 8
            self._numbers[self._numbers >= self._count] = 0
