"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Values are split into blocks of 256. Each block stores its minimum and the low bits of each value's delta from it, using
the bit width that fits a chosen percentile of the deltas. Larger values are exceptions, whose high bits are patched in.

Encoded layout (all little-endian):

    header      number of values, number of exceptions, bit width of the exceptions' high bits
    index       per block: minimum, bit width, and start offsets of its packed bits and exceptions
    packed      per block: 256 values packed at the block's bit width
    positions   per exception: its position within the block, as one byte
    highs       per exception: its high bits, packed and padded to a multiple of 32 values
"""

import math

import numpy as np

from cohortloom.llm.ragged import lengths_to_offsets

BLOCK_SIZE = 256

_WORD_DTYPE = np.dtype("<u4")
_WORD_BITS = 32
_WORDS_PER_BIT = BLOCK_SIZE // _WORD_BITS
_HEADER_DTYPE = np.dtype(
    [("n_values", "<u4"), ("n_exceptions", "<u4"), ("high_width", "u1")]
)
_INDEX_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("first_word", "<u4"),
        ("first_exception", "<u4"),
    ]
)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 32 values into ``width`` words, lowest bits first. Values must be below ``2 ** width``."""
    lanes = np.ascontiguousarray(values.reshape(-1, _WORD_BITS).T)
    words = np.zeros((width + 1, lanes.shape[1]), _WORD_DTYPE)
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * width, _WORD_BITS)
        words[word_idx] |= lane << shift
        if shift + width > _WORD_BITS:
            words[word_idx + 1] |= lane >> (_WORD_BITS - shift)
    return words[:width].T.ravel()


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.reshape(-1, width).T)
    lanes = np.empty((_WORD_BITS, words.shape[1]), _WORD_DTYPE)
    for lane_idx in range(_WORD_BITS):
        word_idx, shift = divmod(lane_idx * width, _WORD_BITS)
        lanes[lane_idx] = words[word_idx] >> shift
        if shift + width > _WORD_BITS:
            lanes[lane_idx] |= words[word_idx + 1] << (_WORD_BITS - shift)
    return (lanes & (2**width - 1)).T.ravel()


def _group_blocks_by_width(index: np.ndarray):
    """Yield each non-zero bit width with the indices of its blocks and of their packed words."""
    for width in np.unique(index["width"][index["width"] > 0]).tolist():
        block_indices = np.flatnonzero(index["width"] == width)
        yield width, block_indices, (
            index["first_word"][block_indices, None] + np.arange(width * _WORDS_PER_BIT)
        ).ravel()


def encode(values: np.ndarray, percentile: float) -> bytes:
    """Encode a non-empty array. ``percentile`` is the minimum fraction of each block that fits without patching."""
    blocks = np.pad(
        values.astype(_WORD_DTYPE, copy=False), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    # Pad the last block with its minimum so that the padding cannot increase its bit width.
    blocks.ravel()[len(values) :] = blocks[-1].min()
    index = np.zeros(len(blocks), _INDEX_DTYPE)
    index["minimum"] = blocks.min(axis=1)
    deltas = blocks - index["minimum"][:, None]
    rank = math.ceil(percentile * BLOCK_SIZE) - 1
    _, widths = np.frexp(np.partition(deltas, rank, axis=1)[:, rank])
    max_deltas = (2 ** widths.astype(np.int64) - 1).astype(_WORD_DTYPE)[:, None]

    exception_blocks, positions = np.divmod(
        np.flatnonzero(deltas > max_deltas), BLOCK_SIZE
    )
    high_bits = deltas[exception_blocks, positions] >> widths[exception_blocks].astype(
        _WORD_DTYPE
    )
    high_width = int(high_bits.max(initial=0)).bit_length()

    word_offsets = lengths_to_offsets(widths * _WORDS_PER_BIT)
    index["width"], index["first_word"] = widths, word_offsets[:-1]
    index["first_exception"] = np.searchsorted(exception_blocks, np.arange(len(blocks)))
    packed = np.empty(word_offsets[-1], _WORD_DTYPE)
    for width, block_indices, word_indices in _group_blocks_by_width(index):
        packed[word_indices] = _pack(
            deltas[block_indices] & max_deltas[block_indices], width
        )

    header = np.array((len(values), len(high_bits), high_width), _HEADER_DTYPE)
    packed_high_bits = _pack(
        np.pad(high_bits, (0, -len(high_bits) % _WORD_BITS)), high_width
    )
    return b"".join(
        section.tobytes()
        for section in (header, index, packed, positions.astype("u1"), packed_high_bits)
    )


def decode(
    encoded: bytes | memoryview, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the values in ``[start, stop)``, using the index to unpack only the blocks that contain them."""
    n_values, n_exceptions, high_width = np.frombuffer(encoded, _HEADER_DTYPE, 1)[
        0
    ].tolist()
    stop = n_values if stop is None else min(stop, n_values)
    if start >= stop:
        return np.empty(0, _WORD_DTYPE)
    index = np.frombuffer(
        encoded, _INDEX_DTYPE, math.ceil(n_values / BLOCK_SIZE), _HEADER_DTYPE.itemsize
    )
    n_words = int(index["first_word"][-1]) + int(index["width"][-1]) * _WORDS_PER_BIT
    packed = np.frombuffer(
        encoded,
        _WORD_DTYPE,
        n_words,
        packed_offset := _HEADER_DTYPE.itemsize + index.nbytes,
    )
    positions = np.frombuffer(
        encoded, "u1", n_exceptions, packed_offset + packed.nbytes
    )
    packed_high_bits = np.frombuffer(
        encoded, _WORD_DTYPE, offset=packed_offset + packed.nbytes + n_exceptions
    )

    start_block = start // BLOCK_SIZE
    stop_block = math.ceil(stop / BLOCK_SIZE)
    exception_offsets = np.append(index["first_exception"], n_exceptions)[
        start_block : stop_block + 1
    ]
    index = index[start_block:stop_block]
    deltas = np.zeros((len(index), BLOCK_SIZE), _WORD_DTYPE)
    for width, block_indices, words in _group_blocks_by_width(index):
        deltas[block_indices] = _unpack(packed[words], width).reshape(-1, BLOCK_SIZE)

    exception_blocks = np.repeat(np.arange(len(index)), np.diff(exception_offsets))
    if len(exception_blocks):
        first_group, n_skipped = divmod(exception_offsets[0], _WORD_BITS)
        words = packed_high_bits[
            first_group
            * high_width : math.ceil(exception_offsets[-1] / _WORD_BITS)
            * high_width
        ]
        high_bits = _unpack(words, high_width)[
            n_skipped : n_skipped + len(exception_blocks)
        ]
        deltas[
            exception_blocks, positions[exception_offsets[0] : exception_offsets[-1]]
        ] |= (high_bits << index["width"][exception_blocks])
    return (deltas + index["minimum"][:, None]).ravel()[
        start - start_block * BLOCK_SIZE : stop - start_block * BLOCK_SIZE
    ]
