"""Elias-Fano encoding of non-decreasing integers, with vectorized lookups directly on the encoded data.

The low bits of each value are bit-packed. The high bits are unary-coded: the i-th value sets
bit ``high + i``. This takes about ``2 + log2(max_value / count)`` bits per value.
"""

import numpy as np

# Lookup table: for each byte, the positions of its set bits in ascending order, followed by its unset bits.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).astype(np.uint8)


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a non-empty array as 64-bit words: a four-word header, the high bits, then the low bits."""
    values = values.astype("<i8")
    count, max_value = len(values), int(values[-1])
    low_width = min((max_value // count >> 1).bit_length(), 56)
    unary = np.zeros(count + (max_value >> low_width) + 2, bool)
    unary[(values >> low_width) + np.arange(count)] = True
    low_bytes = values.view(np.uint8).reshape(count, 8)
    highs = _words(unary)
    lows = _words(np.unpackbits(low_bytes, axis=1, count=low_width, bitorder="little"))
    return np.concatenate(
        [
            np.array([count, low_width, max_value >> low_width, len(highs)], "<u8"),
            highs,
            lows,
        ]
    )


def _words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, adding a padding word so an eight-byte read is safe at any position."""
    packed = np.packbits(bits, axis=None, bitorder="little")
    return np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")


class EliasFano:
    """A view over encoded words, which may be memory-mapped. Allocates only a per-word rank index of the high bits."""

    def __init__(self, words: np.ndarray):
        self._count, self._width, self._top, num_high_words = map(int, words[:4])
        self._highs = words[4 : 4 + num_high_words]
        lows = words[4 + num_high_words :]
        self._lows = np.ndarray(lows.nbytes - 7, "<i8", lows, strides=1)
        self._ones = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(self._highs), dtype=np.int64)]
        )
        self._zeros = 64 * np.arange(len(self._ones)) - self._ones

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._select(indices, True) - indices << self._width | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        high = np.minimum(targets >> self._width, self._top + 1)
        low = targets & (1 << self._width) - 1
        # Values with the same high bits lie between two consecutive zeros of the unary code.
        lower = np.where(
            high > 0, self._select(np.maximum(high - 1, 0), False) - high + 1, 0
        )
        end = self._select(high, False) - high
        upper = end.copy()
        active = np.flatnonzero(lower < end)
        while len(active):
            left, right = lower[active], upper[active]
            middle = left + right >> 1
            is_below = self._low(middle) < low[active]
            lower[active] = left = np.where(is_below, middle + 1, left)
            upper[active] = right = np.where(is_below, right, middle)
            active = active[left < right]
        return lower, (lower < end) & (self._low(lower) == low)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._lows[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self._width) - 1
        )

    def _select(self, ranks: np.ndarray, select_ones: bool) -> np.ndarray:
        """Return the position in the unary code of the set (or unset) bit with each zero-based rank."""
        rank_index = self._ones if select_ones else self._zeros
        word_idx = np.searchsorted(rank_index, ranks, "right") - 1
        bits = self._highs[word_idx] if select_ones else ~self._highs[word_idx]
        remaining = (ranks - rank_index[word_idx]).astype(np.uint8)
        offset = np.zeros(len(ranks), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_count = np.bitwise_count(bits.astype(half_dtype))
            in_upper = (remaining >= lower_count).view(np.uint8)
            shift = in_upper * np.iinfo(half_dtype).bits
            bits = (bits >> shift).astype(half_dtype)
            remaining = remaining - lower_count * in_upper
            offset = offset + shift
        return 64 * word_idx + (
            offset + _SET_BITS.ravel()[bits.astype(np.intp) * 8 + remaining]
        )
