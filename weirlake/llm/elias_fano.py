"""Compressed integer sequences with vectorized random access on the encoded buffer."""

from functools import cached_property

import numpy as np

_HEADER_BYTES = 16

# Decode a range in bulk if it holds fewer than this many values per requested value.
_DENSITY_THRESHOLD = 3


class PackedInts:
    """Integers bit-packed as deltas from their minimum, at the smallest width that fits (max 56)."""

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        min_value = int(values.min()) if len(values) else 0
        deltas = np.zeros(len(values) + -len(values) % 8, dtype="<i8")
        np.subtract(values, min_value, out=deltas[: len(values)])
        width = int(deltas.max(initial=0)).bit_length()
        # Eight values take exactly ``width`` bytes, so every group of eight has the same layout.
        groups = np.zeros((width // 8 + 1, len(deltas) // 8), dtype="<i8")
        for lane in range(8):
            word, bit = divmod(lane * width, 64)
            groups[word] |= deltas[lane::8] << bit
            if bit + width > 64:
                groups[word + 1] |= deltas[lane::8] >> (64 - bit)
        packed = groups.T.copy().view(np.uint8)[:, :width].ravel().tobytes()
        return (
            _encode_header(min_value, width)
            + packed[: (len(values) * width + 7) // 8]
            + bytes(8)
        )

    def __init__(self, encoded: memoryview):
        self._least, self._width = _read_header(encoded)
        # Trailing padding makes an eight-byte read safe at any byte offset.
        self._spans = np.ndarray(
            len(encoded) - _HEADER_BYTES - 7, "<i8", encoded, _HEADER_BYTES, 1
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        if not self._width:
            return np.full(len(indices), self._least)
        start, last = (
            (int(indices.min()), int(indices.max())) if len(indices) else (0, 0)
        )
        if last - start < _DENSITY_THRESHOLD * len(indices):
            return self.stretch(start, last + 1).take(indices - start)
        bit_offsets = indices * self._width
        return self._least + (
            self._spans[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self._width) - 1
        )

    def stretch(self, start: int, stop: int) -> np.ndarray:
        """Decode the contiguous range ``[start, stop)``.

        Values eight positions apart are ``width`` bytes apart, so strided reads avoid a gather.
        """
        values = np.zeros(stop - start, dtype=np.int64)
        for lane in range(8 if self._width else 0):
            (byte, bit), lane_values = (
                divmod((start + lane) * self._width, 8),
                values[lane::8],
            )
            np.right_shift(
                self._spans[byte :: self._width][: len(lane_values)],
                bit,
                out=lane_values,
            )
        values &= (1 << self._width) - 1
        return values + self._least


class EliasFano:
    """Elias-Fano encoding of sorted integers, using about ``2 + log2(max / count)`` bits each.

    The low bits of each value are bit-packed. The high bits are unary-coded: a zero starts the
    bucket for each possible high part, followed by a one for each value in that bucket.
    """

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Encode one or more non-negative values."""
        low_width = max(int(values[-1] // len(values)).bit_length() - 1, 0)
        one_positions = (values >> low_width) + np.arange(1, len(values) + 1)
        bits = np.zeros(one_positions[-1] + 3, dtype=bool)
        bits[one_positions] = True
        high = np.packbits(bits, bitorder="little").tobytes()
        low = PackedInts.encode(values & (1 << low_width) - 1)
        return _encode_header(low_width, len(high)) + high + low

    def __init__(self, encoded: memoryview):
        self._low_width, high_bytes = _read_header(encoded)
        self._high = np.frombuffer(encoded, np.uint8, high_bytes, _HEADER_BYTES)
        self._low = PackedInts(encoded[_HEADER_BYTES + high_bytes :])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        high = self._ones[indices] - indices - 1
        return high << self._low_width | self._low[indices]

    def successor(
        self, targets: np.ndarray, bounds: tuple[np.ndarray, np.ndarray] | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match.

        The high bits select a small bucket, which is then binary-searched on the low bits.
        ``bounds`` restricts each search to a ``[start, stop)`` index range, in which case an index
        is only valid if its target is found in that range. Dense targets would probe the same
        values repeatedly, so the range spanned by their buckets is decoded once instead.
        """
        high = np.minimum(targets >> self._low_width, len(self._zeros) - 2)
        if len(targets):
            start, stop = (
                int(self._zeros[bucket] - bucket)
                for bucket in (high.min(), high.max() + 1)
            )
            if 0 < stop - start < _DENSITY_THRESHOLD * len(targets):
                return self._successor_in_stretch(start, stop, targets, bounds)
        low = targets & (1 << self._low_width) - 1
        first = self._zeros[high] - high
        stop = self._zeros[1:][high] - high - 1
        if bounds:
            first = np.maximum(first, bounds[0])
            stop = np.minimum(stop, bounds[1])
        sizes = stop - first
        self._bisect(first, sizes, low)
        difference = self._low[first] - low
        is_nonempty = sizes > 0
        return first + (is_nonempty & (difference < 0)), is_nonempty & (difference == 0)

    def _successor_in_stretch(
        self,
        start: int,
        stop: int,
        targets: np.ndarray,
        bounds: tuple[np.ndarray, np.ndarray] | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        high = self._ones[start:stop] - np.arange(start + 1, stop + 1)
        values = high << self._low_width | self._low.stretch(start, stop)
        indices = np.searchsorted(values, targets)
        is_equal = values.take(indices, mode="clip") == targets
        indices += start
        if bounds:
            is_equal &= (bounds[0] <= indices) & (indices < bounds[1])
        return indices, is_equal

    def _bisect(self, first: np.ndarray, sizes: np.ndarray, low: np.ndarray) -> None:
        """Advance ``first`` in place to the lower bound of ``low``, capped at each range's last index."""
        active = np.flatnonzero(sizes > 1)
        num_steps = np.frexp(sizes[active] - 1)[1].astype(np.uint8)
        # Sort the longest ranges last so that unfinished searches form a contiguous slice.
        active = active[np.argsort(num_steps, kind="stable")]
        lower = first[active] - 1
        remaining = sizes[active]
        targets = low[active]
        for num_done in np.cumsum(np.bincount(num_steps))[:-1]:
            half = remaining[num_done:] >> 1
            remaining[num_done:] -= half
            lower[num_done:] += half * (
                self._low[lower[num_done:] + half] < targets[num_done:]
            )
        first[active] = lower + 1

    @cached_property
    def _ones(self) -> np.ndarray:
        return _set_bit_positions(self._high)

    @cached_property
    def _zeros(self) -> np.ndarray:
        return _set_bit_positions(~self._high)


def _set_bit_positions(packed: np.ndarray) -> np.ndarray:
    """Return the positions of all set bits, for constant-time select by rank."""
    return np.flatnonzero(np.unpackbits(packed, bitorder="little").view(bool))


def _encode_header(*fields: int) -> bytes:
    return np.array(fields, dtype="<i8").tobytes()


def _read_header(encoded: memoryview) -> list[int]:
    return np.frombuffer(encoded, "<i8", 2).tolist()
