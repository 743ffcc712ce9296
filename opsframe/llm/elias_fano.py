"""Elias-Fano encoding for sorted integers, with a select index for random access."""

from dataclasses import dataclass

import numpy as np

from opsframe.llm.arrays import downcast_unsigned

_SAMPLE_STEP = 256


@dataclass(frozen=True)
class EliasFano:
    """A sorted sequence of n values up to u, compressed to about 2 + log2(u / n) bits per value.

    `lows` stores the packed low bits of each value. The high bits of value i, plus i, give the position of the i-th
    set bit in `highs`. `samples` stores the position of every 256th set bit to keep select scans short. `shape` holds
    n and the number of low bits.
    """

    shape: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode unsigned 64-bit values sorted in ascending order. Duplicates are allowed."""
        values = values.astype("<u8")
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must ascend")
        low_width = max(
            0, (int(values.max(initial=0)) // max(1, len(values))).bit_length() - 1
        )
        low_bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )[:, :low_width]
        positions = (values >> low_width).astype(np.int64) + np.arange(len(values))
        high_bits = np.zeros(positions.max(initial=0) + 1, bool)
        high_bits[positions] = True
        packed = (
            np.packbits(bits, bitorder="little") for bits in (low_bits, high_bits)
        )
        return cls(
            np.array([len(values), low_width]),
            *packed,
            downcast_unsigned(positions[::_SAMPLE_STEP])
        )

    def __len__(self) -> int:
        return int(self.shape[0])

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices [`start`, `stop`), reading only their bits and those up to the enclosing samples."""
        if start >= stop:
            return np.zeros(0, np.uint64)
        low_width = int(self.shape[1])
        bits = np.zeros((stop - start, 64), np.uint8)
        bits[:, :low_width] = _unpack_bits(
            self.lows, start * low_width, stop * low_width
        ).reshape(stop - start, low_width)
        highs = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        return highs << low_width | np.packbits(bits, bitorder="little").view("<u8")

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions of the set bits with ranks in [`start`, `stop`)."""
        start_sample = start // _SAMPLE_STEP
        stop_sample = -(-stop // _SAMPLE_STEP)
        start_bit = int(self.samples[start_sample])
        stop_bit = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        return (
            start_bit
            + np.flatnonzero(_unpack_bits(self.highs, start_bit, stop_bit))[
                start % _SAMPLE_STEP :
            ][: stop - start]
        )


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
