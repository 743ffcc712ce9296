"""Whitespace tokenization. A word is a maximal run of characters other than space and U+0009 to U+000D."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, regexp_replace, trim

from opsframe.llm.arrays import mix64, mix_pair, lengths_to_offsets, unpack

WORD = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def split_words(text: Column) -> Column:
    """Split text into an array of words."""
    return regexp_extract_all(text, lit(WORD), 0)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(regexp_replace(text, r"[\x09-\x0D]", " "), "  +", " "))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


class Words:
    """The words of a text column, indexed consecutively across all rows.

    Word i is `data[starts[i]:ends[i]]`, and text t contains words `first[t]` up to but excluding `first[t + 1]`.
    """

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            b"", texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.data, self._text_offsets = unpack(padded)
        self._is_space = is_space(self.data)
        boundaries = np.flatnonzero(self._is_space[1:] != self._is_space[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self._text_offsets)
        self.counts = np.diff(self.first)

    def text_range(self, text_index: int) -> tuple[int, int]:
        """Return the start and end offsets of a text in `data`."""
        return (
            self._text_offsets[text_index] + 1,
            self._text_offsets[text_index + 1] - 1,
        )

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by a single space, and the word offsets."""
        keep_mask = ~self._is_space
        keep_mask[self.ends] = True
        buffer = self.data[keep_mask]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        buffer[offsets[1:] - 1] = 0x20
        return buffer.tobytes(), offsets

    def hashes(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each word. Hashing is vectorized for words of up to 16 bytes, the vast majority.

        Every byte is mixed with the seed, so collisions are independent across seeds.
        """
        key = hashlib.blake2b(str(seed).encode(), digest_size=16).digest()
        head_key, tail_key = np.frombuffer(key, "<u8")
        lengths = self.ends - self.starts
        padded = self.data.tobytes() + bytes(8)
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        heads = uint64_windows[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(mix64(heads ^ head_key) + lengths.view(np.uint64))
        over_8_bytes = np.flatnonzero(lengths > 8)
        hashes[over_8_bytes] = mix_pair(
            hashes[over_8_bytes],
            mix64(uint64_windows[self.ends[over_8_bytes] - 8] ^ tail_key),
        )
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        spans = zip(
            self.starts[over_16_bytes].tolist(), self.ends[over_16_bytes].tolist()
        )
        digests = (
            hashlib.blake2b(key + padded[start:end], digest_size=8).digest()
            for start, end in spans
        )
        hashes[over_16_bytes] = np.frombuffer(b"".join(digests), "<u8")
        return hashes
